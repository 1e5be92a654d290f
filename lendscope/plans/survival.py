"""How long loans wait for their money, counting those that never got it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import json as J

#: Loans with these statuses had not been funded when last seen.
WAITING = ("expired", "fundraising")


def funding_survival_by_country(loans: DataFrame) -> DataFrame:
    """Share of each country's loans still unfunded after so many days (Kaplan-Meier).

    A loan that expired or is still raising money counts as waiting until its
    planned expiration, or until the latest posting day of all loans if that
    is earlier; then it leaves the count without having been funded. Every
    other loan was funded on its funding day. Loans without the dates this
    takes, or with an end before their posting day, are left out. There is a
    row for each day after posting on which a loan of the country was funded.

    Loans become one count for each country and day before anything is
    ordered, so the windows see a few thousand rows for each country however
    many loans it has.
    """
    record = J.parse_strict("api_response")
    planned = J.field(record, "$.planned_expiration_date", "timestamp_ntz")
    waiting = F.coalesce(F.col("status").isin(*WAITING), F.lit(False))
    latest = loans.agg(F.max("posted_date")).scalar()
    end = F.when(waiting, F.when(planned.isNotNull(), F.least(planned, latest))).otherwise(F.col("funded_date"))
    daily = (
        J.keep_last_of_repeated_keys(loans)
        .select("country", waiting.alias("waiting"), F.date_diff(end.cast("date"), F.col("posted_date").cast("date")).alias("day"))
        .where("day >= 0")
        .groupBy("country", "day")
        .agg(F.count(F.lit(1)).alias("loans"), F.count_if(~F.col("waiting")).alias("funded"))
    )
    country = Window.partitionBy("country")
    return (
        daily.withColumn("at_risk", F.sum("loans").over(country.orderBy(F.desc("day"))))
        .where("funded > 0")
        .withColumn("unfunded_share", F.product(1 - F.col("funded") / F.col("at_risk")).over(country.orderBy("day")))
        .select("country", "day", "at_risk", "funded", "unfunded_share")
        .orderBy(F.asc_nulls_first("country"), "day")
    )
