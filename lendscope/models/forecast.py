"""Forecasts of how much money each partner's loans will raise."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators.lending import funded_loans

#: Months ahead.
HORIZON = 3

#: A month weighs this much less than the one after it in a partner's level.
DECAY = 0.9

#: Months that a partner's level looks back on.
MEMORY = 36


def monthly_amounts(loans: DataFrame) -> DataFrame:
    """Amount funded per partner and month; the month of the last funded loan isn't over and is left out."""
    month = F.trunc("funded_on", "month").alias("month")
    funded = funded_loans(loans.where("partner_id IS NOT NULL"), "partner_id", "funded_amount")
    months = funded.where("funded_on IS NOT NULL").groupBy("partner_id", month).agg(
        F.coalesce(F.sum("funded_amount"), F.lit(0)).alias("amount")
    )
    return months.where(F.col("month") < months.agg(F.max("month")).scalar())


def _season(months: DataFrame) -> DataFrame:
    """Calendar month and its factor: all partners' amounts against the mean of the twelve months around.

    Single partners have too few loans to show a season of their own. Factors
    are 1 where there are no thirteen months in a row to compare.
    """
    total = months.groupBy("month").agg(F.sum("amount").alias("total"))
    around = Window.orderBy("month").rowsBetween(-6, 6)  # a row for each month since the first loan
    ends = F.first("total").over(around) + F.last("total").over(around)
    usual = (F.sum("total").over(around) - ends / 2) / 12
    ratios = total.select("month", F.when(F.count("total").over(around) == 13, F.try_divide("total", usual)).alias("ratio"))
    return ratios.groupBy(F.month("month").alias("of_year")).agg(F.coalesce(F.avg("ratio"), F.lit(1.0)).alias("season"))


def partner_volume_forecast(months: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Expected amount per partner for the ``horizon`` months after the last one in ``months``.

    A partner's level is the mean of its last ``MEMORY`` months, each without
    its season, with recent months weighing more and months without loans
    counting as 0; months before its first loan don't count. The forecast is
    the level times the season of the month ahead. A partner that was quiet
    for all of ``MEMORY`` is expected to stay so.
    """
    last = months.agg(F.max("month")).scalar()
    age = F.months_between(last, "month").cast("int")
    season = _season(months)
    known = months.withColumn("of_year", F.month("month")).join(season, "of_year", "left")
    weight = F.when(age < MEMORY, F.pow(F.lit(DECAY), age)).otherwise(0.0)
    levels = known.groupBy("partner_id").agg(
        F.sum(weight * F.try_divide("amount", "season")).alias("sum"), F.max(age).alias("oldest")
    )
    # Weights of all months since the first loan, with loans or without: a geometric series.
    weights = (1 - F.pow(F.lit(DECAY), F.least(F.col("oldest") + 1, F.lit(MEMORY)))) / (1 - DECAY)
    ahead = levels.select(
        "partner_id",
        (F.coalesce("sum", F.lit(0.0)) / weights).alias("level"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"),
    ).withColumn("month", F.add_months(last, "ahead"))
    return (
        ahead.withColumn("of_year", F.month("month"))
        .join(season, "of_year", "left")
        .select("partner_id", "month", (F.col("level") * F.coalesce("season", F.lit(1.0))).alias("expected_amount"))
        .orderBy("partner_id", "month")
    )
