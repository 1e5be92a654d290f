"""Day-level reports: per-country trailing series, postings, backlog,
anomalies, time to fund and loan-size ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.dates import (
    CALENDAR_START,
    FUNDED,
    FUNDED_DATE_CUTOFF,
    fractional_days,
    funded_on,
    is_funded,
)
from lendscope.operators.keys import join_on_keys
from lendscope.operators.quantiles import exact_lower_percentiles
from lendscope.operators.shares import share
from lendscope.operators.timeseries import trailing_series


def funded_trailing_by_country(
    loans: DataFrame,
    start: str = CALENDAR_START,
    window_days: int = 28,
    status: str = FUNDED,
    cutoff: str = FUNDED_DATE_CUTOFF,
) -> DataFrame:
    """Trailing funded count and amount per country, each country's calendar
    running from ``start`` to its own last funded day.

    Rows are (country, day) -- bounded by countries times calendar days -- and
    the window is partitioned by country.
    """
    daily = (
        loans.where(is_funded(value=status))
        .select("country", funded_on(cutoff=cutoff).alias("funded_on"), "funded_amount")
        .where(F.col("funded_on").isNotNull())
        .groupBy("country", "funded_on")
        .agg(
            F.count(F.lit(1)).alias("number_funded"),
            F.sum("funded_amount").alias("amount_funded"),
        )
    )
    return trailing_series(
        daily,
        "funded_on",
        ["number_funded", "amount_funded"],
        window_days,
        start,
        partition_by=["country"],
    ).select("country", "date", "number_funded", "amount_funded").orderBy(
        F.asc_nulls_last("country"), "date"
    )


def loans_posted_daily(loans: DataFrame) -> DataFrame:
    """Loans posted and amount requested per posting day, with funded and expired counts."""
    status = F.col("status")
    return (
        loans.where(F.col("posted_date").isNotNull())
        .groupBy(F.col("posted_date").cast("date").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("posted"),
            F.sum("loan_amount").alias("requested"),
            F.count(F.when(status == FUNDED, 1)).alias("funded"),
            F.count(F.when(status == "expired", 1)).alias("expired"),
        )
        .withColumn("funded_share", share("funded", "posted"))
        .orderBy("date")
    )


def fundraising_backlog_daily(loans: DataFrame) -> DataFrame:
    """Loans open for funding on each day, and their requested amount.

    A sweep: each loan adds +1 on its posting day and -1 on its funding day;
    daily deltas are aggregated in parallel and a running sum over the
    calendar (one row per day) gives the open count. A loan funded before it
    was posted is never open; an unfunded loan stays open.
    """
    posted_day = F.col("posted_date").cast("date")
    funded_day = F.col("funded_date").cast("date")
    never_open = F.coalesce(F.col("funded_date") < F.col("posted_date"), F.lit(False))
    counted = loans.where(F.col("posted_date").isNotNull() & F.col("status").isNotNull()).select(
        posted_day.alias("p"), funded_day.alias("f"), "loan_amount", never_open.alias("never")
    )
    # Open on days p <= d < f: a loan funded on its posting day is never open.
    opening = counted.where(~F.col("never") & (F.col("f").isNull() | (F.col("f") > F.col("p"))))
    opens = opening.select(F.col("p").alias("d"), F.lit(1).alias("n"), F.col("loan_amount").alias("a"))
    closes = opening.where(F.col("f").isNotNull()).select(
        F.col("f").alias("d"), F.lit(-1).alias("n"), (-F.col("loan_amount")).alias("a")
    )
    deltas = opens.unionByName(closes).groupBy("d").agg(
        F.sum("n").alias("dn"), F.sum("a").alias("da")
    )
    days = counted.agg(F.min("p").alias("lo"), F.max("p").alias("hi")).where(
        F.col("lo").isNotNull()
    ).select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date"))
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    joined = days.join(deltas, F.col("date") == F.col("d"), "left")
    return joined.select(
        "date",
        F.sum(F.coalesce("dn", F.lit(0))).over(w).cast("bigint").alias("open_loans"),
        F.sum(F.coalesce("da", F.lit(0))).over(w).cast("bigint").alias("open_amount"),
    ).orderBy("date")


def daily_funding_anomalies(
    loans: DataFrame,
    history_days: int = 28,
    threshold: float = 4.0,
    status: str = FUNDED,
    cutoff: str = FUNDED_DATE_CUTOFF,
) -> DataFrame:
    """Days whose funded count is at least ``threshold`` population standard
    deviations away from the mean of the previous ``history_days`` days
    (empty days count as 0)."""
    daily = (
        loans.where(is_funded(value=status))
        .select(funded_on(cutoff=cutoff).alias("d"))
        .where(F.col("d").isNotNull())
        .groupBy("d")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    days = daily.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).where(
        F.col("lo").isNotNull()
    ).select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date"))
    series = days.join(daily, F.col("date") == F.col("d"), "left").select(
        "date", F.coalesce("c", F.lit(0).cast("bigint")).alias("count")
    )
    w = Window.orderBy("date").rowsBetween(-history_days, -1)
    stats = series.select(
        "date",
        "count",
        F.count(F.lit(1)).over(w).alias("_days"),
        F.avg("count").over(w).alias("mean"),
        F.stddev_pop("count").over(w).alias("stddev"),
    ).where(F.col("_days") == history_days)
    z = F.when(F.col("stddev") != 0, (F.col("count") - F.col("mean")) / F.col("stddev"))
    return (
        stats.select("date", "count", "mean", "stddev", z.alias("z"))
        .where(F.abs("z") >= threshold)
        .orderBy("date")
    )


def time_to_fund_by_country(loans: DataFrame, status: str = FUNDED) -> DataFrame:
    """Days from posting to funding per country and posting year: count, mean,
    and the exact lower median and 90th percentile (computed without
    gathering a country into one task)."""
    values = loans.where(
        is_funded(value=status)
        & F.col("funded_date").isNotNull()
        & F.col("posted_date").isNotNull()
        & (F.col("funded_date") >= F.col("posted_date"))
    ).select(
        "country",
        F.year("posted_date").alias("year"),
        fractional_days("funded_date", "posted_date").alias("days"),
    )
    minute = 1 / 1440
    found = exact_lower_percentiles(
        values, ["country", "year"], "days", {"median_days": "1/2", "p90_days": "9/10"}, minute
    )
    return found.select(
        "country", "year", F.col("n").alias("loans"), F.col("mean").alias("mean_days"), "median_days", "p90_days"
    )


def loan_amount_rank_in_country(loans: DataFrame, status: str = FUNDED) -> DataFrame:
    """Rank of each funded loan's requested amount within its country and
    posting year (1 = largest; ties share a rank), and its percent rank.

    Instead of sorting a whole (country, year) group in one task, the ranks
    come from a histogram: loans are counted per (country, year, amount), a
    window over the distinct amounts (far fewer than loans) turns counts into
    ``rank = 1 + loans with a larger amount``, and the ranks are joined back.
    """
    base = loans.where(is_funded(value=status) & F.col("loan_amount").isNotNull()).select(
        "id", "country", F.year("posted_date").alias("year"), "loan_amount"
    )
    keys = ["country", "year"]
    hist = base.groupBy(*keys, "loan_amount").agg(F.count(F.lit(1)).alias("c"))
    w_larger = Window.partitionBy(*keys).orderBy(F.desc("loan_amount")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    w_all = Window.partitionBy(*keys)
    ranks = hist.select(
        *keys,
        "loan_amount",
        (F.coalesce(F.sum("c").over(w_larger), F.lit(0)) + 1).cast("int").alias("rank"),
        F.sum("c").over(w_all).alias("_size"),
    )
    pct = F.when(F.col("_size") > 1, (F.col("rank") - 1) / (F.col("_size") - 1)).otherwise(
        F.lit(0.0)
    )
    return (
        join_on_keys(base, ranks.withColumn("pct_rank", pct).drop("_size"), [*keys, "loan_amount"])
        .select("id", "country", "year", "loan_amount", "rank", "pct_rank")
    )
