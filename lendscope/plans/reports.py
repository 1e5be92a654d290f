"""The five lending reports: trailing funding, new lenders, monthly active
lenders, and 2016 volume by country and by partner.

Each function takes DataFrames and returns a lazy DataFrame; nothing is
collected. The calendar start, funded-date cutoff, status, window length
and 2016 period are parameters, with the usual values as defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.dates import CALENDAR_START, FUNDED, FUNDED_DATE_CUTOFF, is_funded, ts
from lendscope.operators.lending import dated_links, funded_loans
from lendscope.operators.shares import with_shares
from lendscope.operators.timeseries import calendar, latest, trailing_series

PERIOD_START = "2016-01-01 00:00:00"
# Closed upper bound compared as a timestamp: most of 31 December is outside.
PERIOD_END = "2016-12-31 00:00:00"


def daily_funded(loans: DataFrame, status: str = FUNDED, cutoff: str = FUNDED_DATE_CUTOFF) -> DataFrame:
    """Funded loans and amount per effective funded day (undated loans drop)."""
    return (
        funded_loans(loans, "funded_amount", status=status, cutoff=cutoff)
        .where(F.col("funded_on").isNotNull())
        .groupBy("funded_on")
        .agg(
            F.count(F.lit(1)).alias("number_funded"),
            F.sum("funded_amount").alias("amount_funded"),
        )
    )


def funded_loans_trailing(
    loans: DataFrame,
    start: str = CALENDAR_START,
    window_days: int = 28,
    status: str = FUNDED,
    cutoff: str = FUNDED_DATE_CUTOFF,
) -> DataFrame:
    """For each day from ``start`` to the last funded day, the loans and amount
    funded in the trailing ``window_days`` days (NULL when none), sorted by day."""
    daily = daily_funded(loans, status, cutoff)
    return trailing_series(daily, "funded_on", ["number_funded", "amount_funded"], window_days, start).orderBy(
        "date"
    )


def lender_first_funded(
    loans: DataFrame, links: DataFrame, status: str = FUNDED, cutoff: str = FUNDED_DATE_CUTOFF
) -> DataFrame:
    """``(lender_id, first_loan_on)``: earliest non-NULL funded day over all history.

    A ``min`` aggregate (partial per partition, then final per lender) rather
    than numbering rows: NULL dates are ignored, and a lender holding a large
    share of all links costs one partial row per partition.
    """
    return (
        dated_links(links, loans, status=status, cutoff=cutoff)
        .groupBy("lender_id")
        .agg(F.min("funded_on").alias("first_loan_on"))
    )


def new_lenders_trailing(
    loans: DataFrame,
    links: DataFrame,
    start: str = CALENDAR_START,
    window_days: int = 28,
    status: str = FUNDED,
    cutoff: str = FUNDED_DATE_CUTOFF,
) -> DataFrame:
    """For each day, lenders whose first funded loan falls in the trailing
    ``window_days`` days. Lenders first seen before ``start`` are never new."""
    first = lender_first_funded(loans, links, status, cutoff)
    daily = (
        first.where(F.col("first_loan_on").isNotNull())
        .groupBy("first_loan_on")
        .agg(F.count(F.lit(1)).alias("new_lenders"))
    )
    return trailing_series(daily, "first_loan_on", ["new_lenders"], window_days, start).orderBy("date")


def monthly_active_lenders(
    loans: DataFrame,
    links: DataFrame,
    start: str = CALENDAR_START,
    status: str = FUNDED,
    cutoff: str = FUNDED_DATE_CUTOFF,
) -> DataFrame:
    """For each month from ``start``, distinct lenders on loans funded in it.

    The per-month range predicate becomes an equi-join on the month start
    (``trunc``), valid because ``start`` is the first of a month. The calendar
    ends at the last funded loan, even one with no links. Empty months are 0.
    """
    if not start.endswith("-01"):
        raise ValueError("monthly calendar must start on the first day of a month")
    funded = funded_loans(loans, status=status, cutoff=cutoff)
    active = (
        dated_links(links, loans, status=status, cutoff=cutoff)
        .where(F.col("funded_on").isNotNull())
        .groupBy(F.trunc("funded_on", "month").alias("month"))
        .agg(F.count_distinct("lender_id").alias("active_lenders"))
    )
    months = calendar(latest(funded, "funded_on"), start, "1 month", out_col="month")
    return (
        months.join(active, "month", "left")
        .select("month", F.coalesce("active_lenders", F.lit(0).cast("bigint")).alias("active_lenders"))
        .orderBy("month")
    )


def funded_in_period(
    loans: DataFrame, lo: str = PERIOD_START, hi: str = PERIOD_END, status: str = FUNDED
) -> DataFrame:
    """Funded loans with ``lo <= funded_date <= hi`` (timestamps; pushed to the scan)."""
    return loans.where(is_funded(value=status) & F.col("funded_date").between(ts(lo), ts(hi)))


def volume_by_country(
    loans: DataFrame, lo: str = PERIOD_START, hi: str = PERIOD_END, status: str = FUNDED
) -> DataFrame:
    """Funded volume, count, mean and shares per country for a period.

    NULL country is a group. The shares divide by totals computed with a
    window over the grouped rows (one per country), so the loans are scanned
    once. Sorted by count descending, then country.
    """
    groups = (
        funded_in_period(loans, lo, hi, status)
        .groupBy("country")
        .agg(
            F.sum("funded_amount").alias("funded_amount"),
            F.count(F.lit(1)).alias("total"),
            F.avg("funded_amount").alias("average"),
        )
    )
    return with_shares(
        groups, {"percent_of_funded_amount": "funded_amount", "percent_of_total": "total"}
    ).orderBy(F.desc("total"), F.asc_nulls_last("country"))


def volume_by_partner(
    loans: DataFrame,
    partners: DataFrame,
    lo: str = PERIOD_START,
    hi: str = PERIOD_END,
    status: str = FUNDED,
) -> DataFrame:
    """Funded volume, count, mean and shares per partner and country for a period.

    Inner join to partners (NULL or unknown partner ids drop out); totals are
    taken after the join. ``partners`` is a dimension of a few hundred rows:
    Spark broadcasts it when its measured size is under the broadcast
    threshold and otherwise shuffles both sides.
    """
    joined = funded_in_period(loans, lo, hi, status).join(
        partners.select(F.col("id").alias("pid"), F.col("name").alias("partner_name")),
        F.col("partner_id") == F.col("pid"),
    )
    groups = joined.groupBy("partner_id", "partner_name", "country").agg(
        F.sum("funded_amount").alias("funded_amount"),
        F.count(F.lit(1)).alias("number_funded"),
        F.avg("funded_amount").alias("average"),
    )
    return with_shares(
        groups,
        {
            "percent_of_funded_amount": "funded_amount",
            "percent_of_number_funded": "number_funded",
        },
    ).orderBy(F.desc("number_funded"), "partner_id", F.asc_nulls_last("country"))


__all__ = [
    "daily_funded",
    "funded_loans_trailing",
    "funded_in_period",
    "lender_first_funded",
    "monthly_active_lenders",
    "new_lenders_trailing",
    "volume_by_country",
    "volume_by_partner",
]
