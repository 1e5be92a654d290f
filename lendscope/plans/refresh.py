"""Refreshing and restating reports after a load, touching only what changed.

Monthly active lenders is a count of distinct (month, lender) pairs. The
report is kept beside a table of those pairs, partitioned by month. A link
load adds pairs only for the months its loans were funded in, so a refresh
reads just those months' partitions, keeps the added pairs that are new,
appends them, and raises those months' counts by the number of new pairs.
Other months, the rest of the pairs table and the link table are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.dates import FUNDED, FUNDED_DATE_CUTOFF
from lendscope.operators.lending import dated_links, funded_loans


def lender_months(
    links: DataFrame, loans: DataFrame, status: str = FUNDED, cutoff: str = FUNDED_DATE_CUTOFF
) -> DataFrame:
    """Distinct ``(month, lender_id)`` of links on funded, dated loans."""
    return (
        dated_links(links, loans, status=status, cutoff=cutoff)
        .where(F.col("funded_on").isNotNull())
        .select(F.trunc("funded_on", "month").alias("month"), "lender_id")
        .distinct()
    )


def new_lender_months(added_pairs: DataFrame, stored_pairs: DataFrame) -> DataFrame:
    """Added ``(month, lender_id)`` pairs not yet stored.

    The stored pairs are first narrowed to the added months with a semi-join
    on the partition column; the month list has at most one row per
    calendar month, a bound that makes broadcasting it safe, and lets
    dynamic partition pruning skip every other month's files.
    """
    months = F.broadcast(added_pairs.select("month").distinct())
    stored = stored_pairs.join(months, "month", "left_semi")
    return added_pairs.join(stored, ["month", "lender_id"], "left_anti")


def refresh_monthly_active(stored_report: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """``stored_report`` with each month's count raised by its new pairs."""
    gains = F.broadcast(new_pairs.groupBy("month").agg(F.count(F.lit(1)).alias("_gain")))
    return (
        stored_report.join(gains, "month", "left")
        .select("month", (F.col("active_lenders") + F.coalesce("_gain", F.lit(0))).cast("bigint").alias("active_lenders"))
        .orderBy("month")
    )


def monthly_restatement(loans: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per month, funded loans and amount before and after ``fresh`` replaces or joins the stored ``loans``.

    ``fresh`` has the new version of each refreshed loan, one row per id.
    ``entered`` counts loans that the month gains and ``departed`` those it
    loses; a loan whose funding month changes does both. The stored loans are
    only added up; old and new versions are compared for refreshed ids alone,
    so the cost of the comparison follows the size of the refresh.
    """

    def counted(rows: DataFrame) -> DataFrame:
        return funded_loans(rows, "funded_amount").where("funded_on is not null").select(
            "id", F.trunc("funded_on", "month").alias("month"), F.coalesce("funded_amount", F.lit(0)).cast("bigint").alias("amount")
        )

    stored = counted(loans).groupBy("month").agg(F.count(F.lit(1)).alias("loans"), F.sum("amount").alias("amount"))
    replaced = counted(loans).join(fresh.select("id"), "id", "left_semi")
    changes = (
        replaced.select("id", "month", F.lit(-1).alias("sign"), "amount")
        .unionByName(counted(fresh).select("id", "month", F.lit(1).alias("sign"), "amount"))
        .groupBy("id", "month")
        .agg(F.sum("sign").alias("change"), F.sum(F.col("sign") * F.col("amount")).alias("amount"))
        .groupBy("month")
        .agg(F.count_if(F.col("change") > 0).alias("entered"), F.count_if(F.col("change") < 0).alias("departed"), F.sum("amount").alias("more"))
    )

    def known(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint")

    return (
        stored.join(changes, "month", "full")
        .select(
            "month",
            known("loans").alias("funded_before"),
            (known("loans") + known("entered") - known("departed")).alias("funded_after"),
            known("amount").alias("amount_before"),
            (known("amount") + known("more")).alias("amount_after"),
            known("entered").alias("entered"),
            known("departed").alias("departed"),
        )
        .orderBy("month")
    )
