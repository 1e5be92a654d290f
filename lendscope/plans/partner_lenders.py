"""Which lenders partners bring in, keep and share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.lending import dated_links

#: Days after the first loan in which another one counts as a return.
RETURN_DAYS = 365


def new_lender_sources(loans: DataFrame, links: DataFrame, within: int = RETURN_DAYS) -> DataFrame:
    """New lenders per partner and year of their first funded loan, and how many came back.

    A lender's first loan is the earliest funded one, the smallest id on that
    day. ``returned`` counts those with another funded loan 1 to ``within`` days
    later, ``returned_same_partner`` those with one through the same partner.

    Links become one row for each lender, partner and day before lenders are
    looked at, so a lender with a large share of all links has few rows left.
    """
    days = (
        dated_links(links, loans, "partner_id")
        .where("funded_on is not null")
        .groupBy("lender_id", "partner_id", "funded_on")
        .agg(F.min("loan_id").alias("loan_id"))
    )
    first = days.groupBy("lender_id").agg(F.min(F.struct("funded_on", "loan_id", "partner_id")).alias("first"))
    later = F.date_diff("funded_on", "first.funded_on")
    back = later.between(1, within)
    lenders = (
        days.join(first, "lender_id")
        .groupBy("lender_id")
        .agg(
            F.any_value("first").alias("first"),
            F.max(back).alias("returned"),
            F.max(back & F.coalesce(F.col("partner_id") == F.col("first.partner_id"), F.lit(False))).alias("same"),
        )
    )
    return (
        lenders.groupBy(F.col("first.partner_id").alias("partner_id"), F.year("first.funded_on").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("new_lenders"),
            F.count_if("returned").alias("returned"),
            F.count_if("same").alias("returned_same_partner"),
        )
        .orderBy(F.asc_nulls_first("partner_id"), "year")
    )


def partner_lender_overlap(loans: DataFrame, links: DataFrame) -> DataFrame:
    """For each two partners with a lender in common: lenders of each, shared ones and their Jaccard similarity.

    Many lenders have the same set of partners. Each set is turned into pairs
    once and counts for all its lenders, so the work depends on the number of
    different sets.
    """
    used = (
        links.join(loans.where("partner_id is not null").select(F.col("id").alias("loan_id"), "partner_id"), "loan_id")
        .select("lender_id", "partner_id")
        .distinct()
    )
    sets = (
        used.groupBy("lender_id")
        .agg(F.array_sort(F.collect_list("partner_id")).alias("partners"))  # as many as there are partners, at most
        .groupBy("partners")
        .agg(F.count(F.lit(1)).alias("lenders"))
    )
    sizes = sets.select(F.explode("partners").alias("partner_id"), "lenders").groupBy("partner_id").agg(F.sum("lenders").alias("n"))
    pairs = (
        sets.select("partners", "lenders", F.posexplode("partners").alias("at", "partner_a"))
        .select("lenders", "partner_a", F.explode(F.slice("partners", F.col("at") + 2, F.size("partners"))).alias("partner_b"))
        .groupBy("partner_a", "partner_b")
        .agg(F.sum("lenders").alias("shared"))
    )
    return (
        pairs.join(sizes.toDF("partner_a", "lenders_a"), "partner_a")
        .join(sizes.toDF("partner_b", "lenders_b"), "partner_b")
        .select(
            "partner_a",
            "partner_b",
            "lenders_a",
            "lenders_b",
            "shared",
            (F.col("shared") / (F.col("lenders_a") + F.col("lenders_b") - F.col("shared"))).alias("jaccard"),
        )
        .orderBy("partner_a", "partner_b")
    )
