"""Reports about lending partners and their portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.dates import FUNDED, is_funded
from lendscope.operators.shares import share


def _partner_dim(partners: DataFrame) -> DataFrame:
    return partners.select(
        F.col("id").alias("partner_id"),
        F.col("name").alias("partner_name"),
        F.col("status").alias("partner_status"),
    )


def expiry_rate_by_partner(
    loans: DataFrame, partners: DataFrame, open_status: str = "fundraising"
) -> DataFrame:
    """Share of each partner's settled loans that expired or defaulted.

    Loans are aggregated per partner first (partial aggregation), so the join
    to the partner dimension sees one row per partner.
    """
    status = F.col("status")
    per = (
        loans.where(status.isNotNull() & (status != F.lit(open_status)) & F.col("partner_id").isNotNull())
        .groupBy("partner_id")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count(F.when(status == "expired", 1)).alias("expired"),
            F.count(F.when(status == "defaulted", 1)).alias("defaulted"),
        )
    )
    return (
        per.join(_partner_dim(partners), "partner_id")
        .select(
            "partner_id",
            "partner_name",
            "partner_status",
            "loans",
            "expired",
            "defaulted",
            share("expired", "loans").alias("expiry_rate"),
            share("defaulted", "loans").alias("default_rate"),
        )
        .orderBy("partner_id")
    )


def partner_country_concentration(loans: DataFrame, status: str = FUNDED) -> DataFrame:
    """Per partner: countries served, funded amount, Herfindahl index across
    countries and the largest country (ties to the smallest name, NULL last)."""
    per_country = (
        loans.where(
            is_funded(value=status)
            & F.col("partner_id").isNotNull()
            & F.col("funded_amount").isNotNull()
        )
        .groupBy("partner_id", "country")
        .agg(F.sum("funded_amount").alias("a"))
    )
    w_all = Window.partitionBy("partner_id")
    w_top = Window.partitionBy("partner_id").orderBy(F.desc("a"), F.asc_nulls_last("country"))
    ranked = per_country.select(
        "partner_id",
        "country",
        "a",
        share("a", F.sum("a").over(w_all)).alias("s"),
        F.row_number().over(w_top).alias("r"),
    )
    return (
        ranked.groupBy("partner_id")
        .agg(
            F.count(F.lit(1)).alias("countries"),
            F.sum("a").alias("amount"),
            F.sum(F.col("s") * F.col("s")).alias("hhi"),
            F.max(F.when(F.col("r") == 1, F.col("country"))).alias("top_country"),
        )
        .orderBy("partner_id")
    )


def partner_portfolio_summary(loans: DataFrame, partners: DataFrame) -> DataFrame:
    """All-time portfolio of every partner, including partners without loans."""
    status = F.col("status")
    per = (
        loans.where(F.col("partner_id").isNotNull())
        .groupBy("partner_id")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            *[F.count(F.when(status == s, 1)).alias(s) for s in ("funded", "paid", "expired", "defaulted")],
            F.sum("loan_amount").alias("requested"),
            F.sum("funded_amount").alias("raised"),
            F.min("posted_date").alias("first_posted"),
            F.max("posted_date").alias("last_posted"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return (
        partners.select("id", "name", "status")
        .join(per, F.col("id") == F.col("partner_id"), "left")
        .select(
            "id",
            "name",
            "status",
            *[
                F.coalesce(c, zero).alias(c)
                for c in ("loans", "funded", "paid", "expired", "defaulted", "requested", "raised")
            ],
            "first_posted",
            "last_posted",
        )
    )


def unknown_partner_loans(loans: DataFrame, partners: DataFrame, status: str = FUNDED) -> DataFrame:
    """Loan volume on partner ids missing from the partners table (anti-join)."""
    funded = is_funded(value=status)
    return (
        loans.where(F.col("partner_id").isNotNull())
        .join(partners.select(F.col("id").alias("partner_id")), "partner_id", "left_anti")
        .groupBy("partner_id")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count(F.when(funded, 1)).alias("funded"),
            F.sum(F.when(funded, F.col("funded_amount"))).alias("amount"),
            F.min("posted_date").alias("first_posted"),
            F.max("posted_date").alias("last_posted"),
        )
        .orderBy("partner_id")
    )
