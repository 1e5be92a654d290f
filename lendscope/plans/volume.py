"""Funded-volume reports by year, country, partner, activity and sector."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.dates import FUNDED, FUNDED_DATE_CUTOFF, funded_on, is_funded
from lendscope.functions.json import keep_last_of_repeated_keys
from lendscope.operators.keys import join_on_keys
from lendscope.operators.shares import share, with_shares


def _funded_in_own_year(loans: DataFrame, status: str = FUNDED) -> DataFrame:
    """Funded loans with their funding year, keeping ``Y-01-01 <= funded_date <= Y-12-31 00:00``.

    The per-year closed range of the 2016 report, applied to every year at
    once: the rest of 31 December is outside its year.
    """
    year = F.year("funded_date")
    return (
        loans.where(is_funded(value=status) & F.col("funded_date").isNotNull())
        .withColumn("year", year)
        .where(F.col("funded_date") <= F.make_timestamp_ntz(year, F.lit(12), F.lit(31), F.lit(0), F.lit(0), F.lit(0)))
    )


def volume_by_country_year(loans: DataFrame, status: str = FUNDED) -> DataFrame:
    """The country volume report for every year; shares are within the year."""
    groups = (
        _funded_in_own_year(loans, status)
        .groupBy("year", "country")
        .agg(
            F.sum("funded_amount").alias("funded_amount"),
            F.count(F.lit(1)).alias("total"),
            F.avg("funded_amount").alias("average"),
        )
    )
    return with_shares(
        groups,
        {"percent_of_funded_amount": "funded_amount", "percent_of_total": "total"},
        within=["year"],
    ).orderBy("year", F.desc("total"), F.asc_nulls_last("country"))


def volume_by_partner_year(loans: DataFrame, partners: DataFrame, status: str = FUNDED) -> DataFrame:
    """The partner volume report for every year; totals after the partner join."""
    joined = _funded_in_own_year(loans, status).join(
        partners.select(F.col("id").alias("pid"), F.col("name").alias("partner_name")),
        F.col("partner_id") == F.col("pid"),
    )
    groups = joined.groupBy("year", "partner_id", "partner_name", "country").agg(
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
        within=["year"],
    ).orderBy("year", F.desc("number_funded"), "partner_id", F.asc_nulls_last("country"))


def monthly_funded_volume(
    loans: DataFrame, status: str = FUNDED, cutoff: str = FUNDED_DATE_CUTOFF
) -> DataFrame:
    """Funded loans, funded amount and requested amount per month of the effective funded day."""
    return (
        loans.where(is_funded(value=status))
        .select(funded_on(cutoff=cutoff).alias("funded_on"), "funded_amount", "loan_amount")
        .where(F.col("funded_on").isNotNull())
        .groupBy(F.trunc("funded_on", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("number_funded"),
            F.sum("funded_amount").alias("amount_funded"),
            F.sum("loan_amount").alias("loan_amount"),
        )
        .orderBy("month")
    )


def activity_volume_by_year(
    loans: DataFrame, status: str = FUNDED, cutoff: str = FUNDED_DATE_CUTOFF
) -> DataFrame:
    """Funded loans, amount, mean requested amount and share of the year's amount per activity."""
    groups = (
        loans.where(is_funded(value=status))
        .select("activity", funded_on(cutoff=cutoff).alias("funded_on"), "funded_amount", "loan_amount")
        .where(F.col("funded_on").isNotNull())
        .groupBy("activity", F.year("funded_on").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum("funded_amount").alias("amount"),
            F.avg("loan_amount").alias("mean_loan_amount"),
        )
    )
    return with_shares(groups, {"share": "amount"}, within=["year"]).orderBy(
        "year", F.desc("amount"), F.asc_nulls_last("activity")
    )


def country_yoy_growth(loans: DataFrame, status: str = FUNDED) -> DataFrame:
    """Funded amount per country and year against the previous year.

    The previous year is found with a null-safe equi-join on
    ``(country, year - 1)`` of the per-year totals, not a positional lag, so
    a gap year gives 0.
    """
    yearly = (
        loans.where(is_funded(value=status) & F.col("funded_date").isNotNull())
        .groupBy("country", F.year("funded_date").alias("year"))
        .agg(F.coalesce(F.sum("funded_amount"), F.lit(0).cast("bigint")).alias("amount"))
    )
    prev = yearly.select(
        "country", (F.col("year") + 1).alias("year"), F.col("amount").alias("prev_amount")
    )
    return (
        join_on_keys(yearly, prev, ["country", "year"], "left")
        .select(
            "country",
            "year",
            "amount",
            F.coalesce("prev_amount", F.lit(0).cast("bigint")).alias("prev_amount"),
        )
        .withColumn(
            "growth", share(F.col("amount") - F.col("prev_amount"), F.col("prev_amount"))
        )
        .orderBy(F.asc_nulls_last("country"), "year")
    )


def funding_gap_by_country(loans: DataFrame, expired: str = "expired") -> DataFrame:
    """Requested but unraised money on expired loans per country and posting year."""
    is_expired = F.col("status") == F.lit(expired)
    groups = (
        loans.where(F.col("status").isNotNull())
        .groupBy("country", F.year("posted_date").alias("year"))
        .agg(
            F.count(F.when(is_expired, 1)).alias("expired"),
            F.sum(F.when(is_expired, F.col("loan_amount"))).alias("requested"),
            F.sum(F.when(is_expired, F.col("funded_amount"))).alias("raised"),
            F.sum(
                F.when(is_expired, F.col("loan_amount") - F.col("funded_amount"))
            ).alias("gap"),
            F.count(F.lit(1)).alias("_loans"),
        )
        .where(F.col("expired") > 0)
    )
    return groups.select(
        "country",
        "year",
        "expired",
        "requested",
        "raised",
        "gap",
        share("expired", "_loans").alias("expiry_rate"),
    ).orderBy(F.asc_nulls_last("country"), "year")


def country_concentration_by_year(loans: DataFrame, status: str = FUNDED) -> DataFrame:
    """Herfindahl index of funded volume across countries and across partners, per year."""
    base = loans.where(
        is_funded(value=status)
        & F.col("funded_date").isNotNull()
        & F.col("funded_amount").isNotNull()
    ).withColumn("year", F.year("funded_date"))

    def hhi(key: str, prefix: str) -> DataFrame:
        parts = base.groupBy("year", key).agg(F.sum("funded_amount").alias("a"))
        parts = parts.withColumn("s", share("a", F.sum("a").over(Window.partitionBy("year"))))
        return parts.groupBy("year").agg(
            F.sum("a").alias(f"{prefix}_amount"),
            F.sum(F.col("s") * F.col("s")).alias(f"{prefix}_hhi"),
            F.max("s").alias(f"{prefix}_top"),
        )

    by_country = hhi("country", "country")
    by_partner = hhi("partner_id", "partner")
    return (
        by_country.join(by_partner, "year")
        .select(
            "year",
            F.col("country_amount").alias("amount"),
            "country_hhi",
            "partner_hhi",
            F.col("country_top").alias("top_share"),
        )
        .orderBy("year")
    )


def top_partners_by_year(
    loans: DataFrame, partners: DataFrame, top: int = 10, status: str = FUNDED
) -> DataFrame:
    """The partners with the largest funded amount per year (dense rank <= ``top``, ties kept).

    Ranking runs over one row per (year, partner) after the aggregate.
    """
    per = (
        loans.where(is_funded(value=status) & F.col("funded_date").isNotNull())
        .groupBy(F.year("funded_date").alias("year"), "partner_id")
        .agg(F.sum("funded_amount").alias("amount"), F.count(F.lit(1)).alias("loans"))
        .join(
            partners.select(F.col("id").alias("partner_id"), F.col("name").alias("partner_name")),
            "partner_id",
        )
    )
    w = Window.partitionBy("year").orderBy(F.desc_nulls_last("amount"))
    return (
        per.withColumn("rank", F.dense_rank().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("year", "partner_id", "partner_name", "amount", "loans", "rank")
        .orderBy("year", "rank", "partner_id")
    )


_LEVELS = {0: "partner", 1: "country", 3: "year", 7: "all"}


def volume_rollup_year_country_partner(loans: DataFrame, status: str = FUNDED) -> DataFrame:
    """Funded count and amount with subtotals by (year, country, partner), (year,
    country), (year) and a grand total, in one ``ROLLUP`` aggregate."""
    gid = F.grouping_id("year", "country", "partner_id")
    level = F.lit(None).cast("string")
    for g, name in _LEVELS.items():
        level = F.when(F.col("_gid") == g, F.lit(name)).otherwise(level)
    return (
        loans.where(is_funded(value=status) & F.col("funded_date").isNotNull())
        .withColumn("year", F.year("funded_date"))
        .rollup("year", "country", "partner_id")
        .agg(
            gid.alias("_gid"),
            F.count(F.lit(1)).alias("number_funded"),
            F.sum("funded_amount").alias("amount_funded"),
        )
        .select(
            level.alias("level"), "year", "country", "partner_id", "number_funded", "amount_funded"
        )
        .orderBy("level", "year", "country", "partner_id")
    )


def sector_volume_by_country(loans: DataFrame, status: str = FUNDED) -> DataFrame:
    """Funded loans and amount per funding year, country and sector.

    The sector is read from the stored JSON record (``$.sector``); the parse
    runs only on funded loans, after the status filter.
    """
    sector = F.try_variant_get(F.try_parse_json("api_response"), "$.sector", "string")
    return (
        keep_last_of_repeated_keys(loans)
        .where(is_funded(value=status))
        .select(
            F.year("funded_date").alias("year"), "country", sector.alias("sector"), "funded_amount"
        )
        .groupBy("year", "country", "sector")
        .agg(F.count(F.lit(1)).alias("loans"), F.sum("funded_amount").alias("amount"))
        .orderBy("year", "country", "sector")
    )
