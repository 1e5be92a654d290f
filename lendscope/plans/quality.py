"""Data-quality checks over the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import json as J
from lendscope.schemas import LOAN_RECORD_FIELDS

# Statuses a stored loan may carry, compared exactly.
KNOWN_STATUSES = ["funded", "paid", "in_repayment", "defaulted", "expired", "refunded", "fundraising"]

# Outer white space in the Unicode sense (not only ASCII spaces).
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def strip_outer(col: Column) -> Column:
    return F.regexp_replace(col, _OUTER_SPACE, "")


def validate_loans(loans: DataFrame, partners: DataFrame) -> DataFrame:
    """One row per (loan id, rule) the loan breaks; a NULL only breaks the
    rules that name it. One pass over loans plus an anti-lookup of partners."""
    known = partners.select(F.col("id").alias("_pid"), F.lit(True).alias("_known"))
    base = loans.select(
        "id", "status", "posted_date", "funded_date", "funded_amount", "loan_amount", "country", "partner_id"
    ).join(known, F.col("partner_id") == F.col("_pid"), "left")
    status = F.col("status")
    rules = [
        ("status_unknown", status.isNull() | ~status.isin(KNOWN_STATUSES)),
        ("funded_before_posted", F.col("funded_date") < F.col("posted_date")),
        ("funded_without_date", (status == "funded") & F.col("funded_date").isNull()),
        ("amount_over_request", F.col("funded_amount") > F.col("loan_amount")),
        ("amount_missing", F.col("funded_amount").isNull()),
        ("country_missing", F.col("country").isNull()),
        ("country_untrimmed", F.col("country") != strip_outer(F.col("country"))),
        ("partner_missing", F.col("partner_id").isNull()),
        ("partner_unknown", F.col("partner_id").isNotNull() & F.col("_known").isNull()),
    ]
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda x: x.isNotNull(),
    )
    return (
        base.select("id", F.explode(broken).alias("rule"))
    )


def orphan_links(links: DataFrame, loans: DataFrame) -> DataFrame:
    """Link loan ids with no stored loan: links and distinct lenders per id."""
    return (
        links.join(loans.select(F.col("id").alias("loan_id")), "loan_id", "left_anti")
        .groupBy("loan_id")
        .agg(F.count(F.lit(1)).alias("links"), F.count_distinct("lender_id").alias("lenders"))
    )


def missing_loan_id_ranges(loans: DataFrame, bucket_size: int = 1_000_000) -> DataFrame:
    """Maximal runs of ids absent between the smallest and largest stored id.

    Ids are split into fixed-width buckets: gaps inside a bucket come from a
    ``lag`` window partitioned by bucket (at most ``bucket_size`` rows each),
    gaps across buckets from the bucket minimum and maximum, ordered over the
    (few) non-empty buckets. No window ever spans the whole table.
    """
    ids = loans.select("id").where(F.col("id").isNotNull()).distinct().withColumn(
        "_b", F.floor(F.col("id") / F.lit(bucket_size))
    )
    w = Window.partitionBy("_b").orderBy("id")
    inner = (
        ids.withColumn("_prev", F.lag("id").over(w))
        .where(F.col("id") - F.col("_prev") > 1)
        .select((F.col("_prev") + 1).alias("first_id"), (F.col("id") - 1).alias("last_id"))
    )
    bounds = ids.groupBy("_b").agg(F.min("id").alias("_lo"), F.max("id").alias("_hi"))
    wb = Window.orderBy("_b")
    across = (
        bounds.withColumn("_prev_hi", F.lag("_hi").over(wb))
        .where(F.col("_lo") - F.col("_prev_hi") > 1)
        .select((F.col("_prev_hi") + 1).alias("first_id"), (F.col("_lo") - 1).alias("last_id"))
    )
    return (
        inner.unionByName(across)
        .select("first_id", "last_id", (F.col("last_id") - F.col("first_id") + 1).alias("ids"))
        .orderBy("first_id")
    )


def lender_count_mismatch(loans: DataFrame, links: DataFrame) -> DataFrame:
    """Loans whose reported lender count is NULL or differs from the stored links."""
    counts = links.groupBy("loan_id").agg(F.count(F.lit(1)).alias("stored_links"))
    return (
        loans.select("id", "status", "lender_count")
        .join(counts, F.col("id") == F.col("loan_id"), "left")
        .select(
            "id",
            "status",
            "lender_count",
            F.coalesce("stored_links", F.lit(0).cast("bigint")).alias("stored_links"),
        )
        .where(F.col("lender_count").isNull() | (F.col("lender_count") != F.col("stored_links")))
        .select(
            "id",
            "status",
            "lender_count",
            "stored_links",
            (F.col("lender_count").cast("bigint") - F.col("stored_links")).alias("difference"),
        )
    )


def lender_id_case_collisions(links: DataFrame) -> DataFrame:
    """Distinct handles that become equal once outer white space and case are ignored."""
    per = links.groupBy("lender_id").agg(F.count(F.lit(1)).alias("links")).withColumn(
        "normal_id", F.lower(strip_outer(F.col("lender_id")))
    )
    w = Window.partitionBy("normal_id")
    return (
        per.withColumn("variants", F.count(F.lit(1)).over(w))
        .where(F.col("variants") > 1)
        .select("lender_id", "normal_id", "variants", "links")
    )


def partner_name_duplicates(partners: DataFrame) -> DataFrame:
    """Partners whose names match another partner id's once outer space, inner
    runs of white space and case are normalised."""
    normal = F.lower(F.regexp_replace(strip_outer(F.col("name")), _INNER_SPACE, " "))
    named = (
        partners.where(F.col("name").isNotNull())
        .select("id", "name", normal.alias("normal_name"))
        .distinct()
    )
    sharing = named.groupBy("normal_name").agg(F.count_distinct("id").alias("ids"))
    return (
        named.join(sharing.where(F.col("ids") > 1), "normal_name")
        .select("id", "name", "normal_name", "ids")
        .orderBy("normal_name", "id")
    )


def _typed_text(col: str, type_name: str) -> Column:
    if type_name == "timestamp_ntz":
        return F.date_format(F.col(col), "yyyy-MM-dd HH:mm:ss")
    return F.col(col).cast("string")


def api_response_drift(loans: DataFrame) -> DataFrame:
    """Stored loans whose typed columns disagree with the JSON record beside them.

    Each column is rendered as text on both sides (timestamps as
    ``yyyy-MM-dd HH:mm:ss``, numbers rounded to integers) and compared
    null-safely; one output row per (id, column) that differs.
    """
    v = J.parse_strict("api_response")
    checks = []
    compared = [(name, t, f"$.{name}") for name, t in LOAN_RECORD_FIELDS if name != "id"]
    compared.append(("country", "string", "$.location.country"))
    with_json = J.keep_last_of_repeated_keys(loans).select("*", v.alias("_v"))
    for name, t, path in compared:
        typed = _typed_text(name, t)
        raw = J.field(F.col("_v"), path, t)
        jtext = F.date_format(raw, "yyyy-MM-dd HH:mm:ss") if t == "timestamp_ntz" else raw.cast("string")
        checks.append(
            F.when(
                ~typed.eqNullSafe(jtext),
                F.struct(F.lit(name).alias("column"), typed.alias("typed_value"), jtext.alias("json_value")),
            )
        )
    diffs = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (
        with_json.select("id", F.explode(diffs).alias("d"))
        .select("id", "d.column", "d.typed_value", "d.json_value")
    )
