"""Saved API responses (loan pages, partner listings) as DataFrames.

A page row is one HTTP response body. Bodies are parsed on the executors
into variants; records are exploded with their position in the page so that
"later element wins" rules stay deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions import json as J
from lendscope.schemas import LOAN_RECORD_FIELDS, PARTNER_RECORD_FIELDS

NEWEST_URL = "loans/newest"


def parse_loan_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``doc`` (the parsed body, repaired if needed; NULL when it
    never parses), ``repaired`` and ``loans_array`` (NULL when the body has no
    ``loans`` array)."""
    return J.keep_last_of_repeated_keys(pages).select(
        "page_id",
        "fetched_at",
        "url",
        J.parse_with_repair("body").alias("doc"),
        J.needed_repair("body").alias("repaired"),
    ).withColumn("loans_array", J.as_array(F.col("doc"), "$.loans"))


def loan_page_problems(parsed: DataFrame) -> DataFrame:
    """Page-level problems: ``unparsable`` bodies and ``error_page`` bodies
    (parsed, but with no ``loans`` key or a JSON null there)."""
    loans_value = F.try_variant_get("doc", "$.loans", "variant")
    reason = F.when(F.col("doc").isNull(), F.lit("unparsable")).when(
        loans_value.isNull() | F.is_variant_null(loans_value), F.lit("error_page")
    )
    return parsed.select(
        "page_id",
        F.lit(None).cast("bigint").alias("loan_id"),
        reason.alias("reason"),
        "repaired",
    ).where(F.col("reason").isNotNull())


def loan_records(parsed: DataFrame) -> DataFrame:
    """One row per element of a ``loans`` array: page columns, ``pos`` in the
    array, the record variant ``rec`` and whether it has ``location.country``."""
    return parsed.select(
        "page_id", "fetched_at", "url", "repaired", F.posexplode("loans_array").alias("pos", "rec")
    ).withColumn("has_country", J.has_path(F.col("rec"), "$.location.country"))


def project_loans(records: DataFrame, *keep: str | Column) -> DataFrame:
    """Typed loan rows from records: same-named top-level keys (absent gives
    NULL), ``country`` from ``location.country``, and the whole record as
    ``api_response``; ``keep`` columns are passed through after them."""
    # Record fields run id .. loan_amount, then status and partner_id; the
    # table puts country between them.
    cols = J.project(F.col("rec"), LOAN_RECORD_FIELDS)
    return records.select(
        *cols[:7],
        F.try_variant_get("rec", "$.location.country", "string").alias("country"),
        *cols[7:],
        F.to_json("rec").alias("api_response"),
        *keep,
    )


def newest_listing_end(parsed: DataFrame) -> DataFrame:
    """One-row DataFrame: the id of the first record of the latest fetched
    ``loans/newest`` page (NULL when that page holds none, or there is no such page)."""
    first_id = J.field(F.col("doc"), "$.loans[0].id", "bigint")
    return (
        parsed.where(F.col("url") == NEWEST_URL)
        .select("fetched_at", "page_id", first_id.alias("first_id"))
        .agg(F.max_by("first_id", F.struct("fetched_at", "page_id")).alias("end"))
    )


def partner_listing(pages: DataFrame) -> DataFrame:
    """Partner pages with ``partners_array`` (strict parse, no repair)."""
    return J.keep_last_of_repeated_keys(pages).select(
        "page_id",
        "fetched_at",
        "url",
        J.as_array(J.parse_strict("body"), "$.partners").alias("partners_array"),
    )


def project_partners(listing: DataFrame) -> DataFrame:
    """Typed partner rows, one per listing element, with page columns and position."""
    recs = listing.select(
        "page_id", "fetched_at", F.posexplode("partners_array").alias("pos", "rec")
    )
    return recs.select(
        "page_id",
        "fetched_at",
        "pos",
        *J.project(F.col("rec"), PARTNER_RECORD_FIELDS),
        F.to_json("rec").alias("api_response"),
    )
