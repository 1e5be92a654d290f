"""What the loads compute: rows to append, rejects, merges and histories.

These functions are pure DataFrame plans; ``lendscope.jobs.loads`` runs them
against storage (staging, key checks, appends).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import json as J
from lendscope.operators.links import accepted_links, decide_link_records, rejected_records
from lendscope.schemas import LOAN_COLUMNS, PARTNER_COLUMNS
from lendscope.sinks.append import merge_replace
from lendscope.sources import pages as P
from lendscope.sources.snapshot import snapshot_records


def _bound(value: int | Column | None) -> Column | None:
    if value is None:
        return None
    return value if isinstance(value, Column) else F.lit(value).cast("bigint")


def resume_start(stored_loans: DataFrame) -> Column:
    """Highest stored id plus one, or 0 for an empty table (a scalar subquery)."""
    return stored_loans.agg(F.coalesce(F.max("id") + 1, F.lit(0).cast("bigint"))).scalar()


# ---------------------------------------------------------------- loan pages


def loan_page_rejects(pages: DataFrame) -> DataFrame:
    """Every loan page or record the loan load cannot use, with the reason:
    ``unparsable`` and ``error_page`` pages, and ``no_country`` records."""
    parsed = P.parse_loan_pages(pages)
    no_country = (
        P.loan_records(parsed)
        .where(~F.col("has_country"))
        .select(
            "page_id",
            J.field(F.col("rec"), "$.id", "bigint").alias("loan_id"),
            F.lit("no_country").alias("reason"),
            "repaired",
        )
    )
    return P.loan_page_problems(parsed).unionByName(no_country)


def loan_load_rows(
    pages: DataFrame,
    stored_loans: DataFrame,
    start: int | Column | None = None,
    end: int | Column | None = None,
) -> DataFrame:
    """Loan rows an incremental load appends, before key checks.

    Records come from every page except the newest listing; records without
    a ``location.country`` path are left out (they are rejects). ``start``
    defaults to the resume point, ``end`` to the first id of the latest
    newest listing, else no upper bound; both are inclusive.
    """
    parsed = P.parse_loan_pages(pages)
    lo = _bound(start)
    if lo is None:
        lo = resume_start(stored_loans)
    hi = _bound(end)
    if hi is None:
        hi = P.newest_listing_end(parsed).scalar()
    records = P.loan_records(parsed.where(F.col("url") != P.NEWEST_URL)).where(F.col("has_country"))
    rows = P.project_loans(records)
    # A null id stays, so that the key check fails the load instead of losing the record.
    return rows.where(F.col("id").isNull() | (F.col("id") >= lo) & (hi.isNull() | (F.col("id") <= hi)))


def page_record_versions(pages: DataFrame, require_country: bool = True) -> DataFrame:
    """Per loan id in ``pages``, its newest record there, with the order key
    ``_order = (fetched_at, page_id, pos)`` kept so that versions from
    different sets of pages can be resolved later with the same rule."""
    records = P.loan_records(P.parse_loan_pages(pages))
    if require_country:
        records = records.where(F.col("has_country"))
    rows = P.project_loans(records, F.struct("fetched_at", "page_id", "pos").alias("_order"))
    return resolve_latest(rows.where(F.col("id").isNotNull()), keep_order=True)


def resolve_latest(versions: DataFrame, keep_order: bool = False) -> DataFrame:
    """One loan row per id from ``(loan columns, _order)`` rows: the row with
    the greatest ``_order`` (latest fetch, then higher page id, then later
    element of the page).

    ``max_by`` is an aggregate with a partial step per partition, so an id
    copied into many pages never gathers its copies in one task.
    """
    rest = LOAN_COLUMNS[1:]
    kept = [*rest, "_order"] if keep_order else rest
    return (
        versions.groupBy("id")
        .agg(F.max_by(F.struct(*rest, "_order"), "_order").alias("_w"))
        .select("id", *[F.col(f"_w.{c}").alias(c) for c in kept])
    )


def latest_page_records(pages: DataFrame, require_country: bool = True) -> DataFrame:
    """One loan row per id: the record from the latest fetched page, ties to
    the higher page id, then to the later element of the page."""
    return page_record_versions(pages, require_country).select(*LOAN_COLUMNS)


def backfill_rows(pages: DataFrame, stored_loans: DataFrame) -> DataFrame:
    """Newest page record of every id that is not stored yet."""
    return latest_page_records(pages).join(
        stored_loans.select("id"), "id", "left_anti"
    )


def upsert_loans(pages: DataFrame, stored_loans: DataFrame) -> DataFrame:
    """The stored loans refreshed whole with the newest page record per id,
    plus loans seen only in pages."""
    return merge_replace(stored_loans.select(*LOAN_COLUMNS), latest_page_records(pages), ["id"])


def duplicate_page_records(pages: DataFrame) -> DataFrame:
    """Loan ids found in two or more page records: copies, pages, distinct
    contents (compared as parsed JSON) and first and last fetch time."""
    records = P.loan_records(P.parse_loan_pages(pages)).select(
        "page_id",
        "fetched_at",
        J.field(F.col("rec"), "$.id", "bigint").alias("id"),
        # Variants keep object keys sorted, so equal JSON gives equal text.
        F.to_json("rec").alias("content"),
    )
    return (
        records.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("page_id").alias("pages"),
            F.count_distinct(F.xxhash64("content")).alias("versions"),
            F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched"),
        )
        .where(F.col("copies") > 1)
    )


def page_fetch_lag(pages: DataFrame) -> DataFrame:
    """Per page holding records: how many, the newest posting time among
    them and the hours between it and the fetch."""
    parsed = P.parse_loan_pages(pages).where(F.size("loans_array") > 0)
    newest = F.array_max(
        F.transform("loans_array", lambda r: F.try_variant_get(r, "$.posted_date", "timestamp_ntz"))
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("newest_posted"), F.col("fetched_at")) / F.lit(
        3_600_000_000.0
    )
    return (
        parsed.select(
            "page_id",
            "fetched_at",
            F.size("loans_array").alias("records"),
            newest.alias("newest_posted"),
            "repaired",
        )
        .select("page_id", "fetched_at", "records", "newest_posted", hours.alias("lag_hours"), "repaired")
    )


def loan_status_transitions(loans: DataFrame, pages: DataFrame) -> DataFrame:
    """Stored status against the status of the newest page record, per pair."""
    latest = latest_page_records(pages, require_country=False).select(
        "id", F.col("status").alias("to_status")
    )
    return (
        loans.select("id", F.col("status").alias("from_status"))
        .join(latest, "id")
        .groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("loans"))
        .orderBy("from_status", "to_status")
    )


# ----------------------------------------------------------------- snapshot


def link_decisions(snapshot: DataFrame, stored_links: DataFrame) -> DataFrame:
    """Decisions for every snapshot record with handles (see ``operators.links``)."""
    return decide_link_records(snapshot_records(snapshot), stored_links)


def load_links(snapshot: DataFrame, stored_links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(added links, rejected records)`` of a snapshot load."""
    decisions = link_decisions(snapshot, stored_links)
    return accepted_links(decisions), rejected_records(decisions)


# ----------------------------------------------------------------- partners


def good_partner_listings(pages: DataFrame) -> DataFrame:
    """Partner pages whose body parses (no repair) with a ``partners`` array."""
    return P.partner_listing(pages).where(F.col("partners_array").isNotNull())


def partner_rows(listing: DataFrame) -> DataFrame:
    """Typed partner rows of the given listing pages."""
    return P.project_partners(listing).select(*PARTNER_COLUMNS)


def upsert_partners(stored: DataFrame, listing_rows: DataFrame) -> DataFrame:
    """Stored partners with the listing's rows replacing them whole, new ids added."""
    return merge_replace(stored.select(*PARTNER_COLUMNS), listing_rows, ["id"])


def first_listing_rows(rows: DataFrame) -> DataFrame:
    """One row per (partner id, listing ``seq``): the first element of the
    listing for that id (an id repeated within one page counts once)."""
    return (
        rows.where(F.col("id").isNotNull())
        .groupBy("id", "seq")
        .agg(F.min_by(F.struct("name", "status", "start_date"), "pos").alias("_f"))
        .select("id", "seq", "_f.name", "_f.status", "_f.start_date")
    )


def partner_status_history(pages: DataFrame) -> DataFrame:
    """Versions of each partner's (name, status, start_date) across successive
    good listings: see :func:`partner_versions`."""
    listings = good_partner_listings(pages)
    return partner_versions(listings.select("page_id", "fetched_at"), P.project_partners(listings))


def partner_versions(listings: DataFrame, partners: DataFrame) -> DataFrame:
    """Runs of consecutive listings that show a partner with equal values.

    ``listings``: ``(page_id, fetched_at)``; ``partners``: their elements.
    Listings are numbered by fetch time (one row per listing, a handful), and
    each partner's appearances form islands of consecutive numbers with equal
    values; a version ends at the next listing where the values change or the
    partner is missing.
    """
    numbered = listings.select(
        "page_id",
        "fetched_at",
        F.row_number().over(Window.orderBy("fetched_at", "page_id")).alias("seq"),
    )
    rows = first_listing_rows(partners.join(numbered.select("page_id", "seq"), "page_id"))
    values = F.struct("name", "status", "start_date")
    w = Window.partitionBy("id").orderBy("seq")
    starts = rows.withColumn(
        "_new",
        F.when(
            (F.lag("seq").over(w) == F.col("seq") - 1)
            & F.lag(values).over(w).eqNullSafe(values),
            F.lit(0),
        ).otherwise(F.lit(1)),
    ).withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = starts.groupBy("id", "_run").agg(
        F.min("seq").alias("_first"),
        F.max("seq").alias("_last"),
        F.min_by(values, "seq").alias("_v"),
    )
    fetched = numbered.select("seq", "fetched_at")
    return (
        runs.join(fetched.withColumnRenamed("seq", "_first").withColumnRenamed("fetched_at", "valid_from"), "_first")
        .join(
            fetched.select((F.col("seq") - 1).alias("_last"), F.col("fetched_at").alias("valid_to")),
            "_last",
            "left",
        )
        .select(
            F.col("id").alias("partner_id"),
            "_v.name",
            "_v.status",
            "_v.start_date",
            "valid_from",
            "valid_to",
        )
        .orderBy("partner_id", "valid_from")
    )


def partner_status_asof_loans(loans: DataFrame, history: DataFrame) -> DataFrame:
    """Each loan with its partner's name and status as listed when it was posted.

    A partner's versions (at most one per listing) travel as one array, so each
    loan meets one row. A loan posted while no version was valid, or at an
    unknown time, takes the partner's earliest version.
    """
    versions = history.groupBy("partner_id").agg(
        F.array_sort(F.collect_list(F.struct("valid_from", "valid_to", "name", "status"))).alias("_versions")
    )
    posted = F.col("posted_date")
    valid = F.filter(
        "_versions",
        lambda v: (v["valid_from"] <= posted) & (v["valid_to"].isNull() | (posted < v["valid_to"])),
    )
    listed = F.coalesce(F.get(valid, F.lit(0)), F.get("_versions", F.lit(0)))
    return (
        loans.where(F.col("partner_id").isNotNull())
        .select("id", "partner_id", "posted_date")
        .join(versions, "partner_id", "left")
        .select(
            "id",
            "partner_id",
            "posted_date",
            listed["name"].alias("partner_name"),
            listed["status"].alias("partner_status"),
        )
    )
