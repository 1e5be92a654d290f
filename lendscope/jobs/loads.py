"""Loads and merges bound to a folder of stored tables.

The stored tables in the data folder are treated as read-only bases. Each
run writes to its own fresh folder under the shared checkpoint root: rows a
load appends go to ``<run>/<table>`` (so the table after the load is the
base plus that folder), quarantine and reject logs to ``<run>/rejects``, and
merged tables to ``<run>/<table>``. The library functions below take these
locations as arguments, so a deployment can point them at its own tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.links import decide_link_records
from lendscope.plans import loads, refresh, reports
from lendscope.schemas import LOAN_COLUMNS, PARTNER_COLUMNS
from lendscope.session import new_work_dir
from lendscope.sinks.append import LoadError, append_checked, assert_keys
from lendscope.sinks.csv import write_report_csv
from lendscope.sinks.tables import write_table
from lendscope.sources.pages import partner_listing
from lendscope.sources.snapshot import read_snapshot_file, snapshot_records
from lendscope.sources.tables import STORED, read_paths, read_table, table_path

log = logging.getLogger("lendscope.loads")


# ----------------------------------------------------------- reusable loads


def run_loan_load(
    pages: DataFrame,
    table_paths: list[str],
    append_path: str,
    work_dir: str,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Incremental loan load: append page records in ``[start, end]`` to the
    loans table stored at ``table_paths``; returns the appended rows.

    Error and unparsable pages and records without ``location.country`` are
    written to ``<work_dir>/rejects``. A NULL, repeated or already stored id
    fails the whole load before anything is appended.
    """
    spark = pages.sparkSession
    stored = read_paths(spark, table_paths)
    rejects = write_table(loads.loan_page_rejects(pages), f"{work_dir}/rejects")
    for row in rejects.groupBy("reason").count().collect():
        log.warning("loan load: %d rejected pages or records (%s)", row["count"], row["reason"])
    rows = loads.loan_load_rows(pages, stored, start, end).select(*LOAN_COLUMNS)
    return append_checked(rows, f"{work_dir}/staged", append_path, stored, ["id"], "loan load")


def run_link_load(
    records: DataFrame, table_paths: list[str], append_path: str, work_dir: str
) -> DataFrame:
    """Load snapshot records ``(pos, loan_id, lender_ids)`` into the links stored
    at ``table_paths``; returns the added pairs.

    Decisions are staged before anything is appended, so the rejects log and
    the append see the same state even when ``append_path`` is part of the
    table being read.
    """
    spark = records.sparkSession
    stored = read_paths(spark, table_paths)
    decisions = write_table(decide_link_records(records, stored), f"{work_dir}/decisions")
    rejected = decisions.where(F.col("decision") != "accepted")
    rejects = write_table(
        rejected.select("pos", "loan_id", F.col("decision").alias("reason"), "conflicts"),
        f"{work_dir}/rejects",
    )
    for row in rejects.groupBy("reason").count().collect():
        log.warning("link load: %d records rejected (%s)", row["count"], row["reason"])
    added = decisions.where(F.col("decision") == "accepted").select(
        "loan_id", F.explode("lender_ids").alias("lender_id")
    )
    added.write.mode("append").parquet(append_path)
    return write_table(added, f"{work_dir}/added")


def choose_partner_page(pages: DataFrame, page_id: int | None, good_only: bool) -> DataFrame:
    """The listing page to load: ``page_id``, or the latest fetched page
    (among good listings when ``good_only``). Fails when it is not a listing."""
    listing = partner_listing(pages)
    if good_only:
        listing = listing.where(F.col("partners_array").isNotNull())
    if page_id is not None:
        chosen = listing.where(F.col("page_id") == page_id)
    else:
        chosen = listing.orderBy(F.desc("fetched_at"), F.desc("page_id")).limit(1)
    probe = chosen.select("page_id", F.col("partners_array").isNotNull().alias("ok")).collect()
    if not probe:
        raise LoadError("no partner listing page to load")
    if not probe[0]["ok"]:
        raise LoadError(f"partner page {probe[0]['page_id']} is not a partner listing")
    return chosen


def run_partner_load(
    pages: DataFrame, table_paths: list[str] | None, append_path: str, work_dir: str, page_id: int | None = None
) -> DataFrame:
    """Insert-only partner load from one listing page; returns the appended rows."""
    spark = pages.sparkSession
    chosen = choose_partner_page(pages, page_id, good_only=False)
    rows = loads.partner_rows(chosen)
    existing = read_paths(spark, table_paths) if table_paths else None
    return append_checked(rows, f"{work_dir}/staged", append_path, existing, ["id"], "partner load")


# ------------------------------------------------------------------- jobs


def _tables(spark: SparkSession, data_dir: str, name: str, target: str | None, work: str) -> tuple[list[str], str]:
    """Where the table to load lies, and where its new rows go.

    With ``target``, rows appended by earlier runs into that folder belong to
    the table. An empty write makes the folder readable before the first run.
    """
    stored = table_path(data_dir, name)
    if target is None:
        return [stored], f"{work}/{name}"
    added = f"{target.rstrip('/')}/{name}"
    spark.createDataFrame([], STORED[name]).write.mode("append").parquet(added)
    return [stored, added], added


def load_loans(
    spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None, target: str | None = None
) -> DataFrame:
    """Append new loans from the saved pages, resuming after the highest stored id.

    ``start`` and ``end`` bound the ids, both included. With ``target``, new
    rows go to ``<target>/loans``, and the next run with it resumes after them.
    """
    work = new_work_dir(spark, "load-loans")
    paths, added = _tables(spark, data_dir, "loans", target, work)
    return run_loan_load(read_table(spark, data_dir, "loan_pages"), paths, added, work, start, end)


def load_loan_lenders(
    spark: SparkSession, data_dir: str, file: str | None = None, target: str | None = None
) -> DataFrame:
    """Append the snapshot's links, rejecting whole records that conflict.

    ``file`` names a snapshot file (or a folder of them) to load instead of the
    stored ``lender_snapshot``. ``target`` is as in :func:`load_loans`.
    """
    work = new_work_dir(spark, "load-links")
    paths, added = _tables(spark, data_dir, "loan_lenders", target, work)
    if file is None:
        records = snapshot_records(read_table(spark, data_dir, "lender_snapshot"))
    else:
        records = read_snapshot_file(spark, file)
    return run_link_load(records, paths, added, work)


def load_partners(
    spark: SparkSession, data_dir: str, page_id: int | None = None, target: str | None = None
) -> DataFrame:
    """Load a partner listing, the latest fetched one by default, into a new partners table.

    With ``target``, the listing is added to the partners loaded there before.
    """
    work = new_work_dir(spark, "load-partners")
    pages = read_table(spark, data_dir, "partner_pages")
    if target is None:
        return run_partner_load(pages, None, f"{work}/partners", work, page_id)
    _, added = _tables(spark, data_dir, "partners", target, work)
    return run_partner_load(pages, [added], added, work, page_id)


def loan_page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table of unusable pages and records, and return it."""
    work = new_work_dir(spark, "loan-page-rejects")
    return write_table(loads.loan_page_rejects(read_table(spark, data_dir, "loan_pages")), f"{work}/rejects")


def lender_snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot records the link load rejects, with the reason."""
    _, rejected = loads.load_links(
        read_table(spark, data_dir, "lender_snapshot"), read_table(spark, data_dir, "loan_lenders")
    )
    return rejected


def backfill_missing_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the newest page record of every id not yet stored."""
    work = new_work_dir(spark, "backfill-loans")
    stored = read_table(spark, data_dir, "loans")
    rows = loads.backfill_rows(read_table(spark, data_dir, "loan_pages"), stored)
    return append_checked(rows, f"{work}/staged", f"{work}/loans", stored, ["id"], "loan backfill")


def upsert_loans_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loans table refreshed with the newest page records, and return it."""
    work = new_work_dir(spark, "upsert-loans")
    merged = loads.upsert_loans(
        read_table(spark, data_dir, "loan_pages"), read_table(spark, data_dir, "loans")
    )
    return write_table(merged, f"{work}/loans")


def monthly_restatement_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's funded count and amount change when the saved pages refresh the stored loans."""
    work = new_work_dir(spark, "restatement")
    fresh = write_table(loads.latest_page_records(read_table(spark, data_dir, "loan_pages")), f"{work}/fresh")
    return refresh.monthly_restatement(read_table(spark, data_dir, "loans"), fresh)


def upsert_partners(spark: SparkSession, data_dir: str, page_id: int | None = None) -> DataFrame:
    """Write the partners table merged with the latest good listing, and return it."""
    work = new_work_dir(spark, "upsert-partners")
    chosen = choose_partner_page(read_table(spark, data_dir, "partner_pages"), page_id, good_only=True)
    rows = write_table(loads.partner_rows(chosen), f"{work}/listing")
    assert_keys(rows, None, ["id"], "partner listing")
    merged = loads.upsert_partners(read_table(spark, data_dir, "partners"), rows)
    return write_table(merged.select(*PARTNER_COLUMNS), f"{work}/partners")


def duplicate_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.duplicate_page_records(read_table(spark, data_dir, "loan_pages"))


def page_fetch_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.page_fetch_lag(read_table(spark, data_dir, "loan_pages"))


def loan_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.loan_status_transitions(
        read_table(spark, data_dir, "loans"), read_table(spark, data_dir, "loan_pages")
    )


def partner_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the partner history table and return it."""
    work = new_work_dir(spark, "partner-history")
    history = loads.partner_status_history(read_table(spark, data_dir, "partner_pages"))
    return write_table(history, f"{work}/partner_history")


def partner_status_asof_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    history = loads.partner_status_history(read_table(spark, data_dir, "partner_pages"))
    return loads.partner_status_asof_loans(read_table(spark, data_dir, "loans"), history)


REPORTS = {
    "funded_loans_trailing": lambda t: reports.funded_loans_trailing(t["loans"]),
    "new_lenders_trailing": lambda t: reports.new_lenders_trailing(t["loans"], t["loan_lenders"]),
    "monthly_active_lenders": lambda t: reports.monthly_active_lenders(t["loans"], t["loan_lenders"]),
    "volume_by_country": lambda t: reports.volume_by_country(t["loans"]),
    "volume_by_partner": lambda t: reports.volume_by_partner(t["loans"], t["partners"]),
}


def export_reports_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five reports as CSV files and return rows written per report."""
    work = new_work_dir(spark, "reports-csv")
    tables = {n: read_table(spark, data_dir, n) for n in ("loans", "loan_lenders", "partners")}
    counts = []
    for name, build in REPORTS.items():
        path = f"{work}/{name}"
        write_report_csv(build(tables), path)
        written = spark.read.option("header", "true").option("multiLine", "true").csv(path)
        counts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def monthly_active_lenders_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly active lenders report with its (month, lender) pairs,
    load the snapshot's links, then refresh the stored report for the months
    the new links touch.

    The pairs table is partitioned by month, so the refresh reads only the
    affected months. Returns the refreshed report as written.
    """
    work = new_work_dir(spark, "refresh-monthly-active")
    loans = read_table(spark, data_dir, "loans")
    base = table_path(data_dir, "loan_lenders")
    links = read_table(spark, data_dir, "loan_lenders")
    stored_report = write_table(reports.monthly_active_lenders(loans, links), f"{work}/report")
    refresh.lender_months(links, loans).write.partitionBy("month").parquet(f"{work}/lender_months")
    added = run_link_load(
        snapshot_records(read_table(spark, data_dir, "lender_snapshot")), [base], f"{work}/loan_lenders", work
    )
    stored_pairs = spark.read.parquet(f"{work}/lender_months")
    new_pairs = write_table(
        refresh.new_lender_months(refresh.lender_months(added, loans), stored_pairs), f"{work}/new_lender_months"
    )
    new_pairs.write.mode("append").partitionBy("month").parquet(f"{work}/lender_months")
    refreshed = refresh.refresh_monthly_active(stored_report, new_pairs)
    return write_table(refreshed, f"{work}/report_refreshed").orderBy("month")
