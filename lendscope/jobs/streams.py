"""Streaming loads and series bound to a folder of stored tables.

Each job streams the stored tables (a table that is a folder streams file
by file as files land), runs its queries until everything present has been
processed, and returns what the sink holds. Sinks, logs and checkpoints live
in a fresh run folder under the shared checkpoint root; the library
functions in ``lendscope.streaming`` take these locations as arguments, so a
deployment that keeps them fixed resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.session import new_work_dir
from lendscope.sources.tables import read_table
from lendscope.streaming import ingest, series
from lendscope.streaming import partners as partner_stream
from lendscope.streaming.sources import stream_table

# Bounded micro-batches: a backlog of many files is taken a slice at a time.
FILES_PER_TRIGGER = 64


def ingest_loan_pages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the saved loan pages into a loans sink; return the sink's loans."""
    work = new_work_dir(spark, "stream-loan-pages")
    pages = stream_table(spark, data_dir, "loan_pages", FILES_PER_TRIGGER)
    ingest.ingest_loan_pages(pages, f"{work}/loans", f"{work}/quarantine", f"{work}/checkpoint").awaitTermination()
    return ingest.read_loans_sink(spark, f"{work}/loans")


def ingest_lender_snapshot_stream(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream the link snapshot into loan_lenders; return the added links.

    Rejected records are logged beside them. With ``target``, a further run
    with the same folder takes only what has arrived since.
    """
    run = new_work_dir(spark, "stream-snapshot")
    work = target.rstrip("/") if target else run
    snapshot = stream_table(spark, data_dir, "lender_snapshot", FILES_PER_TRIGGER)
    ingest.ingest_lender_snapshot(snapshot, f"{work}/records", f"{work}/checkpoint").awaitTermination()
    stored = read_table(spark, data_dir, "loan_lenders")
    return ingest.append_streamed_links(spark, f"{work}/records", stored, f"{work}/loan_lenders", f"{run}/rejects")


def funded_trailing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 28-day funded series maintained from a stream of loans."""
    work = new_work_dir(spark, "stream-funded-trailing")
    loans = stream_table(spark, data_dir, "loans", FILES_PER_TRIGGER)
    series.maintain_daily_funded(loans, f"{work}/daily", f"{work}/checkpoint").awaitTermination()
    return series.funded_trailing_series(spark, f"{work}/daily")


def monthly_active_lenders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly distinct active lenders maintained from streams of loans and links."""
    work = new_work_dir(spark, "stream-monthly-active")
    daily = series.maintain_daily_funded(
        stream_table(spark, data_dir, "loans", FILES_PER_TRIGGER), f"{work}/daily", f"{work}/checkpoint-daily"
    )
    months = series.maintain_monthly_active(
        stream_table(spark, data_dir, "loans", FILES_PER_TRIGGER),
        stream_table(spark, data_dir, "loan_lenders", FILES_PER_TRIGGER),
        f"{work}/months",
        f"{work}/checkpoint-months",
    )
    daily.awaitTermination()
    months.awaitTermination()
    return series.monthly_active_series(spark, f"{work}/months", f"{work}/daily")


def new_lenders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 28-day new-lender series maintained from streams of loans and links."""
    work = new_work_dir(spark, "stream-new-lenders")
    series.maintain_first_loans(
        stream_table(spark, data_dir, "loans", FILES_PER_TRIGGER),
        stream_table(spark, data_dir, "loan_lenders", FILES_PER_TRIGGER),
        f"{work}/first_loans",
        f"{work}/checkpoint",
    ).awaitTermination()
    return series.new_lenders_series(spark, f"{work}/first_loans")


def daily_funded_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily funded counts by funding time from the page stream, 7-day lateness."""
    work = new_work_dir(spark, "stream-event-time")
    pages = stream_table(spark, data_dir, "loan_pages", FILES_PER_TRIGGER)
    series.daily_funded_event_time(pages, f"{work}/daily", f"{work}/checkpoint").awaitTermination()
    return spark.read.schema("day date, funded_loans bigint, funded_amount bigint").parquet(f"{work}/daily").orderBy(
        F.col("day")
    )


def partner_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned partner history maintained from a stream of partner listings."""
    work = new_work_dir(spark, "stream-partner-history")
    pages = stream_table(spark, data_dir, "partner_pages", FILES_PER_TRIGGER)
    partner_stream.maintain_partner_history(pages, f"{work}/history", f"{work}/checkpoint").awaitTermination()
    return partner_stream.read_partner_history(spark, f"{work}/history")
