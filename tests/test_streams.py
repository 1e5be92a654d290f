"""Streams stopped and restarted between arrivals end where the batch jobs do.

Each test splits a stored table into several files, lands them in a fresh
folder a few at a time, and runs the stream to completion after every
landing with the same checkpoint: a restart per landing. Loans arrive in an
order unrelated to their dates (late loans with old days), and links may
land before their loans.
"""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendscope.jobs import loads as load_jobs
from lendscope.jobs import streams
from lendscope.operators.links import accepted_links, rejected_records
from lendscope.plans import loads, reports
from lendscope.schemas import LENDER_SNAPSHOT, LOAN_COLUMNS, LOAN_LENDERS, LOANS, PAGES
from lendscope.sources.tables import read_table
from lendscope.streaming import ingest, series
from lendscope.streaming import partners as partner_stream
from lendscope.streaming.sources import stream_folder

FOLDERS = ["sf0.01", "odd"]


def _chunks(df, key, n):
    """``n`` disjoint parts of ``df`` by a hash of ``key`` (order unrelated to dates)."""
    h = F.pmod(F.xxhash64(*key), F.lit(n))
    return [df.where(h == i) for i in range(n)]


def _land(df, folder, name):
    df.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{name}")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, v) for v in t))


@pytest.mark.parametrize("folder", FOLDERS)
def test_series_streams_survive_restarts(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    loans, links = read_table(spark, d, "loans"), read_table(spark, d, "loan_lenders")
    work = tempfile.mkdtemp(prefix="stream-series-")
    loan_parts = _chunks(loans, ["id"], 3)
    link_parts = _chunks(links, ["loan_id", "lender_id"], 3)
    # Two thirds of the links land before any loan, the last loans land last.
    arrivals = [([], [0, 1]), ([2], [2]), ([0, 1], [])]

    def loan_stream():
        return stream_folder(spark, f"{work}/loans/*", LOANS)

    def link_stream():
        return stream_folder(spark, f"{work}/links/*", LOAN_LENDERS)

    for loan_ids, link_ids in arrivals:
        for i in loan_ids:
            _land(loan_parts[i], f"{work}/loans", f"part{i}")
        for i in link_ids:
            _land(link_parts[i], f"{work}/links", f"part{i}")
        series.maintain_daily_funded(loan_stream(), f"{work}/daily", f"{work}/ck-daily").awaitTermination()
        series.maintain_monthly_active(
            loan_stream(), link_stream(), f"{work}/months", f"{work}/ck-months"
        ).awaitTermination()
        series.maintain_first_loans(
            loan_stream(), link_stream(), f"{work}/firsts", f"{work}/ck-firsts"
        ).awaitTermination()

    assert _rows(series.funded_trailing_series(spark, f"{work}/daily")) == _rows(
        reports.funded_loans_trailing(loans)
    )
    assert _rows(series.monthly_active_series(spark, f"{work}/months", f"{work}/daily")) == _rows(
        reports.monthly_active_lenders(loans, links)
    )
    assert _rows(series.new_lenders_series(spark, f"{work}/firsts")) == _rows(
        reports.new_lenders_trailing(loans, links)
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_ingest_survives_restarts(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    pages = read_table(spark, d, "loan_pages")
    work = tempfile.mkdtemp(prefix="stream-pages-")
    parts = _chunks(pages, ["page_id"], 4)
    for landed in ([3, 0], [2], [1]):
        for i in landed:
            _land(parts[i], f"{work}/pages", f"part{i}")
        ingest.ingest_loan_pages(
            stream_folder(spark, f"{work}/pages/*", PAGES, max_files_per_trigger=1),
            f"{work}/loans",
            f"{work}/quarantine",
            f"{work}/ck",
        ).awaitTermination()
    got = ingest.read_loans_sink(spark, f"{work}/loans")
    assert got.count() == got.select("id").distinct().count()
    assert _rows(got) == _rows(loads.latest_page_records(pages).select(*LOAN_COLUMNS))
    assert _rows(ingest.read_quarantine(spark, f"{work}/quarantine")) == _rows(loads.loan_page_rejects(pages))


@pytest.mark.parametrize("folder", FOLDERS)
def test_snapshot_ingest_survives_restarts(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    snapshot = read_table(spark, d, "lender_snapshot")
    stored = read_table(spark, d, "loan_lenders")
    work = tempfile.mkdtemp(prefix="stream-snapshot-")
    # Consecutive ranges of positions; the last one lands first.
    n = snapshot.count()
    bounds = [0, n // 3, n // 2, (3 * n) // 4, n]
    ordered = snapshot.withColumn("_r", F.row_number().over(Window.orderBy("pos")) - 1)
    for step in reversed(range(4)):
        part = ordered.where((F.col("_r") >= bounds[step]) & (F.col("_r") < bounds[step + 1])).drop("_r")
        _land(part, f"{work}/snapshot", f"part{step}")
        ingest.ingest_lender_snapshot(
            stream_folder(spark, f"{work}/snapshot/*", LENDER_SNAPSHOT, max_files_per_trigger=1),
            f"{work}/records",
            f"{work}/ck",
        ).awaitTermination()
    added, rejected = loads.load_links(snapshot, stored)
    decided = ingest.decide_logged_records(spark, f"{work}/records", stored)
    got = accepted_links(decided)
    assert got.count() == got.distinct().count()
    assert _rows(got) == _rows(added)
    assert _rows(rejected_records(decided)) == _rows(rejected)


def test_streamed_links_are_appended_once(spark, sf0001):
    want = _rows(load_jobs.load_loan_lenders(spark, sf0001))
    target = tempfile.mkdtemp(prefix="stream-links-")
    for _ in range(2):
        assert _rows(streams.ingest_lender_snapshot_stream(spark, sf0001, target)) == want
    assert _rows(spark.read.parquet(f"{target}/loan_lenders")) == want


def test_snapshot_records_apply_in_file_order_whatever_lands_first(spark):
    # Made-up records of one loan: the second position lands before the first.
    records = [(0, '{"loan_id": 1, "lender_ids": ["a", "b"]}'), (1, '{"loan_id": 1, "lender_ids": ["b"]}')]
    stored = spark.createDataFrame([], LOAN_LENDERS)
    work = tempfile.mkdtemp(prefix="stream-snapshot-order-")
    for row in reversed(records):
        _land(spark.createDataFrame([row], LENDER_SNAPSHOT), f"{work}/snapshot", f"part{row[0]}")
        ingest.ingest_lender_snapshot(
            stream_folder(spark, f"{work}/snapshot/*", LENDER_SNAPSHOT), f"{work}/records", f"{work}/ck"
        ).awaitTermination()
    added = accepted_links(ingest.decide_logged_records(spark, f"{work}/records", stored))
    assert _rows(added) == [(1, "a"), (1, "b")]


def test_compacted_sink_reads_the_same(spark, data_root):
    d = f"{data_root}/odd"
    pages = read_table(spark, d, "loan_pages")
    work = tempfile.mkdtemp(prefix="stream-compact-")
    parts = _chunks(pages, ["page_id"], 3)
    for step, i in enumerate([2, 0, 1]):
        _land(parts[i], f"{work}/pages", f"part{i}")
        query = ingest.ingest_loan_pages(
            stream_folder(spark, f"{work}/pages/*", PAGES, max_files_per_trigger=1),
            f"{work}/loans",
            f"{work}/quarantine",
            f"{work}/ck",
        )
        query.awaitTermination()
        if step < 2:
            ingest.compact_loans_sink(spark, f"{work}/loans", f"{work}/compacted", query.lastProgress["batchId"])
    want = _rows(loads.latest_page_records(pages).select(*LOAN_COLUMNS))
    assert _rows(ingest.read_loans_sink(spark, f"{work}/loans", f"{work}/compacted")) == want
    assert _rows(ingest.read_loans_sink(spark, f"{work}/loans")) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_partner_history_stream_survives_restarts(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    pages = read_table(spark, d, "partner_pages")
    work = tempfile.mkdtemp(prefix="stream-partners-")
    # A few listings at a time; the latest ones land first.
    ordered = pages.withColumn("_r", F.row_number().over(Window.orderBy("fetched_at", "page_id")) - 1)
    n = pages.count()
    bounds = [0, 1, n // 2, n // 2 + 1, n]
    for step in reversed(range(4)):
        part = ordered.where((F.col("_r") >= bounds[step]) & (F.col("_r") < bounds[step + 1])).drop("_r")
        _land(part, f"{work}/pages", f"part{step}")
        partner_stream.maintain_partner_history(
            stream_folder(spark, f"{work}/pages/*", PAGES, max_files_per_trigger=1), f"{work}/history", f"{work}/ck"
        ).awaitTermination()
    got = partner_stream.read_partner_history(spark, f"{work}/history")
    assert _rows(got) == _rows(loads.partner_status_history(pages))


def test_partner_history_stream_with_an_empty_listing(spark):
    # Made-up partner listings: the second one is empty, so every version closes.
    def page(pid, day, partners):
        return (pid, dt.datetime(2020, 1, day), "partners", json.dumps({"partners": partners}))

    alpha = {"id": 1, "name": "Alpha", "status": "active"}
    beta = {"id": 2, "name": "Beta", "status": "active"}
    listings = [page(1, 1, [alpha, beta]), page(2, 2, []), page(3, 3, [alpha]), page(4, 4, [alpha, {**beta, "status": "closed"}])]
    work = tempfile.mkdtemp(prefix="stream-partners-empty-")
    for i, row in enumerate(listings):
        spark.createDataFrame([row], PAGES).coalesce(1).write.parquet(f"{work}/pages/part{i}")
        partner_stream.maintain_partner_history(
            stream_folder(spark, f"{work}/pages/*", PAGES), f"{work}/history", f"{work}/ck"
        ).awaitTermination()
    pages = spark.createDataFrame(listings, PAGES)
    assert _rows(partner_stream.read_partner_history(spark, f"{work}/history")) == _rows(
        loads.partner_status_history(pages)
    )
