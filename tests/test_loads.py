"""Loads, rejects and merges against single-process versions and fixtures."""

import datetime as dt
import json
import os

import pandas as pd
import pytest

import brute
from lendscope.jobs import loads as jobs
from lendscope.plans import loads as plans
from lendscope.session import new_work_dir
from lendscope.sinks.append import KeyViolation, LoadError
from lendscope.sources.snapshot import snapshot_records

FOLDERS = ["sf0.01", "odd"]


def pdf(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def _key(t):
    return tuple((v is None, v) for v in t)


@pytest.mark.parametrize("folder", FOLDERS)
def test_loan_page_rejects(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = [tuple(r) for r in jobs.loan_page_rejects(spark, d).collect()]
    want = brute.loan_page_rejects(pdf(d, "loan_pages"))
    assert sorted(got, key=_key) == sorted(want, key=_key)


def _loan_tuple(row):
    return tuple(row[c] for c in ("id", "activity", "posted_date", "funded_amount", "funded_date",
                                  "lender_count", "loan_amount", "country", "status", "partner_id"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_loans(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    stored = pdf(d, "loans")
    want = brute.load_loans(pdf(d, "loan_pages"), set(stored.id))
    ids = [r["id"] for r in want]
    if len(ids) != len(set(ids)) or set(ids) & set(stored.id):
        with pytest.raises(KeyViolation):
            jobs.load_loans(spark, d)
        return
    got = jobs.load_loans(spark, d).collect()
    assert sorted(_loan_tuple(r.asDict()) for r in got) == sorted(_loan_tuple(r) for r in want)
    # api_response keeps the whole record: compare as parsed JSON.
    by_id = {r["id"]: json.loads(r["api_response"]) for r in got}
    for page, pos, rec, _ in brute.page_records(pdf(d, "loan_pages")):
        rid = brute.to_int(rec.get("id")) if isinstance(rec, dict) else None
        if rid in by_id and page.url != "loans/newest":
            assert by_id[rid] == rec


@pytest.mark.parametrize("folder", FOLDERS)
def test_link_load_and_rejects(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    added, rejects = brute.snapshot_fold(pdf(d, "lender_snapshot"), pdf(d, "loan_lenders"))
    got = [tuple(r) for r in jobs.load_loan_lenders(spark, d).collect()]
    assert sorted(got) == sorted(added)
    got_rejects = [tuple(r) for r in jobs.lender_snapshot_rejects(spark, d).collect()]
    assert sorted(got_rejects, key=_key) == sorted(rejects, key=_key)


@pytest.mark.parametrize("folder", FOLDERS)
def test_backfill_and_upsert(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    stored = pdf(d, "loans")
    latest = brute.latest_records(pdf(d, "loan_pages"))
    missing = {k: v for k, v in latest.items() if k not in set(stored.id)}
    got = jobs.backfill_missing_loans(spark, d).collect()
    assert sorted(_loan_tuple(r.asDict()) for r in got) == sorted(_loan_tuple(r) for r in missing.values())
    merged = {r["id"]: r.asDict() for r in jobs.upsert_loans_from_pages(spark, d).collect()}
    assert set(merged) == set(stored.id) | set(latest)
    for k, row in latest.items():
        assert _loan_tuple(merged[k]) == _loan_tuple(row)


def test_second_link_load_adds_nothing(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.01"
    snap = spark.read.parquet(f"{d}/lender_snapshot.parquet")
    base = f"{d}/loan_lenders.parquet"
    work = new_work_dir(spark, "test-links")
    first = jobs.run_link_load(snapshot_records(snap), [base], f"{work}/appended", f"{work}/one")
    assert first.count() > 0
    second = jobs.run_link_load(snapshot_records(snap), [base, f"{work}/appended"], f"{work}/appended", f"{work}/two")
    assert second.count() == 0


# Response bodies below are made up for the test.
PAGE_BODIES = [
    '{"loans":[{"id":1,"posted_date":"2016-12-31T23:30:00Z","location":{"country":"Peru"},"tags":["x"]}]}',
    '{"loans":[{"id":2,"activity":"a\\nb","location":{"country":null}}]}',
    '{"loans":[{"id":3,"activity":"it\\\'s\\n","location":{"country":"Mali"}}]}',
    '{"loans":[{"id":4}]}',
    '{"loans":[]}',
    '{"code":"error"}',
    "<html>",
]


def _pages(spark, bodies, url="loans/1,...,9"):
    rows = [(i + 1, dt.datetime(2017, 1, 1, 0, 0, i), url, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id bigint, fetched_at timestamp_ntz, url string, body string")


def test_page_fixture(spark):
    pages = _pages(spark, PAGE_BODIES)
    empty = spark.createDataFrame([], "id bigint")
    rows = {r["id"]: r for r in plans.loan_load_rows(pages, empty).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1]["posted_date"] == dt.datetime(2016, 12, 31, 23, 30)
    assert rows[1]["activity"] is None
    assert json.loads(rows[1]["api_response"])["tags"] == ["x"]
    assert rows[2]["activity"] == "a\nb" and rows[2]["country"] is None
    assert rows[3]["activity"] == "it'sn" and rows[3]["country"] == "Mali"
    rejects = sorted(tuple(r) for r in plans.loan_page_rejects(pages).collect())
    assert rejects == [(4, 4, "no_country", False), (6, None, "error_page", False), (7, None, "unparsable", None)]


def test_newest_listing_bounds_the_load(spark):
    bodies = ['{"loans":[{"id":5,"location":{"country":"A"}},{"id":8,"location":{"country":"A"}}]}',
              '{"loans":[{"id":7},{"id":9}]}']
    pages = _pages(spark, bodies[:1]).unionByName(_pages(spark, bodies[1:], "loans/newest").selectExpr(
        "page_id + 10 AS page_id", "fetched_at", "url", "body"))
    stored = spark.createDataFrame([(1,), (3,)], "id bigint")
    ids = sorted(r["id"] for r in plans.loan_load_rows(pages, stored).collect())
    assert ids == [5]  # start 4 (resume), end 7 (first id of the newest listing)


def test_two_adjacent_ranges_equal_one(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/loan_pages.parquet")
    stored = spark.read.parquet(f"{data_root}/sf0.01/loans.parquet")
    whole = {r["id"] for r in plans.loan_load_rows(pages, stored, 0, 10**9).collect()}
    lo = {r["id"] for r in plans.loan_load_rows(pages, stored, 0, 89999).collect()}
    hi = {r["id"] for r in plans.loan_load_rows(pages, stored, 90000, 10**9).collect()}
    assert lo | hi == whole and not lo & hi


def test_link_fixture(spark):
    stored = spark.createDataFrame([(5, "x")], "loan_id bigint, lender_id string")
    records = [
        '{"loan_id": 1, "lender_ids": ["a","b","a"]}',
        '{"loan_id": 2, "lender_ids": null}',
        '{"loan_id": 3, "lender_ids": []}',
        '{"loan_id": 4, "lender_ids": ["a"]}',
        '{"loan_id": 4, "lender_ids": ["a","b","c"]}',
        '{"loan_id": 4, "lender_ids": ["b"]}',
        '{"loan_id": 5, "lender_ids": ["x","y"]}',
        '{"loan_id": 6, "lender_ids": ["z",null]}',
        '{"loan_id": 7}',
    ]
    snap = spark.createDataFrame(list(enumerate(records)), "pos bigint, record string")
    added, rejected = plans.load_links(snap, stored)
    assert sorted(tuple(r) for r in added.collect()) == [(1, "a"), (1, "b"), (4, "a"), (4, "b")]
    assert sorted(tuple(r) for r in rejected.collect()) == [
        (4, 4, "conflict", 1), (6, 5, "conflict", 1), (7, 6, "null_key", 0)]


def test_unparsable_snapshot_record_fails(spark):
    snap = spark.createDataFrame([(0, '{"loan_id":2')], "pos bigint, record string")
    stored = spark.createDataFrame([], "loan_id bigint, lender_id string")
    added, _ = plans.load_links(snap, stored)
    with pytest.raises(Exception, match="unparsable snapshot record"):
        added.collect()


def test_partner_load_fails_on_error_page_and_conflict(spark):
    listing = '{"partners":[{"id":1,"name":"Alpha","rating":"4.0"}]}'
    pages = _pages(spark, [listing, '{"code":"error"}'], "partners")
    work = new_work_dir(spark, "test-partners")
    with pytest.raises(LoadError):
        jobs.run_partner_load(pages, None, f"{work}/p", f"{work}/a")
    rows = jobs.run_partner_load(pages, None, f"{work}/p", f"{work}/b", page_id=1).collect()
    assert [(r["id"], r["name"], r["status"], r["start_date"]) for r in rows] == [(1, "Alpha", None, None)]
    assert json.loads(rows[0]["api_response"])["rating"] == "4.0"
    with pytest.raises(KeyViolation):
        jobs.run_partner_load(pages, [f"{work}/p"], f"{work}/p", f"{work}/c", page_id=1)
