"""Reports over saved loan pages against single-process versions."""

import json
import os

import pandas as pd
import pytest

import brute
from lendscope.jobs import loads as jobs

FOLDERS = ["sf0.01", "odd"]


def pdf(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def _ts(v):
    return None if v is None or pd.isna(v) else pd.Timestamp(v).to_pydatetime()


def _record_id(rec):
    return brute.to_int(rec.get("id")) if isinstance(rec, dict) else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_page_records(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    seen = {}
    for page, _, rec, _ in brute.page_records(pdf(d, "loan_pages")):
        i = _record_id(rec)
        if i is None:
            continue
        s = seen.setdefault(i, {"copies": 0, "pages": set(), "versions": set(), "times": []})
        s["copies"] += 1
        s["pages"].add(page.page_id)
        s["versions"].add(json.dumps(rec, sort_keys=True))
        s["times"].append(_ts(page.fetched_at))
    want = {
        i: (s["copies"], len(s["pages"]), len(s["versions"]), min(s["times"]), max(s["times"]))
        for i, s in seen.items()
        if s["copies"] > 1
    }
    got = {r["id"]: tuple(r)[1:] for r in jobs.duplicate_page_records(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_fetch_lag(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    want = {}
    for page in pdf(d, "loan_pages").itertuples(index=False):
        doc, repaired = brute.parse_body(page.body)
        if not (isinstance(doc, dict) and isinstance(doc.get("loans"), list) and doc["loans"]):
            continue
        posted = [brute.to_ts(r.get("posted_date")) for r in doc["loans"] if isinstance(r, dict)]
        posted = [p for p in posted if p is not None]
        newest = max(posted) if posted else None
        fetched = _ts(page.fetched_at)
        lag = (fetched - newest).total_seconds() / 3600 if newest else None
        want[page.page_id] = (fetched, len(doc["loans"]), newest, lag, repaired)
    got = {r["page_id"]: tuple(r)[1:] for r in jobs.page_fetch_lag(spark, d).collect()}
    assert set(got) == set(want)
    for k, (fetched, n, newest, lag, repaired) in want.items():
        g = got[k]
        assert g[0] == fetched and g[1] == n and g[2] == newest and g[4] == repaired, (k, g)
        assert (g[3] is None and lag is None) or abs(g[3] - lag) < 1e-6, (k, g, lag)


@pytest.mark.parametrize("folder", FOLDERS)
def test_loan_status_transitions(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    latest = {}
    for page, pos, rec, _ in brute.page_records(pdf(d, "loan_pages")):
        i = _record_id(rec)
        if i is None:
            continue
        order = (_ts(page.fetched_at), page.page_id, pos)
        if i not in latest or order > latest[i][0]:
            status = rec.get("status")
            latest[i] = (order, status if isinstance(status, str) or status is None else json.dumps(status))
    want = {}
    for loan in pdf(d, "loans").itertuples(index=False):
        if loan.id in latest:
            key = (loan.status, latest[loan.id][1])
            want[key] = want.get(key, 0) + 1
    got = {(r["from_status"], r["to_status"]): r["loans"] for r in jobs.loan_status_transitions(spark, d).collect()}
    assert got == want
