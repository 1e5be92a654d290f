"""Partner loads, merges and history against single-process versions."""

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


def _listing(body):
    """Partner elements of a body that parses as it is, else None."""
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if isinstance(doc, dict) and isinstance(doc.get("partners"), list):
        return doc["partners"]
    return None


def _partner(rec):
    rec = rec if isinstance(rec, dict) else {}
    return (brute.to_int(rec.get("id")), rec.get("name"), rec.get("status"), brute.to_ts(rec.get("start_date")))


def good_pages(pages):
    out = []
    for p in pages.itertuples(index=False):
        elems = _listing(p.body)
        if elems is not None:
            out.append((_ts(p.fetched_at), p.page_id, elems))
    return sorted(out, key=lambda t: (t[0], t[1]))


def history(pages):
    listings = good_pages(pages)
    rows, open_runs = [], {}
    for fetched, _, elems in listings:
        present = {}
        for rec in elems:
            pid, name, status, start = _partner(rec)
            if pid is not None and pid not in present:
                present[pid] = (name, status, start)
        for pid in list(open_runs):
            values, since = open_runs[pid]
            if present.get(pid, object()) != values:
                rows.append((pid, *values, since, fetched))
                del open_runs[pid]
        for pid, values in present.items():
            if pid not in open_runs:
                open_runs[pid] = (values, fetched)
    rows += [(pid, *values, since, None) for pid, (values, since) in open_runs.items()]
    return rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_partner_status_history(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    want = sorted(history(pdf(d, "partner_pages")), key=lambda r: (r[0], r[4]))
    got = [tuple(r) for r in jobs.partner_status_history(spark, d).collect()]
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_partner_status_asof_loans(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    versions = {}
    for pid, name, status, _, lo, hi in history(pdf(d, "partner_pages")):
        versions.setdefault(pid, []).append((lo, hi, name, status))
    want = {}
    for loan in pdf(d, "loans").itertuples(index=False):
        if loan.partner_id is None or pd.isna(loan.partner_id):
            continue
        pid, posted = int(loan.partner_id), _ts(loan.posted_date)
        vs = sorted(versions.get(pid, []), key=lambda v: v[0])
        hit = [v for v in vs if posted is not None and v[0] <= posted and (v[1] is None or posted < v[1])]
        chosen = hit[0] if hit else (vs[0] if vs else (None, None, None, None))
        want[loan.id] = (pid, posted, chosen[2], chosen[3])
    got = {r["id"]: tuple(r)[1:] for r in jobs.partner_status_asof_loans(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_partners_takes_latest_page(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    pages = pdf(d, "partner_pages")
    latest = pages.sort_values(["fetched_at", "page_id"]).iloc[-1]
    elems = _listing(latest.body)
    if elems is None:
        with pytest.raises(Exception):
            jobs.load_partners(spark, d).collect()
        return
    ids = [_partner(r)[0] for r in elems]
    if None in ids or len(set(ids)) != len(ids):
        with pytest.raises(Exception):
            jobs.load_partners(spark, d).collect()
        return
    got = {r["id"]: (tuple(r)[:4], json.loads(r["api_response"])) for r in jobs.load_partners(spark, d).collect()}
    assert got == {_partner(r)[0]: (_partner(r), r) for r in elems}


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_partners(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    _, _, elems = good_pages(pdf(d, "partner_pages"))[-1]
    stored = {
        int(r.id): (int(r.id), r.name, r.status, _ts(r.start_date))
        for r in pdf(d, "partners").itertuples(index=False)
    }
    merged = dict(stored)
    merged.update({_partner(r)[0]: _partner(r) for r in elems})
    got = {r["id"]: tuple(r)[:4] for r in jobs.upsert_partners(spark, d).collect()}
    assert got == merged
