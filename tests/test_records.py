"""Checks over the stored JSON records against single-process versions."""

import datetime as dt
import json
import os

import pandas as pd
import pytest

import brute
from lendscope.jobs import quality as quality_jobs
from lendscope.plans import quality, records, volume
from lendscope.schemas import LOANS

FOLDERS = ["sf0.01", "odd"]
TYPED = ["activity", "posted_date", "funded_amount", "funded_date", "lender_count", "loan_amount", "status", "partner_id"]


def pdf(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def _text(v):
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if isinstance(v, (pd.Timestamp,)) or hasattr(v, "strftime"):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, float):
        return str(int(v))
    return str(v)


def _json_text(name, v):
    if v is None:
        return None
    if name in ("posted_date", "funded_date"):
        t = brute.to_ts(v)
        return t.strftime("%Y-%m-%d %H:%M:%S") if t else None
    if name in ("funded_amount", "lender_count", "loan_amount", "partner_id"):
        i = brute.to_int(v)
        return None if i is None else str(i)
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_api_response_drift(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    want = set()
    for loan in pdf(d, "loans").itertuples(index=False):
        try:
            rec = json.loads(loan.api_response)
        except ValueError:
            rec = None
        rec = rec if isinstance(rec, dict) else {}
        loc = rec.get("location")
        sides = {name: (_text(getattr(loan, name)), _json_text(name, rec.get(name))) for name in TYPED}
        sides["country"] = (_text(loan.country), _json_text("country", loc.get("country") if isinstance(loc, dict) else None))
        want |= {(loan.id, name, t, j) for name, (t, j) in sides.items() if t != j}
    got = {tuple(r) for r in quality_jobs.api_response_drift(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_loan_description_languages(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    groups = {}
    for loan in pdf(d, "loans").itertuples(index=False):
        try:
            rec = json.loads(loan.api_response)
        except ValueError:
            rec = None
        desc = rec.get("description") if isinstance(rec, dict) else None
        desc = desc if isinstance(desc, dict) else {}
        langs = desc.get("languages")
        texts = desc.get("texts") if isinstance(desc.get("texts"), dict) else {}
        names = {x for x in langs if isinstance(x, str)} if isinstance(langs, list) else {None}
        country = None if loan.country is None or pd.isna(loan.country) else loan.country
        for lang in names:
            g = groups.setdefault((country, lang), [0, []])
            g[0] += 1
            text = texts.get(lang) if lang is not None else None
            if isinstance(text, str):
                g[1].append(len(text))
    want = {k: (n, sum(ls) / len(ls) if ls else None) for k, (n, ls) in groups.items()}
    got = {(r["country"], r["language"]): (r["loans"], r["mean_text_length"])
           for r in quality_jobs.loan_description_languages(spark, d).collect()}
    assert set(got) == set(want)
    for k, (n, mean) in want.items():
        assert got[k][0] == n
        assert (got[k][1] is None and mean is None) or abs(got[k][1] - mean) < 1e-9, (k, got[k], mean)


def test_repeated_keys_in_a_new_session(spark):
    # A made-up record that says everything twice: the last value counts, whatever ran before.
    record = '{"sector": "a", "sector": "x", "status": "funded", "status": "paid", "tags": [{"name": "a", "name": "b"}, {"name": "b"}],' \
        ' "description": {"languages": ["en", "en"], "languages": ["fr", "fr"], "texts": {"fr": "oui"}}}'
    row = (1, None, dt.datetime(2015, 1, 1), 5, dt.datetime(2015, 1, 2), None, None, "A", "funded", None, record)
    loans = spark.createDataFrame([row], LOANS)
    for report, want in [
        (records.loan_tags_by_year, [(2015, "b", 1, 1.0)]),
        (records.loan_description_languages, [("A", "fr", 1, 3.0)]),
        (volume.sector_volume_by_country, [(2015, "A", "x", 1, 5)]),
        (lambda t: records.api_response_key_inventory(t).where("key = 'sector'"), [(2015, "sector", 1, 0, 1.0)]),
        (lambda t: quality.api_response_drift(t).where("column = 'status'"), [(1, "status", "funded", "paid")]),
    ]:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
        assert list(map(tuple, report(loans).collect())) == want
