"""Straightforward single-process versions of the loads, used as test oracles."""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

INT_FIELDS = ("id", "funded_amount", "lender_count", "loan_amount", "partner_id")
TS_FIELDS = ("posted_date", "funded_date")
STR_FIELDS = ("activity", "status")


def parse_body(body):
    """(document, repaired) with the backslash repair after a failed parse."""
    try:
        return json.loads(body), False
    except ValueError:
        pass
    try:
        return json.loads(body.replace("\\", "")), True
    except ValueError:
        return None, None


def to_int(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        return int(Decimal(str(v)).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    except Exception:
        return None


def to_ts(v):
    if not isinstance(v, str):
        return None
    text = v[:-1] if v.endswith("Z") else v
    try:
        return dt.datetime.fromisoformat(text).replace(tzinfo=None)
    except ValueError:
        return None


def project_loan(rec):
    loc = rec.get("location")
    return {
        "id": to_int(rec.get("id")),
        "activity": rec.get("activity"),
        "posted_date": to_ts(rec.get("posted_date")),
        "funded_amount": to_int(rec.get("funded_amount")),
        "funded_date": to_ts(rec.get("funded_date")),
        "lender_count": to_int(rec.get("lender_count")),
        "loan_amount": to_int(rec.get("loan_amount")),
        "country": loc.get("country") if isinstance(loc, dict) else None,
        "status": rec.get("status"),
        "partner_id": to_int(rec.get("partner_id")),
    }


def has_country(rec):
    return isinstance(rec.get("location"), dict) and "country" in rec["location"]


def page_records(pages: pd.DataFrame):
    """Yield (page row, pos, record, repaired) for every loans-array element."""
    for page in pages.itertuples(index=False):
        doc, repaired = parse_body(page.body)
        if isinstance(doc, dict) and isinstance(doc.get("loans"), list):
            for pos, rec in enumerate(doc["loans"]):
                yield page, pos, rec, repaired


def loan_page_rejects(pages: pd.DataFrame) -> list[tuple]:
    out = []
    for page in pages.itertuples(index=False):
        doc, repaired = parse_body(page.body)
        if doc is None:
            out.append((page.page_id, None, "unparsable", None))
            continue
        if not isinstance(doc, dict) or doc.get("loans") is None:
            out.append((page.page_id, None, "error_page", repaired))
            continue
        if isinstance(doc["loans"], list):
            for rec in doc["loans"]:
                if not (isinstance(rec, dict) and has_country(rec)):
                    rid = to_int(rec.get("id")) if isinstance(rec, dict) else None
                    out.append((page.page_id, rid, "no_country", repaired))
    return out


def latest_records(pages: pd.DataFrame, require_country=True) -> dict:
    best = {}
    for page, pos, rec, _ in page_records(pages):
        if not isinstance(rec, dict) or (require_country and not has_country(rec)):
            continue
        row = project_loan(rec)
        if row["id"] is None:
            continue
        order = (page.fetched_at, page.page_id, pos)
        if row["id"] not in best or order > best[row["id"]][0]:
            best[row["id"]] = (order, row)
    return {k: v[1] for k, v in best.items()}


def load_loans(pages: pd.DataFrame, stored_ids: set) -> list[dict]:
    start = max(stored_ids) + 1 if stored_ids else 0
    newest = [
        (p.fetched_at, p.page_id, parse_body(p.body)[0])
        for p in pages.itertuples(index=False)
        if p.url == "loans/newest"
    ]
    end = None
    candidates = [
        (f, pid, to_int(doc["loans"][0].get("id")))
        for f, pid, doc in newest
        if isinstance(doc, dict) and isinstance(doc.get("loans"), list) and doc["loans"]
        and isinstance(doc["loans"][0], dict) and to_int(doc["loans"][0].get("id")) is not None
    ]
    if candidates:
        end = max(candidates)[2]
    rows = []
    for page, pos, rec, _ in page_records(pages[pages.url != "loans/newest"]):
        if not isinstance(rec, dict) or not has_country(rec):
            continue
        row = project_loan(rec)
        if row["id"] is not None and row["id"] >= start and (end is None or row["id"] <= end):
            rows.append(row)
    return rows


def snapshot_fold(snapshot: pd.DataFrame, stored: pd.DataFrame):
    """(added pairs, rejects as (pos, loan_id, reason, conflicts))."""
    present = {}
    for r in stored.itertuples(index=False):
        present.setdefault(r.loan_id, set()).add(r.lender_id)
    added, rejects = [], []
    for r in snapshot.sort_values("pos").itertuples(index=False):
        rec = json.loads(r.record)
        loan_id = to_int(rec.get("loan_id"))
        ids = rec.get("lender_ids")
        if not ids:
            continue
        handles = set(ids)
        if loan_id is None or None in handles:
            rejects.append((r.pos, loan_id, "null_key", 0))
            continue
        have = present.setdefault(loan_id, set())
        hits = len(handles & have)
        if hits:
            rejects.append((r.pos, loan_id, "conflict", hits))
            continue
        have |= handles
        added.extend((loan_id, h) for h in handles)
    return added, rejects
