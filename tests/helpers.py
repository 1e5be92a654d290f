"""Comparison helpers for the tests."""

from __future__ import annotations

import math
from collections.abc import Sequence

import duckdb
import pandas as pd

TABLES = ("loans", "partners", "loan_lenders", "loan_pages", "partner_pages", "lender_snapshot")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "isoformat"):
        text = v.isoformat()[:19]
        return text[:10] if text.endswith("T00:00:00") else text
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(
    actual: pd.DataFrame,
    expected: pd.DataFrame,
    rel: float = 1e-9,
    ordered: bool = False,
    key: Sequence[str] | None = None,
) -> None:
    assert list(actual.columns) == list(expected.columns), (
        list(actual.columns),
        list(expected.columns),
    )
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        if key:
            idx = [list(actual.columns).index(k) for k in key]
            a = sorted(a, key=lambda r: _key([r[i] for i in idx]))
            e = sorted(e, key=lambda r: _key([r[i] for i in idx]))
        else:
            a, e = sorted(a, key=_key), sorted(e, key=_key)
    for ra, re in zip(a, e):
        assert len(ra) == len(re)
        for va, ve in zip(ra, re):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, (ra, re)
                else:
                    assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=1e-9), (ra, re)
            else:
                assert va == ve, (ra, re)
