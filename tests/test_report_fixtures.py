"""The five reports on small hand-built tables with known answers.

The loans, partners and links here are made up for the tests; each row
exercises one rule (the early funded-date fallback, calendar bounds, window
edges, the closed 2016 range, NULL groups, shares).
"""

import datetime as dt
from fractions import Fraction

import pytest

from lendscope.plans import reports
from lendscope.schemas import LOAN_LENDERS, LOANS, PARTNERS


def _t(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def _loans(spark, rows):
    full = [
        (i, None, _t(posted), amount, _t(funded), None, None, country, status, partner, "{}")
        for i, status, posted, funded, amount, country, partner in rows
    ]
    return spark.createDataFrame(full, LOANS)


SERIES_LOANS = [
    (1, "funded", "2006-05-20", "2006-05-25 10:00", 900, None, None),
    (2, "funded", "2006-06-02 09:00", "2005-03-31 06:00", 100, None, None),
    (3, "funded", "2006-06-01", "2006-06-02 23:59:59", 200, None, None),
    (4, "funded", "2006-06-10", "2006-06-29", 50, None, None),
    (5, "funded", "2006-08-01", "2006-08-05", 400, None, None),
    (6, "funded", "2006-06-05", None, 75, None, None),
    (7, "expired", "2006-06-05", "2006-06-06", 999, None, None),
    (8, "funded", "2006-06-15", "2006-04-19", 25, None, None),
    (9, "funded", "2006-08-20", "2006-09-01", 10, None, None),
]
SERIES_LINKS = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "d"), (5, "a"), (6, "c"), (6, "e"), (7, "f"), (99, "g")]


def _days(first, last):
    d, out = dt.date.fromisoformat(first), []
    while d <= dt.date.fromisoformat(last):
        out.append(d)
        d += dt.timedelta(days=1)
    return out


def _expand(spans):
    return [(d, *values) for first, last, values in spans for d in _days(first, last)]


def test_trailing_funded(spark):
    got = [tuple(r) for r in reports.funded_loans_trailing(_loans(spark, SERIES_LOANS)).collect()]
    assert len(got) == 93
    assert got == _expand([
        ("2006-06-01", "2006-06-01", (None, None)),
        ("2006-06-02", "2006-06-28", (2, 300)),
        ("2006-06-29", "2006-06-29", (3, 350)),
        ("2006-06-30", "2006-07-26", (1, 50)),
        ("2006-07-27", "2006-08-04", (None, None)),
        ("2006-08-05", "2006-08-31", (1, 400)),
        ("2006-09-01", "2006-09-01", (2, 410)),
    ])


def test_trailing_new_lenders(spark):
    links = spark.createDataFrame(SERIES_LINKS, LOAN_LENDERS)
    got = [tuple(r) for r in reports.new_lenders_trailing(_loans(spark, SERIES_LOANS), links).collect()]
    assert got == _expand([
        ("2006-06-01", "2006-06-01", (None,)),
        ("2006-06-02", "2006-06-28", (2,)),
        ("2006-06-29", "2006-06-29", (3,)),
    ])


def test_monthly_active(spark):
    links = spark.createDataFrame(SERIES_LINKS, LOAN_LENDERS)
    got = [tuple(r) for r in reports.monthly_active_lenders(_loans(spark, SERIES_LOANS), links).collect()]
    assert got == [(dt.date(2006, 6, 1), 4), (dt.date(2006, 7, 1), 0), (dt.date(2006, 8, 1), 1), (dt.date(2006, 9, 1), 0)]


@pytest.mark.parametrize("rows", [[], SERIES_LOANS[:1]])
def test_series_without_calendar_are_empty(spark, rows):
    loans = _loans(spark, rows)
    links = spark.createDataFrame(SERIES_LINKS[:1], LOAN_LENDERS)
    assert reports.funded_loans_trailing(loans).collect() == []
    assert reports.new_lenders_trailing(loans, links).collect() == []
    assert reports.monthly_active_lenders(loans, links).collect() == []


VOLUME_LOANS = [
    (11, "funded", "2015-12-01", "2016-01-01", 100, "Kenya", 1),
    (12, "funded", "2015-12-01", "2016-12-31", 300, "Kenya", 1),
    (13, "funded", "2015-12-01", "2016-12-31 00:00:01", 5000, "Kenya", 1),
    (14, "funded", "2015-12-01", "2016-06-01", None, "Kenya", 1),
    (15, "funded", "2015-12-01", "2016-06-01", 200, "Peru", 1),
    (16, "funded", "2015-12-01", "2016-06-01", 250, "Peru", None),
    (17, "funded", "2015-12-01", "2016-06-01", 100, None, 2),
    (18, "expired", "2015-12-01", "2016-06-01", 700, "Peru", 2),
    (19, "funded", "2015-12-01", "2016-06-01", 50, "Kenya", 99),
    (20, "funded", "2015-12-01", "2015-12-31 23:59:59", 800, "Peru", 2),
]
PARTNER_ROWS = [(1, "Alpha", None, None, "{}"), (2, "Fundación Beta, S.A.", None, None, "{}"), (3, "Gamma", None, None, "{}")]


def _close(row, want):
    assert len(row) == len(want)
    for g, w in zip(row, want):
        if isinstance(w, (float, Fraction)):
            assert g == pytest.approx(float(w), rel=1e-12), (row, want)
        else:
            assert g == w, (row, want)


def test_volume_by_country(spark):
    got = [tuple(r) for r in reports.volume_by_country(_loans(spark, VOLUME_LOANS)).collect()]
    want = [
        ("Kenya", 450, 4, 150.0, 0.45, Fraction(4, 7)),
        ("Peru", 450, 2, 225.0, 0.45, Fraction(2, 7)),
        (None, 100, 1, 100.0, 0.1, Fraction(1, 7)),
    ]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        _close(g, w)


def test_volume_by_partner(spark):
    partners = spark.createDataFrame(PARTNER_ROWS, PARTNERS)
    got = [tuple(r) for r in reports.volume_by_partner(_loans(spark, VOLUME_LOANS), partners).collect()]
    want = [
        (1, "Alpha", "Kenya", 400, 3, 200.0, Fraction(4, 7), 0.6),
        (1, "Alpha", "Peru", 200, 1, 200.0, Fraction(2, 7), 0.2),
        (2, "Fundación Beta, S.A.", None, 100, 1, 100.0, Fraction(1, 7), 0.2),
    ]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        _close(g, w)
