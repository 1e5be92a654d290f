"""New lenders' partners and returns, and lenders that partners share."""

import datetime as dt
from itertools import combinations

from lendscope.plans.partner_lenders import new_lender_sources, partner_lender_overlap
from lendscope.schemas import LOAN_LENDERS, LOANS


def loan(k, day, partner, status="funded"):
    return (k, None, dt.datetime(2014, 1, 1), 1, dt.datetime(2015, 1, 1) + dt.timedelta(days=day), 1, 1, None, status, partner, "{}")


def test_returns_within_a_year(spark):
    loans = [loan(1, 0, 7), loan(2, 0, 8), loan(3, 1, 8), loan(4, 365, 7), loan(5, 366, 7), loan(6, 0, None), loan(7, 5, None), loan(8, 3, 7, "paid")]
    lent = {"same day": [2, 1], "next day": [1, 3], "day 365": [1, 4], "day 366": [1, 5], "both": [1, 3, 4], "unknown": [6, 7], "paid": [8], "late": [5], "orphan": [99]}
    links = [(k, who) for who, ids in lent.items() for k in ids]
    got = new_lender_sources(spark.createDataFrame(loans, LOANS), spark.createDataFrame(links, LOAN_LENDERS))
    # Returned after 1 or 365 days: next day, day 365 and both; with the same partner: the last two.
    assert list(map(tuple, got.collect())) == [(None, 2015, 1, 1, 0), (7, 2015, 5, 3, 2), (7, 2016, 1, 0, 0)]


def test_lender_with_every_partner(spark):
    loans = [loan(k, k, k % 12, "expired") for k in range(24)] + [loan(90, 0, None)]
    lent = {"all": range(24), "one": [3, 15], "two": [3, 4], "as two": [4, 3], "none": [90]}
    links = [(k, who) for who, ids in lent.items() for k in ids]
    got = partner_lender_overlap(spark.createDataFrame(loans, LOANS), spark.createDataFrame(links, LOAN_LENDERS)).collect()
    of = {p: {who for who, ids in lent.items() if any(k % 12 == p for k in ids if k < 24)} for p in range(12)}
    want = [(a, b, len(of[a]), len(of[b]), len(of[a] & of[b]), len(of[a] & of[b]) / len(of[a] | of[b])) for a, b in combinations(range(12), 2)]
    assert list(map(tuple, got)) == want
