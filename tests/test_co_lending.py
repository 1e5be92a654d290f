"""Co-lending pairs with a very popular loan, against counting every pair."""

import itertools
import random

import pytest

from lendscope.plans import lenders


def brute_pairs(rows, k):
    sets = {}
    for loan, lender in rows:
        sets.setdefault(lender, set()).add(loan)
    out = {}
    for a, b in itertools.combinations(sorted(sets, key=str.encode), 2):
        shared = len(sets[a] & sets[b])
        if shared >= k and len(sets[a]) >= k and len(sets[b]) >= k:
            out[(a, b)] = shared
    return out


def test_hot_loan_and_exact_threshold(spark):
    # Made-up links: 300 lenders meet on loan 1; pairs reach five shared
    # loans only with it, others stop at four; a few share many loans.
    rows = [(1, f"l{i:03d}") for i in range(300)]
    for i in range(0, 40, 2):
        rows += [(100 + i * 10 + j, f"l{i:03d}") for j in range(4)]
        rows += [(100 + i * 10 + j, f"l{i + 1:03d}") for j in range(4)]
    for i in range(40, 60, 2):
        rows += [(100 + i * 10 + j, f"l{i:03d}") for j in range(3)]
        rows += [(100 + i * 10 + j, f"l{i + 1:03d}") for j in range(3)]
        rows += [(5000 + i * 10 + j, f"l{i:03d}") for j in range(2)]
    rows += [(9000 + j, h) for j in range(8) for h in ("x", "y", "z")]
    rows += rows[:3]
    links = spark.createDataFrame(rows, "loan_id bigint, lender_id string").repartition(4)
    want = brute_pairs(rows, 5)
    got = {(r["lender_a"], r["lender_b"]): r["shared"] for r in lenders.co_lending_pairs(links).collect()}
    assert got == want
    assert ("l000", "l001") in got and ("l040", "l041") not in got


@pytest.mark.parametrize("min_shared", [2, 5])
def test_frequent_lenders_and_everybody_they_meet(spark, min_shared):
    # Made-up links: two lenders with more loans than are combined, and 80 with a few of the same loans.
    draw = random.Random(3)
    rows = [(loan, h) for h in ("m1", "m2") for loan in draw.sample(range(300), lenders.MANY_LOANS + 50)]
    rows += [(loan, f"{'az'[i % 2]}{i}") for i in range(80) for loan in draw.sample(range(40 + 260 * (i % 3 == 0)), 1 + i % 12)]
    links = spark.createDataFrame(rows, "loan_id bigint, lender_id string")
    got = {(r["lender_a"], r["lender_b"]): r["shared"] for r in lenders.co_lending_pairs(links, min_shared).collect()}
    assert got == brute_pairs(rows, min_shared)
    if min_shared == 2:
        met = brute_pairs(rows, 1)
        want = {h: (sum(x == h for _, x in set(rows)), sum(h in pair for pair in met)) for _, h in rows}
        assert {r["lender_id"]: tuple(r)[1:] for r in lenders.lender_two_hop_reach(links).collect()} == want
