"""Similar-lender pairs against exact Jaccard similarity of every pair."""

import itertools
import random

import pytest

from helpers import duckdb_result
from lendscope.jobs import lenders as jobs
from lendscope.plans import similarity


def exact_pairs(pairs, min_loans=5):
    sets = {}
    for loan, lender in pairs:
        if loan is not None and lender is not None:
            sets.setdefault(lender, set()).add(loan)
    sets = {h: s for h, s in sets.items() if len(s) >= min_loans}
    by_loan = {}
    for h, s in sets.items():
        for loan in s:
            by_loan.setdefault(loan, []).append(h)
    common = {}
    for hs in by_loan.values():
        for x, y in itertools.combinations(sorted(hs, key=lambda v: v.encode()), 2):
            common[(x, y)] = common.get((x, y), 0) + 1
    return {k: c / (len(sets[k[0]]) + len(sets[k[1]]) - c) for k, c in common.items()}


def check(got, exact):
    assert all(a.encode() < b.encode() for a, b in got)
    strong = [k for k, j in exact.items() if j >= 0.6]
    found = sum(1 for k in strong if k in got)
    assert found >= 0.9 * len(strong)
    for k, est in got.items():
        j = exact.get(k, 0.0)
        assert j >= 0.3 and abs(est - j) <= 0.1, (k, est, j)


# The stored tables hold few strongly overlapping lenders; these runs mostly
# check that nothing below the threshold is reported. The built test below
# checks recall.
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pairs_against_exact_similarity(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    links = duckdb_result(d, "SELECT loan_id, lender_id FROM loan_lenders")
    exact = exact_pairs(zip(links.loan_id, links.lender_id))
    got = {(r["lender_a"], r["lender_b"]): r["est_jaccard"] for r in jobs.lender_similarity_minhash(spark, d).collect()}
    check(got, exact)


def test_built_overlaps(spark):
    # Made-up links: a group of lenders sharing most loans, near and far copies,
    # a lender below the size floor and handles differing only in case.
    rows = []
    base = list(range(100, 120))
    for i in range(6):
        rows += [(loan, f"team{i}") for loan in base if loan % 6 != i]
    rows += [(loan, "Team0") for loan in base[:10]] + [(loan, "far") for loan in range(500, 520)]
    rows += [(loan, "half") for loan in base[:10] + list(range(900, 910))]
    rows += [(1, "tiny"), (2, "tiny")] + rows[:5]
    links = spark.createDataFrame(rows, "loan_id bigint, lender_id string").repartition(3)
    got = {(r["lender_a"], r["lender_b"]): r["est_jaccard"] for r in similarity.lender_similarity(links).collect()}
    exact = exact_pairs(rows)
    assert sum(j >= 0.6 for j in exact.values()) >= 10
    check(got, exact)
    assert all("tiny" not in k for k in got)
    assert ("team0", "team1") in got


def test_random_families(spark):
    rng = random.Random(11)
    # Made-up lenders: families copying a base loan set with a few changes, plus noise.
    rows = []
    for fam in range(12):
        base = rng.sample(range(fam * 1000, fam * 1000 + 400), rng.randint(6, 40))
        for member in range(rng.randint(2, 5)):
            kept = [x for x in base if rng.random() > 0.15]
            extra = rng.sample(range(50_000, 60_000), rng.randint(0, 3))
            rows += [(x, f"f{fam}m{member}") for x in set(kept + extra)]
    for n in range(40):
        rows += [(x, f"noise{n}") for x in rng.sample(range(70_000, 70_300), rng.randint(5, 15))]
    links = spark.createDataFrame(rows, "loan_id bigint, lender_id string").repartition(4)
    exact = exact_pairs(rows)
    assert sum(j >= 0.6 for j in exact.values()) >= 20
    got = {(r["lender_a"], r["lender_b"]): r["est_jaccard"] for r in similarity.lender_similarity(links).collect()}
    check(got, exact)
