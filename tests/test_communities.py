"""Lender communities against union-find, including a long chain of loans."""

import random

import pytest

from helpers import duckdb_result
from lendscope.jobs import lenders as jobs
from lendscope.plans import communities


def union_find_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for loan, lender in pairs:
        a, b = find(("loan", loan)), find(("lender", lender))
        if a != b:
            parent[a] = b
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    out = {}
    for nodes in members.values():
        loans = [v for k, v in nodes if k == "loan"]
        lenders = [v for k, v in nodes if k == "lender"]
        for h in lenders:
            out[h] = (min(loans), len(lenders), len(loans))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    pairs = duckdb_result(d, "SELECT loan_id, lender_id FROM loan_lenders")
    want = union_find_components(zip(pairs.loan_id, pairs.lender_id))
    got = {r["lender_id"]: (r["component"], r["component_lenders"], r["component_loans"])
           for r in jobs.lender_loan_components(spark, d).collect()}
    assert got == want


def test_long_chain_and_row_order(spark):
    # Made-up links: a chain of 300 loans, each lender joining two neighbours,
    # plus a separate pair, given in a scrambled order.
    rows = [(i, f"h{i}") for i in range(300)] + [(i + 1, f"h{i}") for i in range(299)]
    rows += [(1000, "solo"), (1001, "solo")]
    rows = rows[::7] + [r for i, r in enumerate(rows) if i % 7]
    links = spark.createDataFrame(rows, "loan_id bigint, lender_id string").repartition(5)
    got = {r["lender_id"]: tuple(r)[1:] for r in communities.lender_components(links).collect()}
    assert got == union_find_components(rows)
    assert got["h0"] == (0, 300, 300)
    assert got["solo"] == (1000, 1, 2)


@pytest.mark.parametrize("order", ["falling", "random"])
def test_chains_in_hard_orders(spark, order):
    # Made-up links: 400 loans in a chain whose ids run 1, 400, 399, ..., 2 or at random.
    ids = [1, *range(400, 1, -1)]
    if order == "random":
        random.Random(5).shuffle(ids)
    rows = [(loan, f"h{i + k}") for i, loan in enumerate(ids) for k in (0, 1)]
    links = spark.createDataFrame(rows, "loan_id bigint, lender_id string")
    got = {r["lender_id"]: r["component"] for r in communities.lender_components(links).collect()}
    assert set(got.values()) == {1} and len(got) == 401
