"""The link-load conflict rule on random small snapshots, against a
record-by-record fold in Python."""

import json

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from lendscope.plans import loads

handles = st.sampled_from(["a", "b", "c", "A", " a", "d"])
lists = st.one_of(st.none(), st.lists(st.one_of(handles, st.none()), max_size=4))
records = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 4)), lists), min_size=1, max_size=12)
stored = st.lists(st.tuples(st.integers(1, 4), handles), max_size=6, unique=True)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(recs=records, have=stored)
def test_rule_matches_fold(spark, recs, have):
    # Made-up snapshot records; positions are shuffled against input order.
    rows = [((37 * i) % 101, json.dumps({"loan_id": loan, "lender_ids": ids})) for i, (loan, ids) in enumerate(recs)]
    snapshot = spark.createDataFrame(rows, "pos bigint, record string")
    target = spark.createDataFrame(have, "loan_id bigint, lender_id string")
    added, rejected = loads.load_links(snapshot, target)
    want_added, want_rejects = brute.snapshot_fold(
        pd.DataFrame(rows, columns=["pos", "record"]), pd.DataFrame(have, columns=["loan_id", "lender_id"])
    )
    assert sorted(tuple(r) for r in added.collect()) == sorted(want_added)
    assert sorted(tuple(r) for r in rejected.collect()) == sorted(want_rejects, key=lambda t: t[0])
