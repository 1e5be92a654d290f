"""Snapshot files (one JSON array each) read into ordered records."""

import json
import os
import tempfile

import pytest

from lendscope.plans import loads
from lendscope.sources.snapshot import read_snapshot_file


def _write(folder, name, records, pad=0):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(json.dumps(records) + " " * pad)


def test_records_ordered_by_file_then_position(spark):
    folder = tempfile.mkdtemp(prefix="snapshot-")
    # Made-up snapshot records; the second file is much larger than the first.
    _write(folder, "part-1.json", [{"loan_id": 1, "lender_ids": ["a", "b"]}, {"loan_id": 2, "lender_ids": None}])
    big = [{"loan_id": 10 + i, "lender_ids": [f"h{i}"]} for i in range(500)] + [{"loan_id": 1, "lender_ids": ["b"]}]
    _write(folder, "part-2.json", big)
    _write(folder, "part-3.json", [{"loan_id": 1, "lender_ids": ["c"]}, {"lender_ids": ["d"]}])
    rows = read_snapshot_file(spark, folder).orderBy("pos").collect()
    assert [(r["loan_id"], r["lender_ids"]) for r in rows] == [
        (1, ["a", "b"]), (2, None), *[(10 + i, [f"h{i}"]) for i in range(500)], (1, ["b"]), (1, ["c"]), (None, ["d"])
    ]
    records = read_snapshot_file(spark, folder)
    snapshot = records.selectExpr("pos", "to_json(named_struct('loan_id', loan_id, 'lender_ids', lender_ids)) AS record")
    stored = spark.createDataFrame([], "loan_id bigint, lender_id string")
    added, rejected = loads.load_links(snapshot, stored)
    assert sorted((r["loan_id"], r["lender_id"]) for r in added.collect() if r["loan_id"] == 1) == [(1, "a"), (1, "b"), (1, "c")]
    assert {(r["loan_id"], r["reason"]) for r in rejected.collect()} == {(1, "conflict"), (None, "null_key")}


def test_malformed_file_fails(spark):
    folder = tempfile.mkdtemp(prefix="snapshot-bad-")
    with open(os.path.join(folder, "part-1.json"), "w", encoding="utf-8") as f:
        f.write('[{"loan_id": 1, "lender_ids": ["a"]}, {"loan_id": 2, "lender_')
    with pytest.raises(Exception):
        read_snapshot_file(spark, folder).collect()
