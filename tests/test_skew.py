"""Reports on links with a very heavy lender and a very popular loan.

The folder is the sf0.01 tables plus made-up links: one handle on every
loan and on as many orphan loans (about a third of all links), and one
funded loan with 3,000 extra lenders. Every report with reference SQL must
still match it.
"""

import os
import shutil

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import TABLES, assert_same_rows, duckdb_result
from lendscope.jobs import lenders
from lendscope.plans.sql import SAME_RESULT, available, reference_sql
from test_communities import union_find_components
from test_reference_sql import job_named


@pytest.fixture(scope="module")
def skewed(data_root, tmp_path_factory):
    src = f"{data_root}/sf0.01"
    out = tmp_path_factory.mktemp("skewed")
    for t in TABLES:
        if t != "loan_lenders":
            shutil.copy(os.path.join(src, f"{t}.parquet"), out / f"{t}.parquet")
    loans = pd.read_parquet(os.path.join(src, "loans.parquet"))
    links = pd.read_parquet(os.path.join(src, "loan_lenders.parquet"))
    whale_loans = list(loans.id) + list(range(10_000_000, 10_000_000 + len(links) // 2))
    whale = pd.DataFrame({"loan_id": whale_loans, "lender_id": "whale"})
    popular = int(links[links.loan_id.isin(loans[loans.status == "funded"].id)].loan_id.value_counts().index[0])
    fans = pd.DataFrame({"loan_id": popular, "lender_id": [f"fan{i:04d}" for i in range(3000)]})
    skewed_links = pd.concat([links, whale, fans]).drop_duplicates()
    schema = pa.schema([("loan_id", pa.int64(), False), ("lender_id", pa.string(), False)])
    pq.write_table(pa.Table.from_pandas(skewed_links, schema=schema, preserve_index=False), out / "loan_lenders.parquet")
    assert (skewed_links.lender_id == "whale").mean() > 0.3
    return str(out)


@pytest.mark.parametrize("name", [n for n in available() if n not in SAME_RESULT])
def test_reports_match_sql_under_skew(spark, skewed, name):
    actual = job_named(name)(spark, skewed).toPandas()
    expected = duckdb_result(skewed, reference_sql(name))
    assert_same_rows(actual, expected)


def test_components_under_skew(spark, skewed):
    pairs = duckdb_result(skewed, "SELECT loan_id, lender_id FROM loan_lenders")
    want = union_find_components(zip(pairs.loan_id, pairs.lender_id))
    got = {r["lender_id"]: (r["component"], r["component_lenders"], r["component_loans"])
           for r in lenders.lender_loan_components(spark, skewed).collect()}
    assert got == want
