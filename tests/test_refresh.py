"""The in-place refresh of monthly active lenders equals a full recount."""

import pytest

from lendscope.jobs import loads as jobs
from lendscope.plans import refresh, reports
from lendscope.sources.tables import read_paths, read_table

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_refresh_equals_full_recount(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = jobs.monthly_active_lenders_incremental(spark, d)
    run = got.inputFiles()[0].rsplit("/report_refreshed", 1)[0]
    loans = read_table(spark, d, "loans")
    links = read_paths(spark, [f"{d}/loan_lenders.parquet", f"{run}/loan_lenders"])
    want = [tuple(r) for r in reports.monthly_active_lenders(loans, links).collect()]
    assert [tuple(r) for r in got.collect()] == want
    before = [tuple(r) for r in read_paths(spark, [f"{run}/report"]).orderBy("month").collect()]
    changed = {m for (m, n), (_, k) in zip(want, before) if n != k}
    touched = {r["month"] for r in read_paths(spark, [f"{run}/new_lender_months"]).collect()}
    assert changed <= touched
    pairs = read_paths(spark, [f"{run}/lender_months"])
    assert pairs.count() == pairs.distinct().count()


def test_refresh_reads_only_touched_months(spark, data_root, capsys):
    d = f"{data_root}/sf0.01"
    run = jobs.monthly_active_lenders_incremental(spark, d).inputFiles()[0].rsplit("/report_refreshed", 1)[0]
    added = refresh.lender_months(read_paths(spark, [f"{run}/loan_lenders"]), read_table(spark, d, "loans"))
    plan = refresh.new_lender_months(added, read_paths(spark, [f"{run}/lender_months"]))
    plan.explain(mode="formatted")
    assert "dynamicpruning" in capsys.readouterr().out.lower()
