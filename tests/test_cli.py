"""The command-line runner lists the jobs and writes a report as CSV."""

import csv
import glob
import json
import tempfile

import pytest

from lendscope.__main__ import available_jobs, main


def test_list_names_every_job(capsys):
    main(["list"])
    printed = capsys.readouterr().out.splitlines()
    assert len(printed) == len(available_jobs())
    assert any(line.startswith("monthly_active_lenders") for line in printed)


def test_run_writes_csv_report(spark, data_root):
    out = tempfile.mkdtemp(prefix="cli-") + "/report"
    main(["run", "volume_by_country", f"{data_root}/sf0.01", "--output", out, "--format", "csv"])
    (path,) = glob.glob(f"{out}/*.csv")
    with open(path, newline="", encoding="utf-8") as f:
        rows = list(csv.reader(f))
    assert rows[0] == ["country", "funded_amount", "total", "average", "percent_of_funded_amount", "percent_of_total"]
    assert len(rows) > 1


def test_second_load_into_one_target_appends_nothing(spark, data_root):
    work = tempfile.mkdtemp(prefix="cli-load-")
    for run in ("first", "second"):
        main(["run", "load_loans", f"{data_root}/sf0.01", "--set", f"target={work}/loaded", "--output", f"{work}/{run}"])
    first = spark.read.parquet(f"{work}/first")
    assert first.count() > 0
    assert spark.read.parquet(f"{work}/second").count() == 0
    assert spark.read.parquet(f"{work}/loaded/loans").count() == first.count()


def test_load_of_a_snapshot_file(spark, data_root):
    work = tempfile.mkdtemp(prefix="cli-snapshot-")
    # Made-up records of loans that no table has; the second one repeats a link.
    records = [{"loan_id": -1, "lender_ids": ["a", "b"]}, {"loan_id": -1, "lender_ids": ["b", "c"]}]
    with open(f"{work}/links.json", "w", encoding="utf-8") as f:
        json.dump(records, f)
    for run in ("first", "second"):
        main(["run", "load_loan_lenders", f"{data_root}/sf0.01", "--set", f"file={work}/links.json",
              "--set", f"target={work}/loaded", "--output", f"{work}/{run}"])
    assert {tuple(r) for r in spark.read.parquet(f"{work}/first").collect()} == {(-1, "a"), (-1, "b")}
    # "c" comes only with a link that is there already.
    assert spark.read.parquet(f"{work}/second").count() == 0


def test_unknown_option_is_refused(data_root):
    with pytest.raises(SystemExit):
        main(["run", "load_loans", f"{data_root}/sf0.01", "--set", "stop=5"])
