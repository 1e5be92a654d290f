"""CSV reports, the country-month pivot and the time-to-fund estimate."""

import csv
import glob
import tempfile

import pandas as pd
import pytest
from lendscope.jobs import loads as load_jobs
from lendscope.jobs import reports
from lendscope.sinks.csv import write_report_csv
from lendscope.sources.tables import read_table
from lendscope.jobs import streams
from lendscope.plans import loads as load_plans
from lendscope.schemas import LOAN_COLUMNS


def _read_csv(path):
    (f,) = glob.glob(f"{path}/*.csv")
    with open(f, newline="", encoding="utf-8") as fh:
        return fh.read()


def test_csv_quoting_and_plain_decimals(spark):
    # Made-up report rows with awkward text and tiny fractions.
    rows = [
        ("Cote d'Ivoire, West", 0.0000055, 1, ' padded "quoted" '),
        ("line\nbreak", 1e-12, None, None),
        ("plain", 123.5, 3, ""),
    ]
    df = spark.createDataFrame(rows, "name string, share double, n int, note string")
    out = tempfile.mkdtemp(prefix="csv-") + "/r"
    write_report_csv(df, out)
    text = _read_csv(out)
    assert "E-" not in text and "e-" not in text
    parsed = list(csv.reader(text.splitlines(keepends=True)))
    assert parsed[0] == ["name", "share", "n", "note"]
    assert parsed[1][0] == "Cote d'Ivoire, West" and parsed[1][3] == ' padded "quoted" '
    assert float(parsed[1][1]) == pytest.approx(0.0000055, abs=1e-18)
    assert parsed[2][0] == "line\nbreak" and parsed[2][2] == "" and parsed[2][3] == ""
    assert '"Cote d\'Ivoire, West"' in text
    assert '" padded ""quoted"" "' in text


def test_export_counts_match_reports(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r["report"]: r["rows"] for r in load_jobs.export_reports_csv(spark, d).collect()}
    want = {name: build(spark, d).count() for name, build in {
        "funded_loans_trailing": reports.funded_loans_trailing,
        "new_lenders_trailing": reports.new_lenders_trailing,
        "monthly_active_lenders": reports.monthly_active_lenders,
        "volume_by_country": reports.volume_by_country,
        "volume_by_partner": reports.volume_by_partner,
    }.items()}
    assert got == want


def _rank_ok(values, v, p):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    slack = max(1.0, 0.01 * n)
    return lo - slack <= p * n <= hi + slack


def test_stream_jobs_equal_batch_loads(spark, data_root):
    d = f"{data_root}/odd"
    pages = read_table(spark, d, "loan_pages")
    got = {tuple(r) for r in streams.ingest_loan_pages_stream(spark, d).collect()}
    assert got == {tuple(r) for r in load_plans.latest_page_records(pages).select(*LOAN_COLUMNS).collect()}
    added, _ = load_plans.load_links(read_table(spark, d, "lender_snapshot"), read_table(spark, d, "loan_lenders"))
    assert {tuple(r) for r in streams.ingest_lender_snapshot_stream(spark, d).collect()} == {tuple(r) for r in added.collect()}


def test_csv_fixture_line(spark):
    # A made-up report row: a name with a comma and quotes, a tiny share.
    df = spark.createDataFrame([("N/A, x \"y\"", 0.0000055)], "name string, share double")
    out = tempfile.mkdtemp(prefix="csv-line-") + "/r"
    write_report_csv(df, out)
    assert _read_csv(out).splitlines() == ["name,share", '"N/A, x ""y""",0.00000550000000000000']


def test_csv_keeps_the_order_of_a_sorted_report(spark):
    report = spark.range(5000).repartition(7).orderBy("id", ascending=False)
    out = tempfile.mkdtemp(prefix="csv-order-") + "/r"
    write_report_csv(report, out)
    assert _read_csv(out).splitlines() == ["id", *map(str, reversed(range(5000)))]
