"""Months restated after a refresh, against counting both versions of the table."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from lendscope.jobs import loads as load_jobs
from lendscope.plans import loads, refresh
from lendscope.schemas import LOANS
from lendscope.sources.tables import read_table


def month_counts(rows):
    """``{month: {id: amount}}`` of funded loans."""
    found = defaultdict(dict)
    for r in rows:
        day = r["posted_date"] if r["funded_date"] and r["funded_date"] < dt.datetime(2006, 4, 19) else r["funded_date"]
        if r["status"] == "funded" and day:
            found[day.date().replace(day=1)][r["id"]] = r["funded_amount"] or 0
    return found


def restated(before, after):
    old, new = month_counts(before), month_counts(after)
    return [
        (m, len(old[m]), len(new[m]), sum(old[m].values()), sum(new[m].values()), len(new[m].keys() - old[m].keys()), len(old[m].keys() - new[m].keys()))
        for m in sorted(old.keys() | new.keys())
    ]


def test_random_versions(spark):
    draw = random.Random(8)

    def loan(k):
        # Made-up loans; some were funded before 2006-04-19, which their posting day stands in for.
        at = draw.choice([None, dt.datetime(2005, 3, 1), dt.datetime(2015, draw.randrange(1, 5), 3), dt.datetime(2015, 1, 31, 23, 59)])
        status = draw.choice(["funded", "funded", "funded", "Funded", "expired", None])
        return (k, None, dt.datetime(2014, 12, draw.randrange(1, 32)), draw.choice([None, 25, 50]), at, 1, 50, None, status, None, "{}")

    stored = spark.createDataFrame([loan(k) for k in range(200)], LOANS)
    fresh = spark.createDataFrame([loan(k) for k in range(120, 260)], LOANS)
    got = list(map(tuple, refresh.monthly_restatement(stored, fresh).collect()))
    after = stored.join(fresh, "id", "left_anti").unionByName(fresh)
    assert got == restated(stored.collect(), after.collect())
    assert any(row[5] for row in got) and any(row[6] for row in got)
    assert refresh.monthly_restatement(stored, fresh.where("false")).where("funded_before != funded_after").count() == 0
    assert refresh.monthly_restatement(stored.where("false"), fresh.where("false")).count() == 0


def test_stored_tables(spark, sf001):
    got = list(map(tuple, load_jobs.monthly_restatement_after_refresh(spark, sf001).collect()))
    stored = read_table(spark, sf001, "loans")
    columns = [F.col(c) for c in ("id", "posted_date", "funded_date", "funded_amount", "status")]
    merged = loads.upsert_loans(read_table(spark, sf001, "loan_pages"), stored)
    assert got == restated(stored.select(*columns).collect(), merged.select(*columns).collect())
