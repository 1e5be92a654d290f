"""Daily funded counts by event time: lateness limit, duplicates, restarts."""

import datetime as dt
import json
import tempfile

from lendscope.schemas import PAGES
from lendscope.streaming import series
from lendscope.streaming.sources import stream_folder


def _page(page_id, records):
    # Made-up loan records for the test.
    body = json.dumps({"loans": records})
    return (page_id, dt.datetime(2015, 3, 1), "loans/page", body)


def _rec(loan_id, day, amount=100, status="funded"):
    return {"id": loan_id, "status": status, "funded_amount": amount, "funded_date": f"2015-01-{day:02d}T12:00:00Z"}


def _run(spark, work):
    series.daily_funded_event_time(
        stream_folder(spark, f"{work}/pages/*", PAGES), f"{work}/daily", f"{work}/ck", lateness="7 days"
    ).awaitTermination()
    rows = spark.read.schema("day date, funded_loans bigint, funded_amount bigint").parquet(f"{work}/daily")
    return {r["day"].day: (r["funded_loans"], r["funded_amount"]) for r in rows.collect()}


def test_lateness_limit_and_duplicates(spark):
    work = tempfile.mkdtemp(prefix="event-time-")
    first = [_page(1, [_rec(i, i) for i in range(1, 11)]), _page(2, [_rec(i, i) for i in range(11, 21)] + [_rec(3, 3)])]
    first.append(_page(3, [_rec(99, 4, status="expired"), {"id": 98, "status": "funded"}, "not a record"]))
    spark.createDataFrame(first, PAGES).coalesce(1).write.parquet(f"{work}/pages/a")
    after_first = _run(spark, work)
    # The watermark trails the latest funding (20th, noon) by 7 days: days
    # before the 13th are final; later days wait for more data.
    assert set(after_first) == set(range(1, 13))
    assert after_first[3] == (1, 100)

    late = [_page(4, [_rec(200, 5, 50), _rec(201, 15, 70), _rec(202, 31)])]
    spark.createDataFrame(late, PAGES).coalesce(1).write.parquet(f"{work}/pages/b")
    final = _run(spark, work)
    # Day 5 had closed: its late loan is not counted. Day 15 was still open.
    assert final[5] == (1, 100)
    assert final[15] == (2, 170)
    assert set(final) == set(range(1, 21))
    assert all(final[d] == (1, 100) for d in range(1, 21) if d != 15)


def test_days_are_the_same_in_every_time_zone(spark):
    pages = [_page(1, [_rec(i, i) for i in range(1, 21)])]
    found = []
    for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        work = tempfile.mkdtemp(prefix="event-time-")
        spark.createDataFrame(pages, PAGES).coalesce(1).write.parquet(f"{work}/pages/a")
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found.append(_run(spark, work))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1] == found[2] and set(found[0]) == set(range(1, 13))
