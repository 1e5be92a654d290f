"""Waiting times of loans against a plain Kaplan-Meier estimate."""

import datetime as dt
import json
import math
import random

from lendscope.plans.survival import funding_survival_by_country
from lendscope.schemas import LOANS


def plainly(rows):
    latest = max(r[2] for r in rows if r[2])
    waits = []
    for r in rows:
        planned = json.loads(r[10]).get("planned_expiration_date")
        waiting = r[8] in ("expired", "fundraising")
        end = r[4] if not waiting else planned and min(dt.datetime.fromisoformat(planned[:-1]), latest)
        if r[2] and end and end.date() >= r[2].date():
            waits.append((r[7], (end.date() - r[2].date()).days, waiting))
    found = []
    for country in {w[0] for w in waits}:
        own, left = [w for w in waits if w[0] == country], 1.0
        for day in sorted({d for _, d, waiting in own if not waiting}):
            at_risk, funded = sum(d >= day for _, d, _ in own), sum(d == day and not w for _, d, w in own)
            left *= 1 - funded / at_risk
            found.append((country, day, at_risk, funded, left))
    return sorted(found, key=str)


def test_random_loans(spark):
    draw = random.Random(2)
    start = dt.datetime(2015, 1, 1)

    def loan(k):
        # Made-up loans with few different days, so that there are ties.
        posted = draw.choice([None, *[start + dt.timedelta(hours=7 * h) for h in range(20)]])
        after = start + dt.timedelta(hours=draw.randrange(-24, 400))
        record = draw.choice([{}, {"planned_expiration_date": None}, *[{"planned_expiration_date": after.isoformat() + "Z"}] * 4])
        status = draw.choice(["funded", "paid", None, "Expired", "expired", "fundraising"])
        return (k, None, posted, 1, draw.choice([None, after, after]), 1, 1, draw.choice("AB") if k % 5 else None, status, None, json.dumps(record))

    rows = [loan(k) for k in range(400)]
    # A country where the last loan waiting is funded: the share falls to 0.
    rows += [(1000 + k, None, start, 1, start + dt.timedelta(days=k // 2), 1, 1, "C", "funded", None, "{}") for k in range(4)]
    got = sorted(map(tuple, funding_survival_by_country(spark.createDataFrame(rows, LOANS)).collect()), key=str)
    want = plainly(rows)
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert all(math.isclose(g[4], w[4], abs_tol=1e-12) for g, w in zip(got, want, strict=True))
    assert [g[4] for g in got if g[0] == "C"] == [0.5, 0.0]
    assert funding_survival_by_country(spark.createDataFrame([], LOANS)).count() == 0
