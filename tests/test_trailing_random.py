"""Trailing sums on a gap-filled calendar, on random daily totals, against
a day-by-day computation."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lendscope.operators.timeseries import trailing_series

START = dt.date(2006, 6, 1)

days = st.integers(-40, 120).map(lambda k: START + dt.timedelta(days=k))
entries = st.lists(
    st.tuples(st.sampled_from(["x", "y", None]), days, st.one_of(st.none(), st.integers(0, 50))),
    max_size=25,
    unique_by=lambda t: (t[0], t[1]),
)


def expected(rows, window):
    out = []
    for key in {k for k, _, _ in rows}:
        mine = {d: v for k, d, v in rows if k == key}
        last = max(mine)
        if last < START:
            continue
        d = START
        while d <= last:
            vals = [mine[x] for x in mine if START <= x <= d and (d - x).days < window and mine[x] is not None]
            out.append((key, d, sum(vals) if vals else None))
            d += dt.timedelta(days=1)
    return sorted(out, key=lambda t: (t[0] is None, t[0] or "", t[1]))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=entries, window=st.sampled_from([1, 7, 28]))
def test_matches_day_by_day(spark, rows, window):
    # Made-up daily totals per key, with gaps and days before the calendar start.
    daily = spark.createDataFrame(rows, "k string, d date, v int")
    got = trailing_series(daily, "d", ["v"], window, START.isoformat(), partition_by=["k"]).collect()
    got = sorted((tuple(r) for r in got), key=lambda t: (t[0] is None, t[0] or "", t[1]))
    assert got == expected(rows, window)
