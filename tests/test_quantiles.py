"""Exact lower percentiles per group against sorting each group."""

import math
import random

import pytest

from lendscope.operators.quantiles import exact_lower_percentiles


@pytest.mark.parametrize("width", [0.5, 7, 10_000])
def test_against_sorted_groups(spark, width):
    rng = random.Random(7)
    # Made-up values: one group with most rows, a NULL group, ties and NULL values.
    rows = [("big", rng.randint(0, 500)) for _ in range(20_000)]
    rows += [(g, rng.choice([1.0, 2.0, 2.0, 3.5, None])) for g in ("a", None) for _ in range(57)]
    rows += [("one", 4.0)]
    df = spark.createDataFrame([(g, None if v is None else float(v)) for g, v in rows], "g string, v double")
    ps = {"p25": 0.25, "p50": 0.5, "p90": 0.9}
    got = {r["g"]: r for r in exact_lower_percentiles(df, ["g"], "v", ps, width=width).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(float(v))
    assert set(got) == set(groups)
    for g, vals in groups.items():
        vals.sort()
        assert got[g]["n"] == len(vals)
        assert math.isclose(got[g]["mean"], sum(vals) / len(vals))
        for out, p in ps.items():
            assert got[g][out] == vals[max(1, math.ceil(p * len(vals))) - 1], (g, out)
