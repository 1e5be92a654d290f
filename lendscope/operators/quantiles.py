"""Exact and approximate order statistics per group, without gathering a group.

``percentile_disc`` and ``percentile`` keep every value of a group in one
aggregation buffer, and a window ranks a whole group in one task. With one
country holding a large share of the loans, both put that share on a single
task. ``exact_lower_percentiles`` instead counts values per bucket of a fixed
width, which combines before the shuffle, finds the bucket that holds each
wanted rank from the counts, and looks at single values in those buckets only.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators.keys import join_on_keys

DEFAULT_ACCURACY = 10_000


def _rank_for(n: Column, p: Fraction) -> Column:
    """1-based rank of the lower p-percentile: ceil(p * n), at least 1, exact in integers."""
    k = F.floor((n * F.lit(p.numerator) + F.lit(p.denominator - 1)) / F.lit(p.denominator))
    return F.greatest(k.cast("bigint"), F.lit(1).cast("bigint"))


def exact_lower_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: dict[str, Fraction | float | str],
    width: float,
) -> DataFrame:
    """Per group of ``keys``: ``n``, ``mean`` and, for each ``{out: p}``, the smallest
    value ``v`` with at least ``p`` of the group's non-NULL values ``<= v``.

    ``width`` is the size of a bucket. A group should span many buckets, yet few
    enough for one task to sum up their counts; it never changes the result.
    NULL keys form groups (matched null-safely); NULL values are ignored.
    """
    keys = list(keys)
    fracs = [Fraction(str(p)).limit_denominator(1_000_000) for p in percentiles.values()]
    values = df.where(F.col(value).isNotNull()).select(
        *keys, F.col(value).alias("_v"), F.floor(F.col(value) / F.lit(width)).alias("_b")
    )
    group = Window.partitionBy(*keys)
    buckets = (
        values.groupBy(*keys, "_b")
        .agg(F.count(F.lit(1)).alias("_c"), F.sum("_v").alias("_s"))
        .withColumn("_before", F.sum("_c").over(group.orderBy("_b")) - F.col("_c"))
        .withColumn("n", F.sum("_c").over(group))
        .withColumn("mean", F.sum("_s").over(group) / F.col("n"))
    )
    # The rank to look for inside the bucket; null in all other buckets.
    inside = [_rank_for(F.col("n"), p) - F.col("_before") for p in fracs]
    ranks = F.array(*[F.when((k >= 1) & (k <= F.col("_c")), k) for k in inside])
    wanted = buckets.select(*keys, "_b", "n", "mean", F.posexplode(ranks).alias("_p", "_k")).where("_k IS NOT NULL")
    # Equal values are counted first, so ties cost one row.
    ties = join_on_keys(values, wanted.select(*keys, "_b").distinct(), [*keys, "_b"]).groupBy(*keys, "_b", "_v").agg(
        F.count(F.lit(1)).alias("_c")
    )
    upto = ties.withColumn("_upto", F.sum("_c").over(Window.partitionBy(*keys, "_b").orderBy("_v")))
    found = join_on_keys(upto, wanted, [*keys, "_b"]).where(
        (F.col("_k") <= F.col("_upto")) & (F.col("_k") > F.col("_upto") - F.col("_c"))
    )
    return found.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.max("mean").alias("mean"),
        *[F.max(F.when(F.col("_p") == i, F.col("_v"))).alias(out) for i, out in enumerate(percentiles)],
    )


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: dict[str, float],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Per group: exact count ``n`` and sketch-based percentiles.

    ``percentile_approx`` is a partial aggregate (sketches merge across
    partitions), with rank error at most ``n / accuracy``.
    """
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.percentile_approx(value, p, accuracy).alias(out) for out, p in percentiles.items()],
        )
    )
