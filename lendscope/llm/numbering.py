"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one group that a single task numbers, about.
ROWS_PER_BUCKET = 20_000


def number_rows(rows: DataFrame, group: str, spread: list[str], total: int, name: str) -> DataFrame:
    """``rows`` with ``name``: 0, 1, 2 ... within each value of ``group`` (never null).

    A group is numbered in buckets by a hash of the columns ``spread``, each
    starting after the buckets before it, so that a group with most of the
    ``total`` rows isn't gathered in one task.
    """
    buckets = max(1, total // ROWS_PER_BUCKET)
    keyed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*spread), F.lit(buckets)))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy(group, "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(group, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    )
    own = Window.partitionBy(group, "_bucket").orderBy(*spread)
    return (
        keyed.withColumn("_own", F.row_number().over(own) - 1)
        .join(starts, [group, "_bucket"])
        .withColumn(name, F.col("_start") + F.col("_own"))
        .drop("_bucket", "_own", "_start")
    )
