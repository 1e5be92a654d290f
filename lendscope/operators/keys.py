"""Joins on grouping keys where NULL is a group of its own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join two DataFrames on ``keys`` with ``<=>`` (NULL matches NULL).

    The result keeps the left key columns once, then the remaining columns of
    both sides. Spark plans a null-safe equi-join as a hash or sort-merge join
    on the keys, like a plain equi-join.
    """
    keys = list(keys)
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    renamed = right.select(
        *[F.col(k).alias(f"__rk_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__rk_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"__rk_{k}" for k in keys])
