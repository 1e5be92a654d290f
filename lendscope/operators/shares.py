"""Group measures as fractions of their totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share(part: Column | str, total: Column | str) -> Column:
    """part / total as a double; NULL when the total is 0 or NULL."""
    p = F.col(part) if isinstance(part, str) else part
    t = F.col(total) if isinstance(total, str) else total
    return F.try_divide(p.cast("double"), t.cast("double"))


def with_shares(
    groups: DataFrame,
    measures: dict[str, str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``out = measure / sum(measure)`` for each ``{out: measure}``.

    The total is a window over the (already aggregated) groups, optionally
    within ``within`` keys, so no cross join or second scan is needed. The
    input has one row per group, which bounds the window's partition.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    return groups.select(
        "*",
        *[share(F.col(m), F.sum(m).over(w)).alias(out) for out, m in measures.items()],
    )
