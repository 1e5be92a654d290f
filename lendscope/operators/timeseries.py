"""Calendar and trailing-window operators.

A calendar is generated from a one-row aggregate (its end date) with
``sequence`` + ``explode``; the end date never travels through the Spark
driver. Everything after the daily aggregate has one row per calendar day
(a few thousand rows for twenty years), so the trailing window's single
ordered partition is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.dates import day


def calendar(
    end: DataFrame,
    start: str,
    step: str = "1 day",
    end_col: str = "end",
    out_col: str = "date",
) -> DataFrame:
    """One row per step from ``start`` to the single value in ``end``.

    ``end`` is a one-row DataFrame (an aggregate). No rows when that value is
    NULL or before ``start``.
    """
    start_col = day(start)
    return end.where(F.col(end_col).isNotNull() & (F.col(end_col) >= start_col)).select(
        F.explode(
            F.sequence(start_col, F.col(end_col).cast("date"), F.expr(f"interval {step}"))
        ).alias(out_col)
    )


def latest(df: DataFrame, col: str, alias: str = "end") -> DataFrame:
    """One-row DataFrame with the latest non-NULL value of ``col`` (NULL if none)."""
    return df.agg(F.max(col).alias(alias))


def fill_days(
    daily: DataFrame,
    day_key: str,
    measures: Sequence[str],
    start: str,
    date_col: str = "date",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Gap-free days from ``start`` to the last day of ``daily`` (per
    partition), with the measures on days present and NULL on the rest.

    Built from ``daily`` alone: each row covers the days up to the next
    present day (``lead``), and the first row also the days back to
    ``start``. Unlike a calendar joined back to the totals, ``daily`` is used
    once, so the work that produced it runs once. No rows when every day is
    before ``start``.
    """
    start_col = day(start)
    w = Window.partitionBy(*partition_by).orderBy(day_key)
    d = F.col(day_key)
    spans = daily.where(d >= start_col).select(
        *partition_by,
        d.alias("_d"),
        *measures,
        F.when(F.lag(d).over(w).isNull(), start_col).otherwise(d).alias("_lo"),
        F.coalesce(F.date_sub(F.lead(d).over(w), 1), d).alias("_hi"),
    )
    days = spans.select(
        *partition_by, "_d", *measures, F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 day"))).alias(date_col)
    )
    on_day = F.col(date_col) == F.col("_d")
    return days.select(
        *partition_by, date_col, *[F.when(on_day, F.col(m)).alias(m) for m in measures]
    )


def trailing_series(
    daily: DataFrame,
    day_key: str,
    measures: Sequence[str],
    window_days: int,
    start: str,
    date_col: str = "date",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Sums of the measures over each day and the ``window_days - 1`` before
    it, on a gap-free calendar from ``start`` to the last day (per partition).

    Rows are calendar days, so ``rowsBetween(-(n-1), 0)`` is exactly the
    trailing range; days with nothing in range stay NULL, and the window
    never reaches before ``start``.
    """
    days = fill_days(daily, day_key, measures, start, date_col, partition_by)
    w = (Window.partitionBy(*partition_by) if partition_by else Window).orderBy(date_col).rowsBetween(
        -(window_days - 1), 0
    )
    return days.select(*partition_by, date_col, *[F.sum(m).over(w).alias(m) for m in measures])
