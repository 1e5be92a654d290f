"""Joins with very frequent keys, and memory of Python workers."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with more than this share of all rows count as frequent; there are fewer than 1 / SHARE of them.
SHARE = 0.001


def join_by_key(rows: DataFrame, values: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` with the columns of ``values``, which has a row for each key and its number of rows ``n``.

    ``total`` is the number of ``rows``. The few frequent keys are sent to
    where their rows are, so no task gets all rows of one.
    """
    frequent = F.col("n") > SHARE * total
    few = F.broadcast(values.where(frequent).drop("n"))
    often = rows.join(few, key)
    return often.unionByName(
        rows.join(few.select(key), key, "left_anti").join(values.where(~frequent).drop("n"), key)
    )


def frees_memory(run: Callable) -> Callable:
    """``run``, a function over Arrow batches, with what it has freed given back to the system at its end.

    Workers are used again by later stages, whose memory would come on top.
    """

    def wrapped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return wrapped
