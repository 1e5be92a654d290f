"""Writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    Reading the result back makes the returned DataFrame independent of the
    input's lineage: later actions read the written files instead of
    recomputing the plan.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
