"""Stored tables and landing folders as streaming sources.

A file stream source watches a folder: every new Parquet file is one unit of
input, taken in arrival order and recorded in the query's checkpoint, so a
restarted query never reads a file twice. ``max_files_per_trigger`` bounds a
micro-batch, which keeps per-batch work (and any per-batch persist) bounded
however large the backlog is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendscope.sources.tables import STORED


def stream_folder(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream one stored table, ``<data_dir>/<name>.parquet``.

    The table may be a single file or a folder of files. The file source only
    watches folders, so the table is named with a glob that matches exactly
    it (``[.]`` is a literal dot): a single file is then one input, and a
    folder's files are picked up as they land.
    """
    glob = f"{data_dir.rstrip('/')}/{name}[.]parquet"
    return stream_folder(spark, glob, STORED[name], max_files_per_trigger)
