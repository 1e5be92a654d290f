"""Batch-keyed logs: idempotent sinks for ``foreachBatch``.

Each micro-batch writes its rows to ``<log>/batch=<id>``, replacing whatever
an earlier attempt of the same batch left there. Structured Streaming replays
a batch whose commit was not recorded (a lost executor, a killed driver), so
a replay overwrites rather than duplicates, and readers that look only at
batches before the current one see a consistent past. The logs are plain
Parquet, partitioned by batch, so filtering on ``batch`` prunes folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"


def write_batch(df: DataFrame, log_path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a prior attempt."""
    df.write.mode("overwrite").parquet(f"{log_path}/{BATCH}={batch_id}")


def init_log(spark: SparkSession, log_path: str, schema: T.StructType) -> None:
    """Make the log readable before the first batch: an empty batch ``-1``."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{log_path}/{BATCH}=-1")


def read_log(spark: SparkSession, log_path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All logged rows with their ``batch``; only batches ``< before`` when given."""
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    rows = spark.read.schema(full).parquet(log_path)
    if before is not None:
        rows = rows.where(F.col(BATCH) < F.lit(before))
    return rows.where(F.col(BATCH) >= 0)
