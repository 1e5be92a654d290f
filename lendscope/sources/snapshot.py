"""The loan-lender link snapshot: a JSON array of ``{"loan_id", "lender_ids"}``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions import json as J
from lendscope.sources.json_array import read_json_array


def snapshot_records(snapshot: DataFrame) -> DataFrame:
    """Typed records from ``(pos, record)`` rows: ``pos``, ``loan_id`` and
    ``lender_ids`` (NULL when absent or JSON null).

    A record that is not valid JSON fails the job that reads it
    (``raise_error`` inside the plan, so no separate validation pass).
    """
    v = J.parse_strict("record")
    checked = F.when(
        v.isNull(),
        F.raise_error(F.concat(F.lit("unparsable snapshot record at pos "), F.col("pos").cast("string"))),
    ).otherwise(v)
    return J.keep_last_of_repeated_keys(snapshot).select("pos", checked.alias("_v")).select(
        "pos",
        J.field(F.col("_v"), "$.loan_id", "bigint").alias("loan_id"),
        F.try_variant_get("_v", "$.lender_ids", "array<string>").alias("lender_ids"),
    )


def read_snapshot_file(spark: SparkSession, path: str) -> DataFrame:
    """Read snapshot files, each one JSON array, into ``(pos, loan_id, lender_ids)``.

    ``pos`` orders records by file name, then by position. A file that is cut
    off or holds a malformed record fails the job that reads it.
    """
    return snapshot_records(read_json_array(spark, path))
