"""Reading the stored tables from a folder of Parquet data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope import schemas

STORED = {
    "loans": schemas.LOANS,
    "partners": schemas.PARTNERS,
    "loan_lenders": schemas.LOAN_LENDERS,
    "loan_pages": schemas.PAGES,
    "partner_pages": schemas.PAGES,
    "lender_snapshot": schemas.LENDER_SNAPSHOT,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table (``<data_dir>/<name>.parquet``, file or folder).

    The table's declared schema is given to the reader, so no job runs to
    infer it from file footers, and a file with a drifted schema fails at
    the scan instead of silently changing types downstream. Column pruning
    and filters in later steps reach the Parquet scan, so a report that
    reads two columns of ``loans`` never reads ``api_response``.
    """
    return spark.read.schema(STORED[name]).parquet(table_path(data_dir, name))


def read_paths(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read one logical table stored as several Parquet locations.

    A load appends to its own folder; the table is the stored base plus that
    folder, so nothing is copied.
    """
    return spark.read.parquet(*paths)
