"""The five lending reports, bound to a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.plans import reports
from lendscope.sources.tables import read_table


def funded_loans_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.funded_loans_trailing(read_table(spark, data_dir, "loans"))


def new_lenders_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.new_lenders_trailing(
        read_table(spark, data_dir, "loans"), read_table(spark, data_dir, "loan_lenders")
    )


def monthly_active_lenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_active_lenders(
        read_table(spark, data_dir, "loans"), read_table(spark, data_dir, "loan_lenders")
    )


def volume_by_country(
    spark: SparkSession, data_dir: str, lo: str = reports.PERIOD_START, hi: str = reports.PERIOD_END
) -> DataFrame:
    """Funded volume per country for loans funded from ``lo`` to ``hi``, both included."""
    return reports.volume_by_country(read_table(spark, data_dir, "loans"), lo, hi)


def volume_by_partner(
    spark: SparkSession, data_dir: str, lo: str = reports.PERIOD_START, hi: str = reports.PERIOD_END
) -> DataFrame:
    """Funded volume per partner and country for loans funded from ``lo`` to ``hi``, both included."""
    return reports.volume_by_partner(
        read_table(spark, data_dir, "loans"), read_table(spark, data_dir, "partners"), lo, hi
    )
