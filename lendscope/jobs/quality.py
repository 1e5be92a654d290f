"""Data-quality checks and record reports bound to a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.plans import quality, records
from lendscope.session import new_work_dir
from lendscope.sinks.tables import write_table
from lendscope.sources.tables import read_table


def validate_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the violations table to a fresh folder under the checkpoint root and returns it."""
    violations = quality.validate_loans(
        read_table(spark, data_dir, "loans"), read_table(spark, data_dir, "partners")
    )
    return write_table(violations, f"{new_work_dir(spark, 'loan-violations')}/violations")


def orphan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_links(
        read_table(spark, data_dir, "loan_lenders"), read_table(spark, data_dir, "loans")
    )


def missing_loan_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_loan_id_ranges(read_table(spark, data_dir, "loans"))


def lender_count_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.lender_count_mismatch(
        read_table(spark, data_dir, "loans"), read_table(spark, data_dir, "loan_lenders")
    )


def lender_id_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.lender_id_case_collisions(read_table(spark, data_dir, "loan_lenders"))


def partner_name_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.partner_name_duplicates(read_table(spark, data_dir, "partners"))


def api_response_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.api_response_drift(read_table(spark, data_dir, "loans"))


def api_response_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.api_response_key_inventory(read_table(spark, data_dir, "loans"))


def loan_tags_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.loan_tags_by_year(read_table(spark, data_dir, "loans"))


def loan_description_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.loan_description_languages(read_table(spark, data_dir, "loans"))
