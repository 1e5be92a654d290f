"""Partner reports bound to a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.plans import partner_lenders, partners
from lendscope.sources.tables import read_table


def expiry_rate_by_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    return partners.expiry_rate_by_partner(
        read_table(spark, data_dir, "loans"), read_table(spark, data_dir, "partners")
    )


def partner_country_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return partners.partner_country_concentration(read_table(spark, data_dir, "loans"))


def partner_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return partners.partner_portfolio_summary(
        read_table(spark, data_dir, "loans"), read_table(spark, data_dir, "partners")
    )


def unknown_partner_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return partners.unknown_partner_loans(
        read_table(spark, data_dir, "loans"), read_table(spark, data_dir, "partners")
    )


def new_lender_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return partner_lenders.new_lender_sources(
        read_table(spark, data_dir, "loans"), read_table(spark, data_dir, "loan_lenders")
    )


def partner_lender_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return partner_lenders.partner_lender_overlap(
        read_table(spark, data_dir, "loans"), read_table(spark, data_dir, "loan_lenders")
    )
