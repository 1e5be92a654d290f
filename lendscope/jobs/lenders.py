"""Lender reports bound to a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.plans import communities, lenders, similarity
from lendscope.session import checkpoint_root
from lendscope.sources.tables import read_table


def _loans_links(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "loans"), read_table(spark, data_dir, "loan_lenders")


def lender_first_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return lenders.lender_first_loans(*_loans_links(spark, data_dir))


def lender_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return lenders.lender_churn(*_loans_links(spark, data_dir))


def lender_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return lenders.lender_cohort_retention(*_loans_links(spark, data_dir))


def new_vs_returning_lenders_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return lenders.new_vs_returning_lenders_monthly(*_loans_links(spark, data_dir))


def top_lenders_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return lenders.top_lenders_by_year(*_loans_links(spark, data_dir))


def lender_active_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return lenders.lender_active_spells(*_loans_links(spark, data_dir))


def loans_per_lender_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return lenders.loans_per_lender_histogram(read_table(spark, data_dir, "loan_lenders"))


def country_lender_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return lenders.country_lender_reach(*_loans_links(spark, data_dir))


def partner_lender_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return lenders.partner_lender_reach(
        *_loans_links(spark, data_dir), read_table(spark, data_dir, "partners")
    )


def lender_partner_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return lenders.lender_partner_affinity(*_loans_links(spark, data_dir))


def lender_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return lenders.lender_two_hop_reach(read_table(spark, data_dir, "loan_lenders"))


def co_lending_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return lenders.co_lending_pairs(read_table(spark, data_dir, "loan_lenders"))


def lender_loan_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lender communities through shared loans (connected components)."""
    checkpoint_root(spark)
    return communities.lender_components(read_table(spark, data_dir, "loan_lenders"))


def lender_similarity_minhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of lenders whose loan sets overlap strongly (Jaccard >= 0.5)."""
    return similarity.lender_similarity(read_table(spark, data_dir, "loan_lenders"))
