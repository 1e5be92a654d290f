"""Day-level reports bound to a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.plans import daily, survival
from lendscope.sources.tables import read_table


def funded_trailing_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.funded_trailing_by_country(read_table(spark, data_dir, "loans"))


def loans_posted_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.loans_posted_daily(read_table(spark, data_dir, "loans"))


def fundraising_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.fundraising_backlog_daily(read_table(spark, data_dir, "loans"))


def daily_funding_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_funding_anomalies(read_table(spark, data_dir, "loans"))


def time_to_fund_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.time_to_fund_by_country(read_table(spark, data_dir, "loans"))


def loan_amount_rank_in_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.loan_amount_rank_in_country(read_table(spark, data_dir, "loans"))


def funding_survival_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.funding_survival_by_country(read_table(spark, data_dir, "loans"))
