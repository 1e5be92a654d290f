"""Volume reports bound to a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.plans import volume
from lendscope.sources.tables import read_table


def volume_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.volume_by_country_year(read_table(spark, data_dir, "loans"))


def volume_by_partner_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.volume_by_partner_year(
        read_table(spark, data_dir, "loans"), read_table(spark, data_dir, "partners")
    )


def monthly_funded_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.monthly_funded_volume(read_table(spark, data_dir, "loans"))


def activity_volume_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.activity_volume_by_year(read_table(spark, data_dir, "loans"))


def country_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.country_yoy_growth(read_table(spark, data_dir, "loans"))


def funding_gap_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.funding_gap_by_country(read_table(spark, data_dir, "loans"))


def country_concentration_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.country_concentration_by_year(read_table(spark, data_dir, "loans"))


def top_partners_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.top_partners_by_year(
        read_table(spark, data_dir, "loans"), read_table(spark, data_dir, "partners")
    )


def volume_rollup_year_country_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.volume_rollup_year_country_partner(read_table(spark, data_dir, "loans"))


def sector_volume_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.sector_volume_by_country(read_table(spark, data_dir, "loans"))
