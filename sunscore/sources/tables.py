"""Typed Parquet tables of the radiometer network.

Each reader takes the folder that holds the tables and returns a lazy
DataFrame; filters and column picks made later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "stations",
    "deliveries",
    "irradiance_obs",
    "ratio_obs",
    "variability_obs",
    "raw_lines",
    "service_log",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table ``name`` from folder ``base`` (any Hadoop URI)."""
    return spark.read.parquet(table_path(base, name))


def read_irradiance(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "irradiance_obs")


def read_ratio(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ratio_obs")


def read_variability(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "variability_obs")


def read_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "deliveries")


def read_raw_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_lines")


def read_stations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stations")


def read_service_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "service_log")
