"""Readers for the retail chain's Parquet tables, each a file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.schema import TABLES
from shelfcast.sources.files import join_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily sales and inventory reports."""
    return read_table(spark, data_dir, "store_days")


def read_sales_and_plans(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the daily reports and the corresponding planning system forecasts."""
    return store_days(spark, data_dir), read_table(spark, data_dir, "plan_forecasts")
