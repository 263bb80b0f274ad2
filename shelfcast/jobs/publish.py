"""Publish the SQL tables used by BI tools."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from shelfcast.functions.measures import finite_or_null, sum_or_zero
from shelfcast.jobs.clean import CLEAN_SALES
from shelfcast.jobs.forecast import SERIES_FORECAST
from shelfcast.jobs.io import read_sales
from shelfcast.jobs.steps import run_concurrently
from shelfcast.operators.inventory import monthly_kpi_cube
from shelfcast.sources.catalog import publish_table
from shelfcast.sources.csv import read_table_csv, write_csv
from shelfcast.sources.files import join_path

CUBE_TABLE = "monthly_kpis"

# Maps each SQL table to its source CSV and the column summed for its control totals.
BI_TABLES = {
    "inventory_clean": (f"{CLEAN_SALES}.csv", "units_sold"),
    "forecast": (f"{SERIES_FORECAST}.csv", "forecast"),
}


def save_for_bi(sales_df: DataFrame, forecasts_df: DataFrame, csv_dir: str) -> None:
    """Write tables from other systems under the file names that the clean and forecast jobs use."""
    write_tasks = [
        partial(write_csv, df, join_path(csv_dir, file_name))
        for df, (file_name, _) in zip((sales_df, forecasts_df), BI_TABLES.values())
    ]
    run_concurrently(sales_df.sparkSession, *write_tasks)


def publish_bi_tables(
    spark: SparkSession,
    csv_dir: str,
    database: str | None = None,
    tables_dir: str | None = None,
) -> DataFrame:
    """Overwrite the SQL tables inventory_clean and forecast with the saved CSV outputs.

    ``database`` is a JDBC URL or a Spark catalog database, and defaults to the current database.
    Catalog tables are stored under ``tables_dir`` if given, otherwise in the warehouse. Empty
    strings and non-finite numbers are written as null. Returns control totals per store and
    category, read back from the published tables.
    """
    jdbc_url = database if database and database.startswith("jdbc:") else None
    if database and not jdbc_url:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})

    def publish(table: str) -> DataFrame:
        file_name, measure = BI_TABLES[table]
        df = read_table_csv(spark, join_path(csv_dir, file_name))
        finite_cols = {
            name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"
        }
        qualified_name = f"{database}.{table}" if database and not jdbc_url else table
        location = tables_dir and join_path(tables_dir, table)
        published_df = publish_table(
            df.withColumns(finite_cols), qualified_name, location, jdbc_url
        )
        return _control_totals(published_df, table, measure)

    totals_dfs = run_concurrently(
        spark, *(partial(publish, table) for table in BI_TABLES)
    )
    return reduce(DataFrame.unionByName, totals_dfs)


def publish_kpi_cube(
    spark: SparkSession,
    source: str,
    table: str = CUBE_TABLE,
    tables_dir: str | None = None,
) -> DataFrame:
    """Overwrite a SQL table with the KPIs by month, region and category, including subtotals."""
    cube_df = monthly_kpi_cube(read_sales(spark, source))
    return publish_table(cube_df, table, tables_dir and join_path(tables_dir, table))


def _control_totals(df: DataFrame, table: str, measure: str) -> DataFrame:
    return df.groupBy(lit(table).alias("table_name"), "store_id", "category").agg(
        count("*").alias("row_count"),
        F.min("date").cast("date").alias("first_date"),
        F.max("date").cast("date").alias("last_date"),
        sum_or_zero(measure).cast("double").alias("total"),
    )
