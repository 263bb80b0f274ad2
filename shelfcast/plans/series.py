"""Queries that list, sort, select and audit the series in the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import explore
from shelfcast.operators import pairing, series
from shelfcast.schema import (
    COUNT_COLUMNS,
    DIMENSION_COLUMNS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
)
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import read_sales_and_plans, store_days, table_path

TRIAL_SERIES_LIMIT = 20


def sort_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and number all records by store, product and date, and write them in that order."""
    source_path = table_path(data_dir, "store_days")
    sorted_sales = explore.sort_sales(
        spark, source_path, create_scratch_folder(spark, "sorted")
    )
    return sorted_sales.select("row_id", "position", *SERIES_DAY_KEYS, *COUNT_COLUMNS)


def store_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stores and their products in sorted order, for selecting a series."""
    return series.list_stores_and_products(store_days(spark, data_dir))


def series_with_enough_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of series with enough history to forecast."""
    sales = store_days(spark, data_dir).select(
        "row_id", "date", *SERIES_KEYS, "units_sold"
    )
    return series.filter_by_min_history(sales)


def first_series_trial(
    spark: SparkSession, data_dir: str, limit: int | None = TRIAL_SERIES_LIMIT
) -> DataFrame:
    """Select the first ``limit`` series by key for a trial run, then drop any that are too short."""
    trial_sales = series.select_first_series(
        store_days(spark, data_dir), limit, series.MIN_POINTS
    )
    return trial_sales.select(
        "row_id", "series_position", *SERIES_DAY_KEYS, "units_sold"
    )


def first_row_series_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and planned demand for the first record's series, as a spot check."""
    sales, plans = read_sales_and_plans(spark, data_dir)
    chart_data = pairing.attach_forecast(series.sample_series(sales, ["row_id"]), plans)
    return chart_data.select(
        "row_id", "forecast_id", *SERIES_DAY_KEYS, "units_sold", "forecast"
    )


def carry_first_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the category and region of each series' earliest record to all its records."""
    sales = store_days(spark, data_dir).select(
        "row_id", "date", *SERIES_KEYS, *DIMENSION_COLUMNS
    )
    return series.propagate_first_attributes(sales)


def series_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, conflicting, missing and null dates per series, and flag fittable series."""
    return series.audit_grain(store_days(spark, data_dir))


def fill_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row per series and calendar day, so row counts equal day counts."""
    return series.fill_calendar_gaps(store_days(spark, data_dir))
