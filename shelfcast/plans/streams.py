"""Streaming jobs, each run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.streaming import reports
from shelfcast.streaming.forecast_error import forecast_error
from shelfcast.streaming.reorder_state import reorder_state
from shelfcast.streaming.runner import StreamRun


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append feed lines to the clean sales table with exactly-once semantics."""
    return reports.clean_feed(_create_stream_run(spark, data_dir))


def stream_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, units sold and late record count per date and category."""
    return reports.daily_units(_create_stream_run(spark, data_dir))


def stream_rolling_week_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's units sold and stockout rate over sliding seven-day windows."""
    return reports.rolling_week_units(_create_stream_run(spark, data_dir))


def stream_latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current stock position of each series."""
    return reports.latest_stock(_create_stream_run(spark, data_dir))


def stream_stockout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per series and day on which demand exceeded stock."""
    return reports.stockout_alerts(_create_stream_run(spark, data_dir))


def stream_region_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regional stockout and overstock KPIs, using a threshold updated by every record."""
    return reports.region_kpis(_create_stream_run(spark, data_dir))


def stream_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily forecast error from separate sales and plan streams."""
    return forecast_error(_create_stream_run(spark, data_dir))


def stream_reorder_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each series' stock, open order and costs under the default policy as records arrive."""
    return reorder_state(_create_stream_run(spark, data_dir))


def _create_stream_run(spark: SparkSession, data_dir: str) -> StreamRun:
    return StreamRun(spark, data_dir, create_scratch_folder(spark, "stream"))
