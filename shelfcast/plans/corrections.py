"""Queries for sales, KPIs and forecasts after late-arriving corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from shelfcast.jobs import corrections
from shelfcast.schema import SERIES_KEYS
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import table_path


def merge_restated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per series and date after applying corrections and withdrawals."""
    return _apply_restatements(spark, data_dir, _write_sales(spark, data_dir))


def refresh_kpis_after_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected KPIs per series, along with the previous total sales and overstock rate."""
    folder = _write_sales(spark, data_dir)
    previous_kpis = corrections.refresh_kpis(spark, folder)
    _apply_restatements(spark, data_dir, folder)
    previous_cols = [
        col(name).alias(f"previous_{name}")
        for name in ("total_sales", "overstock_rate")
    ]
    current_kpis = corrections.refresh_kpis(spark, folder)
    return current_kpis.join(
        previous_kpis.select(*SERIES_KEYS, *previous_cols), SERIES_KEYS, "left"
    )


def refit_restated_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored forecasts after refitting only the corrected series."""
    folder = _write_sales(spark, data_dir)
    corrections.refresh_forecasts(spark, folder)
    _apply_restatements(spark, data_dir, folder)
    is_refitted = isnotnull("revision").alias("refitted")
    forecasts = corrections.refresh_forecasts(spark, folder)
    return forecasts.select("date", *SERIES_KEYS, "units_sold", "forecast", is_refitted)


def _write_sales(spark: SparkSession, data_dir: str) -> str:
    folder = create_scratch_folder(spark, "corrections")
    corrections.store_sales(spark, table_path(data_dir, "store_days"), folder)
    return folder


def _apply_restatements(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return corrections.merge_restatements(
        spark, table_path(data_dir, "restated_days"), folder
    )
