"""Queries that forecast demand and evaluate the planning system's forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import forecast
from shelfcast.operators import accuracy, forecasting, pairing, trends
from shelfcast.schema import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import read_sales_and_plans, store_days, table_path


def forecast_series_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fitted demand (trend and seasonality) per record for series with enough history."""
    source = table_path(data_dir, "store_days")
    return forecast.forecast_series(
        spark, source, create_scratch_folder(spark, "forecast")
    )


def forecast_total_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit total daily demand across all stores and forecast 30 days ahead."""
    source = table_path(data_dir, "store_days")
    return forecast.forecast_total(spark, source, create_scratch_folder(spark, "total"))


def exports_to_total_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit total daily demand from the raw export files and forecast 30 days ahead."""
    source = table_path(data_dir, "export_files")
    return forecast.forecast_exports_total(
        spark, source, create_scratch_folder(spark, "total")
    )


def forecast_series_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 30 days of demand for every series with enough history."""
    source = table_path(data_dir, "store_days")
    return forecast.forecast_ahead(spark, source, create_scratch_folder(spark, "ahead"))


def forecast_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample forecasts for the last 90 days, refitting every 30 days."""
    source = table_path(data_dir, "store_days")
    return forecast.backtest(spark, source, create_scratch_folder(spark, "backtest"))


def forecast_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily demand per category up to 30 days ahead, with an 80% prediction interval."""
    return forecasting.forecast_totals_by(store_days(spark, data_dir), ["category"])


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series' fitted demand into trend, weekly and yearly components."""
    return forecasting.forecast_components(store_days(spark, data_dir))


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates to predict per series: observed dates plus a 30-day forecast horizon."""
    return forecasting.build_forecast_calendar(
        store_days(spark, data_dir), keys=SERIES_KEYS
    )


def series_fit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the demand model's goodness of fit per series, or why the series was not fitted."""
    sales = store_days(spark, data_dir).select(*SERIES_DAY_KEYS, "units_sold")
    return forecasting.build_fit_report(forecasting.with_fitted_demand(sales))


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fitted records, flagging those whose absolute residual exceeds three RMSEs."""
    sales = store_days(spark, data_dir).select("row_id", *SERIES_DAY_KEYS, "units_sold")
    return forecasting.detect_demand_anomalies(sales)


def series_linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per series to identify growing and declining demand."""
    return trends.fit_linear_trend(store_days(spark, data_dir))


def trend_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and slope change of each significant trend changepoint per series."""
    return trends.detect_trend_changepoints(store_days(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE and MAPE of the plan forecasts over all actual/forecast pairs."""
    return accuracy.forecast_accuracy(
        pairing.count_forecast_pairs(*read_sales_and_plans(spark, data_dir))
    )


def forecast_accuracy_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias, MAE, RMSE and WAPE of the plan forecasts per series."""
    return accuracy.error_by(
        pairing.count_forecast_pairs(*read_sales_and_plans(spark, data_dir))
    )


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days with and without a plan, unused plan days and join fan-out rows per series."""
    return pairing.forecast_coverage(*read_sales_and_plans(spark, data_dir))


def forecast_gain_over_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark plan forecasts against the mean of the previous seven records, per category."""
    return accuracy.gain_over_recent_mean(*read_sales_and_plans(spark, data_dir))
