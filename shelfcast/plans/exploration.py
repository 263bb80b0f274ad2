"""Data profiling and demand summary queries for the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nanvl

from shelfcast.jobs import explore
from shelfcast.operators import exploration, ordering, profiling
from shelfcast.schema import COUNT_COLUMNS, FLAG_COLUMNS, DIMENSION_COLUMNS, SERIES_KEYS
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import store_days, table_path

_TEXT_COLUMNS = [*SERIES_KEYS, *DIMENSION_COLUMNS, "weather"]


def build_exploration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the sales table; add calendar, zero-stock and sell-through columns."""
    source = table_path(data_dir, "store_days")
    folder = create_scratch_folder(spark, "exploration")
    return explore.build_exploration_table(spark, source, folder, parquet=True)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and date range of the raw sales table."""
    return profiling.table_overview(
        spark.read.parquet(table_path(data_dir, "store_days"))
    )


def preview_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five sales records in file order."""
    preview = ordering.preview(
        store_days(spark, data_dir).drop("received_at"), 5, ["row_id"]
    )
    return preview.withColumn("price", nanvl("price", lit(None)))


def missing_value_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the sales columns that have missing values by descending missing rate."""
    return profiling.missing_rates(
        spark.read.parquet(table_path(data_dir, "store_days"))
    )


def profile_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics and quartiles for the date and numeric columns."""
    columns = ["date", *COUNT_COLUMNS, "price", *FLAG_COLUMNS]
    return profiling.profile_numbers(store_days(spark, data_dir), columns)


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, distinct count and most frequent value of each text column."""
    return profiling.profile_text(store_days(spark, data_dir), _TEXT_COLUMNS)


def profile_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every sales column with statistics appropriate to its data type."""
    return profiling.profile_columns(store_days(spark, data_dir))


def profile_every_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact column profiles for the sales, feed, plan forecast and restatement tables."""
    tables = ("store_days", "feed_rows", "plan_forecasts", "restated_days")
    sources = {name: table_path(data_dir, name) for name in tables}
    return explore.profile_tables(
        spark, sources, create_scratch_folder(spark, "profile")
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile columns in a single pass with approximate distinct counts and quartiles."""
    columns = ["date", *_TEXT_COLUMNS, *COUNT_COLUMNS, "price"]
    return profiling.approximate_profile(store_days(spark, data_dir), columns)


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and peak daily demand per store and category to help size safety stock."""
    return exploration.demand_quantiles(store_days(spark, data_dir))


def daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold per day across all stores."""
    return exploration.daily_sales(store_days(spark, data_dir))


def daily_units_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold per day and category."""
    return exploration.daily_sales(store_days(spark, data_dir), by=["category"])


def promo_mean_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean units sold, grouped by promotion flag."""
    return exploration.promo_sales(store_days(spark, data_dir))


def promo_lift_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute promotional lift per product against each store's own non-promotional baseline."""
    return exploration.promo_lift(store_days(spark, data_dir))


def weather_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill weather in file order, then compute box plot statistics of units by weather."""
    filled = ordering.forward_fill(store_days(spark, data_dir), "weather", ["row_id"])
    return exploration.sales_distribution(filled, by="weather")


def fill_weather_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing weather per store and report each filled value's age in days."""
    filled = exploration.fill_weather_by_store(store_days(spark, data_dir))
    return filled.select(
        "row_id", "store_id", "date", "weather", "was_filled", "age_days"
    )


def zero_stock_rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by the fraction of records with no opening inventory."""
    return exploration.zero_stock_rate(store_days(spark, data_dir))


def weekday_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean demand, sell-through and zero-stock rate per category and weekday."""
    return exploration.weekday_pattern(store_days(spark, data_dir))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per store, with year-to-date totals and year-over-year growth."""
    return exploration.monthly_revenue(store_days(spark, data_dir))
