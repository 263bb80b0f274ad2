"""Sales features and demand aggregates for exploratory analysis and charts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    dayofmonth,
    desc,
    isnotnull,
    isnull,
    lit,
    month,
    nanvl,
    percentile_approx,
    struct,
    try_divide,
    weekday,
    when,
)

from shelfcast.functions import measures
from shelfcast.functions.dates import month_start, weekday_name
from shelfcast.functions.measures import all_not_null, fraction_where, sum_or_zero
from shelfcast.operators import statistics
from shelfcast.operators.ordering import forward_fill, number_rows
from shelfcast.operators.series import require_position_columns
from shelfcast.schema import SERIES_KEYS

# Treat missing inventory as zero stock, and missing flags as no promotion or holiday.
DEFAULT_FILLS = {"inventory_level": 0, "is_promo": 0, "is_holiday": 0}

_DEMAND_QUANTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95}


def fill_missing_values(
    rows: DataFrame, defaults: Mapping[str, int] = DEFAULT_FILLS
) -> DataFrame:
    """Fill missing values with per-column defaults, skipping columns that do not exist."""
    defaults = {name: value for name, value in defaults.items() if name in rows.columns}
    return rows.fillna(defaults) if defaults else rows


def with_calendar(rows: DataFrame) -> DataFrame:
    """Add the year, month, day of the month and English weekday name."""
    return rows.withColumns(
        {
            "year": F.year("date"),
            "month": month("date"),
            "day": dayofmonth("date"),
            "weekday": weekday_name(weekday("date")),
        }
    )


def with_zero_stock(rows: DataFrame) -> DataFrame:
    """Add ``zero_stock``: 1 if the day had no opening stock, else 0."""
    return rows.withColumn("zero_stock", measures.is_shelf_empty().cast("int"))


def with_sell_through(rows: DataFrame) -> DataFrame:
    """Add ``sell_through_rate``: units sold / (units sold + opening stock)."""
    return rows.withColumn("sell_through_rate", measures.sell_through())


def sales_features(sales: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Fill missing values and add the calendar, zero-stock and sell-through columns.

    Weather is forward-filled globally rather than per store, in file order by default.
    """
    if "weather" in sales.columns:
        sales = forward_fill(
            sales, "weather", order_by or require_position_columns(sales)
        )
    if "price" in sales.columns:
        sales = sales.withColumn("price", nanvl("price", lit(None)))
    return (
        fill_missing_values(sales)
        .transform(with_calendar)
        .transform(with_zero_stock)
        .transform(with_sell_through)
    )


def fill_weather_by_store(sales: DataFrame) -> DataFrame:
    """Forward-fill weather per store, adding ``was_filled`` and the filled value's ``age_days``."""
    observation = when(isnotnull("weather"), struct("weather", "date"))
    with_observation = sales.withColumn("sighting", observation)
    filled = forward_fill(
        with_observation,
        "sighting",
        ["date", *require_position_columns(sales)],
        ["store_id"],
    )
    was_filled = isnull("weather") & isnotnull("sighting")
    columns = {
        "weather": col("sighting.weather"),
        "was_filled": was_filled,
        "age_days": when(was_filled, datediff("date", "sighting.date")),
    }
    return filled.withColumns(columns).drop("sighting")


def daily_sales(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum units by date and the ``by`` columns, excluding rows with a null grouping key."""
    keys = ["date", *by]
    grouped = sales.filter(all_not_null(*keys)).groupBy(*keys)
    return grouped.agg(sum_or_zero("units_sold").alias("total_units"))


def promo_sales(sales: DataFrame, flag_col: str = "is_promo") -> DataFrame:
    """Return the row count and mean units per flag value, treating missing flags as 0."""
    by_flag = sales.fillna(0, flag_col).groupBy(flag_col)
    return by_flag.agg(
        count("*").alias("row_count"), avg("units_sold").alias("mean_units")
    )


def sales_distribution(sales: DataFrame, by: str = "weather") -> DataFrame:
    """Compute box plot statistics of units sold per group."""
    return statistics.compute_box_plot_stats(
        sales.select(by, col("units_sold").alias("value")), [by]
    )


def zero_stock_rate(sales: DataFrame, by: str = "region") -> DataFrame:
    """Rank groups by the fraction of days with no opening stock, highest first."""
    rate = fraction_where(measures.is_shelf_empty()).alias("zero_stock_rate")
    rates = sales.filter(all_not_null(by)).groupBy(by).agg(rate)
    return number_rows(rates, [desc("zero_stock_rate"), by])


def demand_quantiles(
    sales: DataFrame, by: Sequence[str] = ("store_id", "category")
) -> DataFrame:
    """Compute the approximate median, 90th and 95th percentiles of units per group."""
    probabilities = list(_DEMAND_QUANTILES.values())
    group_stats = (
        sales.filter(all_not_null(*by, "units_sold"))
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            percentile_approx(
                "units_sold", probabilities, statistics.PERCENTILE_ACCURACY
            ).alias("at"),
        )
    )
    quantiles = col("at").cast("array<double>")
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(_DEMAND_QUANTILES)
    ]
    return group_stats.select(*by, "n", *quantile_cols)


def weekday_pattern(sales: DataFrame, by: str = "category") -> DataFrame:
    """Aggregate demand, sell-through and zero-stock rate per group and weekday.

    ``demand_index`` is the weekday's mean units divided by the group's overall mean.
    """
    valid_sales = fill_missing_values(sales).filter(
        all_not_null("date", by, "units_sold")
    )
    weekday_stats = valid_sales.groupBy(by, weekday("date").alias("weekday")).agg(
        count("*").alias("reports"),
        F.sum("units_sold").alias("units"),
        avg(measures.sell_through()).alias("mean_sell_through"),
        fraction_where(measures.is_shelf_empty()).alias("zero_stock_rate"),
    )
    group_window = Window.partitionBy(by)
    weekday_mean = col("units") / col("reports")
    overall_mean = F.sum("units").over(group_window) / F.sum("reports").over(
        group_window
    )
    return weekday_stats.select(
        by,
        weekday_name(col("weekday")).alias("weekday"),
        weekday_mean.alias("mean_units"),
        try_divide(weekday_mean, overall_mean).alias("demand_index"),
        "mean_sell_through",
        "zero_stock_rate",
    )


def promo_lift(sales: DataFrame) -> DataFrame:
    """Compute promotional lift per product against the same stores' non-promotion baseline."""
    is_promo = measures.is_set("is_promo")
    units = col("units_sold")
    series_stats = (
        sales.filter(all_not_null(*SERIES_KEYS, "units_sold"))
        .groupBy(*SERIES_KEYS)
        .agg(
            count_if(is_promo).alias("promo_rows"),
            F.sum(when(is_promo, units)).alias("promo_units"),
            avg(when(~is_promo, units)).alias("baseline"),
        )
    )
    product_stats = (
        series_stats.filter(all_not_null("promo_units", "baseline"))
        .groupBy("product_id")
        .agg(
            count("*").alias("store_count"),
            F.sum("promo_rows").alias("promo_rows"),
            F.sum("promo_units").alias("promo_units"),
            F.sum(col("promo_rows") * col("baseline")).alias("baseline_units"),
        )
    )
    baseline = col("baseline_units")
    return product_stats.withColumn(
        "lift", when(baseline > 0, col("promo_units") / baseline)
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue per store, with year-to-date totals and year-over-year growth.

    Growth is null unless the prior-year month's revenue rounds to at least one cent.
    """
    valid_sales = sales.filter(all_not_null("store_id", "date"))
    monthly = valid_sales.groupBy("store_id", month_start().alias("month_start")).agg(
        sum_or_zero(col("units_sold") * measures.price_or_zero()).alias("revenue")
    )
    year = F.year("month_start")
    ytd_window = Window.partitionBy("store_id", year).orderBy("month_start")
    month_window = Window.partitionBy("store_id").orderBy(
        year * 12 + month("month_start")
    )
    prior_revenue = col("prior_year_revenue")
    monthly = monthly.withColumn(
        "prior_year_revenue", F.sum("revenue").over(month_window.rangeBetween(-12, -12))
    )
    return monthly.select(
        "store_id",
        "month_start",
        "revenue",
        F.sum("revenue").over(ytd_window).alias("year_to_date"),
        prior_revenue,
        when(prior_revenue >= 0.005, col("revenue") / prior_revenue).alias(
            "growth_ratio"
        ),
    )
