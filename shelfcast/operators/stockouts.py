"""Stockout frequency, duration and extent. Null units and stock are treated as 0."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    least,
    row_number,
    when,
    xxhash64,
)

from shelfcast.functions.dates import month_start
from shelfcast.functions.measures import (
    all_not_null,
    ending_stock,
    is_stockout,
    fraction_where,
    sum_or_zero,
)
from shelfcast.operators import series
from shelfcast.operators.ordering import preview, rank_report
from shelfcast.operators.series import MIN_POINTS, zero_missing_counts
from shelfcast.operators.statistics import SKETCH_BITS
from shelfcast.schema import SERIES_KEYS, SERIES_DAY_KEYS


def find_stockout_spells(sales: DataFrame) -> DataFrame:
    """Return one row per run of consecutive stockout days in a series. A missing day ends a run."""
    stockout_days = series.deduplicate_daily_reports(zero_missing_counts(sales)).filter(
        is_stockout()
    )
    # Gaps and islands: date minus row number is constant within a run, so it identifies the run.
    run_id = date_sub(
        "date", row_number().over(Window.partitionBy(*SERIES_KEYS).orderBy("date"))
    )
    spells = (
        stockout_days.withColumn("run", run_id)
        .groupBy(*SERIES_KEYS, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("day_count"),
            F.sum(-ending_stock()).alias("shortfall"),
        )
    )
    return spells.drop("run")


def rank_worst_products_per_store(
    sales: DataFrame, n: int = 5, min_points: int = MIN_POINTS
) -> DataFrame:
    """Return each store's top ``n`` products by stockout rate, among those with enough history."""
    rates = (
        zero_missing_counts(sales)
        .filter(series.has_series_key())
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("reports"),
            fraction_where(is_stockout()).alias("stockout_rate"),
            F.sum(when(is_stockout(), -ending_stock())).alias("shortfall"),
        )
    )
    rates = rates.filter((col("reports") >= min_points) & (col("stockout_rate") > 0))
    rank_window = Window.partitionBy("store_id").orderBy(
        desc("stockout_rate"), "product_id"
    )
    ranked = rates.withColumn("position", row_number().over(rank_window))
    return ranked.filter(col("position") <= n).select(
        "store_id",
        col("position").cast("bigint"),
        "product_id",
        "stockout_rate",
        "shortfall",
    )


def get_top_stockout_products(sales: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` products with the most stockout reports across all stores.

    The counts are exact. Only stockout rows are counted and each task shuffles one counter per
    product, so a frequent-items sketch would save little and could return fewer than ``n`` items.
    """
    stockouts = zero_missing_counts(sales).filter(
        is_stockout() & isnotnull("product_id")
    )
    counts = stockouts.groupBy("product_id").agg(count("*").alias("stockout_rows"))
    order_by = [desc("stockout_rows"), "product_id"]
    return rank_report(preview(counts, n, order_by), *order_by).select(
        "position", *counts.columns
    )


def compute_transfer_coverage(sales: DataFrame) -> DataFrame:
    """Compare the shortfall with surplus stock for each day, region and product with a stockout."""
    daily = series.deduplicate_daily_reports(zero_missing_counts(sales)).filter(
        isnotnull("region")
    )
    net_stock = ending_stock()
    regional_totals = daily.groupBy("date", "region", "product_id").agg(
        count_if(net_stock < 0).alias("short_stores"),
        sum_or_zero(when(net_stock < 0, -net_stock)).alias("shortfall"),
        count_if(net_stock > 0).alias("spare_stores"),
        sum_or_zero(when(net_stock > 0, net_stock)).alias("spare_units"),
    )
    shortages = regional_totals.filter(col("short_stores") > 0)
    return shortages.withColumn("coverable_units", least("shortfall", "spare_units"))


def estimate_stockout_series_counts(sales: DataFrame) -> DataFrame:
    """Estimate the number of active and stocked-out series by region and month.

    A null key marks a subtotal. Distinct counts are not additive, but HyperLogLog sketches are
    mergeable, so sketches are built once per region and month and then merged for the subtotals.
    """
    rows = zero_missing_counts(sales).filter(all_not_null(*SERIES_DAY_KEYS, "region"))
    key_hash = xxhash64(*SERIES_KEYS)
    sketches = rows.groupBy("region", month_start().alias("month_start")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(key_hash, SKETCH_BITS).alias("active_series"),
        hll_sketch_agg(when(is_stockout(), key_hash), SKETCH_BITS).alias(
            "stockout_series"
        ),
    )
    estimates = [
        _estimate_distinct_count(name).alias(name)
        for name in ("active_series", "stockout_series")
    ]
    row_count = F.sum("row_count").alias("row_count")
    return sketches.cube("region", "month_start").agg(row_count, *estimates)


def _estimate_distinct_count(sketch_col: str) -> Column:
    """Estimate a group's distinct count from its sketches, independent of insertion order.

    A sketch that was never merged with a full-size sketch uses an order-dependent estimator.
    Merging it with itself forces an estimate based only on the registers.
    """
    merged = hll_union_agg(sketch_col)
    return hll_sketch_estimate(hll_union(merged, merged))
