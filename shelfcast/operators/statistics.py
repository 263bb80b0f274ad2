"""Exact descriptive statistics for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task. This module instead counts
the values, ranks them with a distributed sort and looks up each quartile by rank. Quartiles use
linear interpolation, and ``std`` is the sample standard deviation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    expr,
    first,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    width_bucket,
)

from shelfcast.functions.measures import all_not_null, sum_or_zero
from shelfcast.operators.ordering import write_sorted_files, with_running_total
from shelfcast.skew import join_summary, estimate_task_count
from shelfcast.sources.scratch import materialize, release

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
STATISTICS = ["n", "mean", "std", "min_value", *QUARTILES, "max_value"]

# HyperLogLog sketches of 2**14 registers, with a standard error of 0.8%.
SKETCH_BITS = 14
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

_AGGREGATES = {
    "n": "count",
    "mean": "avg",
    "std": "stddev",
    "min_value": "min",
    "max_value": "max",
}
_WHISKER_IQR_MULTIPLIER = 1.5

# Number of buckets within two standard deviations of the mean, a range that holds all quartiles.
_NUM_BUCKETS = 1024
# Beyond this many ranges, testing each row against all of them costs more than it saves.
_MAX_SCAN_RANGES = 100


def describe(
    values: DataFrame, by: Sequence[str], pre_aggregated: bool = False
) -> DataFrame:
    """Compute ``STATISTICS`` over the ``value`` column for each group, ignoring nulls.

    If ``pre_aggregated`` is set, ``copies`` holds each row's frequency, which is 0 for nulls. A
    value may still span several rows, and the input may come from ``compact_non_quartile_buckets``.
    """
    ranked = (
        _sort_and_rank_counts(values, by)
        if pre_aggregated
        else _with_rank(_value_counts(values, by), by)
    )
    value = col("value")
    freq = col("copies")
    n = col("n")
    low = value
    high = value
    sum_squares = freq * (value - col("mean")) ** 2
    if "_squares" in ranked.columns:
        low = col("_low")
        high = col("_high")
        sum_squares = sum_squares + col("_squares")
    return ranked.groupBy(*by, "n").agg(
        first("mean").alias("mean"),
        when(n > 1, sqrt(F.sum(sum_squares) / (n - 1))).alias("std"),
        F.min(low).alias("min_value"),
        *_quartile_aggregates(),
        F.max(high).alias("max_value"),
    )


def compact_non_quartile_buckets(
    counts: DataFrame, by: Sequence[str], scales: DataFrame
) -> DataFrame:
    """Compact materialized value counts into far fewer rows with the same ``describe`` result.

    Only buckets that contain a quartile keep their rows. Every other bucket becomes one row with
    its mean (``value``), bounds (``_low``, ``_high``) and sum of squared deviations (``_squares``).
    ``scales`` is a small table with each group's approximate mean (``centre``) and standard
    deviation (``spread``). These only set the bucket boundaries, so poor estimates just leave more
    rows to sort.
    """
    spark = counts.sparkSession
    value = col("value")
    freq = col("copies")
    buckets = _aggregate_buckets(counts.join(broadcast(scales), list(by)), by)
    window = Window.partitionBy(*by)
    n = F.sum(freq).over(window)
    cum_freq = F.sum(freq).over(window.orderBy("_low"))
    ranks = [(n - 1) * fraction for fraction in QUARTILES.values()]
    quartile_checks = [
        (cum_freq - freq <= ceil(rank)) & (floor(rank) < cum_freq) for rank in ranks
    ]
    has_multiple_values = ~col("_low").eqNullSafe(col("_high"))
    # Safe to collect to the driver: the number of buckets does not grow with the number of values.
    bucket_table = buckets.withColumn(
        "_open", has_multiple_values & reduce(or_, quartile_checks)
    ).toArrow()
    compacted = spark.createDataFrame(bucket_table).filter("NOT _open").drop("_open")
    quartile_rows = _filter_to_ranges(
        counts,
        by,
        bucket_table.filter(bucket_table["_open"]).select([*by, "_low", "_high"]),
    )
    single_value_stats = {"_low": value, "_high": value, "_squares": lit(0.0)}
    return quartile_rows.withColumns(single_value_stats).unionByName(
        compacted.coalesce(1)
    )


def describe_small_groups(
    rows: DataFrame, by: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Compute ``STATISTICS`` per group and ``column_name``. Each group must fit in one task."""

    def build_stats_struct(name: str) -> Column:
        aggregates = [
            expr(f"{func}(`{name}`) AS {stat}") for stat, func in _AGGREGATES.items()
        ]
        sorted_values = sort_array(collect_list(name)).alias("ordered")
        return struct(lit(name).alias("column_name"), *aggregates, sorted_values)

    wide = rows.groupBy(*by).agg(array(*map(build_stats_struct, cols)).alias("figures"))
    quartiles = _interpolate_quartiles(
        col("n"), lambda rank: get("ordered", rank.cast("int"))
    )
    stats = wide.select(*by, inline("figures")).select("*", *quartiles)
    return stats.select(*by, "column_name", *STATISTICS)


def compute_box_plot_stats(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of ``value`` per group.

    Whiskers extend to the furthest values within 1.5 * IQR of the box, and never end inside it.
    """
    counts = _value_counts(values.filter(isnotnull("value")), by)
    quartiles = _with_rank(counts, by).groupBy(*by, "n").agg(*_quartile_aggregates())
    margin = _WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_inlier = col("value").between(col("q1") - margin, col("q3") + margin)
    with_quartiles = join_summary(counts, quartiles, by)
    return with_quartiles.groupBy(*by, "n", *QUARTILES).agg(
        least(F.min(when(is_inlier, col("value"))), "q1").alias("whisker_low"),
        greatest(F.max(when(is_inlier, col("value"))), "q3").alias("whisker_high"),
        sum_or_zero(when(~is_inlier, col("copies"))).alias("outliers"),
    )


def _value_counts(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's sorted distinct values with their count as ``copies`` (0 for null)."""
    value = col("value")
    grouped = values.filter(all_not_null(*by)).groupBy(
        *by, value.cast("double").alias("value")
    )
    return write_sorted_files(grouped.agg(count(value).alias("copies")), [*by, "value"])


def _aggregate_buckets(counts_with_scales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate by group and bucket. A group without a finite ``spread`` gets a single bucket."""
    value = col("value")
    freq = col("copies")
    half_range = 2 * col("spread")
    offset = value - col("centre")
    n = F.sum(freq)
    low = F.min(value)
    high = F.max(value)
    mean = try_divide(F.sum(freq * value), n)
    sum_squares = (
        F.sum(freq * offset * offset) - n * try_divide(F.sum(freq * offset), n) ** 2
    )
    bucket = width_bucket(offset, -half_range, half_range, _NUM_BUCKETS).alias("_band")
    buckets = counts_with_scales.groupBy(*by, bucket).agg(
        # Clamp the mean to its bucket so that rounding errors cannot change the sort order.
        greatest(low, least(mean, high)).alias("value"),
        n.alias("copies"),
        low.alias("_low"),
        high.alias("_high"),
        when(low < high, sum_squares).otherwise(0.0).alias("_squares"),
    )
    return buckets.drop("_band")


def _filter_to_ranges(
    counts: DataFrame, by: Sequence[str], ranges: pa.Table
) -> DataFrame:
    """Keep rows whose value falls in one of their group's ``_low`` to ``_high`` ranges."""
    value = col("value")
    ranges_df = broadcast(counts.sparkSession.createDataFrame(ranges))
    if ranges.num_rows <= _MAX_SCAN_RANGES:
        # Unlike the join, this filter is pushed down to the Parquet scan, enabling page skipping.
        predicates = (
            value.between(bucket["_low"], bucket["_high"])
            for bucket in ranges.to_pylist()
        )
        counts = counts.filter(reduce(or_, predicates, lit(False)))
    key_conditions = [counts[key] == ranges_df[key] for key in by]
    return counts.join(
        ranges_df, [*key_conditions, expr("value BETWEEN _low AND _high")], "left_semi"
    )


def _sort_and_rank_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sort and rank pre-aggregated value counts, scaling the task count to the input size."""
    observation = Observation()
    materialized = materialize(
        counts.filter(all_not_null(*by)).observe(observation, count("*").alias("rows"))
    )
    # Compacted rows are up to twice as wide, so each task handles half as many.
    width_factor = 2 if "_squares" in materialized.columns else 1
    num_tasks = estimate_task_count(
        materialized.sparkSession, observation.get["rows"] * width_factor
    )
    # Explicitly requesting one task lets Spark skip the sampling pass for range partitioning.
    sorted_counts = write_sorted_files(
        materialized, [*by, "value"], tasks=num_tasks or 1
    )
    release(materialized)
    return _with_rank(sorted_counts, by, num_tasks)


def _with_rank(
    counts: DataFrame, by: Sequence[str], num_tasks: int | None = None
) -> DataFrame:
    """Add the 0-based ``rank`` of each value's first occurrence, and its group's size and mean."""
    freq = col("copies")
    totals = {"n": freq, "sum": freq * col("value")}
    counts = with_running_total(counts, freq, "through", by, totals, num_tasks)
    return counts.withColumns(
        {"rank": col("through") - freq, "mean": try_divide("sum", "n")}
    )


def _quartile_aggregates() -> list[Column]:
    """Build quartile aggregates for ``_with_rank`` output. The grouping keys must include ``n``."""

    def value_at(rank: Column) -> Column:
        contains_rank = (col("rank") <= rank) & (rank < col("through"))
        return F.max(when(contains_rank, col("value")))

    return _interpolate_quartiles(col("n"), value_at)


def _interpolate_quartiles(
    n: Column, value_at: Callable[[Column], Column]
) -> list[Column]:
    def quantile(fraction: float) -> Column:
        rank = (n - 1) * fraction
        low = value_at(floor(rank))
        high = value_at(ceil(rank))
        return low + (high - low) * (rank % 1)

    return [quantile(fraction).alias(name) for name, fraction in QUARTILES.items()]
