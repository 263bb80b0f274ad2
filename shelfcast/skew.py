"""Utilities for mitigating data skew and limiting the number of rows per task."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    to_date,
    when,
    xxhash64,
)

from shelfcast.functions.measures import all_not_null
from shelfcast.schema import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.session import overridden
from shelfcast.sources.scratch import materialize

SERIES_LIMIT_SETTING = "spark.shelfcast.maxRowsPerSeries"
TASK_ROWS_SETTING = "spark.shelfcast.rowsPerTask"
MAX_BROADCAST_SERIES = 100_000
PARTITION, SALT = "_partition", "_salt"
SHARE = "_share"
SHARE_PARTITION = "_share_partition"

_DEFAULT_SERIES_LIMIT = 250_000
_DEFAULT_TASK_ROWS = 500_000
_MAX_TASKS = 100_000

# Repeated keys compress to almost nothing in Parquet, so a row may be as small as one number.
_STORED_ROW_BYTES = 8

# File names in a bucketed table include the bucket ID.
_BUCKET_FILE = re.compile(r"_\d{5,}\.c\d{3}[^/]*$")

# Expected number of sampled rows for a series exactly at the size limit.
_SAMPLE_ROWS_AT_LIMIT = 100

Step = Callable[..., DataFrame]


@dataclass(frozen=True)
class SkewSplit:
    """A DataFrame split into ordinary series, which fit in one task, and oversized series.

    Operators use a different but equivalent plan for each part. Rows with a null store or product
    are in the ordinary part. Passing the parts downstream instead of their union lets the next
    operator skip size estimation and reuse the partitioning. ``tasks`` is the number of partitions
    to use when the ordinary rows are first shuffled by series.
    """

    ordinary: DataFrame
    oversized: DataFrame | None = None
    tasks: int | None = None

    def map(
        self, whole: Step, split: Step | None = None, *others: SkewSplit
    ) -> SkewSplit:
        """Apply ``whole`` to the ordinary part and ``split`` to the oversized part.

        ``split`` defaults to ``whole``. Matching parts of ``others`` are passed as extra arguments.
        """
        ordinary = whole(self.ordinary, *(other.ordinary for other in others))
        if self.oversized is None:
            return SkewSplit(ordinary, tasks=self.tasks)
        oversized = (split or whole)(
            self.oversized, *(other.oversized for other in others)
        )
        return SkewSplit(ordinary, oversized, self.tasks)

    def union(self) -> DataFrame:
        if self.oversized is None:
            return self.ordinary
        return self.ordinary.unionByName(self.oversized)


def get_series_limit(spark: SparkSession) -> int:
    """Return the row count above which a series is treated as oversized."""
    return int(spark.conf.get(SERIES_LIMIT_SETTING, str(_DEFAULT_SERIES_LIMIT)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort or group."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def estimate_task_count(spark: SparkSession, row_count: float) -> int | None:
    """Return the task count, rounded up to full waves across the cores, or None if one is enough.

    Adaptive query execution (AQE) sizes tasks by compressed bytes. Sales records compress so well
    that it would assign millions to each task, which then take gigabytes to sort or group.
    """
    if row_count <= get_rows_per_task(spark):
        return None
    parallelism = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return min(
        math.ceil(row_count / get_rows_per_task(spark) / parallelism) * parallelism,
        _MAX_TASKS,
    )


def limit_scan_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file scan splits to about ``get_rows_per_task`` narrow rows.

    A task buffers all of its output when shuffling to many partitions. A split of Spark's default
    size holds millions of records, which forces that buffer to spill.
    """
    split_bytes = spark._jconf.filesMaxPartitionBytes()
    open_cost = spark._jconf.filesOpenCostInBytes()
    target_bytes = get_rows_per_task(spark) * _STORED_ROW_BYTES
    overrides = {
        "spark.sql.files.maxPartitionBytes": target_bytes,
        # Scale the open cost too, so the number of small files per task stays the same.
        "spark.sql.files.openCostInBytes": open_cost * target_bytes // split_bytes,
    }
    return overridden(spark, overrides if target_bytes < split_bytes else {})


def set_scan_parallelism(
    spark: SparkSession, num_tasks: int | None
) -> AbstractContextManager[None]:
    """Temporarily target at least ``num_tasks`` file scan partitions, regardless of compression.

    ``num_tasks`` comes from ``estimate_task_count``.
    """
    return overridden(
        spark, {"spark.sql.files.minPartitionNum": num_tasks} if num_tasks else {}
    )


def deal_rows(df: DataFrame, num_tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``num_tasks`` partitions.

    ``num_tasks`` comes from ``estimate_task_count``. If it is None, partitioning is left to Spark.
    """
    return df.repartition(num_tasks, *keys) if num_tasks else df


def split_by_size(df: DataFrame) -> SkewSplit:
    """Separate the series whose estimated row count exceeds ``get_series_limit``."""
    spark = df.sparkSession
    series_sizes = _estimate_series_sizes(df)
    is_oversized = col("size") > get_series_limit(spark)
    total_rows, oversized_count = series_sizes.agg(
        F.sum("size"), count_if(is_oversized)
    ).first()
    parts = SkewSplit(df)
    num_tasks = estimate_task_count(spark, total_rows or 0)
    if oversized_count:
        (parts,) = _split_oversized(
            series_sizes.filter(is_oversized).select(*SERIES_KEYS), df
        )
    return (
        replace(parts, tasks=num_tasks) if num_tasks and not _is_bucketed(df) else parts
    )


def split_by_joined_size(sales: DataFrame, forecasts: DataFrame) -> list[SkewSplit]:
    """Split both DataFrames consistently, by each series' row count after joining on date."""
    return _split_oversized(
        _find_oversized_after_join(sales, forecasts), sales, forecasts
    )


def colocate_series(
    df: DataFrame, reduce_step: Step, split: Step | None = None
) -> DataFrame:
    """Reduce to a few rows per series and day, and return the result partitioned by series.

    A single shuffle into bounded-size partitions serves both ``reduce_step`` and later per-series
    operations. Oversized series are reduced first, so they are smaller when shuffled by series;
    ``split`` is an optional variant of ``reduce_step`` for those series.
    """

    def repartition_by_series(part: DataFrame) -> DataFrame:
        return (
            part.repartition(parts.tasks, *SERIES_KEYS)
            if parts.tasks
            else part.repartition(*SERIES_KEYS)
        )

    parts = split_by_size(df)
    reduced = parts.map(
        lambda part: reduce_step(repartition_by_series(part)), split or reduce_step
    )
    return (
        reduced.ordinary
        if reduced.oversized is None
        else repartition_by_series(reduced.union())
    )


def partition_blocks_round_robin(
    df: DataFrame, keys: Sequence[str], block_index: Column
) -> DataFrame:
    """Partition each key's numbered blocks round-robin, storing the partition ID in ``PARTITION``.

    With only a few large blocks, hash partitioning would cause collisions, and AQE would coalesce
    the remaining partitions because rows with the same key compress very well.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = pmod(F.hash(*keys) + block_index, lit(num_partitions)).cast("int")
    return df.withColumn(PARTITION, partition_id).repartitionById(
        num_partitions, PARTITION
    )


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregation result while allowing AQE to split hot keys.

    AQE only splits a skewed join when both sides come directly from a shuffle, which the output
    of an aggregation does not. The summary is therefore first repartitioned on a hash of the keys.
    """
    return df.join(summary.repartition(xxhash64(*keys)), list(keys), how)


def salt_by_request_count(requests: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """Add a ``SALT`` column to the requests and tables to spread hot series across tasks.

    AQE misses this skew because it is in the join's output rather than its input. When a series
    has more than one partition's share of requests, they are salted and its rows are replicated
    per salt. There are fewer such series than partitions, which bounds the broadcast. If there are
    few requests, all requested series keys are broadcast and other series are filtered out.
    """
    request_count = requests.count()
    requests_per_partition = max(
        request_count / get_shuffle_partitions(requests.sparkSession), 1
    )
    required_salts = (
        ceil(count("*") / requests_per_partition).cast("int").alias("_copies")
    )
    salt_counts, how = (
        requests.filter(all_not_null(*SERIES_KEYS))
        .groupBy(*SERIES_KEYS)
        .agg(required_salts),
        "inner",
    )
    if request_count > MAX_BROADCAST_SERIES:
        salt_counts, how = salt_counts.filter("_copies > 1"), "left"

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(broadcast(salt_counts), SERIES_KEYS, how).select(
            *df.columns, salt.alias(SALT)
        )

    num_salts = coalesce("_copies", lit(1))
    hashed_salt = pmod(F.hash(*requests.columns), num_salts)
    all_salts = sequence(lit(0), num_salts - 1)
    return [
        add_salt(requests, hashed_salt),
        *(add_salt(table, explode(all_salts)) for table in tables),
    ]


def salt_duplicate_keys(sales: DataFrame, forecasts: DataFrame) -> list[DataFrame]:
    """Salt both DataFrames to spread heavily duplicated series-day join keys across tasks.

    When a key's joined rows exceed ``get_series_limit``, its larger side is salted and its other
    side is replicated per salt. ``SHARE`` and ``SHARE_PARTITION`` must then be added to the join
    keys. If no key exceeds the limit, the DataFrames are returned unchanged.
    """
    num_partitions = get_shuffle_partitions(sales.sparkSession)
    limit = get_series_limit(sales.sparkSession)
    tagged_keys = sales.selectExpr(*SERIES_DAY_KEYS, "true AS sold")
    tagged_keys = tagged_keys.union(
        forecasts.selectExpr(*SERIES_DAY_KEYS, "false")
    ).filter(all_not_null(*SERIES_DAY_KEYS))
    sales_count = count_if("sold")
    forecast_count = count_if(~col("sold"))
    required_salts = least(
        ceil(sales_count / limit * forecast_count), lit(num_partitions)
    ).cast("int")
    salt_counts = tagged_keys.groupBy(*SERIES_DAY_KEYS).agg(
        required_salts.alias("_shares"), (sales_count > forecast_count).alias("_sold")
    )
    hot_keys = materialize(salt_counts.filter("_shares > 1"))
    if hot_keys.isEmpty():
        return [sales, forecasts]

    def salt_and_repartition(df: DataFrame, is_larger_side: Column) -> DataFrame:
        # Rows with a null date never match, so they can go to any partition.
        num_salts = when(isnull("date"), num_partitions).otherwise(
            coalesce("_shares", lit(1))
        )
        hashed_salt = array(pmod(F.hash(*df.columns), num_salts))
        all_salts = sequence(lit(0), num_salts - 1)
        salt = explode(when(~is_larger_side, all_salts).otherwise(hashed_salt)).alias(
            SHARE
        )
        df = df.join(hot_keys, SERIES_DAY_KEYS, "left").select(*df.columns, salt)
        key_hash = F.hash(*SERIES_KEYS, to_date("date")).cast("bigint")
        partition_id = pmod(key_hash + col(SHARE), lit(num_partitions)).cast("int")
        return df.withColumn(SHARE_PARTITION, partition_id).repartitionById(
            num_partitions, SHARE_PARTITION
        )

    return [
        salt_and_repartition(sales, col("_sold")),
        salt_and_repartition(forecasts, ~col("_sold")),
    ]


def _split_oversized(oversized_keys: DataFrame, *tables: DataFrame) -> list[SkewSplit]:
    collected_keys = oversized_keys.limit(MAX_BROADCAST_SERIES + 1).toArrow()
    if collected_keys.num_rows == 0:
        return [SkewSplit(table) for table in tables]
    # Both branches materialize the keys, so both parts of every table use the same key set.
    if collected_keys.num_rows <= MAX_BROADCAST_SERIES:
        oversized_keys = broadcast(
            oversized_keys.sparkSession.createDataFrame(collected_keys)
        )
    else:
        oversized_keys = materialize(oversized_keys)

    def filter_by_keys(table: DataFrame, how: str) -> DataFrame:
        return table.join(oversized_keys, SERIES_KEYS, how).select(*table.columns)

    return [
        SkewSplit(
            filter_by_keys(table, "left_anti"), filter_by_keys(table, "left_semi")
        )
        for table in tables
    ]


def _is_bucketed(df: DataFrame) -> bool:
    """Return whether the input files are bucketed, so already partitioned without a shuffle."""
    files = df.inputFiles()
    return bool(files) and all(map(_BUCKET_FILE.search, files))


def _estimate_series_sizes(df: DataFrame) -> DataFrame:
    """Return the estimated row count of each series as ``size``.

    Sizes are estimated from a small sample of the key columns. The estimate only determines the
    task count and which of two equivalent plans a series uses; it never affects results.
    """
    fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / get_series_limit(df.sparkSession))
    sample_counts = (
        _sample(df.select(*SERIES_KEYS), fraction).groupBy(*SERIES_KEYS).count()
    )
    return sample_counts.select(*SERIES_KEYS, (col("count") / fraction).alias("size"))


def _find_oversized_after_join(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the keys of oversized series, accounting for join fan-out from duplicate dates."""
    limit = get_series_limit(sales.sparkSession)
    # A joined pair is only sampled if both of its rows are, hence the square root.
    fraction = min(1.0, math.sqrt(_SAMPLE_ROWS_AT_LIMIT / limit))
    sales_sample = _sample(sales.selectExpr(*SERIES_DAY_KEYS, "true AS sold"), fraction)
    forecast_sample = _sample(
        forecasts.selectExpr(*SERIES_DAY_KEYS, "false AS sold"), fraction, seed=2**32
    )
    daily_counts = (
        sales_sample.union(forecast_sample)
        .groupBy(*SERIES_DAY_KEYS)
        .agg(
            (count("*") / fraction).alias("rows"),
            (expr("double(count_if(sold)) * count_if(NOT sold)") / fraction**2).alias(
                "pairs"
            ),
        )
    )
    # The last term covers a heavily duplicated date whose matching rows were not sampled.
    estimated_size = greatest(F.sum("rows"), F.sum("pairs"), F.max("rows") / fraction)
    series_sizes = daily_counts.groupBy(*SERIES_KEYS).agg(estimated_size.alias("size"))
    return series_sizes.filter(col("size") > limit).select(*SERIES_KEYS)


def _sample(keys: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    return keys.sample(fraction, seed=seed).filter(all_not_null(*SERIES_KEYS))
