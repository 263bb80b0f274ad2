"""Monitor daily forecast error from separate sales and forecast streams.

Either side of the join can arrive arbitrarily late, so every row must be retained indefinitely.
A stream-stream join would keep both tables in the state store. Instead, each micro-batch is appended
to a date-partitioned Parquet log and joined only to the partitions for its own dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lead, lit, sqrt

from shelfcast.functions.measures import finite_or_null
from shelfcast.operators.series import zero_missing_counts
from shelfcast.schema import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.skew import (
    colocate_series,
    deal_rows,
    set_scan_parallelism,
    limit_scan_split_size,
    estimate_task_count,
)
from shelfcast.sources.files import join_path, list_names
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.scratch import materialize, release
from shelfcast.streaming.runner import StreamRun

_SUM_COLUMNS = ["n", "total_units", "total_forecast", "absolute_error", "squared_error"]
_OUTPUT_SCHEMA = "date date, n bigint, total_units bigint, total_forecast double, mae double, rmse double"


def forecast_error(run: StreamRun) -> DataFrame:
    """Maintain the sales-forecast pair count, totals, MAE and RMSE per date in ``daily_error``."""
    sales_df = zero_missing_counts(run.read("store_days")).select(
        *SERIES_DAY_KEYS, "units_sold"
    )
    plans_df = run.read("plan_forecasts").select(
        *SERIES_DAY_KEYS, finite_or_null("forecast").alias("forecast")
    )
    events_df = sales_df.dropna().unionByName(
        plans_df.dropna(), allowMissingColumns=True
    )
    table = run.table("daily_error", ["date"])
    log_path = join_path(run.out_dir, "arrivals")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Log duplicate rows once with a count to avoid join fan-out.
        new_df = materialize(
            colocate_series(batch_df, _count_by_sorting, _count_by_grouping)
        )
        num_tasks = estimate_task_count(new_df.sparkSession, new_df.count())
        with set_scan_parallelism(new_df.sparkSession, num_tasks):
            pairs_df = _join_sales_and_plans(new_df, new_df, num_tasks)
            if (log_df := read_log_for_dates(new_df, log_path)) is not None:
                # Spark knows the materialized batch's size, so a small one avoids shuffling the log.
                history_df = log_df.filter(col("batch") < batch_id).join(
                    new_df, SERIES_DAY_KEYS, "left_semi"
                )
                pairs_df = pairs_df.union(
                    _join_sales_and_plans(new_df, history_df, num_tasks)
                ).union(_join_sales_and_plans(history_df, new_df, num_tasks))
            table.replace(_merge_batch_errors(table, pairs_df, batch_id))
            _log_batch(new_df, log_path, batch_id, num_tasks)
        release(new_df)

    with limit_scan_split_size(run.spark):
        run.for_each_batch(events_df, "daily_error", "append", process_batch)
    return table.read(if_absent=_OUTPUT_SCHEMA).select(
        "date", *_SUM_COLUMNS[:3], "mae", "rmse"
    )


def read_log_for_dates(batch_df: DataFrame, log_path: str) -> DataFrame | None:
    """List and read only the log partitions for the batch's dates; return None if there are none."""
    spark = batch_df.sparkSession
    dates = batch_df.select(col("date").cast("string")).distinct().collect()
    partitions = sorted(
        {f"date={row.date}" for row in dates}.intersection(list_names(spark, log_path))
    )
    reader = spark.read.schema(f"{batch_df.schema.toDDL()}, batch bigint").option(
        "basePath", log_path
    )
    return (
        reader.parquet(*(join_path(log_path, partition) for partition in partitions))
        if partitions
        else None
    )


def _count_by_sorting(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its ``count``, using a single sort.

    Most rows are unique, so hash aggregation would hold nearly a whole partition in two hash tables.
    Sales and plans are clustered separately so that a scan for one can skip the other.
    """
    is_sale = isnull("forecast")
    window = Window.partitionBy(
        is_sale, *SERIES_DAY_KEYS, "units_sold", "forecast"
    ).orderBy("date")
    row_number = F.row_number().over(window)
    is_last = isnull(lead(lit(1)).over(window))
    numbered_df = rows.withColumns(
        {"count": row_number.cast("bigint"), "_last": is_last}
    )
    return numbered_df.filter("_last").drop("_last")


def _count_by_grouping(rows: DataFrame) -> DataFrame:
    """Count each distinct row of skewed series, using partial aggregation before the shuffle."""
    return rows.groupBy(*rows.columns).count()


def _log_batch(
    batch_df: DataFrame, log_path: str, batch_id: int, num_tasks: int | None
) -> None:
    """Log a batch, partitioned by date and batch ID. A retry overwrites its own partitions."""
    log_df = batch_df.withColumn("batch", lit(batch_id))
    if num_tasks:
        partitioned_df = log_df.repartitionByRange(num_tasks, "date", *SERIES_KEYS)
    else:
        partitioned_df = log_df.hint("rebalance", "date")
    writer = partitioned_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("date", "batch").parquet(log_path)


def _join_sales_and_plans(
    sales_source_df: DataFrame, plans_source_df: DataFrame, num_tasks: int | None
) -> DataFrame:
    sales_df = sales_source_df.filter(isnotnull("units_sold")).select(
        *SERIES_DAY_KEYS, "units_sold", "count"
    )
    plans_df = plans_source_df.filter(isnotnull("forecast"))
    plans_df = plans_df.select(
        *SERIES_DAY_KEYS, "forecast", col("count").alias("plans")
    )
    sales_df, plans_df = (
        deal_rows(df, num_tasks, *SERIES_DAY_KEYS) for df in (sales_df, plans_df)
    )
    return sales_df.join(plans_df.hint("merge"), SERIES_DAY_KEYS).withColumn(
        "copies", expr("count * plans")
    )


def _merge_batch_errors(
    table: KeyedTable, pairs_df: DataFrame, batch_id: int
) -> DataFrame:
    """Merge a batch into the daily error metrics, unless it was already applied before a restart."""
    error = col("forecast") - col("units_sold")
    terms = [lit(1), col("units_sold"), col("forecast"), F.abs(error), error * error]
    weighted_sums = [
        F.sum(term * col("copies")).alias(name)
        for name, term in zip(_SUM_COLUMNS, terms)
    ]
    daily_df = pairs_df.groupBy("date").agg(*weighted_sums)
    if table.exists():
        existing_df = table.read()
        if not existing_df.filter(col("last_batch") >= batch_id).isEmpty():
            return existing_df
        daily_df = daily_df.union(existing_df.select(*daily_df.columns))
        daily_df = daily_df.groupBy("date").agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )
    return daily_df.withColumns(
        {
            "mae": col("absolute_error") / col("n"),
            "rmse": sqrt(col("squared_error") / col("n")),
            "last_batch": lit(batch_id).cast("bigint"),
        }
    )
