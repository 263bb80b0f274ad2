"""Incrementally load delivered export files into a landing table, each delivery exactly once.

A run commits the records first and the delivery log second. If it fails in between, the next run
reloads the same deliveries, which is safe because the upsert is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.jobs.steps import log
from shelfcast.operators.exports import extract_raw_lines
from shelfcast.schema import TABLES
from shelfcast.skew import join_summary
from shelfcast.sources.files import join_path
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.scratch import materialize


def records_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of raw lines from each file's latest delivery."""
    return KeyedTable(spark, join_path(folder, "records"), ["file_name"], unique=False)


def deliveries_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that tracks which deliveries have been loaded."""
    return KeyedTable(spark, join_path(folder, "deliveries"), ["file_id"])


def load_deliveries(files_df: DataFrame, folder: str) -> int:
    """Load the deliveries that have not been loaded yet and return their count.

    Each file keeps the records of its highest ``file_id``, regardless of arrival order.
    """
    spark = files_df.sparkSession
    records = records_table(spark, folder)
    deliveries = deliveries_table(spark, folder)
    new_df = all_df = files_df.select("file_id", "file_name")
    if deliveries.exists():
        loaded_df = deliveries.read()
        new_df = materialize(new_df.join(loaded_df, "file_id", "left_anti"))
        all_df = new_df.union(loaded_df)
    count, min_id, max_id = new_df.agg(
        F.count("*"), F.min("file_id"), F.max("file_id")
    ).first()
    if count or not deliveries.exists():
        latest_df = all_df.groupBy("file_name").agg(F.max("file_id").alias("file_id"))
        updates_df = materialize(latest_df.join(new_df, "file_id", "left_semi"))
        # The ID range filter is pushed down to the scan, which skips file bodies from earlier runs.
        batch_df = files_df.filter(col("file_id").between(min_id, max_id))
        records.upsert(
            extract_raw_lines(batch_df.join(updates_df, "file_id", "left_semi")),
            updates_df,
        )
        deliveries.upsert(new_df)
    log.info("landing: loaded %d deliveries", count)
    return count


def load_backlog(
    spark: SparkSession, source: str, folder: str, runs: int = 1
) -> DataFrame:
    """Load a Parquet table of deliveries, oldest first, and return the landing table.

    Splitting a large backlog into several ``runs`` limits the work lost on failure.
    """
    files_df = spark.read.schema(TABLES["export_files"]).parquet(source)
    probabilities = [run / runs for run in range(1, runs)]
    for max_id in (
        files_df.approxQuantile("file_id", probabilities, 0.01) if probabilities else []
    ):
        load_deliveries(files_df.filter(col("file_id") <= int(max_id)), folder)
    load_deliveries(files_df, folder)
    return read_landing_records(spark, folder)


def read_landing_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the landing table with each file's delivery count."""
    loaded_df = deliveries_table(spark, folder).read()
    counts_df = loaded_df.groupBy("file_name").agg(F.count("*").alias("deliveries"))
    landing_df = join_summary(
        records_table(spark, folder).read(), counts_df, ["file_name"]
    )
    return landing_df.select(
        "file_name", "record_no", "file_id", "deliveries", "header", "record"
    )
