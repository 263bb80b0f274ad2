"""Shared sources, sinks and checkpointing for the streaming jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfcast.schema import TABLES
from shelfcast.session import apply_default_settings
from shelfcast.sources.files import join_path, is_file
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.tables import read_table, table_path

# State is never evicted without a watermark, so keep it on disk in RocksDB instead of on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Input, output and trigger configuration for a streaming job.

    Rerunning a job with the same ``out_dir`` resumes it from its checkpoint.

    Attributes:
        data_dir: Folder of the input tables, where new Parquet files arrive.
        out_dir: Folder for output tables and checkpoints, on storage shared by all executors.
        every: Trigger interval, such as "5 minutes", for polling files until stopped. By default
            the job processes the available files and exits.
        files_per_batch: Maximum input files per micro-batch and table; unlimited by default.
        keep_copies: If set, the number of recent snapshots to retain per table; the job deletes
            its own older commits. Use at least two if the tables have concurrent readers.
    """

    spark: SparkSession
    data_dir: str
    out_dir: str
    every: str | None = None
    files_per_batch: int | None = None
    keep_copies: int | None = None

    def read(self, table: str) -> DataFrame:
        """Read an input table as a stream with its declared schema, oldest file first."""
        path = table_path(self.data_dir, table)
        if is_file(self.spark, path):
            # The file source requires a folder or glob, so convert a single file path to a glob.
            path = re.sub(r"(.)$", r"[\1]", path)
        reader = self.spark.readStream.schema(TABLES[table])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(path)

    def files_follow(self, table: str, order_col: str) -> bool:
        """Return whether a table's files, sorted by modification time, are in ``order_col`` order."""
        df = read_table(self.spark, self.data_dir, table)
        file_ranges_df = df.groupBy(
            "_metadata.file_path", "_metadata.file_modification_time"
        ).agg(F.min(order_col).alias("first"), F.max(order_col).alias("last"))
        # The window has only one row per file. Files with equal timestamps may be read in any order.
        window = Window.orderBy("file_modification_time", desc("first"))
        prev_max = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
        return (
            file_ranges_df.select((prev_max > col("first")).alias("late"))
            .filter("late")
            .isEmpty()
        )

    def table(self, name: str, key: Sequence[str]) -> KeyedTable:
        return KeyedTable(
            self.spark, join_path(self.out_dir, name), key, keep_copies=self.keep_copies
        )

    def append(self, **streams: DataFrame) -> DataFrame:
        """Append each stream exactly once to its named Parquet table and return the first table."""
        writers = {
            name: df.writeStream.format("parquet").option(
                "path", join_path(self.out_dir, name)
            )
            for name, df in streams.items()
        }
        self._run(writers)
        name, df = next(iter(streams.items()))
        return self.spark.read.schema(df.schema).parquet(join_path(self.out_dir, name))

    def upsert(self, updates_df: DataFrame, name: str, key: Sequence[str]) -> DataFrame:
        """Upsert each micro-batch's changed rows by key and return the table.

        Rows contain full values rather than deltas, so replaying a batch is idempotent.
        """
        table = self.table(name, key)
        self.for_each_batch(
            updates_df, name, "update", lambda batch_df, _: table.upsert(batch_df)
        )
        return table.read(if_absent=updates_df.schema)

    def for_each_batch(
        self,
        df: DataFrame,
        name: str,
        output_mode: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        self._run(
            {name: df.writeStream.outputMode(output_mode).foreachBatch(process_batch)}
        )

    def _run(self, writers: dict[str, DataStreamWriter]) -> None:
        """Run the queries concurrently until all terminate; if one fails, stop the others."""
        active_queries: list[StreamingQuery] = []
        try:
            for name, writer in writers.items():
                active_queries.append(self._start(name, writer))
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query, then restore the session config, which the query copies at startup."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        applied_settings = apply_default_settings(self.spark, _STATE_SETTINGS)
        try:
            checkpoint = join_path(self.out_dir, "checkpoints", name)
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint)
        finally:
            for setting in applied_settings:
                self.spark.conf.unset(setting)
