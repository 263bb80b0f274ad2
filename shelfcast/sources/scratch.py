"""Scratch space for intermediate results, on shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.files import (
    qualify_path,
    join_path,
    make_temporary_folder,
    remove_temporary_folder,
    temporary_folders,
)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Parquet v2 uses delta encoding, which stores increasing IDs compactly.
_COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_databases: list[str] = []


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    folder = join_path(
        _get_shared_folder(spark), f"shelfcast-{purpose}-{uuid.uuid4().hex}"
    )
    make_temporary_folder(spark, folder)
    return folder


def create_scratch_database(spark: SparkSession) -> str:
    """Create a catalog database in scratch storage that is dropped along with the scratch files."""
    name = f"shelfcast_{uuid.uuid4().hex}"
    folder = qualify_path(spark, create_scratch_folder(spark, "sql"))
    spark.sql(f"CREATE DATABASE {name} LOCATION {{folder}}", folder=folder)
    if not _databases:
        atexit.register(_drop_databases, spark)
    _databases.append(name)
    return name


def make_scratch_table_name(spark: SparkSession, name: str) -> str:
    """Return a table name qualified with a new database from ``create_scratch_database``."""
    return f"{create_scratch_database(spark)}.{name}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch data, invalidating any DataFrames that read from it."""
    _drop_databases(spark)
    for folder in temporary_folders():
        remove_temporary_folder(spark, folder)


def materialize(
    rows: DataFrame, path: str | None = None, compact: bool = False
) -> DataFrame:
    """Write a DataFrame to Parquet (in scratch by default) and read it back to avoid recomputation.

    Set ``compact`` to reduce disk usage at some extra CPU cost.
    """
    spark = rows.sparkSession
    folder = None if path else create_scratch_folder(spark, "table")
    path = path or join_path(folder, "rows")
    rows.write.mode("overwrite").options(
        **(_COMPRESSION_OPTIONS if compact else {})
    ).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    if folder:
        _table_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files of DataFrames returned by ``materialize``; do not read them again."""
    for df in dfs:
        if folder := _table_folders.pop(df, None):
            remove_temporary_folder(df.sparkSession, folder)


def _drop_databases(spark: SparkSession) -> None:
    while _databases and spark.sparkContext._jsc is not None:
        spark.sql(f"DROP DATABASE IF EXISTS {_databases.pop()} CASCADE")


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return tempfile.gettempdir()
