"""Read job inputs from Parquet, a ``*.csv`` path or a ``table:<name>`` catalog reference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    url_decode,
)

from shelfcast.functions.cells import parse_number, present
from shelfcast.operators import cleaning
from shelfcast.operators.ordering import FILE, INDEX, with_position
from shelfcast.operators.series import get_position_columns
from shelfcast.schema import COLUMN_TYPES, DATE_TYPES, SERIES_DAY_KEYS
from shelfcast.sources.csv import (
    read_csv_headers,
    is_csv,
    read_inferred_csv,
    read_raw_csv,
    read_table_csv,
    read_whole_files,
    with_file_order,
)
from shelfcast.sources.scratch import materialize

# Parsers for columns that cleaning drops but other jobs read from files with raw headers.
_EXTRA_PARSERS = {"weather": present, "forecast": parse_number}


def read_raw(spark: SparkSession, path: str, splittable: bool = False) -> DataFrame:
    """Read a table with any schema, CSV as strings. See ``read_raw_csv`` for ``splittable``."""
    df = (
        read_raw_csv(spark, path, splittable)
        if is_csv(path)
        else _read_table_or_parquet(spark, path)
    )
    return _with_position(df, "line_id", path, splittable)


def read_any(spark: SparkSession, path: str) -> DataFrame:
    """Read a table with any schema as is, inferring CSV column types from all rows."""
    if is_csv(path):
        return read_inferred_csv(spark, path)
    return _read_table_or_parquet(spark, path)


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_id`` and ``body`` from a CSV file, a directory or a ``*.parquet`` table."""
    is_parquet = path.rstrip("/").endswith(".parquet")
    return spark.read.parquet(path) if is_parquet else read_whole_files(spark, path)


def read_numbered_csv(
    spark: SparkSession, source: str, splittable: bool = False
) -> DataFrame:
    """Read a CSV file or directory with any schemas as strings, and add row numbers.

    ``position`` is consecutive from 1, ordered by file name and then by row order within the file.
    It replaces any existing column of that name. Only one count per file or split is shuffled.
    """
    raw_df = read_raw_csv(spark, source, splittable).drop("position")
    file_name = url_decode(replace(input_file_name(), lit("+"), lit("%2B")))
    split = struct(file_name.alias("name"), input_file_block_start().alias("start"))
    order_cols = [split.alias(FILE), monotonically_increasing_id().alias(INDEX)]
    # Materialize so that the generated IDs stay stable between counting and numbering.
    indexed_df = materialize(raw_df.select(struct("*").alias("cells"), *order_cols))
    return with_position(indexed_df).select("position", "cells.*")


def read_sales(
    spark: SparkSession, path: str, keys: Sequence[str] = tuple(SERIES_DAY_KEYS)
) -> DataFrame:
    """Read a sales table, casting columns to their declared types. Missing values stay null.

    Raises:
        ValueError: If ``units_sold`` or any of the ``keys`` columns is missing.
    """
    return _read_typed(
        spark, path, [*keys, "units_sold"], position="row_id", extra="weather"
    )


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_sales``, for a table with a ``forecast`` per date, store and product."""
    required_cols = [*SERIES_DAY_KEYS, "forecast"]
    return _read_typed(
        spark, path, required_cols, position="forecast_id", extra="forecast"
    )


def _read_typed(
    spark: SparkSession, path: str, required_cols: list[str], position: str, extra: str
) -> DataFrame:
    df = (
        _read_csv(spark, path, required_cols, extra)
        if is_csv(path)
        else _read_table_or_parquet(spark, path)
    )
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise ValueError(f"{path} has no column {', '.join(missing_cols)}")
    casts = {
        name: col(name).cast(COLUMN_TYPES[name])
        for name, dtype in df.dtypes
        if COLUMN_TYPES.get(name, dtype) != dtype and dtype not in DATE_TYPES
    }
    return _with_position(df.withColumns(casts), position, path)


def _read_table_or_parquet(spark: SparkSession, path: str) -> DataFrame:
    scheme, _, table_name = path.partition(":")
    return spark.table(table_name) if scheme == "table" else spark.read.parquet(path)


def _read_csv(
    spark: SparkSession, path: str, required_cols: list[str], extra: str
) -> DataFrame:
    """Read CSV strictly if it has canonical headers; otherwise map and parse its raw columns."""
    if set(SERIES_DAY_KEYS) <= set(read_csv_headers(spark, path)):
        return read_table_csv(spark, path)
    raw_df = read_raw_csv(spark, path)
    raw_df = cleaning.conform_columns(
        raw_df, {extra: [extra]}, get_position_columns(raw_df), required_cols
    )
    parsers = {**cleaning.PARSERS, **_EXTRA_PARSERS}
    parsed_cols = {
        name: parsers[name](col(name)) for name in raw_df.columns if name in parsers
    }
    return raw_df.withColumns(parsed_cols)


def _with_position(
    df: DataFrame, col_name: str, path: str, splittable: bool = False
) -> DataFrame:
    """Add a position column if there is none, following file row order and CSV file name order."""
    position_casts = {
        column: col(column).cast("bigint") for column in get_position_columns(df)
    }
    if position_casts:
        return df.withColumns(position_casts)
    if is_csv(path):
        return with_file_order(df, col_name, splittable)
    return df.select(monotonically_increasing_id().alias(col_name), "*")
