"""Read and write CSV with a header and RFC 4180 quoting. Output is a folder of part files."""

from __future__ import annotations

import re
from functools import partial, reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    input_file_name,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    shiftleft,
    sort_array,
    trim,
)
from pyspark.sql.types import StringType, StructField, StructType

from shelfcast.functions.cells import MISSING_TOKENS
from shelfcast.schema import COLUMN_TYPES
from shelfcast.skew import get_rows_per_task
from shelfcast.sources.files import join_path, is_file, read_json, write_json

_TYPES_FILE = "_types.json"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")

# Number of low bits in monotonically_increasing_id() that hold the row index within a partition.
_INDEX_BITS = 33

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def is_csv(path: str) -> bool:
    """Return whether a file, folder or glob has a plain or compressed CSV extension."""
    return str(path).rstrip("/").lower().endswith((".csv", ".csv.gz", ".csv.bz2"))


def read_raw_csv(spark: SparkSession, path: str, splittable: bool = False) -> DataFrame:
    """Read CSV with an unknown schema as strings, replacing missing-value tokens with null.

    Files are unioned by column name, with nulls for missing columns. Quoted fields may contain
    newlines, so each file is read by a single task. Set ``splittable`` to read a large file with no
    multiline fields in parallel; a record with the wrong field count, as an embedded newline would
    produce, then raises an error. Multiple files need an extra text-only scan to find the headers.
    """
    dfs = [
        _read_same_header_files(spark, files, splittable)
        for files in _group_files_by_header(spark, path)
    ]
    raw_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return raw_df.replace(list(MISSING_TOKENS), None)


def read_csv_headers(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file, or of one file in a folder."""
    return spark.read.csv(path, **_DIALECT, multiLine=True).columns


def read_table_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV with a known schema, failing on any header or value that does not match it.

    Types are never inferred. By default they come from the sidecar file written by ``write_csv``,
    falling back to ``COLUMN_TYPES`` with ``date`` as a timestamp to preserve the time of day.
    Multiline parsing makes files unsplittable, so a large table should be stored as many files.
    """
    reader = spark.read.options(**_DIALECT, multiLine=True)
    if not schema:
        saved_types = (
            None
            if is_file(spark, path)
            else read_json(spark, join_path(path, _TYPES_FILE))
        )
        types = saved_types or {**COLUMN_TYPES, "date": "timestamp_ntz"}
        headers = read_csv_headers(spark, path)
        schema = ", ".join(f"`{name}` {types.get(name, 'string')}" for name in headers)
    return reader.csv(path, schema=schema, enforceSchema=False, mode="FAILFAST")


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with schema inference, which requires an extra full scan."""
    return spark.read.csv(
        path, **_DIALECT, multiLine=True, inferSchema=True, enforceSchema=False
    )


def with_file_order(
    rows: DataFrame, id_col: str, splittable: bool = False
) -> DataFrame:
    """Prepend an ID ordered by file path, then position in the file. Call directly after reading.

    Spark's generated IDs also increase within a file, but order larger files first. Splits of a
    ``splittable`` file need all the ID bits, so the file number goes in a ``file_id`` column instead.
    """
    indexed_df = rows.select(monotonically_increasing_id().alias(id_col), "*")
    if len(rows.inputFiles()) < 2:
        return indexed_df
    files_df = _assign_file_ids(rows).toDF("file_id", "_file")
    indexed_df = (
        indexed_df.withColumn("_file", input_file_name())
        .join(files_df, "_file")
        .drop("_file")
    )
    if splittable:
        return indexed_df
    row_index = col(id_col).bitwiseAND((1 << _INDEX_BITS) - 1)
    return indexed_df.withColumn(
        id_col, shiftleft("file_id", _INDEX_BITS) + row_index
    ).drop("file_id")


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each CSV under a folder as a row: ``file_id`` (in path order), ``file_name``, ``body``."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.[cC][sS][vV]"}
    file_name = input_file_name().alias("file_name")
    text_df = spark.read.text(folder, wholetext=True, **options)
    files_df = _assign_file_ids(text_df)
    non_empty_df = text_df.select(
        file_name, make_valid_utf8("value").alias("body")
    ).join(files_df, "file_name")
    # Spark lists zero-byte files but does not scan them. This scan does not open any files.
    scanned_df = spark.read.load(folder, "binaryFile", **options).select(file_name)
    empty_files_df = files_df.join(scanned_df, "file_name", "left_anti").withColumn(
        "body", lit("")
    )
    return non_empty_df.unionByName(empty_files_df).select(
        "file_id", "file_name", "body"
    )


def write_csv(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a DataFrame as CSV, overwriting existing output by default.

    Fields may contain newlines, so the files cannot be split on read. Each file is therefore capped
    at ``get_rows_per_task`` records, unless the session sets ``maxRecordsPerFile``.
    """
    spark = rows.sparkSession
    types = dict(rows.dtypes)
    max_records = int(
        spark.conf.get("spark.sql.files.maxRecordsPerFile")
    ) or get_rows_per_task(spark)
    # Casting preserves microseconds and omits a zero fraction; no timestamp format does both.
    timestamp_cols = [name for name, dtype in types.items() if dtype == "timestamp_ntz"]
    rows = rows.withColumns(
        {name: col(f"`{name}`").cast("string") for name in timestamp_cols}
    )
    rows.write.mode(mode).options(**_DIALECT, maxRecordsPerFile=max_records).csv(path)
    write_json(spark, join_path(path, _TYPES_FILE), types)


def _group_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Group file paths by header line, sorted by file name.

    Only the file paths, which Spark has already listed, are collected to the driver.
    """
    lines_df = spark.read.text(path)
    if len(lines_df.inputFiles()) < 2:
        return [[path]]
    line_id = monotonically_increasing_id().alias("place")
    indexed_df = lines_df.filter(trim("value") != "").select(
        "_metadata.file_path", line_id, "value"
    )
    headers_df = indexed_df.groupBy("file_path").agg(
        min_by("value", "place").alias("header")
    )
    groups_df = headers_df.groupBy("header").agg(sort_array(collect_list("file_path")))
    groups = sorted(files for _, files in groups_df.collect())
    if len(groups) < 2:
        return [[path]]
    return [
        [_GLOB_CHARACTER.sub(r"\\\g<0>", unquote(url)) for url in files]
        for files in groups
    ]


def _read_same_header_files(
    spark: SparkSession, paths: list[str], splittable: bool
) -> DataFrame:
    """Read files that share a header as string columns, failing on a header mismatch."""
    strict_options = {"mode": "FAILFAST", "columnPruning": False} if splittable else {}
    reader = spark.read.options(**_DIALECT, **strict_options, multiLine=not splittable)
    raw_df = reader.csv(paths)
    if not raw_df.columns or len(raw_df.inputFiles()) < 2:
        return raw_df
    # Spark validates each header against the schema, so the schema must use the raw header names.
    raw_header = reader.csv(paths, schema=raw_df.schema, header=False).first()
    schema = StructType([StructField(name or "", StringType()) for name in raw_header])
    return reader.csv(paths, schema=schema, header=True, enforceSchema=False).toDF(
        *raw_df.columns
    )


def _assign_file_ids(rows: DataFrame) -> DataFrame:
    """Return a 1-based ``file_id`` and the ``file_name`` for each input file, in path order."""
    paths = pa.array(sorted(rows.inputFiles()), pa.string())
    file_ids = pa.array(range(1, len(paths) + 1), pa.int64())
    return rows.sparkSession.createDataFrame(
        pa.table({"file_id": file_ids, "file_name": paths})
    )
