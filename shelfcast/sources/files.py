"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

_temporary_folders: set[str] = set()


def join_path(folder: str, *parts: str) -> str:
    """Append path segments to a folder path or URL."""
    return "/".join([str(folder).rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a small JSON document, serializing dates as strings."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2, default=str).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON document, returning None if it is missing or invalid (e.g. partially written)."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted on application exit, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _temporary_folders.add(folder)


def temporary_folders() -> list[str]:
    """Return the remaining folders created by ``make_temporary_folder`` in this process."""
    return sorted(_temporary_folders)


def remove_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder listed in ``temporary_folders``; do nothing for any other path."""
    if folder in _temporary_folders:
        remove_folder(spark, folder)
        _temporary_folders.discard(folder)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Callers must only pass folders they created in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
