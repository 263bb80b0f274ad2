"""Upserts on plain Parquet, for deployments without a table format that supports MERGE."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfcast.skew import join_summary
from shelfcast.sources.files import join_path, is_file, list_names, remove_folder

_FULL, _CHANGES = "-full", "-changes"
_DELETED, _COMMIT = "_deleted", "_commit"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored as numbered commits, each a full snapshot or a change set.

    A commit is visible and immutable once Spark writes its ``_SUCCESS`` marker, so a failed write
    leaves the previous version readable. Concurrent writers are not supported.
    Nothing is deleted by default; ``superseded`` lists the folders eligible for cleanup.

    Attributes:
        key: The upsert key columns, which must not be null.
        unique: False if a key can have multiple rows, which are then replaced together.
        max_change_sets: Change sets allowed before compacting into a snapshot to keep reads cheap.
        keep_copies: If set, the number of recent snapshots to retain; this writer deletes its own
            older commits. Commits from previous runs are never deleted.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    unique: bool = True
    max_change_sets: int = 16
    keep_copies: int | None = None
    _written: list[str] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if self.keep_copies is not None and self.keep_copies < 1:
            raise ValueError("At least the current copy of a table must be kept")

    def exists(self) -> bool:
        return bool(self.commits())

    def commits(self) -> list[str]:
        """Return the active commit folders: the latest snapshot and subsequent change sets."""
        active_commits = []
        for folder in reversed(self._folders()):
            if is_file(self.spark, join_path(folder, "_SUCCESS")):
                active_commits.insert(0, folder)
                if folder.endswith(_FULL):
                    break
        return active_commits

    def superseded(self) -> list[str]:
        """Return the commit folders older than the latest snapshot."""
        active_commits = self.commits()
        return [
            folder
            for folder in self._folders()
            if active_commits and folder < active_commits[0]
        ]

    def read(
        self,
        if_absent: StructType | str | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current version of the table; later commits do not affect the result.

        If the table does not exist, return an empty DataFrame with schema ``if_absent``, or raise
        if none is given. ``matching`` filters rows with a semi join on a subset of the key columns.
        The filter is applied first, so other rows are never joined to the change sets.
        """

        def filter_matching(df: DataFrame) -> DataFrame:
            if matching is None:
                return df
            return df.join(matching, matching.columns, "left_semi").select(*df.columns)

        commits = self.commits()
        if not commits:
            if if_absent:
                return self.spark.createDataFrame([], if_absent)
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        snapshot_df = filter_matching(self.spark.read.parquet(commits[0]))
        if len(commits) == 1:
            return snapshot_df
        change_schema = (
            StructType(list(snapshot_df.schema))
            .add(_DELETED, "boolean")
            .add(_COMMIT, "long")
        )
        changes_df = filter_matching(
            self.spark.read.schema(change_schema).parquet(*commits[1:])
        )
        if len(commits) > 2:
            latest_df = changes_df.groupBy(*self.key).agg(F.max(_COMMIT).alias(_COMMIT))
            changes_df = join_summary(
                changes_df, latest_df, latest_df.columns, "left_semi"
            )
        return self._overlay(snapshot_df, changes_df)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table by committing ``rows`` as a new snapshot."""
        self._write(rows, self._next_number(), _FULL)

    def upsert(self, rows: DataFrame, deleted_keys: DataFrame | None = None) -> None:
        """Delete existing rows matching ``deleted_keys`` and upsert ``rows`` in a single commit."""
        commits = self.commits()
        changes_df = rows.withColumn(_DELETED, lit(False))
        if deleted_keys is not None:
            tombstones_df = deleted_keys.select(*self.key, lit(True).alias(_DELETED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if not commits:
            self.replace(rows)
        elif len(commits) > self.max_change_sets:
            self.replace(self._overlay(self.read(), changes_df))
        else:
            version = self._next_number()
            self._write(
                changes_df.withColumn(_COMMIT, lit(version).cast("long")),
                version,
                _CHANGES,
            )

    def upsert_if_any(
        self, rows: DataFrame, deleted_keys: DataFrame | None = None
    ) -> None:
        """Run ``upsert``, skipping the commit if the table exists and the inputs are empty."""
        change_dfs = [rows] if deleted_keys is None else [rows, deleted_keys]
        if not self.exists() or not all(df.isEmpty() for df in change_dfs):
            self.upsert(rows, deleted_keys)

    def _overlay(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        changed_keys_df = changes_df.select(*self.key)
        if self.unique:
            unchanged_df = rows.join(changed_keys_df, list(self.key), "left_anti")
        else:
            unchanged_df = join_summary(
                rows, changed_keys_df.distinct(), self.key, "left_anti"
            )
        upserts_df = changes_df.filter(~col(_DELETED))
        return unchanged_df.select(*rows.columns).union(
            upserts_df.select(*rows.columns)
        )

    def _folders(self) -> list[str]:
        names = list_names(self.spark, self.path)
        return [
            join_path(self.path, name)
            for name in names
            if name.endswith((_FULL, _CHANGES))
        ]

    def _next_number(self) -> int:
        versions = [
            int(folder.rpartition("/")[2].partition("-")[0])
            for folder in self._folders()
        ]
        return max(versions, default=0) + 1

    def _write(self, rows: DataFrame, version: int, suffix: str) -> None:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        # The write fails if the folder exists, so only folders created by this writer are tracked.
        writer.parquet(folder := join_path(self.path, f"{version:010d}{suffix}"))
        if self.keep_copies:
            self._written.append(folder)
            self._retire_old_commits()

    def _retire_old_commits(self) -> None:
        snapshots = [folder for folder in self._written if folder.endswith(_FULL)]
        while (
            len(snapshots) >= self.keep_copies
            and self._written[0] < snapshots[-self.keep_copies]
        ):
            remove_folder(self.spark, self._written.pop(0))
