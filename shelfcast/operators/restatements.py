"""Compute upserts from late-arriving corrections for a table with one report per series and day.

Withdrawn days are soft-deleted. The tombstone row keeps the ID of the restatement that withdrew
it, so an older restatement arriving out of order cannot restore the day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    nanvl,
    when,
    xxhash64,
)

from shelfcast.functions.measures import all_not_null
from shelfcast.operators.series import get_last_rows, deduplicate_daily_reports
from shelfcast.schema import (
    COUNT_COLUMNS,
    DIMENSION_COLUMNS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
)


def has_null_key() -> Column:
    """Return whether a row has a null date, store or product, and so cannot be stored by key."""
    return ~all_not_null(*SERIES_DAY_KEYS)


def get_original_reports(sales: DataFrame) -> DataFrame:
    """Return the deduplicated daily reports before any restatement is applied."""
    return deduplicate_daily_reports(sales).select(
        *_report_columns(),
        lit(None).cast("bigint").alias("restatement_id"),
        lit("original").alias("origin"),
        lit(False).alias("withdrawn"),
    )


def get_restatements_to_upsert(stored: DataFrame, restatements: DataFrame) -> DataFrame:
    """Return the latest restatement per series and day, unless already applied or superseded."""
    latest = get_last_rows(
        restatements.filter(~has_null_key()), SERIES_DAY_KEYS, ["restatement_id"]
    )
    existing = stored.select(
        *SERIES_DAY_KEYS, "origin", col("restatement_id").alias("applied_id")
    )
    is_newer = isnull("applied_id") | (col("restatement_id") > col("applied_id"))
    origin = when(col("origin") != "inserted", "updated").otherwise("inserted")
    withdrawn = coalesce("withdrawn", lit(False))
    upserts = latest.join(existing, SERIES_DAY_KEYS, "left").filter(is_newer)
    return upserts.select(
        *_report_columns(),
        "restatement_id",
        origin.alias("origin"),
        withdrawn.alias("withdrawn"),
    )


def get_current_reports(stored: DataFrame) -> DataFrame:
    """Return the stored reports that have not been withdrawn."""
    return stored.filter(~col("withdrawn")).drop("withdrawn")


def compute_series_revisions(stored: DataFrame) -> DataFrame:
    """Hash the current restatement IDs of each restated series into a ``revision`` fingerprint."""
    restated = stored.filter(isnotnull("restatement_id"))
    return restated.groupBy(*SERIES_KEYS).agg(
        bit_xor(xxhash64("restatement_id")).alias("revision")
    )


def _report_columns() -> list[Column | str]:
    return [
        "date",
        *SERIES_KEYS,
        *DIMENSION_COLUMNS,
        *COUNT_COLUMNS,
        nanvl("price", lit(None)).alias("price"),
    ]
