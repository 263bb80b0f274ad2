"""Apply corrections to the stored sales and refresh the derived KPIs and forecasts.

All tables are stored in one folder. Each step commits only the changed rows in a single commit,
so any step is safe to interrupt, and merges and refreshes are idempotent.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, pmod, xxhash64

from shelfcast.jobs.io import read_sales
from shelfcast.jobs.steps import log, run_concurrently
from shelfcast.operators import forecasting, inventory, restatements
from shelfcast.operators.series import MIN_POINTS, SERIES_HASH, zero_missing_counts
from shelfcast.schema import SERIES_KEYS, SERIES_DAY_KEYS, TABLES
from shelfcast.skew import SkewSplit, deal_rows, estimate_task_count
from shelfcast.sources.files import join_path
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.scratch import materialize


def sales_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the sales table: one row per series and day, with withdrawn days soft-deleted."""
    return KeyedTable(spark, join_path(folder, "sales"), SERIES_DAY_KEYS)


def kpi_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of per-series KPIs as of the last refresh."""
    return KeyedTable(spark, join_path(folder, "series_kpis"), SERIES_KEYS)


def forecast_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of fitted demand per sales report. Upserts replace entire series."""
    return KeyedTable(spark, join_path(folder, "forecasts"), SERIES_KEYS, unique=False)


def quarantine_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of restatements with a null date, store or product."""
    return KeyedTable(
        spark, join_path(folder, "quarantined_restatements"), ["restatement_id"]
    )


def store_sales(spark: SparkSession, source: str, folder: str) -> None:
    """Initialize the sales table with the latest report for each series and day.

    Reports with a null date, store or product are written to ``quarantined_sales.parquet``.

    Raises:
        FileExistsError: If the sales table already exists; overwriting it would lose corrections.
    """
    if sales_table(spark, folder).exists():
        raise FileExistsError(f"{folder} already holds a sales table")
    sales_df = read_sales(spark, source)
    null_key_df = sales_df.filter(restatements.has_null_key())
    run_concurrently(
        spark,
        lambda: materialize(
            null_key_df, join_path(folder, "quarantined_sales.parquet")
        ),
        lambda: sales_table(spark, folder).replace(
            restatements.get_original_reports(sales_df)
        ),
    )


def merge_restatements(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Apply a Parquet table of corrections and withdrawals, and return the current reports.

    The result does not depend on how the restatements are ordered or batched.
    """
    table = sales_table(spark, folder)
    quarantine = quarantine_table(spark, folder)
    updates_df = spark.read.schema(TABLES["restated_days"]).parquet(source)

    def quarantine_null_keys() -> None:
        null_key_df = updates_df.filter(restatements.has_null_key())
        if quarantine.exists():
            null_key_df = null_key_df.join(
                quarantine.read(), "restatement_id", "left_anti"
            )
        quarantine.upsert_if_any(null_key_df.distinct())

    def apply_changes() -> None:
        stored_df = table.read(matching=updates_df.select(*SERIES_DAY_KEYS))
        table.upsert_if_any(
            materialize(restatements.get_restatements_to_upsert(stored_df, updates_df))
        )

    run_concurrently(spark, quarantine_null_keys, apply_changes)
    return restatements.get_current_reports(table.read())


def refresh_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the per-series KPI table from the stored sales and return it.

    A correction shifts the chain-wide overstock threshold, which can affect any series. All KPIs
    are therefore recomputed from a scan clustered by series, and only changed rows are upserted.
    """
    table = kpi_table(spark, folder)
    current_df = restatements.get_current_reports(sales_table(spark, folder).read())
    kpis_df = inventory.inventory_kpis(inventory.stock_positions(current_df))
    if table.exists():
        kpis_df = materialize(kpis_df)
        stored_df = table.read()
        table.upsert_if_any(
            kpis_df.subtract(stored_df),
            stored_df.join(kpis_df, SERIES_KEYS, "left_anti"),
        )
    else:
        table.replace(kpis_df)
    return table.read()


def refresh_forecasts(
    spark: SparkSession,
    folder: str,
    min_points: int = MIN_POINTS,
    series_per_commit: int = 10_000_000,
) -> DataFrame:
    """Refit series with stale forecasts and return all stored forecasts.

    Each forecast stores the series ``revision`` it was fitted on (null if never restated). Refits
    are committed in batches of about ``series_per_commit`` series, and a restart skips those
    already committed. Each batch scans the sales table, so smaller batches cost more overall.
    """
    table = forecast_table(spark, folder)
    sales = sales_table(spark, folder)
    revisions_df = restatements.compute_series_revisions(sales.read())

    def fit_series(sales_df: DataFrame, series_revisions_df: DataFrame) -> DataFrame:
        df = restatements.get_current_reports(sales_df).select(
            "date", *SERIES_KEYS, "units_sold"
        )
        # With one report per day no series is oversized, so skip the skew check.
        df = deal_rows(df, estimate_task_count(spark, df.count()), *SERIES_KEYS)
        split = SkewSplit(
            zero_missing_counts(df).join(series_revisions_df, SERIES_KEYS, "left")
        )
        fitted_df = forecasting.fit_by_size(split, min_points).union().drop(SERIES_HASH)
        return forecasting.filter_fitted_rows(fitted_df)

    if not table.exists():
        table.replace(fit_series(sales.read(), materialize(revisions_df)))
        return table.read()

    stored_df = (
        table.read()
        .filter(isnotnull("revision"))
        .select(*revisions_df.columns)
        .distinct()
    )
    stale_df = materialize(
        revisions_df.join(stored_df, revisions_df.columns, "left_anti")
    )
    num_batches = math.ceil(stale_df.count() / series_per_commit)
    for batch_id in range(num_batches):
        log.info("refit: part %d of %d", batch_id + 1, num_batches)
        batch_df = stale_df.filter(
            pmod(xxhash64(*SERIES_KEYS), lit(num_batches)) == batch_id
        )
        table.upsert(
            fit_series(sales.read(matching=batch_df.select(*SERIES_KEYS)), batch_df),
            deleted_keys=batch_df,
        )
    return table.read()
