"""Streaming jobs over the raw feed and the daily reports. Each returns its output table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    isnotnull,
    struct,
    to_date,
    when,
)

from shelfcast.functions.measures import (
    all_not_null,
    ending_stock,
    is_stockout,
    fraction_where,
    sum_or_zero,
)
from shelfcast.operators import cleaning
from shelfcast.operators.inventory import OVERSTOCK_MULTIPLE, with_ending_inventory
from shelfcast.operators.series import zero_missing_counts
from shelfcast.schema import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.streaming.runner import StreamRun


def clean_feed(run: StreamRun) -> DataFrame:
    """Append clean rows to ``clean_sales`` and lines with an unparseable flag to ``quarantine``."""
    raw_df = run.read("feed_rows")
    clean_df = cleaning.clean_sales(raw_df, keep=["line_id"])
    return run.append(
        clean_sales=clean_df, quarantine=cleaning.quarantined_lines(raw_df)
    )


def daily_units(run: StreamRun) -> DataFrame:
    """Maintain units sold per date and category, with a count of reports more than one day late."""
    keys = ["date", "category"]
    totals_df = (
        run.read("store_days")
        .filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            sum_or_zero("units_sold").alias("total_units"),
            count_if(datediff("received_at", "date") > 1).alias("late_rows"),
        )
    )
    return run.upsert(totals_df, "daily_units", keys)


def rolling_week_units(run: StreamRun) -> DataFrame:
    """Maintain each store's units sold and stockout rate over seven-day windows sliding daily."""
    reports_df = _read_reports(run).filter(all_not_null("date", "store_id"))
    window = F.window(col("date").cast("timestamp_ntz"), "7 days", "1 day")
    weekly_df = reports_df.groupBy("store_id", window).agg(
        count("*").alias("row_count"),
        F.sum("units_sold").alias("total_units"),
        fraction_where(is_stockout()).alias("stockout_rate"),
    )
    first_day = to_date("window.start")
    weekly_df = weekly_df.select(
        "store_id",
        first_day.alias("first_day"),
        date_add(first_day, 6).alias("last_day"),
        "row_count",
        "total_units",
        "stockout_rate",
    )
    return run.upsert(weekly_df, "rolling_weeks", ["store_id", "first_day"])


def latest_stock(run: StreamRun) -> DataFrame:
    """Maintain each series' latest report by date, so late-arriving data cannot overwrite it."""
    latest_report = F.max(struct("date", "row_id", "inventory_level", "units_sold"))
    latest_df = (
        _read_reports(run)
        .filter(all_not_null(*SERIES_DAY_KEYS))
        .groupBy(*SERIES_KEYS)
        .agg(latest_report.alias("newest"), count("*").alias("report_count"))
    )
    latest_df = with_ending_inventory(
        latest_df.select(*SERIES_KEYS, "newest.*", "report_count")
    )
    inventory_cols = ["inventory_level", "units_sold", "ending_inventory", "stockout"]
    latest_df = latest_df.select(
        *SERIES_KEYS, "row_id", "date", *inventory_cols, "report_count"
    )
    return run.upsert(latest_df, "latest_stock", SERIES_KEYS)


def stockout_alerts(run: StreamRun) -> DataFrame:
    """Append stockout alerts, deduplicated by series and day."""
    stockouts_df = (
        _read_reports(run).filter(all_not_null(*SERIES_DAY_KEYS)).filter(is_stockout())
    )
    alerts_df = stockouts_df.select(
        *SERIES_DAY_KEYS, "row_id", (-ending_stock()).alias("shortfall")
    )
    # Streaming dropDuplicates has no map-side combine, so deduplicate locally before its shuffle.
    alerts_df = alerts_df.mapInArrow(_deduplicate_series_days, alerts_df.schema)
    return run.append(alerts=alerts_df.dropDuplicates(SERIES_DAY_KEYS))


def region_kpis(run: StreamRun) -> DataFrame:
    """Maintain regional KPIs, applying the latest overstock threshold to all historical reports.

    The state holds report counts per region and ending stock level. This is enough to apply any
    threshold later, and state size grows with distinct stock levels rather than report volume.
    """
    levels_df = (
        _read_reports(run)
        .groupBy("region", ending_stock().alias("stock"))
        .agg(count("*").alias("reports"), F.sum("units_sold").alias("units"))
    )
    table = run.table("region_kpis", ["region"])

    def refresh_kpis(all_levels_df: DataFrame, _: int) -> None:
        try:
            table.replace(_compute_kpis_from_levels(all_levels_df.persist()))
        finally:
            all_levels_df.unpersist()

    run.for_each_batch(levels_df, "region_kpis", "complete", refresh_kpis)
    empty_df = run.spark.createDataFrame([], levels_df.schema)
    return table.read(if_absent=_compute_kpis_from_levels(empty_df).schema)


def _deduplicate_series_days(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed = pa.table(batch).append_column(
            "index", pa.array(np.arange(batch.num_rows))
        )
        first_indices = indexed.group_by(SERIES_DAY_KEYS, use_threads=False).aggregate(
            [("index", "min")]
        )
        yield batch.take(first_indices["index_min"].to_numpy())


def _compute_kpis_from_levels(levels_df: DataFrame) -> DataFrame:
    stock = col("stock")
    report_count = col("reports")
    threshold = levels_df.agg(
        F.sum("units") / F.sum(report_count) * OVERSTOCK_MULTIPLE
    ).scalar()
    flagged_df = levels_df.filter(isnotnull("region")).withColumn(
        "overstock", stock > threshold
    )
    return flagged_df.groupBy("region").agg(
        (sum_or_zero(when(stock < 0, report_count)) / F.sum(report_count)).alias(
            "stockout_rate"
        ),
        (sum_or_zero(when(col("overstock"), report_count)) / F.sum(report_count)).alias(
            "overstock_rate"
        ),
        F.sum("units").alias("total_sales"),
        (F.sum(stock * report_count) / F.sum(report_count)).alias("avg_inventory"),
    )


def _read_reports(run: StreamRun) -> DataFrame:
    return zero_missing_counts(run.read("store_days"))
