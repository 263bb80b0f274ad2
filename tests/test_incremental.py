"""Tests that incremental loads produce the same tables across batching, replays and restarts."""

from itertools import chain

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from shelfcast.jobs import corrections, landing
from shelfcast.operators.forecasting import forecast_series
from shelfcast.plans import corrections_sql, ingestion_sql
from shelfcast.plans.corrections import refit_restated_series
from shelfcast.schema import SERIES_KEYS, SERIES_DAY_KEYS, TABLES
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.tables import read_table, table_path
from tests.compare import assert_same_rows, run_sql
from tests.helpers import make_arrow_table, day, make_sales_df, series_rows


def fail_on_upsert(patch: pytest.MonkeyPatch, call_number: int) -> None:
    """Patch `KeyedTable.upsert` to raise OSError before writing on the given call (1-based)."""
    original_upsert, calls = KeyedTable.upsert, []

    def failing_upsert(*args, **kwargs):
        calls.append(args)
        if len(calls) == call_number:
            raise OSError("stopped")
        original_upsert(*args, **kwargs)

    patch.setattr(KeyedTable, "upsert", failing_upsert)


def test_merge_restatements_handles_late_batches_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    storage_dir = str(tmp_path / "stored")
    restatements_path = table_path(odd_dir, "restated_days")
    latest_batch = pq.read_table(restatements_path).filter(
        pc.field("restatement_id") >= 40
    )
    pq.write_table(latest_batch, tmp_path / "newest.parquet")
    corrections.store_sales(spark, table_path(odd_dir, "store_days"), storage_dir)
    corrections.merge_restatements(spark, str(tmp_path / "newest.parquet"), storage_dir)
    merged_df = corrections.merge_restatements(spark, restatements_path, storage_dir)
    assert_same_rows(merged_df, run_sql(odd_dir, corrections_sql.MERGED_REPORTS))

    restatements = pq.read_table(restatements_path).to_pandas()
    null_key_ids = set(
        restatements.restatement_id[restatements[SERIES_DAY_KEYS].isna().any(axis=1)]
    )
    quarantined = corrections.quarantine_table(spark, storage_dir).read().toPandas()
    assert null_key_ids and sorted(quarantined.restatement_id) == sorted(null_key_ids)

    corrections.refresh_kpis(spark, storage_dir)
    files_before = set(tmp_path.rglob("*"))
    corrections.merge_restatements(spark, restatements_path, storage_dir)
    corrections.refresh_kpis(spark, storage_dir)
    with pytest.raises(FileExistsError):
        corrections.store_sales(spark, table_path(odd_dir, "store_days"), storage_dir)
    assert set(tmp_path.rglob("*")) == files_before


def test_incremental_refit_matches_full_refit(spark, odd_dir):
    merged_df = spark.createDataFrame(run_sql(odd_dir, corrections_sql.MERGED_REPORTS))
    restated_df = read_table(spark, odd_dir, "restated_days").dropna(subset="date")
    restated_df = restated_df.select(
        *SERIES_KEYS, lit(True).alias("refitted")
    ).distinct()
    expected_df = (
        forecast_series(merged_df).join(restated_df, SERIES_KEYS, "left").fillna(False)
    )
    actual_df = refit_restated_series(spark, odd_dir)
    assert_same_rows(actual_df, expected_df.select(actual_df.columns))


def test_interrupted_refit_resumes_with_uncommitted_series(
    spark, tmp_path, monkeypatch
):
    storage_dir, sales_path, restatements_path = (
        str(tmp_path / name) for name in ("stored", "sales", "issued")
    )
    make_sales_df(
        spark, *(series_rows([5] * 30, product_id) for product_id in "ABCDEFG")
    ).write.parquet(sales_path)
    restatements = [
        {"restatement_id": i, **report, "withdrawn": product_id == "A"}
        for i, product_id in enumerate("ABCDEF")
        for report in series_rows([35], product_id)
    ]
    pq.write_table(
        make_arrow_table(restatements, TABLES["restated_days"]), restatements_path
    )
    corrections.store_sales(spark, sales_path, storage_dir)
    corrections.refresh_forecasts(spark, storage_dir)
    corrections.merge_restatements(spark, restatements_path, storage_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_on_upsert(patch, 2)
        corrections.refresh_forecasts(spark, storage_dir, series_per_commit=3)

    forecasts_df = corrections.refresh_forecasts(spark, storage_dir).where(
        col("date") == day(0)
    )
    first_day_units = dict(forecasts_df.select("product_id", "units_sold").collect())
    assert first_day_units == {**dict.fromkeys("BCDEF", 35), "G": 5}
    _, *refit_commits = corrections.forecast_table(spark, storage_dir).commits()
    initial_ids, resumed_ids = (
        set(pq.read_table(commit)["product_id"].to_pylist()) for commit in refit_commits
    )
    assert (
        initial_ids
        and resumed_ids
        and sorted([*initial_ids, *resumed_ids]) == list("ABCDEF")
    )


def test_series_per_commit_determines_refit_batch_count(spark, tmp_path, monkeypatch):
    storage_dir, sales_path, restatements_path = (
        str(tmp_path / name) for name in ("stored", "sales", "issued")
    )
    reports = [series_rows([5], f"P{i:02}")[0] for i in range(24)]
    make_sales_df(spark, reports).write.parquet(sales_path)
    restatements = [{"restatement_id": i, **report} for i, report in enumerate(reports)]
    pq.write_table(
        make_arrow_table(restatements, TABLES["restated_days"]), restatements_path
    )
    corrections.store_sales(spark, sales_path, storage_dir)
    corrections.refresh_forecasts(spark, storage_dir)
    corrections.merge_restatements(spark, restatements_path, storage_dir)

    def record_upsert(table, rows, deleted_keys):
        batches.append([row.product_id for row in deleted_keys.collect()])

    batches = []
    monkeypatch.setattr(KeyedTable, "upsert", record_upsert)
    corrections.refresh_forecasts(spark, storage_dir, series_per_commit=2)
    assert len(batches) == 12
    assert sorted(chain(*batches)) == [report["product_id"] for report in reports]


def test_deliveries_load_exactly_once_despite_reordering_and_failure(
    spark, odd_dir, tmp_path, monkeypatch
):
    files_df = read_table(spark, odd_dir, "export_files")
    landing_dir = str(tmp_path)
    assert (
        landing.load_deliveries(files_df.where("file_id IN (0, 9, 27)"), landing_dir)
        == 3
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_on_upsert(patch, 2)
        landing.load_deliveries(files_df, landing_dir)
    assert landing.load_deliveries(files_df, landing_dir) == files_df.count() - 3
    assert landing.load_deliveries(files_df, landing_dir) == 0
    expected = run_sql(odd_dir, ingestion_sql.LANDED_EXPORT_RECORDS)
    assert_same_rows(landing.read_landing_records(spark, landing_dir), expected)
