"""Tests that larger tables use more tasks and files, rather than larger ones, with identical results."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from shelfcast.jobs import corrections
from shelfcast.operators import ordering, pairing, series
from shelfcast.operators.exploration import fill_weather_by_store, sales_features
from shelfcast.operators.forecasting import (
    forecast_ahead,
    build_forecast_calendar,
    forecast_series,
)
from shelfcast.operators.model_selection import evaluate_candidates, refit_chosen_models
from shelfcast.operators.replenishment import ledger_on_fitted_demand
from shelfcast.schema import SERIES_KEYS
from shelfcast.skew import colocate_series, deal_rows, limit_scan_split_size
from shelfcast.sources.catalog import publish_by_series
from shelfcast.sources.csv import read_table_csv, write_csv
from shelfcast.sources.files import temporary_folders
from shelfcast.sources.scratch import materialize
from shelfcast.streaming.forecast_error import forecast_error
from shelfcast.streaming.runner import StreamRun
from tests.compare import assert_same_rows
from tests.helpers import collect_column, day, make_df, create_isolated_session

SERIES_COUNT, DAYS = 64, 90
REPORTS, TASK_ROWS = SERIES_COUNT * DAYS, 400


@pytest.fixture
def small_tasks(spark):
    """Return a session whose row limits treat ``make_single_partition_sales`` output as a large table."""
    limits = {
        "spark.shelfcast.rowsPerTask": TASK_ROWS,
        "spark.shelfcast.maxRowsPerSeries": 200,
    }
    return create_isolated_session(spark, limits)


def make_single_partition_sales(session):
    """Build daily sales records for 16 stores in a single partition."""
    return session.range(REPORTS, numPartitions=1).selectExpr(
        "id row_id",
        f"date_add(DATE '2024-01-01', int(id DIV {SERIES_COUNT})) date",
        "string(id % 16) store_id",
        f"string(id % {SERIES_COUNT} DIV 16) product_id",
        "string(nullif(id % 5, 0)) category",
        "string(id % 3) region",
        "id * id % 23 units_sold",
        "id % 31 inventory_level",
        "id / 8 price",
        "if(id % 7 > 1, string(id % 11), NULL) weather",
    )


def assert_balanced(sizes: list[int]) -> None:
    assert max(sizes) < sum(sizes) / 4


def rows_per_task(df) -> list[int]:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return partition_ids.value_counts().field("counts").to_pylist()


def rows_per_file(*folders) -> list[int]:
    files = [
        file for folder in folders for file in Path(folder).rglob("part-*.parquet")
    ]
    return [pq.read_metadata(file).num_rows for file in files]


def test_candidate_model_evaluation_is_distributed(spark, small_tasks):
    existing_folders = set(temporary_folders())
    errors = evaluate_candidates(make_single_partition_sales(small_tasks))
    assert_balanced(rows_per_file(*set(temporary_folders()) - existing_folders))
    assert_balanced(rows_per_task(errors))
    assert_same_rows(errors, evaluate_candidates(make_single_partition_sales(spark)))


def test_large_bucketed_table_is_forecast_without_shuffle(small_tasks, capsys):
    forecast_ahead(
        publish_by_series(make_single_partition_sales(small_tasks), "bucketed", 8)
    ).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_model_refits_and_fallbacks_are_distributed(spark, small_tasks):
    sales = make_single_partition_sales(small_tasks)
    model_choices = sales.selectExpr(
        *SERIES_KEYS, "'autoregressive' model", "'lags=7' settings"
    ).distinct()
    assert_balanced(rows_per_task(refit_chosen_models(sales, model_choices, 3)))
    inventory = series.get_latest_inventory(sales, 7)
    assert_balanced(rows_per_task(inventory))
    assert_same_rows(
        inventory, series.get_latest_inventory(make_single_partition_sales(spark), 7)
    )


def test_write_csv_caps_each_file_at_task_row_limit(small_tasks, tmp_path):
    sales = make_single_partition_sales(small_tasks)
    write_csv(sales, str(tmp_path))
    file_lines = [
        file.read_text().splitlines() for file in sorted(tmp_path.glob("part-*"))
    ]
    assert max(map(len, file_lines)) == TASK_ROWS + 1
    ids = [int(line.partition(",")[0]) for lines in file_lines for line in lines[1:]]
    assert ids == list(range(REPORTS))
    assert_same_rows(read_table_csv(small_tasks, str(tmp_path)), sales)


@pytest.mark.parametrize("copies", [0, 300])
def test_grain_audit_is_distributed_even_with_oversized_series(
    spark, small_tasks, copies
):
    def run_audit(session):
        duplicates = (
            make_single_partition_sales(session)
            .where("row_id = 0")
            .crossJoin(session.range(copies).select())
        )
        return series.audit_grain(
            make_single_partition_sales(session).union(duplicates)
        )

    distributed_df = run_audit(small_tasks)
    assert_balanced(rows_per_task(distributed_df))
    assert_same_rows(distributed_df, run_audit(spark))


def test_grain_audit_sorts_once_without_aggregating_by_date(small_tasks, capsys):
    series.audit_grain(make_single_partition_sales(small_tasks)).explain()
    plan = capsys.readouterr().out
    grouping_keys = [node.partition("]")[0] for node in plan.split("Aggregate(key")[1:]]
    assert grouping_keys and not any("date" in key for key in grouping_keys)
    assert plan.count("Sort [") == plan.count("Exchange") == 1


@pytest.mark.parametrize("copies", [1, 20])
def test_grain_audit_counts_each_date_once_for_ordinary_and_oversized_series(
    splitting, copies
):
    measures_by_date = {
        None: [(1, 1), (2, 2)],
        day(0): [(1, 5), (2, 5), (1, 5), (3, 5)],
        day(1): [(None, None), (None, None)],
        day(4): [(1, None), (1, 0)],
        day(6): [(7, 7), (7, 7)],
    }
    sales_rows = [
        ("S", "P", sales_date, *pair)
        for sales_date, pairs in measures_by_date.items()
        for pair in pairs
    ]
    schema = "store_id string, product_id string, date date, units_sold int, inventory_level int"
    sales = make_df(splitting, [("S", "P", day(7), 0, 0), *sales_rows * copies], schema)
    expected = ("S", "P", 12 * copies + 1, 2 * copies, 5, 4, 2, 3, 2, False)
    assert series.audit_grain(sales).collect() == [expected]


def test_forecast_coverage_is_distributed(small_tasks):
    sales = make_single_partition_sales(small_tasks)
    plans = sales.selectExpr(*SERIES_KEYS, "date + 10 date", "1D forecast")
    coverage = pairing.forecast_coverage(sales, plans)
    assert_balanced(rows_per_task(coverage))
    assert (
        coverage.drop(*SERIES_KEYS).collect()
        == [(DAYS, DAYS - 10, 10, 10, 0)] * SERIES_COUNT
    )


def test_first_attribute_propagation_is_distributed(small_tasks, splitting):
    propagated_df = series.propagate_first_attributes(
        make_single_partition_sales(small_tasks)
    )
    assert_balanced(rows_per_task(propagated_df))
    assert_same_rows(
        propagated_df,
        series.propagate_first_attributes(make_single_partition_sales(splitting)),
    )


def test_propagating_empty_attribute_list_is_noop(spark):
    assert_same_rows(
        series.propagate_first_attributes(make_single_partition_sales(spark), []),
        make_single_partition_sales(spark),
    )


def test_weather_forward_fill_by_store_is_distributed(small_tasks):
    sales = make_single_partition_sales(small_tasks)
    existing_folders = set(temporary_folders())
    filled = fill_weather_by_store(sales)
    assert_balanced(rows_per_task(filled.where("was_filled")))
    assert_balanced(rows_per_file(*set(temporary_folders()) - existing_folders))
    expected = sales.toPandas().groupby("store_id").weather.ffill()
    assert [weather or "" for weather in collect_column(filled, "weather")] == list(
        expected.fillna("")
    )


def test_forecast_join_keeps_each_series_in_one_partition(spark):
    sales = make_single_partition_sales(
        create_isolated_session(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
        )
    )
    joined_df = pairing.attach_forecast(
        sales, sales.selectExpr(*SERIES_KEYS, "date", "price forecast")
    )
    joined_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert len(joined_pdf) == REPORTS and joined_pdf.forecast.equals(joined_pdf.price)
    assert (
        joined_pdf.task.nunique() > 1
        and joined_pdf.groupby(SERIES_KEYS).task.nunique().max() == 1
    )


def test_sales_deduplication_and_forecast_refresh_are_distributed(
    small_tasks, tmp_path
):
    make_single_partition_sales(small_tasks).write.parquet(str(tmp_path / "source"))
    corrections.store_sales(small_tasks, str(tmp_path / "source"), str(tmp_path))
    assert corrections.refresh_forecasts(small_tasks, str(tmp_path)).count() == REPORTS
    assert_balanced(rows_per_file(tmp_path / "sales"))
    assert_balanced(rows_per_file(tmp_path / "forecasts"))


@pytest.mark.parametrize("operator", [ledger_on_fitted_demand, forecast_series])
def test_series_fitting_and_replay_are_distributed(spark, small_tasks, operator):
    distributed_df = operator(make_single_partition_sales(small_tasks))
    assert_balanced(rows_per_task(distributed_df))
    assert_same_rows(distributed_df, operator(make_single_partition_sales(spark)))


def test_large_micro_batch_aggregation_is_distributed(
    small_tasks, tmp_path, monkeypatch
):
    def materialize_spy(df):
        task_sizes.extend(rows_per_task(df))
        return materialize(df)

    monkeypatch.setattr(
        "shelfcast.streaming.forecast_error.materialize", materialize_spy
    )
    sales = make_single_partition_sales(small_tasks)
    task_sizes = []
    sales.write.parquet(str(tmp_path / "store_days.parquet"))
    plans = sales.selectExpr(*SERIES_KEYS, "date", "units_sold + 2D forecast")
    plans.write.parquet(str(tmp_path / "plan_forecasts.parquet"))
    errors = forecast_error(
        StreamRun(small_tasks, str(tmp_path), str(tmp_path / "out"))
    )
    assert_balanced(task_sizes)
    assert errors.select("n", "mae", "rmse").collect() == [(SERIES_COUNT, 2, 2)] * DAYS


def test_micro_batch_uses_small_map_tasks_and_single_sort(
    small_tasks, tmp_path, monkeypatch, capsys
):
    def colocate_series_spy(batch_df, *args):
        scan_task_sizes.append(rows_per_task(batch_df))
        counts_df = colocate_series(batch_df, *args)
        counts_df.explain()
        return counts_df

    def deal_rows_spy(df, *args):
        scan_task_sizes.append(rows_per_task(df))
        return deal_rows(df, *args)

    monkeypatch.setattr(
        "shelfcast.streaming.forecast_error.colocate_series", colocate_series_spy
    )
    monkeypatch.setattr("shelfcast.streaming.forecast_error.deal_rows", deal_rows_spy)
    sales = make_single_partition_sales(small_tasks)
    scan_task_sizes = []
    plans = sales.selectExpr(*SERIES_KEYS, "date", "price forecast")
    for name, df in {"store_days": sales, "plan_forecasts": plans}.items():
        df.write.option("maxRecordsPerFile", TASK_ROWS).parquet(
            f"{tmp_path}/{name}.parquet"
        )
    # Mimic a large table, where input splits would be limited only by their size in bytes.
    small_tasks.conf.set("spark.sql.files.minPartitionNum", 1)
    small_tasks.conf.set("spark.sql.files.maxPartitionBytes", "256m")
    small_tasks.conf.unset("spark.shelfcast.maxRowsPerSeries")
    original_conf = small_tasks.conf.getAll
    forecast_error(StreamRun(small_tasks, str(tmp_path), str(tmp_path / "out")))
    assert len(scan_task_sizes) == 3 and max(map(max, scan_task_sizes)) <= 2 * TASK_ROWS
    plan = capsys.readouterr().out
    assert (
        "Aggregate" not in plan and plan.count("Sort [") == plan.count("Exchange") == 1
    )
    assert small_tasks.conf.getAll == original_conf


def test_small_files_share_partition_when_split_size_is_limited(spark, tmp_path):
    session = create_isolated_session(spark, {"spark.sql.files.minPartitionNum": 1})
    session.range(20, numPartitions=20).write.parquet(str(tmp_path / "log"))
    with limit_scan_split_size(session):
        assert rows_per_task(session.read.parquet(str(tmp_path / "log"))) == [20]


@pytest.mark.parametrize("copies", [1, 20])
def test_stream_join_fans_out_duplicates_and_never_matches_null_keys(
    splitting, tmp_path, copies
):
    null_keys = [(None, "P", day(0)), ("S", None, day(0)), ("S", "P", None)]
    tables = {
        "store_days": ("units_sold bigint", [4, None, 4, 0]),
        "plan_forecasts": (
            "forecast double",
            [0.0, 4.0, -0.0, None, 4.0, float("nan")],
        ),
    }
    for name, (measure, values) in tables.items():
        rows = [("S", "P", day(0), value) for value in values] + [
            (*key, 1) for key in null_keys
        ]
        schema = f"store_id string, product_id string, date date, {measure}"
        df = make_df(splitting, [("", "P", day(1), 3), *rows * copies], schema)
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    errors = forecast_error(StreamRun(splitting, str(tmp_path), str(tmp_path / "out")))
    n = 16 * copies**2
    expected = [(day(0), n, 2 * n, 2 * n, 2, 8**0.5), (day(1), 1, 3, 3, 0, 0)]
    assert sorted(errors.collect()) == expected


def test_forecast_calendar_generation_is_distributed(small_tasks):
    sales = make_single_partition_sales(small_tasks)
    calendar = build_forecast_calendar(sales.union(sales), 5, SERIES_KEYS)
    assert_balanced(rows_per_task(calendar))
    assert_same_rows(
        calendar.where("NOT is_future").drop("is_future"), sales[[*SERIES_KEYS, "date"]]
    )
    assert calendar.where("is_future").count() == 5 * SERIES_COUNT


def test_forward_fill_does_not_shuffle_rows_with_non_null_weather(spark):
    sales = make_single_partition_sales(spark).withColumn(
        "row_id", (REPORTS - col("row_id")) * 1_000
    )
    sales_pdf = sales.toPandas()
    features_pdf = sales_features(sales).toPandas()
    ids_with_weather = sales_pdf.row_id[sales_pdf.weather.notna()]
    assert list(
        features_pdf.row_id[features_pdf.row_id.isin(ids_with_weather)]
    ) == list(ids_with_weather)
    expected = sales_pdf.sort_values("row_id").weather.ffill()
    assert list(features_pdf.sort_values("row_id").weather.fillna("")) == list(
        expected.fillna("")
    )


def test_forward_fill_shuffles_only_null_rows_and_their_predecessors(
    spark, monkeypatch
):
    def deal_rows_spy(df, *args):
        shuffled_row_counts.append(df.count())
        return deal_rows(df, *args)

    monkeypatch.setattr(ordering, "deal_rows", deal_rows_spy)
    weather = expr("if(row_id % 64 = 63, NULL, string(row_id))")
    sales = make_single_partition_sales(spark).withColumn("weather", weather)
    shuffled_row_counts = []
    filled = collect_column(sales_features(sales), "weather")
    assert filled == [str(row_id - (row_id % 64 == 63)) for row_id in range(REPORTS)]
    assert max(shuffled_row_counts) == 2 * REPORTS // 64


@pytest.mark.parametrize("groups", [[], ["store"], ["site"]])
@pytest.mark.parametrize("layout", ["row_id", "hash(row_id DIV 5)"])
def test_forward_fill_matches_pandas_across_blocks_batches_groups_and_id_gaps(
    spark, groups, layout
):
    session = create_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    )
    ids = session.range(2**16 - 150, 2**16 + 150).union(
        session.range(2**18, 2**18 + 20)
    )
    df = ids.where("id % 13 > 0").selectExpr(
        "id row_id",
        "string(id DIV 4 % 3) store",
        "struct(store) site",
        "if(id % 11 IN (2, 3, 7), NULL, string(id)) weather",
    )
    df = df.orderBy(expr(layout), "row_id")
    pdf = df.toPandas().sort_values("row_id")
    expected = (pdf.groupby("store") if groups else pdf).weather.ffill()
    filled = collect_column(
        ordering.forward_fill(df, "weather", ["row_id"], groups), "weather"
    )
    assert [weather or "" for weather in filled] == list(expected.fillna(""))


def test_forward_fill_uses_preceding_value_when_row_ids_tie(spark):
    ids = [1, 2, 2, 3, 4, 4, 5]
    weather = ["Fog", "Sun", None, "Rain", None, "Snow", "Hail"]
    df = make_df(
        spark, list(zip(range(7), ids, weather)), "line int, row_id int, weather string"
    )
    filled = ordering.forward_fill(df.coalesce(1), "weather", ["row_id"])
    assert (
        collect_column(filled, "weather", "line")
        == "Fog Sun Sun Rain Rain Snow Hail".split()
    )
