"""Tests that query plans scale to large tables: shuffles, pushdown, skew handling and codegen."""

import re
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from shelfcast.jobs.what_if import look_up_forecast
from shelfcast.operators import cleaning, exports
from shelfcast.operators.forecasting import (
    forecast_ahead,
    forecast_series,
    rolling_backtest,
)
from shelfcast.operators.pairing import (
    attach_forecast_by_size,
    attach_forecast,
    count_forecast_pairs,
    fill_forecast,
)
from shelfcast.operators.requests import answer_forecast_requests
from shelfcast.operators.series import copartition_series, filter_by_min_history
from shelfcast.operators.stockout_risk import build_stockout_features
from shelfcast.plans import exploration, forecasting, replenishment
from shelfcast.schema import TABLES
from shelfcast.skew import split_by_size, split_by_joined_size
from shelfcast.sources.tables import read_table, store_days, table_path
from tests.compare import assert_same_rows
from tests.helpers import (
    day,
    make_df,
    create_isolated_session,
    make_sales_df,
    series_rows,
)

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
LARGEST_COMPILED_METHOD = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}$", plan, re.MULTILINE))


def rows_per_task(df) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def _attach_for_steps(sales, plans):
    return attach_forecast_by_size(*split_by_joined_size(sales, plans)).oversized


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (replenishment.reorder_ledger, 2),
        (replenishment.reorder_on_model_forecast, 1),
        (forecasting.forecast_gain_over_rolling_mean, 3),
    ],
)
def test_no_input_is_shuffled_twice(spark, small_dir, plan_of, query, shuffles):
    plan = plan_of(query(spark, small_dir))
    assert (count("Exchange", plan), count("Window", plan)) == (shuffles, 1)
    assert not re.search("SinglePartition|Cartesian|Broadcast|BatchEvalPython", plan)


def test_scan_prunes_columns_and_pushes_down_filters(spark, small_dir, plan_of):
    plan = plan_of(exploration.daily_units(spark, small_dir))
    assert "ReadSchema: struct<date:date,units_sold:bigint>" in plan
    assert "PushedFilters: [IsNotNull(date)]" in plan


def test_lookup_pushes_series_filter_down_to_both_scans(spark, small_dir, plan_of):
    paths = [table_path(small_dir, name) for name in ("store_days", "plan_forecasts")]
    plan = plan_of(look_up_forecast(spark, *paths, "S", "P"))
    assert plan.count("EqualTo(store_id,S), EqualTo(product_id,P)") == 2


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_split_by_size_isolates_only_series_above_row_limit(
    splitting, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("shelfcast.skew.MAX_BROADCAST_SERIES", broadcast_limit)
    sizes = {"large": 41, "at the limit": 40, None: 99}
    sales = make_sales_df(
        splitting, *(series_rows([1] * n, name) for name, n in sizes.items())
    )
    split = split_by_size(sales)
    assert (split.oversized.count(), split.ordinary.count()) == (41, 139)


def test_split_by_joined_size_isolates_series_with_large_join_fanout(spark):
    def make_table(**sizes: tuple[int, int]):
        """Build a DataFrame with the given (row count, distinct date count) for each product."""
        product_dfs = [
            spark.range(num_rows, numPartitions=1).selectExpr(
                "'S' store_id",
                f"'{name}' product_id",
                f"date_from_unix_date(id % {num_days}) date",
            )
            for name, (num_rows, num_days) in sizes.items()
        ]
        return reduce(DataFrame.union, product_dfs)

    sales = make_table(
        usual=(760, 760), busy=(50_000, 760), both=(50_000, 760), copies=(20, 1)
    )
    plans = make_table(
        usual=(760, 760), busy=(760, 760), both=(20_000, 760), copies=(50_000, 1)
    )
    for split in split_by_joined_size(sales, plans):
        assert set(split.oversized.toPandas().product_id) == {"both", "copies"}


@pytest.mark.parametrize("pair", [attach_forecast, _attach_for_steps])
@pytest.mark.parametrize("reports, plans", [(4_000, 4_000), (40, 400_000)])
def test_many_to_many_join_is_distributed(spark, pair, reports, plans):
    def make_table(num_duplicates: int, *columns: str):
        keys = (
            "'S' store_id",
            f"if(id < {num_duplicates}, 'P', string(id)) product_id",
            "current_date date",
        )
        return session.range(num_duplicates + 100, numPartitions=1).selectExpr(
            *keys, *columns
        )

    session = create_isolated_session(spark, {"spark.sql.shuffle.partitions": "16"})
    joined_df = pair(
        make_table(reports, "id row_id"),
        make_table(plans, "id forecast_id", "1D forecast"),
    )
    task_sizes = rows_per_task(joined_df.where("product_id = 'P' OR row_id < 0"))
    assert sum(task_sizes) == 16_000_000 and max(task_sizes) < 2_000_000


@pytest.mark.parametrize("keep_skipped", [False, True])
def test_backtest_of_heavily_duplicated_date_is_distributed(
    spark, splitting, keep_skipped
):
    def run_backtest(session):
        sales = make_sales_df(
            session, history, history[-1:] * 2_000, series_rows([1], "short")
        )
        return rolling_backtest(
            sales, folds=1, horizon=5, min_points=20, keep_skipped=keep_skipped
        )

    splitting.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    history = series_rows([n % 7 for n in range(35)])
    distributed_df = run_backtest(splitting)
    task_sizes = rows_per_task(distributed_df)
    assert sum(task_sizes) == 2_005 + keep_skipped and max(task_sizes) < 500
    assert_same_rows(distributed_df, run_backtest(spark))


def test_join_to_aggregate_splits_skewed_series(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    ids = create_isolated_session(spark, skew_join_conf).range(100_000, numPartitions=8)
    sales = ids.selectExpr(
        "id", "'S' AS store_id", "if(id % 10 > 0, -1, id % 1000) AS product_id"
    )
    partition_ids = (
        filter_by_min_history(sales)
        .withColumn("task", spark_partition_id())
        .toPandas()
        .task
    )
    assert len(partition_ids) == 100_000 and partition_ids.value_counts().max() < 25_000


def test_null_keys_do_not_cause_skew(splitting):
    null_key_df = make_sales_df(splitting, series_rows([1] * 800, None, None))
    assert max(rows_per_task(copartition_series(null_key_df))) < 200


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_requests_for_hot_series_are_distributed(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr("shelfcast.skew.MAX_BROADCAST_SERIES", broadcast_limit)
    products = ["P"] * 400 + ["Q", None]
    request_rows = [
        (request_id, None, "S", product) for request_id, product in enumerate(products)
    ]
    requests = make_df(spark, request_rows, TABLES["forecast_requests"])
    sales = make_sales_df(spark, *(series_rows([1] * 10, product) for product in "PQR"))
    plans = make_df(spark, [(1, day(0), "S", "P")], TABLES["plan_forecasts"])
    task_sizes = rows_per_task(answer_forecast_requests(sales, plans, requests))
    assert sum(task_sizes) == 4010 and max(task_sizes) < 1000


def test_cleaning_codegen_stays_below_jit_method_size_limit(spark, small_dir, capsys):
    session = create_isolated_session(spark, {"spark.sql.adaptive.enabled": "false"})
    feed, files = (
        read_table(session, small_dir, name) for name in ("feed_rows", "export_files")
    )
    for cleaned_df in (
        cleaning.clean_sales(feed),
        exports.parse_records(exports.extract_export_records(files)),
    ):
        cleaned_df.explain("codegen")
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        assert max(map(int, method_sizes)) < LARGEST_COMPILED_METHOD
