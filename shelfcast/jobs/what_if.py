"""Look up forecasts and backtest reorder policies for one series, all series or a request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.io import read_forecasts, read_sales
from shelfcast.operators import pairing, profiling, replenishment, requests, series
from shelfcast.operators.reorder_policy import DEFAULT_POLICY, ReorderPolicy
from shelfcast.operators.replay import LEDGER_COLUMNS, build_reorder_ledger
from shelfcast.schema import TABLES
from shelfcast.sources.csv import write_csv
from shelfcast.sources.files import join_path
from shelfcast.sources.scratch import materialize


def look_up_forecast(
    spark: SparkSession,
    sales: str,
    forecasts: str,
    store_id: str,
    product_id: str,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Return actual and forecast demand for one series over an optional, inclusive date range."""
    df = pairing.build_sales_with_forecast(
        *_inputs(spark, sales, forecasts, store_id, product_id)
    )
    return pairing.lookup_forecast(df, store_id, product_id, start, end)


def describe_series(
    spark: SparkSession, sales: str, forecasts: str, store_id: str, product_id: str
) -> DataFrame:
    """Return summary statistics for one series' dates, units, stock and forecasts."""
    return profiling.series_summary(
        *_inputs(spark, sales, forecasts, store_id, product_id)
    )


def backtest_policy(
    spark: SparkSession,
    sales: str,
    forecasts: str,
    out_dir: str,
    policy: ReorderPolicy = DEFAULT_POLICY,
    store_id: str | None = None,
    product_id: str | None = None,
) -> DataFrame:
    """Backtest a reorder policy on one series or all series and return the totals per series.

    Writes ``reorder_ledger.parquet`` and ``reorder_totals.csv``.
    """
    steps_df = pairing.build_forecast_steps(
        *_inputs(spark, sales, forecasts, store_id, product_id)
    )
    ledger_df = build_reorder_ledger(steps_df, policy).select(*LEDGER_COLUMNS)
    ledger_df = materialize(ledger_df, join_path(out_dir, "reorder_ledger.parquet"))
    totals_df = replenishment.aggregate_ledger_totals(ledger_df)
    write_csv(totals_df, join_path(out_dir, "reorder_totals.csv"))
    return totals_df


def answer_forecast_requests(
    spark: SparkSession, sales: str, forecasts: str, request_log: str, out_dir: str
) -> DataFrame:
    """Process a Parquet log of forecast requests and return the responses.

    Writes ``answers.json`` as JSON Lines, ordered by request and then by date. A request's records
    are not collected into a single value, so there is no limit on response size.
    """
    input_dfs = _inputs(spark, sales, forecasts)
    requests_df = spark.read.schema(TABLES["forecast_requests"]).parquet(request_log)
    responses_df = materialize(
        requests.answer_forecast_requests(*input_dfs, requests_df)
    )
    output_df = responses_df.orderBy("request_id", *series.report_order(responses_df))
    output_df = output_df.select("request_id", "date", "units_sold", "forecast")
    output_df.write.json(
        join_path(out_dir, "answers.json"), mode="overwrite", ignoreNullFields=False
    )
    return responses_df


def answer_reorder_requests(
    spark: SparkSession, sales: str, forecasts: str, request_log: str, out_dir: str
) -> DataFrame:
    """Process a Parquet log of reorder requests and return the responses.

    Writes ``reorder_answers.parquet`` with each request's status and, if it succeeded, its totals.
    """
    input_dfs = _inputs(spark, sales, forecasts)
    requests_df = spark.read.schema(TABLES["reorder_requests"]).parquet(request_log)
    responses_df = requests.answer_reorder_requests(*input_dfs, requests_df)
    return materialize(responses_df, join_path(out_dir, "reorder_answers.parquet"))


def _inputs(
    spark: SparkSession,
    sales: str,
    forecasts: str,
    store_id: str | None = None,
    product_id: str | None = None,
) -> list[DataFrame]:
    input_dfs = [read_sales(spark, sales), read_forecasts(spark, forecasts)]
    if store_id is None and product_id is None:
        return input_dfs
    if store_id is None or product_id is None:
        raise ValueError("A series needs both a store and a product")
    return [series.select_series(df, store_id, product_id) for df in input_dfs]
