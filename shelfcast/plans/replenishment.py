"""Reorder backtests and responses to logged requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import plan, what_if
from shelfcast.operators import pairing, replay, replenishment, requests
from shelfcast.operators.reorder_policy import DEFAULT_POLICY, ReorderPolicy
from shelfcast.operators.replay import LEDGER_COLUMNS
from shelfcast.schema import SERIES_DAY_KEYS
from shelfcast.skew import SkewSplit
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import (
    read_table,
    read_sales_and_plans,
    store_days,
    table_path,
)


def reorder_ledger(
    spark: SparkSession, data_dir: str, policy: ReorderPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Backtest a policy on plan forecasts, returning per-row stock, orders, lost sales and costs."""
    return replay.build_reorder_ledger(
        _load_steps_with_plans(spark, data_dir), policy
    ).select(*LEDGER_COLUMNS)


def reorder_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total cost, lost units and orders per series under the default policy."""
    return replenishment.compute_policy_totals(_load_steps_with_plans(spark, data_dir))


def forecast_error_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the policy's cost using plan forecasts with its cost under perfect foresight."""
    return replenishment.compute_forecast_error_cost(
        _load_steps_with_plans(spark, data_dir)
    )


def reorder_on_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default policy's ledger, using each series' fitted demand as the forecast."""
    ledger = replenishment.ledger_on_fitted_demand(store_days(spark, data_dir))
    outcome_columns = ["stockout_qty", "order_qty", "ending_inventory", "total_cost"]
    return ledger.select(
        "row_id", *SERIES_DAY_KEYS, "units_sold", "forecast", *outcome_columns
    )


def reorder_on_held_out_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare policy cost over the last 90 days: out-of-sample forecasts vs. the training mean."""
    return replenishment.compute_holdout_cost(store_days(spark, data_dir))


def reorder_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an order quantity for each series as of its latest record."""
    return replenishment.suggest_reorders(*read_sales_and_plans(spark, data_dir))


def plan_replenishment_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each series' demand, orders and stock for 30 days under the default policy."""
    source_path = table_path(data_dir, "store_days")
    return plan.plan_replenishment(
        spark, source_path, create_scratch_folder(spark, "plan")
    )


def compare_reorder_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chain-wide cost and service metrics for each planner-defined policy."""
    policies = read_table(spark, data_dir, "reorder_policies")
    return replenishment.compare_policies(
        _load_steps_with_recent_mean(spark, data_dir), policies
    )


def best_safety_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest-cost safety factor from 1.0 to 3.0 for each series."""
    return replenishment.best_safety_factor(
        _load_steps_with_recent_mean(spark, data_dir)
    )


def lead_time_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's cost, lost units and orders for lead times from 1 to 30."""
    return replenishment.compute_lead_time_sensitivity(
        _load_steps_with_recent_mean(spark, data_dir)
    )


def policy_versus_recorded_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the policy's lost and held units with actuals, by store and month."""
    return replenishment.compare_policy_to_actuals(
        _load_steps_with_recent_mean(spark, data_dir)
    )


def replenishment_order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each simulated order with its receipt and the sales lost while it was open."""
    return replenishment.build_order_book(_load_steps_with_recent_mean(spark, data_dir))


def answer_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast demand for each logged forecast request."""
    table_names = ("store_days", "plan_forecasts", "forecast_requests")
    paths = [table_path(data_dir, name) for name in table_names]
    return what_if.answer_forecast_requests(
        spark, *paths, create_scratch_folder(spark, "answers")
    )


def answer_reorder_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and backtest totals for each logged reorder request."""
    request_log = read_table(spark, data_dir, "reorder_requests")
    return requests.answer_reorder_requests(
        *read_sales_and_plans(spark, data_dir), request_log
    )


def _load_steps_with_plans(spark: SparkSession, data_dir: str) -> SkewSplit:
    return pairing.build_forecast_steps(*read_sales_and_plans(spark, data_dir))


def _load_steps_with_recent_mean(spark: SparkSession, data_dir: str) -> SkewSplit:
    return pairing.build_forecast_steps(store_days(spark, data_dir))
