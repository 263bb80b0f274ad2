"""Planning jobs: forecast each series with its best model, or plan its replenishment orders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.jobs.io import read_sales
from shelfcast.jobs.steps import run_concurrently
from shelfcast.operators import planning
from shelfcast.operators.forecasting import HORIZON_DAYS
from shelfcast.operators.model_selection import build_model_report
from shelfcast.operators.reorder_policy import DEFAULT_POLICY, ReorderPolicy
from shelfcast.schema import SERIES_KEYS
from shelfcast.sources.csv import write_csv
from shelfcast.sources.files import join_path
from shelfcast.sources.scratch import materialize, release


def forecast_with_chosen_models(
    spark: SparkSession, source: str, out_dir: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast each series with the model that best predicted its last eight weeks.

    The selected models are recorded in ``model_choices.parquet`` and refitted on the full history.
    A series with no selected model, or whose refit fails, falls back to the mean of its last seven
    observations and is listed in ``chosen_forecast_fallbacks.csv``. Writes and returns
    ``chosen_forecast.parquet``.
    """
    sales_df = read_sales(spark, source)
    choices_df = materialize(
        build_model_report(sales_df), join_path(out_dir, "model_choices.parquet")
    )
    forecasts_df = materialize(
        planning.forecast_with_selected_models(sales_df, choices_df, horizon)
    )
    return _store(
        planning.explode_daily_forecasts(forecasts_df),
        forecasts_df,
        out_dir,
        "chosen_forecast",
    )


def plan_replenishment(
    spark: SparkSession,
    source: str,
    out_dir: str,
    lead_time_days: int = DEFAULT_POLICY.lead_time_days,
    safety_stock_factor: float = DEFAULT_POLICY.safety_stock_factor,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast every series, project its stock under the reorder policy and list orders to place.

    Writes ``planned_orders.csv`` with each order's date and due date, and
    ``stock_plan_fallbacks.csv`` with the series that fell back to their recent mean. Writes and
    returns the daily projection, ``stock_plan.parquet``.

    Raises:
        ValueError: If the lead time or the horizon is below 1, or the sales have no stock column.
    """
    policy = ReorderPolicy(lead_time_days, safety_stock_factor)
    sales_df = read_sales(spark, source, keys=[*SERIES_KEYS, "date", "inventory_level"])
    forecasts_df = materialize(planning.forecast_with_curves(sales_df, horizon))
    plan_df = _store(
        planning.project_stock(forecasts_df, policy),
        forecasts_df,
        out_dir,
        "stock_plan",
    )
    orders_df = plan_df.select(
        *SERIES_KEYS, col("date").alias("order_date"), "order_qty", "due_date"
    )
    write_csv(
        orders_df.filter("order_qty > 0"), join_path(out_dir, "planned_orders.csv")
    )
    return plan_df


def _store(
    daily_df: DataFrame, forecasts_df: DataFrame, out_dir: str, name: str
) -> DataFrame:
    """Write the daily output and the fallback series, then release the intermediate forecasts."""
    fallbacks_df = forecasts_df.select(*SERIES_KEYS, "fallback_reason").dropna()
    output_df, _ = run_concurrently(
        daily_df.sparkSession,
        partial(materialize, daily_df, join_path(out_dir, f"{name}.parquet")),
        partial(write_csv, fallbacks_df, join_path(out_dir, f"{name}_fallbacks.csv")),
    )
    release(forecasts_df)
    return output_df
