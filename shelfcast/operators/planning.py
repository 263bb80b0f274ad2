"""Forecast future demand for each series and project the orders needed to meet it.

Each series is one row, with its daily forecasts in the ``outlook`` array. Joins are therefore
one-to-one, and the array is exploded into daily rows only in the final step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    date_add,
    forall,
    isnull,
    lit,
    posexplode,
    when,
)

from shelfcast.functions.measures import all_not_null
from shelfcast.kernels.demand_curve import (
    FORECAST_MODEL,
    DemandModel,
    History,
    fit_curve,
)
from shelfcast.kernels.reorder_rule import initial_state, simulate_runs
from shelfcast.operators.cleaning import add_missing_columns
from shelfcast.operators.forecasting import HORIZON_DAYS
from shelfcast.operators.histories import map_series
from shelfcast.operators.model_selection import refit_chosen_models
from shelfcast.operators.reorder_policy import DEFAULT_POLICY, ReorderPolicy
from shelfcast.operators.rolling import DEFAULT_WINDOW_SIZE
from shelfcast.operators.series import MIN_POINTS, get_latest_inventory
from shelfcast.schema import SERIES_KEYS

FALLBACK = "fallback"

_PROJECTION_COLUMNS = ["forecast", "stockout_qty", "order_qty", "ending_inventory"]


def forecast_with_curves(
    sales: DataFrame,
    horizon: int = HORIZON_DAYS,
    min_points: int = MIN_POINTS,
    model: DemandModel = FORECAST_MODEL,
) -> DataFrame:
    """Return ``last_date``, ``on_hand`` stock and ``outlook`` for each series with a dated row.

    ``outlook`` extrapolates the series' trend and seasonality. If they cannot be fitted, it is the
    mean of the last seven rows, ``model`` is "fallback" and ``fallback_reason`` gives the cause.
    """

    def predict_horizon(history: History) -> dict[str, list[np.ndarray]]:
        future_days = history.day[-1] + np.arange(1, horizon + 1)
        return {"outlook": [fit_curve(history, model).predict(future_days)]}

    _validate_horizon(horizon)
    fitted = map_series(
        sales.filter(all_not_null("date")),
        predict_horizon,
        "outlook array<double>",
        min_points,
    )
    return _with_fallback(
        sales, fitted.withColumn("model", lit("trend_and_season")), horizon
    )


def forecast_with_selected_models(
    sales: DataFrame,
    selected_models: DataFrame,
    horizon: int = HORIZON_DAYS,
    **candidates,
) -> DataFrame:
    """Like ``forecast_with_curves``, using per-series models saved from ``build_model_report``."""
    _validate_horizon(horizon)
    refitted = refit_chosen_models(sales, selected_models, horizon, **candidates)
    fit_results = selected_models.join(
        refitted.withColumnRenamed("skip_reason", "failure"), SERIES_KEYS, "left"
    )
    skip_reason = when(isnull("model"), col("skip_reason")).otherwise(col("failure"))
    return _with_fallback(
        sales, fit_results.withColumn("skip_reason", skip_reason), horizon
    )


def explode_daily_forecasts(forecasts: DataFrame) -> DataFrame:
    """Explode ``outlook`` into one row per series and day, with ``days_ahead`` starting at 1."""
    exploded = forecasts.select("*", posexplode("outlook").alias("index", "forecast"))
    days_ahead = (col("index") + 1).alias("days_ahead")
    date = date_add("last_date", days_ahead).alias("date")
    return exploded.select(*SERIES_KEYS, date, days_ahead, "model", "forecast")


def project_stock(
    forecasts: DataFrame, policy: ReorderPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Project daily lost sales, orders and ending inventory from each series' forecast.

    Inventory starts at ``on_hand``, unless the policy overrides it, with no open order. Daily
    demand is the forecast clipped at 0, and only order quantities are integers. An order arrives at
    the end of its ``due_date``, which may be beyond the horizon. No shuffle is required.
    """
    lead_time = policy.lead_time_days
    safety_factor = policy.safety_stock_factor

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_project_batch(batch, lead_time, safety_factor) for batch in batches)

    initial_inventory = coalesce(lit(policy.initial_inventory), "on_hand").cast(
        "double"
    )
    input_df = forecasts.select(
        *SERIES_KEYS, "last_date", initial_inventory.alias("opening"), "outlook"
    )
    keys_ddl = input_df.drop("opening", "outlook").schema.toNullable().toDDL()
    metrics_ddl = ", ".join(f"{name} double" for name in _PROJECTION_COLUMNS)
    projected_df = input_df.mapInArrow(
        project_batches, f"{keys_ddl}, days_ahead int, {metrics_ddl}"
    )
    date = date_add("last_date", "days_ahead")
    return projected_df.select(
        *SERIES_KEYS,
        date.alias("date"),
        "forecast",
        "stockout_qty",
        col("order_qty").cast("bigint"),
        when(col("order_qty") > 0, date_add(date, lead_time)).alias("due_date"),
        "ending_inventory",
    )


def _project_batch(
    batch: pa.RecordBatch, lead_time: int, safety_factor: float
) -> pa.RecordBatch:
    """Simulate the reorder rule on a batch of forecasts, vectorized across series."""
    forecast = batch["outlook"].flatten().to_numpy()
    lengths = batch["outlook"].value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    series_index = np.repeat(np.arange(len(lengths)), lengths)
    demand = np.maximum(forecast, 0.0)
    policy_params = [
        np.full((len(starts), 1), float(param)) for param in (lead_time, safety_factor)
    ]
    state = initial_state(batch["opening"].to_numpy()[:, None])
    start_stock, order_qty, end_stock = simulate_runs(
        demand, forecast[:, None], starts, *policy_params, state
    )[..., 0]
    days_ahead = (np.arange(len(series_index)) - starts[series_index] + 1).astype(
        "int32"
    )
    value_arrays = [
        days_ahead,
        forecast,
        demand - np.minimum(start_stock, demand),
        order_qty,
        end_stock,
    ]
    keys = batch.drop_columns(["opening", "outlook"]).take(series_index)
    column_names = [*keys.schema.names, "days_ahead", *_PROJECTION_COLUMNS]
    return pa.record_batch([*keys.columns, *value_arrays], column_names)


def _with_fallback(sales: DataFrame, fit_results: DataFrame, horizon: int) -> DataFrame:
    """Join latest inventory to forecasts, using the recent mean for missing or non-finite ones."""
    latest_inventory = get_latest_inventory(
        add_missing_columns(sales), DEFAULT_WINDOW_SIZE
    )
    all_finite = forall("outlook", lambda units: F.abs(units) < float("inf"))
    needs_fallback = ~coalesce(all_finite, lit(False))
    fallback_forecast = array_repeat("recent_mean", horizon)
    fallback_reason = coalesce("skip_reason", lit("no finite forecast"))
    return latest_inventory.join(fit_results, SERIES_KEYS, "left").select(
        *SERIES_KEYS,
        col("last_date").cast("date"),
        "on_hand",
        when(needs_fallback, FALLBACK).otherwise(col("model")).alias("model"),
        when(needs_fallback, fallback_forecast)
        .otherwise(col("outlook"))
        .alias("outlook"),
        when(needs_fallback, fallback_reason).alias("fallback_reason"),
    )


def _validate_horizon(horizon: int) -> None:
    if horizon < 1:
        raise ValueError(f"The horizon must be at least one day, not {horizon}")
