"""Replenishment analyses built on the reorder backtest.

``rows`` are sales with a forecast on every row, ideally from ``pairing.build_forecast_steps``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    get,
    greatest,
    isnotnull,
    lead,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from shelfcast.functions.dates import month_start
from shelfcast.functions.measures import ending_stock, finite_or_null
from shelfcast.operators import rolling, series
from shelfcast.operators.forecasting import fit_by_size, rolling_backtest
from shelfcast.operators.ordering import number_rows, with_bounded_window_columns
from shelfcast.operators.reorder_policy import (
    COST_COLUMNS,
    DEFAULT_POLICY,
    RUN_PARAM_COLUMNS,
    ReorderPolicy,
    compute_total_cost,
    with_policy_defaults,
)
from shelfcast.operators.replay import (
    Reports,
    build_ledger_by_size,
    build_reorder_ledger,
    simulate_totals,
)
from shelfcast.operators.replay_tasks import SUM_COLUMNS
from shelfcast.schema import COUNT_COLUMNS, SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.skew import split_by_size
from shelfcast.sources.scratch import materialize

# Default parameter grids offered to planners.
SAFETY_FACTORS = tuple(tenths / 10 for tenths in range(10, 31))
LEAD_TIMES = range(1, 31)

TOTAL_COLUMNS = ["total_cost", "total_stockout", "orders_placed"]

_POLICIES_PER_PASS = 128


def aggregate_ledger_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate a ledger into total cost, lost sales and order count per series."""
    return ledger.groupBy(*SERIES_KEYS).agg(
        F.sum("total_cost").alias("total_cost"),
        F.sum("stockout_qty").alias("total_stockout"),
        count_if(col("order_qty") > 0).alias("orders_placed"),
    )


def compute_policy_totals(
    rows: Reports, policy: ReorderPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the same totals as ``aggregate_ledger_totals`` without building the ledger."""
    totals = simulate_totals(rows, {0: policy}).withColumn(
        "total_cost", policy.total_cost()
    )
    run_keys = totals.columns[: totals.columns.index("policy")]
    return totals.select(*run_keys, *TOTAL_COLUMNS)


def ledger_on_fitted_demand(
    sales: DataFrame, policy: ReorderPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build the ledger with fitted demand as the forecast, falling back to the rolling mean."""
    input_df = sales.select(
        *series.get_position_columns(sales), *SERIES_DAY_KEYS, *COUNT_COLUMNS
    )
    steps = rolling.number_steps(split_by_size(series.zero_missing_counts(input_df)))
    fitted = fit_by_size(rolling.add_recent_mean(steps, "recent_mean"))
    forecast = coalesce("forecast", "recent_mean")
    return build_reorder_ledger(
        fitted.map(lambda df: df.withColumn("forecast", forecast)), policy
    )


def best_safety_factor(
    rows: Reports,
    factors: Sequence[float] = SAFETY_FACTORS,
    policy: ReorderPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each series' lowest-cost factor (smallest on ties) and its cost under ``policy``."""
    candidate_factors = list(map(float, factors))
    factors = sorted({*candidate_factors, float(policy.safety_stock_factor)})
    policy_variants = {
        index: replace(policy, safety_stock_factor=factor)
        for index, factor in enumerate(factors)
    }
    safety_factor = get(lit(factors), col("policy").cast("int"))
    totals = simulate_totals(rows, policy_variants).withColumns(
        {"safety_stock_factor": safety_factor, "total_cost": policy.total_cost()}
    )
    # Round costs so that floating-point error does not break ties.
    sort_key = struct(F.round("total_cost", 4), "safety_stock_factor", *TOTAL_COLUMNS)
    is_default = col("safety_stock_factor") == policy.safety_stock_factor
    best = totals.groupBy(*SERIES_KEYS).agg(
        F.min(when(col("safety_stock_factor").isin(candidate_factors), sort_key)).alias(
            "best"
        ),
        F.max(when(is_default, col("total_cost"))).alias("default_cost"),
    )
    best_columns = [f"best.{name}" for name in ("safety_stock_factor", *TOTAL_COLUMNS)]
    return best.select(*SERIES_KEYS, *best_columns, "default_cost")


def compute_lead_time_sensitivity(
    rows: Reports,
    lead_times: Iterable[int] = LEAD_TIMES,
    policy: ReorderPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute policy totals for each store and lead time."""
    policy_variants = {
        days: replace(policy, lead_time_days=days) for days in lead_times
    }
    totals = simulate_totals(rows, policy_variants).withColumn(
        "total_cost", policy.total_cost()
    )
    by_store = totals.groupBy(
        "store_id", col("policy").cast("int").alias("lead_time_days")
    )
    return by_store.agg(*_sum_columns(TOTAL_COLUMNS))


def compute_forecast_error_cost(
    rows: Reports, policy: ReorderPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each series' cost and lost sales under its forecast and under a perfect forecast."""
    return compare_forecasts(
        rows, {"plan": "forecast", "foresight": "units_sold"}, policy
    )


def compute_holdout_cost(
    sales: DataFrame, policy: ReorderPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each series' holdout cost and lost sales under the model and a mean baseline.

    Unlike fitted values and the fallback forecast, both are out-of-sample, so the difference is
    what the model would actually have saved.
    """
    input_df = sales.select(
        *series.get_position_columns(sales), *SERIES_DAY_KEYS, *COUNT_COLUMNS
    )
    holdout_df = materialize(rolling_backtest(input_df))
    return compare_forecasts(
        holdout_df, {"model": "forecast", "baseline": "baseline"}, policy
    )


def compare_forecasts(
    rows: Reports, scenarios: Mapping[str, str], policy: ReorderPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute ``<scenario>_cost`` and ``<scenario>_lost`` per series for each forecast column."""
    policy_variants = [
        replace(policy, forecast_column=column) for column in scenarios.values()
    ]
    metrics = {"cost": policy.total_cost(), "lost": col("total_stockout")}
    pivot_exprs = [
        F.sum(when(col("policy") == index, value)).alias(f"{scenario}_{metric}")
        for index, scenario in enumerate(scenarios)
        for metric, value in metrics.items()
    ]
    return (
        simulate_totals(rows, dict(enumerate(policy_variants)))
        .groupBy(*SERIES_KEYS)
        .agg(*pivot_exprs)
    )


def compare_policies(rows: Reports, policies: DataFrame) -> DataFrame:
    """Compute totals and fill rate across all series for each policy; invalid policies get nulls.

    Policies are treated as configuration: the driver reads them in batches and sends them to the
    tasks. Each batch requires one pass over the rows.
    """
    policies = with_policy_defaults(policies)
    policy_params = struct(*RUN_PARAM_COLUMNS, "initial_inventory")
    valid_policies = (
        policies.filter("valid").select("policy_id", policy_params).toLocalIterator()
    )
    batch_totals = [
        simulate_totals(
            rows,
            {
                policy_id: ReorderPolicy(**params.asDict())
                for policy_id, params in batch
            },
        )
        for batch in batched(valid_policies, _POLICIES_PER_PASS)
    ]
    zero_totals = policies.select(
        "policy_id", *(lit(0).alias(name) for name in SUM_COLUMNS)
    )
    totals = reduce(
        DataFrame.union,
        (df.select("policy", *SUM_COLUMNS) for df in batch_totals),
        zero_totals,
    )
    totals = totals.groupBy("policy_id").agg(*_sum_columns(SUM_COLUMNS))
    fulfilled_qty = col("total_demand") - col("total_stockout")
    metrics = {
        "total_cost": compute_total_cost(*map(col, COST_COLUMNS)),
        "total_stockout": col("total_stockout"),
        "orders_placed": col("orders_placed"),
        "fill_rate": try_divide(fulfilled_qty, "total_demand"),
    }
    metric_columns = [
        when(col("valid"), value).alias(name) for name, value in metrics.items()
    ]
    return policies.join(totals, "policy_id").select(
        "policy_id", "valid", *metric_columns
    )


def compare_policy_to_actuals(
    rows: Reports, policy: ReorderPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compare simulated and recorded lost sales and units held, by store and month."""
    ledger = build_reorder_ledger(rows, policy).filter(isnotnull("date"))
    return ledger.groupBy("store_id", month_start().alias("month_start")).agg(
        F.sum("stockout_qty").alias("policy_lost"),
        F.sum("ending_inventory").alias("policy_held"),
        F.sum("total_cost").alias("policy_cost"),
        F.sum(greatest(-ending_stock(), lit(0))).alias("recorded_lost"),
        F.sum(greatest(ending_stock(), lit(0))).alias("recorded_held"),
    )


def build_order_book(
    rows: Reports, policy: ReorderPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each simulated order with its receipt details and the sales lost while it was open."""
    lead_time = policy.lead_time_days
    has_order = col("order_qty") > 0

    def build_order_columns(window: WindowSpec) -> dict[str, Column]:
        lead_time_stockout = F.sum("stockout_qty").over(
            window.rowsBetween(1, lead_time)
        )
        return {
            "order_date": col("date"),
            "received": lead("step", lead_time).over(window).isNotNull(),
            "receipt_date": lead("date", lead_time).over(window),
            "lost_while_open": coalesce(lead_time_stockout, lit(0)),
        }

    def extract_ordinary_orders(ledger: DataFrame) -> DataFrame:
        window = Window.partitionBy(*SERIES_KEYS).orderBy("step")
        order_no = count_if(has_order).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return ledger.withColumns(
            {**build_order_columns(window), "order_no": order_no}
        ).filter(has_order)

    def extract_oversized_orders(ledger: DataFrame) -> DataFrame:
        orders = with_bounded_window_columns(
            ledger, "step", SERIES_KEYS, lead_time, build_order_columns
        ).filter(has_order)
        return number_rows(
            orders.select(*SERIES_KEYS, "step", *output_columns),
            ["step"],
            "order_no",
            by=SERIES_KEYS,
        )

    output_columns = [
        "order_date",
        "order_qty",
        "received",
        "receipt_date",
        "lost_while_open",
    ]
    orders = build_ledger_by_size(rows, policy).map(
        extract_ordinary_orders, extract_oversized_orders
    )
    return orders.map(
        lambda df: df.select(*SERIES_KEYS, "order_no", *output_columns)
    ).union()


def suggest_reorders(
    sales: DataFrame, forecasts: DataFrame, policy: ReorderPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Suggest an order quantity from each series' latest inventory, assuming no order is open.

    Uses the latest forecast for the next day, falling back to the mean of the last seven rows.
    If there is no ``forecast_id`` column, as in ``forecast_ahead`` output, the highest is used.
    """
    latest_inventory = series.get_latest_inventory(sales, rolling.DEFAULT_WINDOW_SIZE)
    version_col = "forecast_id" if "forecast_id" in forecasts.columns else "forecast"
    valid_forecasts = forecasts.filter(finite_or_null("forecast").isNotNull())
    valid_forecasts = valid_forecasts.select(
        *SERIES_DAY_KEYS, "forecast", col(version_col).alias("version")
    )
    joined = latest_inventory.withColumn("date", date_add("last_date", 1)).join(
        valid_forecasts, SERIES_DAY_KEYS, "left"
    )
    latest_forecast = max_by("forecast", "version").alias("plan")
    joined = joined.groupBy(*latest_inventory.columns).agg(latest_forecast)

    forecast = coalesce("plan", "recent_mean")
    lead_time = policy.lead_time_days
    safety_factor = policy.safety_stock_factor
    reorder_point = ((forecast * safety_factor) * lead_time).cast("bigint")
    order_qty = greatest(
        ((forecast * lead_time) * safety_factor).cast("bigint"), lit(1)
    )
    return joined.select(
        *SERIES_KEYS,
        "last_date",
        "on_hand",
        forecast.alias("forecast"),
        isnotnull("plan").alias("from_plan"),
        reorder_point.alias("reorder_point"),
        when(col("on_hand") < reorder_point, order_qty).otherwise(0).alias("order_qty"),
    )


def _sum_columns(columns: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]
