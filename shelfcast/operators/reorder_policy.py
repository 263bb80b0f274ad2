"""Reorder policy parameters, represented as a dataclass and as DataFrame columns."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from shelfcast.functions.measures import finite_or_null

# Parameters that control ordering. Columns with these names override the policy for a whole series.
RUN_PARAM_COLUMNS = ["lead_time_days", "safety_stock_factor"]
COST_COLUMNS = ["holding_cost", "stockout_cost", "order_cost"]


@dataclass(frozen=True)
class ReorderPolicy:
    """Parameters and unit costs of a reorder-point policy.

    Attributes:
        lead_time_days: Number of steps (sales rows) between placing and receiving an order.
        safety_stock_factor: Multiplier on expected lead-time demand that sets both the reorder
            point and the order quantity.
        holding_cost, stockout_cost, order_cost: Cost per unit held overnight, per unit of lost
            sales and per order, respectively.
        initial_inventory: Starting inventory; defaults to that of the series' first row.
        forecast_column: Name of the column to use as expected daily demand.
    """

    lead_time_days: int = 2
    safety_stock_factor: float = 1.2
    holding_cost: float = 0.1
    stockout_cost: float = 1.0
    order_cost: float = 10.0
    initial_inventory: int | None = None
    forecast_column: str = "forecast"

    def __post_init__(self):
        if self.lead_time_days < 1:
            raise ValueError(
                f"The lead time must be at least 1, not {self.lead_time_days}"
            )
        float_params = (
            self.safety_stock_factor,
            self.holding_cost,
            self.stockout_cost,
            self.order_cost,
        )
        if not all(map(math.isfinite, float_params)):
            raise ValueError("The safety factor and the costs must be finite")

    def total_cost(self) -> Column:
        """Return the ``compute_total_cost`` expression for this policy's unit costs."""
        return compute_total_cost(
            self.holding_cost, self.stockout_cost, self.order_cost
        )


DEFAULT_POLICY = ReorderPolicy()


def compute_total_cost(
    holding_cost: Column | float,
    stockout_cost: Column | float,
    order_cost: Column | float,
) -> Column:
    """Compute a row's total cost from ``units_held``, ``total_stockout`` and ``orders_placed``."""
    units_held, total_stockout, orders_placed = map(
        col, ("units_held", "total_stockout", "orders_placed")
    )
    return (
        units_held * holding_cost
        + total_stockout * stockout_cost
        + orders_placed * order_cost
    ).cast("double")


def with_policy_defaults(policies: DataFrame) -> DataFrame:
    """Fill null policy parameters with their defaults and add a ``valid`` flag."""
    defaults = {
        name: coalesce(name, lit(value))
        for name, value in asdict(DEFAULT_POLICY).items()
        if name in policies.columns
    }
    is_valid = col("lead_time_days") >= 1
    for name in ("safety_stock_factor", *COST_COLUMNS):
        if name in policies.columns:
            is_valid &= finite_or_null(name).isNotNull()
    return policies.withColumns(defaults).withColumn("valid", is_valid)
