"""The reorder-point recurrence, the only part of a backtest that window functions cannot express.

Each sales record is one step. Within a step, in order: demand is filled from stock and unmet demand
is lost; if no order is open and stock is below the reorder point, an order is placed; an order
placed ``lead_time`` steps ago arrives. The reorder point and the order quantity multiply the same
factors in a different order, so they can differ by one unit after truncation.

Quantities are doubles, which are exact for integers up to 2**53 and cannot wrap around.
"""

from __future__ import annotations

import numpy as np

# Below this many (run, policy) pairs, a scalar Python loop is faster than vectorized NumPy calls.
_MIN_VECTOR_WIDTH = 96


def initial_state(stock: np.ndarray) -> np.ndarray:
    """Stack the initial stock, units on order and steps until arrival along a new first axis."""
    return np.stack([stock, np.zeros_like(stock), np.zeros_like(stock)])


def simulate_runs(
    demand, forecast, starts, lead_time, safety_factor, state
) -> np.ndarray:
    """Simulate multiple runs under multiple policies in lockstep, one step at a time.

    Args:
        demand: Units per step, shape (steps,), with all runs concatenated.
        forecast: Forecast units, shape (steps, policies).
        starts: Index of the first step of each run.
        lead_time, safety_factor: Policy parameters, shape (runs, policies).
        state: As returned by ``initial_state``, shape (3, runs, policies); updated in place.

    Returns:
        Opening stock, units ordered and closing stock, shape (3, steps, policies).
    """
    ledger = np.empty((3, *forecast.shape))
    ends = np.append(starts[1:], len(demand))
    active_runs, rows = np.arange(len(starts)), starts
    while len(active_runs) * forecast.shape[1] >= _MIN_VECTOR_WIDTH:
        stock, on_order, steps_left = state[:, active_runs]
        lead_times = lead_time[active_runs]
        factors = safety_factor[active_runs]
        for _ in range((ends[active_runs] - rows).min()):
            reorder_point, order_qty = reorder_point_and_quantity(
                forecast[rows], lead_times, factors
            )
            on_hand = np.maximum(stock - demand[rows, None], 0.0)
            should_order = (steps_left == 0) & (on_hand < reorder_point)
            ledger[0, rows] = stock
            ledger[1, rows] = ordered = np.where(should_order, order_qty, 0.0)
            ledger[2, rows] = stock = np.where(
                steps_left == 1, on_hand + on_order, on_hand
            )
            on_order = np.where(steps_left > 1, on_order, ordered)
            steps_left = np.where(
                should_order, lead_times, steps_left - (steps_left > 0)
            )
            rows = rows + 1
        state[:, active_runs] = stock, on_order, steps_left
        unfinished = rows < ends[active_runs]
        active_runs = active_runs[unfinished]
        rows = rows[unfinished]

    for run, row in zip(active_runs, rows):
        tail = slice(row, ends[run])
        for policy, params in enumerate(zip(lead_time[run], safety_factor[run])):
            run_state = state[:, run, policy]
            ledger[:, tail, policy] = simulate_run(
                demand[tail], forecast[tail, policy], *params, run_state
            )
    return ledger


def simulate_run(demand, forecast, lead_time, safety_factor, state) -> np.ndarray:
    """Like ``simulate_runs``, for one run and policy. Takes shape (steps,), returns (3, steps)."""
    reorder_points, order_qtys = reorder_point_and_quantity(
        forecast, lead_time, safety_factor
    )
    stock, on_order, steps_left = state.tolist()
    stock_levels, orders = [stock], []
    for units, reorder_point, order_qty in zip(
        demand.tolist(), reorder_points.tolist(), order_qtys.tolist()
    ):
        stock = stock - units if stock > units else 0.0
        ordered = 0.0
        if steps_left:
            steps_left -= 1
            if not steps_left:
                stock, on_order = stock + on_order, 0.0
        elif stock < reorder_point:
            ordered = order_qty
            on_order = order_qty
            steps_left = int(lead_time)
        stock_levels.append(stock)
        orders.append(ordered)
    state[:] = stock, on_order, steps_left
    return np.array([stock_levels[:-1], orders, stock_levels[1:]])


def reorder_point_and_quantity(forecast, lead_time, safety_factor):
    """Return the stock level below which an order is placed, and the order quantity."""
    reorder_point = np.trunc((safety_factor * forecast) * lead_time)
    return reorder_point, np.maximum(
        np.trunc((forecast * lead_time) * safety_factor), 1.0
    )
