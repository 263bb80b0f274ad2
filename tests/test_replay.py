"""Tests for the reorder simulation, from single NumPy runs to oversized series on Spark."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, spark_partition_id

from shelfcast.kernels import block_chain
from shelfcast.kernels.reorder_rule import initial_state, simulate_run, simulate_runs
from shelfcast.operators import replay_tasks, replenishment
from shelfcast.operators.reorder_policy import ReorderPolicy
from shelfcast.operators.replay import build_reorder_ledger
from shelfcast.plans.forecasting import forecast_rolling_backtest
from shelfcast.plans.replenishment import (
    reorder_on_held_out_forecast,
    reorder_on_model_forecast,
)
from shelfcast.schema import SERIES_KEYS
from tests.brute_force import assert_valid_fits, simulate_reorders
from tests.helpers import read_reports_as_pandas, make_sales_df, series_rows

OUTPUT_COLUMNS = ["stockout_qty", "order_qty", "ending_inventory"]


def test_ledger_matches_hand_computed_example(spark):
    sales = make_sales_df(
        spark, series_rows([8, 9, 7, 6, 10, 4, 0, 3], inventory_level=20)
    )
    ledger = build_reorder_ledger(sales.withColumn("forecast", lit(8.0)))
    ledger_pdf = ledger.toPandas().sort_values("step")
    assert ledger_pdf.stockout_qty.tolist() == [0, 0, 4, 0, 0, 1, 0, 0]
    assert ledger_pdf.order_qty.tolist() == [19, 0, 0, 19, 0, 0, 0, 19]
    assert ledger_pdf.ending_inventory.tolist() == [12, 3, 19, 13, 3, 19, 19, 16]
    assert replenishment.aggregate_ledger_totals(ledger).first()[2:] == pytest.approx(
        (45.4, 5, 3)
    )


@pytest.mark.parametrize("stock, ordered", [(53, 0), (52, 54)])
def test_reorder_point_and_order_size_truncate_differently(stock, ordered):
    ledger = simulate_run(
        np.zeros(1), np.array([9.0]), 5, 1.2, initial_state(np.float64(stock))
    )
    assert ledger[1, 0] == ordered


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    lengths=st.lists(st.integers(1, 40), min_size=1, max_size=40),
    rules=st.integers(1, 30),
    seed=st.integers(0, 2**16),
)
def test_vectorized_runs_match_sequential_runs(lengths, rules, seed):
    rng = np.random.default_rng(seed)
    shape = (len(lengths), rules)
    demand = rng.integers(-3, 30, sum(lengths)).astype(float)
    forecast = rng.uniform(-2, 25, (sum(lengths), rules))
    lead_time = rng.integers(1, 9, shape)
    safety_factor = rng.uniform(1, 3, shape)
    stock = rng.integers(-5, 60, shape).astype(float)
    offsets = np.cumsum([0, *lengths[:-1]])
    ledger = simulate_runs(
        demand, forecast, offsets, lead_time, safety_factor, initial_state(stock)
    )
    for index in np.ndindex(shape):
        row_slice = slice(offsets[index[0]], offsets[index[0]] + lengths[index[0]])
        rule = index[1]
        params = stock[index], lead_time[index], safety_factor[index]
        expected = np.array(
            simulate_reorders(demand[row_slice], forecast[row_slice, rule], *params)
        )
        np.testing.assert_array_equal(ledger[1:, row_slice, rule].T, expected[:, 1:])


def test_simulation_state_carries_across_chunks(monkeypatch):
    monkeypatch.setattr(replay_tasks, "_MAX_CHUNK_ROWS", 7)
    units = np.random.default_rng(0).integers(0, 20, 40)
    columns = {
        "step": [*range(1, 21)] * 2,
        "units_sold": units,
        "forecast": units * 1.0,
    }
    batches = pa.table({**columns, "inventory_level": [30] * 40}).to_batches(7)
    ledger = pa.Table.from_batches(replay_tasks.ledger_rows(batches, ReorderPolicy()))
    expected = [
        stock
        for run in np.split(units, 2)
        for *_, stock in simulate_reorders(run, run, 30)
    ]
    assert ledger["ending_inventory"].to_pylist() == expected
    with pytest.raises(ValueError, match="in order"):
        list(replay_tasks.ledger_rows(batches[1:], ReorderPolicy()))


def test_oversized_series_replay_is_distributed_and_exact(splitting):
    # The steady series never reaches its reorder point, so its state always depends on its initial stock.
    demand = {
        "noisy": np.random.default_rng(0).poisson(4, 250),
        "steady": np.full(250, 2),
    }
    initial_stock = {"noisy": 10, "steady": 1000}
    input_series = [
        series_rows(demand[name], name, inventory_level=initial_stock[name])
        for name in demand
    ]
    ledger = build_reorder_ledger(make_sales_df(splitting, *input_series))
    ledger = (
        ledger.withColumn("task", spark_partition_id()).toPandas().sort_values("step")
    )
    for name, units in demand.items():
        series_pdf = ledger[ledger.product_id == name]
        np.testing.assert_array_equal(
            series_pdf[OUTPUT_COLUMNS],
            simulate_reorders(units, units, initial_stock[name]),
        )
        assert series_pdf.task.nunique() > 2


def replay_until_converged(
    demand, forecast, stock: float, policy_params: tuple, size: int
) -> int:
    """Replay blocks until their entry states converge, verify them, and return the pass count."""
    slices = [slice(start, start + size) for start in range(0, len(demand), size)]

    def simulate_slice(row_slice: slice, states):
        return block_chain.simulate_block(
            demand[row_slice],
            forecast[row_slice],
            *policy_params,
            np.reshape(states, (-1, 3)),
        )

    blocks = [simulate_slice(row_slice, [stock, 0, 0]) for row_slice in slices]
    for passes in range(1, len(slices) + 1):
        entry_states, pending_states = zip(
            *block_chain.resolve_entry_states(blocks, passes)
        )
        if not any(pending_states):
            break
        blocks = [
            block.merge(simulate_slice(*args))
            for block, *args in zip(blocks, slices, pending_states)
        ]
    state = initial_state(np.float64(stock))
    for row_slice, entry_state in zip(slices, entry_states):
        assert entry_state == tuple(state) and not any(pending_states)
        simulate_run(demand[row_slice], forecast[row_slice], *policy_params, state)
    return passes


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    size=st.integers(1, 60),
    spread=st.sampled_from([0, 1, 12]),
    stock=st.sampled_from([-5, 0, 40, 900]),
    seed=st.integers(0, 2**16),
)
def test_block_entry_states_match_sequential_simulation(size, spread, stock, seed):
    rng = np.random.default_rng(seed)
    demand, forecast = 9.0 + rng.integers(-spread, spread + 1, (2, 9 * size))
    replay_until_converged(
        demand, forecast, stock, (float(rng.integers(1, 9)), rng.uniform(1, 3)), size
    )


@pytest.mark.parametrize(
    "stock, factor", [(20, 1.2), (10**9, 1.2), (300_000, 3.0), (50, 2.37)]
)
def test_long_constant_demand_run_converges_in_few_passes(stock, factor):
    demand = np.full(20_000, 100.0)
    assert replay_until_converged(demand, demand, stock, (2.0, factor), size=500) <= 5


def test_doubling_blocks_of_constant_series_adds_no_passes(splitting, monkeypatch):
    pass_counts, released_tables = [], []
    monkeypatch.setattr("shelfcast.operators.replay.release", released_tables.append)
    for num_blocks in (6, 12):
        units = np.full(40 * num_blocks, 9)
        ledger = build_reorder_ledger(
            make_sales_df(splitting, series_rows(units, inventory_level=20))
        )
        ledger_pdf = ledger.toPandas().sort_values("step")
        np.testing.assert_array_equal(
            ledger_pdf[OUTPUT_COLUMNS], simulate_reorders(units, units, 20)
        )
        pass_counts.append(len(released_tables) + 1)
        released_tables.clear()
    assert pass_counts[0] == pass_counts[1] <= 3


def test_ledger_matches_reference_simulation_on_fitted_demand(spark, odd_dir):
    ledger = reorder_on_model_forecast(spark, odd_dir).toPandas()
    sales_pdf = read_reports_as_pandas(odd_dir).set_index("row_id")
    assert sorted(ledger.row_id) == sorted(sales_pdf.index)
    for _, series_pdf in ledger.sort_values(["date", "row_id"]).groupby(SERIES_KEYS):
        stock = sales_pdf.inventory_level[series_pdf.row_id.iloc[0]]
        expected = simulate_reorders(series_pdf.units_sold, series_pdf.forecast, stock)
        np.testing.assert_array_equal(series_pdf[OUTPUT_COLUMNS], expected)
        if len(series_pdf) >= 30 and series_pdf.date.notna().all():
            assert_valid_fits(series_pdf, SERIES_KEYS)
        else:
            np.testing.assert_allclose(
                series_pdf.forecast, series_pdf.units_sold.rolling(7, 1).mean()
            )


def test_held_out_costs_match_reference_simulation_on_backtest(spark, long_dir):
    costs = (
        reorder_on_held_out_forecast(spark, long_dir).toPandas().set_index(SERIES_KEYS)
    )
    held_out = forecast_rolling_backtest(spark, long_dir).toPandas()
    joined_pdf = held_out.merge(read_reports_as_pandas(long_dir)).sort_values(
        ["date", "row_id"]
    )
    assert len(costs) == joined_pdf.groupby(SERIES_KEYS).ngroups > 0
    for key, series_pdf in joined_pdf.groupby(SERIES_KEYS):
        expected = []
        for forecast in (series_pdf.forecast, series_pdf.baseline):
            steps = simulate_reorders(
                series_pdf.units_sold, forecast, series_pdf.inventory_level.iloc[0]
            )
            stockout_qty, order_qty, inventory = np.transpose(steps)
            expected += [
                (0.1 * inventory + stockout_qty + 10 * (order_qty > 0)).sum(),
                stockout_qty.sum(),
            ]
        np.testing.assert_allclose(costs.loc[key], expected)


def test_missing_forecast_error_identifies_series(spark):
    sales = make_sales_df(spark, series_rows([1])).withColumn(
        "forecast", lit(None).cast("double")
    )
    with pytest.raises(PythonException, match="Store S, product P"):
        build_reorder_ledger(sales).collect()


@pytest.mark.parametrize("terms", [{"lead_time_days": 0}, {"order_cost": float("nan")}])
def test_invalid_policies_are_rejected(terms):
    with pytest.raises(ValueError):
        ReorderPolicy(**terms)
