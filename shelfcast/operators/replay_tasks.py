"""Executor-side functions that process the Arrow batches prepared by ``replay``.

Batches contain contiguous segments of consecutive rows: whole series, or blocks of oversized
series. They are simulated in chunks, vectorized across the segments and policies of each chunk, so
memory usage is independent of partition size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import fields
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfcast.kernels.block_chain import (
    BlockTransitions,
    resolve_entry_states,
    simulate_block,
)
from shelfcast.kernels.reorder_rule import initial_state, simulate_runs
from shelfcast.operators.reorder_policy import RUN_PARAM_COLUMNS, ReorderPolicy
from shelfcast.schema import SERIES_KEYS

# Columns for a block's first step and its entry state per policy (set on the block's first row).
BLOCK, ENTRY = "_block", "_entry"

# Per block and policy: ``BlockTransitions``, the most likely entry state and the next candidates.
_CROSSING_FIELDS = [field.name for field in fields(BlockTransitions)]
_ARRAY_COLUMNS = [*_CROSSING_FIELDS, "entry", "asks"]
CROSSINGS_SCHEMA = ", ".join(
    ["policy bigint", *(f"{name} array<double>" for name in _ARRAY_COLUMNS)]
)

QUANTITY_COLUMNS = ["start_inventory", "order_qty", "ending_inventory"]
SUM_COLUMNS = ["units_held", "total_stockout", "orders_placed", "total_demand"]

_MAX_CHUNK_ROWS = 250_000
_MAX_CHUNK_CELLS = 1_000_000

Batches = Iterable[pa.RecordBatch]


class _ChunkResult(NamedTuple):
    """A chunk's rows, segment start offsets, ledger and final state per segment."""

    rows: pa.Table
    starts: np.ndarray
    ledger: np.ndarray
    state: np.ndarray


def ledger_rows(batches: Batches, policy: ReorderPolicy) -> Batches:
    """Yield the input rows with the simulated ``QUANTITY_COLUMNS`` appended."""
    for chunk, _, ledger, _ in _replay(batches, [policy]):
        for name, values in zip(QUANTITY_COLUMNS, ledger):
            chunk = chunk.append_column(name, pa.array(values[:, 0]).cast(pa.int64()))
        yield from chunk.to_batches()


def partial_totals(
    batches: Batches, keys: list[str], policies: Mapping[int, ReorderPolicy]
) -> Batches:
    """Yield partial aggregates of ``SUM_COLUMNS`` for each segment and ``policy``."""
    for chunk, starts, (start_stock, order_qty, end_stock), _ in _replay(
        batches, list(policies.values())
    ):
        demand = np.broadcast_to(
            chunk["units_sold"].to_numpy()[:, None], start_stock.shape
        )
        stockout_qty = np.maximum(demand - start_stock, 0.0)
        totals = chunk.select(keys).take(starts.repeat(len(policies)))
        totals = totals.append_column(
            "policy", pa.array(np.tile(list(policies), len(starts)))
        )
        for name, values in zip(
            SUM_COLUMNS, (end_stock, stockout_qty, order_qty > 0, demand)
        ):
            segment_sums = np.add.reduceat(values, starts, dtype=float)
            totals = totals.append_column(name, pa.array(segment_sums.ravel()))
        yield from totals.to_batches()


def compute_block_crossings(
    rows: pa.Table, keys: list[str], policies: Sequence[ReorderPolicy]
) -> pa.Table:
    """Compute a block's state transitions from its ``ENTRY`` states, or from an initial guess."""
    rows = rows.sort_by("step")
    first_row = rows.slice(0, 1)
    demand = rows["units_sold"].to_numpy().astype(float)
    candidate_states = (
        first_row[ENTRY][0].as_py() or _get_entry_state(first_row, policies)[:, 0].T
    )
    policy_params = zip(
        *(_get_policy_param(first_row, policies, name)[0] for name in RUN_PARAM_COLUMNS)
    )
    transitions = [
        vars(simulate_block(demand, forecast, *params, np.reshape(states, (-1, 3))))
        for forecast, params, states in zip(
            _get_forecast_matrix(rows, policies).T, policy_params, candidate_states
        )
    ]
    key_table = first_row.select([*keys, BLOCK]).take([0] * len(policies))
    return _append_array_columns(
        key_table.append_column("policy", pa.array(range(len(policies)))), transitions
    )


def merge_run_crossings(rows: pa.Table, num_passes: int) -> pa.Table:
    """Merge the block transitions of one run and policy, and recompute ``entry`` and ``asks``."""
    # Only rows from earlier passes have an entry state, so each block's newest results sort last.
    rows = rows.take(
        np.lexsort([np.asarray(rows["entry"].is_null()), rows[BLOCK].to_numpy()])
    )
    by_block: dict[int, BlockTransitions] = {}
    for block, *field_arrays in zip(
        rows[BLOCK].to_pylist(), *(rows[name] for name in _CROSSING_FIELDS)
    ):
        transitions = BlockTransitions(
            *(array.values.to_numpy() for array in field_arrays)
        )
        by_block[block] = (
            by_block[block].merge(transitions) if block in by_block else transitions
        )
    results = zip(
        by_block.values(), resolve_entry_states(list(by_block.values()), num_passes)
    )
    transitions = [
        {**vars(merged), "entry": entry, "asks": candidates}
        for merged, (entry, candidates) in results
    ]
    _, first_indices = np.unique(rows[BLOCK].to_numpy(), return_index=True)
    return _append_array_columns(
        rows.drop_columns(_ARRAY_COLUMNS).take(first_indices), transitions
    )


def _append_array_columns(names: pa.Table, rows: Sequence[Mapping]) -> pa.Table:
    for name in _ARRAY_COLUMNS:
        arrays = [np.ravel(row[name]) if name in row else None for row in rows]
        names = names.append_column(name, pa.array(arrays, pa.list_(pa.float64())))
    return names


def _replay(
    batches: Batches, policies: Sequence[ReorderPolicy]
) -> Iterator[_ChunkResult]:
    """Simulate chunks in order, carrying state forward when a segment spans a chunk boundary."""
    last_state, last_step = None, 0
    for chunk in _iter_chunks(
        batches, min(_MAX_CHUNK_ROWS, _MAX_CHUNK_CELLS // len(policies))
    ):
        step = chunk["step"].to_numpy()
        is_segment_start = step == (
            chunk[BLOCK].to_numpy() if BLOCK in chunk.column_names else 1
        )
        if not (is_segment_start | (np.diff(step, prepend=last_step) == 1)).all():
            raise ValueError(
                "The reports of a series did not arrive together and in order"
            )
        starts = np.union1d([0], np.flatnonzero(is_segment_start))
        first_rows = chunk.take(starts)
        state = _get_entry_state(first_rows, policies)
        if not is_segment_start[0]:
            state[:, 0] = last_state
        demand = chunk["units_sold"].to_numpy().astype(float)
        policy_params = [
            _get_policy_param(first_rows, policies, name) for name in RUN_PARAM_COLUMNS
        ]
        ledger = simulate_runs(
            demand, _get_forecast_matrix(chunk, policies), starts, *policy_params, state
        )
        yield _ChunkResult(chunk, starts, ledger, state)
        last_state, last_step = state[:, -1], step[-1]


def _iter_chunks(batches: Batches, size: int) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= max(size, 1):
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _get_entry_state(
    first_rows: pa.Table, policies: Sequence[ReorderPolicy]
) -> np.ndarray:
    """Return each segment's ``ENTRY`` state, defaulting to initial inventory with no open order."""
    policy_inventory = np.array(
        [policy.initial_inventory for policy in policies], dtype=float
    )
    recorded_inventory = first_rows["inventory_level"].to_numpy()[:, None]
    state = initial_state(
        np.where(np.isnan(policy_inventory), recorded_inventory, policy_inventory)
    )
    if ENTRY in first_rows.column_names:
        for segment_index, entry_state in enumerate(first_rows[ENTRY].to_pylist()):
            if entry_state:
                state[:, segment_index] = np.transpose(entry_state)
    return state


def _get_policy_param(
    first_rows: pa.Table, policies: Sequence[ReorderPolicy], name: str
) -> np.ndarray:
    if name in first_rows.column_names:
        values = first_rows[name].to_numpy()[:, None]
    else:
        values = [getattr(policy, name) for policy in policies]
    return np.broadcast_to(values, (first_rows.num_rows, len(policies))).astype(float)


def _get_forecast_matrix(
    rows: pa.Table, policies: Sequence[ReorderPolicy]
) -> np.ndarray:
    forecast_columns = [policy.forecast_column for policy in policies]
    required_columns = (
        forecast_columns if len(set(forecast_columns)) > 1 else forecast_columns[:1]
    )
    forecasts = np.column_stack(
        [rows[name].to_numpy().astype(float) for name in required_columns]
    )
    invalid_mask = ~np.isfinite(forecasts).all(axis=1)
    if invalid_mask.any():
        store, product = (rows[key][invalid_mask.argmax()] for key in SERIES_KEYS)
        raise ValueError(
            f"Store {store}, product {product} has a report without a forecast"
        )
    return np.broadcast_to(forecasts, (rows.num_rows, len(policies)))
