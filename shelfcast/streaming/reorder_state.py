"""Apply the reorder policy as a stateful stream, tracking each series' inventory and open order.

Reports are processed in ``row_id`` order and skipped unless dated after all previous reports in the
series. Files in the backlog at startup may be in any order. A later file with an out-of-order
``row_id`` for any series fails the job, because the simulation cannot be rolled back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, date_from_unix_date, lit
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfcast.functions.dates import epoch_day
from shelfcast.jobs.steps import log
from shelfcast.kernels.reorder_rule import simulate_run
from shelfcast.operators.reorder_policy import DEFAULT_POLICY, ReorderPolicy
from shelfcast.operators.rolling import DEFAULT_WINDOW_SIZE
from shelfcast.operators.series import has_series_key, zero_missing_counts
from shelfcast.schema import COUNT_COLUMNS, SERIES_KEYS
from shelfcast.streaming.runner import StreamRun

_NO_DAY = -(2**31)

Frames = Iterator[pd.DataFrame]


class SeriesState(NamedTuple):
    """Streaming state for one series. Its size is bounded regardless of the number of reports."""

    last_day: int = _NO_DAY
    ending_inventory: int = 0
    open_order_qty: int = 0
    reports_to_wait: int = 0
    units_held: int = 0
    total_stockout: int = 0
    orders_placed: int = 0
    skipped_rows: int = 0
    last_row_id: int = -(2**63)
    recent_units: tuple[int, ...] = ()


_COUNTER_SCHEMA = ", ".join(f"{name} bigint" for name in SeriesState._fields[:-1])


def reorder_state(run: StreamRun, policy: ReorderPolicy = DEFAULT_POLICY) -> DataFrame:
    """Maintain each series' inventory, open order and running totals in ``reorder_state``.

    Spark reads files by modification time. If that differs from ``row_id`` order, the backlog is
    processed as one batch, where order does not matter; ``files_per_batch`` applies to later files.
    """
    if run.files_per_batch and not run.files_follow("store_days", "row_id"):
        log.info(
            "reorder state: file times do not follow row_id; catching up in one batch"
        )
        _run_reorder_policy(replace(run, every=None, files_per_batch=None), policy)
    return _run_reorder_policy(run, policy)


def _run_reorder_policy(run: StreamRun, policy: ReorderPolicy) -> DataFrame:
    def update_series(key: tuple, pdf_iter: Frames, group_state: GroupState) -> Frames:
        state = _update_state(
            SeriesState(*group_state.get) if group_state.exists else SeriesState(),
            pdf_iter,
            policy,
        )
        group_state.update((*state[:-1], list(state.recent_units)))
        if state.last_day != _NO_DAY:
            yield pd.DataFrame(
                [(*key, *state[:-1])], columns=[*SERIES_KEYS, *SeriesState._fields[:-1]]
            )

    reports_df = zero_missing_counts(run.read("store_days")).where(has_series_key())
    day = coalesce(epoch_day(), lit(_NO_DAY)).alias("day")
    reports_df = reports_df.select(*SERIES_KEYS, "row_id", day, *COUNT_COLUMNS)
    collapsed_df = reports_df.mapInArrow(
        _collapse_skipped_reports,
        f"{reports_df.schema.toDDL()}, reports long, last_id long",
    )
    state_df = collapsed_df.groupBy(*SERIES_KEYS).applyInPandasWithState(
        update_series,
        outputStructType=f"store_id string, product_id string, {_COUNTER_SCHEMA}",
        stateStructType=f"{_COUNTER_SCHEMA}, recent_units array<bigint>",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    state_df = state_df.select(
        *SERIES_KEYS,
        date_from_unix_date(col("last_day").cast("int")).alias("last_date"),
        "ending_inventory",
        "open_order_qty",
        policy.total_cost().alias("total_cost"),
        "total_stockout",
        "orders_placed",
        "skipped_rows",
    )
    return run.upsert(state_df, "reorder_state", SERIES_KEYS)


def _collapse_skipped_reports(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Collapse reports that are certain to be skipped into the preceding retained report.

    ``reports`` is the number of reports a row represents and ``last_id`` is their maximum ID. This
    runs before the shuffle, so a heavily duplicated series reaches its task as only a few rows.
    """
    for batch in batches:
        key_codes = np.array(
            [batch[key].dictionary_encode().indices for key in SERIES_KEYS]
        )
        sort_order = np.lexsort([batch["row_id"].to_numpy(), *key_codes])
        series_ids = np.diff(key_codes[:, sort_order], prepend=0).any(axis=0).cumsum()
        # Pack the series ID into the high bits so the running maximum resets for each series.
        latest_day = np.maximum.accumulate(
            (series_ids << 32) + batch["day"].to_numpy()[sort_order]
        )
        _, first_indices, counts = np.unique(
            latest_day, return_index=True, return_counts=True
        )
        collapsed = batch.take(sort_order[first_indices]).append_column(
            "reports", pa.array(counts)
        )
        yield collapsed.append_column(
            "last_id", batch["row_id"].take(sort_order[first_indices + counts - 1])
        )


def _update_state(
    state: SeriesState, pdf_iter: Frames, policy: ReorderPolicy
) -> SeriesState:
    state, (_, days, units, inventory) = _select_in_order_reports(pdf_iter, state)
    if not len(days):
        return state

    sim_state = np.array(
        [state.ending_inventory, state.open_order_qty, state.reports_to_wait], float
    )
    if state.last_day == _NO_DAY:
        sim_state[0] = (
            inventory[0]
            if policy.initial_inventory is None
            else policy.initial_inventory
        )
    units_history = np.concatenate([np.array(state.recent_units, "int64"), units])
    rolling_sums = np.convolve(units_history, np.ones(DEFAULT_WINDOW_SIZE, "int64"))[
        : len(units_history)
    ]
    rolling_means = rolling_sums / np.minimum(
        np.arange(1, len(units_history) + 1), DEFAULT_WINDOW_SIZE
    )
    policy_params = policy.lead_time_days, policy.safety_stock_factor
    opening_stock, order_qty, closing_stock = simulate_run(
        units, rolling_means[-len(units) :], *policy_params, sim_state
    )
    return SeriesState(
        int(days[-1]),
        *map(int, sim_state),
        units_held=state.units_held + int(closing_stock.sum()),
        total_stockout=state.total_stockout
        + int(np.maximum(units - opening_stock, 0).sum()),
        orders_placed=state.orders_placed + int(np.count_nonzero(order_qty)),
        skipped_rows=state.skipped_rows,
        last_row_id=state.last_row_id,
        recent_units=tuple(units_history[1 - DEFAULT_WINDOW_SIZE :].tolist()),
    )


def _select_in_order_reports(
    pdf_iter: Frames, state: SeriesState
) -> tuple[SeriesState, np.ndarray]:
    """Select reports dated after all previous ones in ``row_id`` order; count the rest as skipped.

    A report rejected within a subset of rows is also rejected in the full set, so chunks are
    filtered incrementally and at most one report per date is retained between them.
    """
    report_count = 0
    last_id = state.last_row_id
    accepted = np.empty((4, 0), "int64")
    for pdf in pdf_iter:
        if (first_id := pdf["row_id"].min()) < state.last_row_id:
            store, product = pdf[SERIES_KEYS].iloc[0]
            raise ValueError(
                f"Row {first_id} of store {store}, product {product} arrived out of order,"
                f" after row {state.last_row_id}"
            )
        last_id = max(last_id, int(pdf["last_id"].max()))
        report_count += int(pdf["reports"].sum())
        accepted = np.hstack(
            [
                accepted,
                [pdf[name].to_numpy() for name in ("row_id", "day", *COUNT_COLUMNS)],
            ]
        )
        accepted = accepted[:, np.argsort(accepted[0])]
        prev_max_day = np.maximum.accumulate(np.append(state.last_day, accepted[1]))[
            :-1
        ]
        accepted = accepted[:, accepted[1] > prev_max_day]
    skipped_count = state.skipped_rows + report_count - accepted.shape[1]
    return state._replace(skipped_rows=skipped_count, last_row_id=last_id), accepted
