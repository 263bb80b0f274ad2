"""Backtest reorder policies against the historical demand of each series.

Each step depends on the previous step's ending inventory, so Spark partitions and sorts the rows
and tasks process them sequentially. A *run* is one series under one set of policy parameters. An
ordinary run is simulated by a single task. An oversized run is split into blocks that are simulated
in parallel once ``_resolve_entry_states`` has determined the state each block starts from.

The input is sales with a ``forecast`` on every row, ideally from ``pairing.build_forecast_steps``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    expr,
    flatten,
    least,
    lit,
    size,
    struct,
    when,
)

from shelfcast.operators import replay_tasks, series
from shelfcast.operators.reorder_policy import (
    DEFAULT_POLICY,
    RUN_PARAM_COLUMNS,
    ReorderPolicy,
)
from shelfcast.operators.replay_tasks import (
    BLOCK,
    CROSSINGS_SCHEMA,
    ENTRY,
    QUANTITY_COLUMNS,
    SUM_COLUMNS,
)
from shelfcast.operators.rolling import number_steps
from shelfcast.operators.series import SERIES_HASH
from shelfcast.schema import COUNT_COLUMNS, SERIES_KEYS
from shelfcast.skew import (
    PARTITION,
    SkewSplit,
    partition_blocks_round_robin,
    get_series_limit,
    split_by_size,
)
from shelfcast.sources.scratch import materialize, release

LEDGER_COLUMNS = [
    *SERIES_KEYS,
    "step",
    "date",
    "demand",
    "forecast",
    "start_inventory",
    "sales",
    "stockout_qty",
    "order_qty",
    "ending_inventory",
    "holding_cost",
    "stockout_cost",
    "order_cost",
    "total_cost",
]

# A plain DataFrame, or a SkewSplit that already has step numbers.
Reports = DataFrame | SkewSplit


def build_reorder_ledger(
    rows: Reports, policy: ReorderPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the simulated inventory, sales, orders and costs for each series and ``step``.

    Unmet demand is lost. An order still open at the end is charged but never received. If there is
    no forecast column, actual demand is used as a perfect forecast.
    """
    return build_ledger_by_size(rows, policy).union()


def build_ledger_by_size(
    rows: Reports, policy: ReorderPolicy = DEFAULT_POLICY
) -> SkewSplit:
    """Like ``build_reorder_ledger``, but keep ordinary and oversized series separate."""
    fulfilled_qty = least("start_inventory", "units_sold")
    stockout_qty = col("units_sold") - fulfilled_qty
    costs = {
        "holding_cost": col("ending_inventory") * float(policy.holding_cost),
        "stockout_cost": stockout_qty * float(policy.stockout_cost),
        "order_cost": when(col("order_qty") > 0, float(policy.order_cost)).otherwise(
            0.0
        ),
    }
    quantities = {
        "demand": col("units_sold"),
        "sales": fulfilled_qty,
        "stockout_qty": stockout_qty,
    }

    def simulate_ledger(runs: DataFrame) -> DataFrame:
        schema = _extend_schema_ddl(
            runs, *(f"{name} bigint" for name in QUANTITY_COLUMNS)
        )
        ledger = runs.mapInArrow(
            partial(replay_tasks.ledger_rows, policy=policy), schema
        )
        ledger = ledger.withColumns(
            {**quantities, **costs, "total_cost": sum(costs.values())}
        )
        return ledger.drop(BLOCK, ENTRY)

    steps = _as_steps(rows)
    passthrough_columns = [
        *series.get_position_columns(steps.ordinary),
        "date",
        "forecast",
    ]
    return _partition_runs(steps, [policy], passthrough_columns).map(simulate_ledger)


def simulate_totals(rows: Reports, policies: Mapping[int, ReorderPolicy]) -> DataFrame:
    """Sum units held, lost sales, orders and demand per run and ``policy`` (a key of ``policies``).

    All policies share one pass over the rows, and ledgers are aggregated within each task.
    """
    steps = _as_steps(rows)
    run_keys = _get_run_keys(steps.ordinary)
    aggregate_partition = partial(
        replay_tasks.partial_totals, keys=run_keys, policies=dict(policies)
    )
    extra_fields = ["policy bigint", *(f"{name} double" for name in SUM_COLUMNS)]
    schema = _extend_schema_ddl(steps.ordinary.select(*run_keys), *extra_fields)
    runs = _partition_runs(steps, list(policies.values()))
    totals = runs.map(lambda df: df.mapInArrow(aggregate_partition, schema)).union()
    integer_sums = [F.sum(name).cast("bigint").alias(name) for name in SUM_COLUMNS[1:]]
    return totals.groupBy(*run_keys, "policy").agg(
        F.sum("units_held").alias("units_held"), *integer_sums
    )


def _as_steps(rows: Reports) -> SkewSplit:
    if isinstance(rows, SkewSplit):
        return rows
    rows = series.zero_missing_counts(rows)
    if "forecast" not in rows.columns:
        rows = rows.withColumn("forecast", col("units_sold").cast("double"))
    return number_steps(split_by_size(rows))


def _get_run_keys(steps: DataFrame) -> list[str]:
    return [
        *SERIES_KEYS,
        *(name for name in RUN_PARAM_COLUMNS if name in steps.columns),
    ]


def _partition_runs(
    steps: SkewSplit,
    policies: Sequence[ReorderPolicy],
    passthrough_columns: Sequence[str] = (),
) -> SkewSplit:
    """Make each run, or each block of an oversized run, contiguous and sorted in one partition."""
    run_keys = _get_run_keys(steps.ordinary)
    required = [
        *run_keys,
        "step",
        *COUNT_COLUMNS,
        *(policy.forecast_column for policy in policies),
    ]
    required, columns = list(dict.fromkeys(required)), list(
        dict.fromkeys([*required, *passthrough_columns])
    )

    def sort_ordinary(df: DataFrame) -> DataFrame:
        # With one run per series this matches the order used to number steps, so the sort is free.
        df = df.sortWithinPartitions(SERIES_HASH, *run_keys, *series.report_order(df))
        return df.filter(series.has_series_key()).select(*columns)

    def partition_oversized(df: DataFrame) -> DataFrame:
        step = col("step")
        blocks = df.withColumn(
            BLOCK, step - (step - 1) % get_series_limit(df.sparkSession)
        )
        blocks = materialize(blocks.select(*columns, BLOCK))
        entry_states = _resolve_entry_states(blocks.select(*required, BLOCK), policies)
        return (
            _distribute_blocks(blocks, entry_states)
            .drop(PARTITION)
            .sortWithinPartitions(*run_keys, BLOCK, "step")
        )

    return steps.map(sort_ordinary, partition_oversized)


def _resolve_entry_states(
    blocks: DataFrame, policies: Sequence[ReorderPolicy]
) -> DataFrame:
    """Compute each block's exact entry state without simulating a whole run in one task.

    Each pass simulates blocks in parallel from their candidate entry states, then chains the
    transitions from the start of each run to find the next candidates (see
    ``kernels.block_chain``). Two passes suffice if inventory becomes independent of its initial
    state or never runs low, and three or four if it is periodic. Every pass resolves at least one
    more block of each run.
    """
    run_keys = _get_run_keys(blocks)
    block_keys = [*run_keys, BLOCK]
    schema = _extend_schema_ddl(blocks.select(*block_keys), CROSSINGS_SCHEMA)

    def simulate(table: pa.Table) -> pa.Table:
        return replay_tasks.compute_block_crossings(table, run_keys, policies)

    def collect_block_states(df: DataFrame, state_col: str) -> DataFrame:
        states_by_policy = array_sort(collect_list(struct("policy", state_col)))[
            state_col
        ]
        return df.groupBy(*block_keys).agg(states_by_policy.alias(ENTRY))

    null_states = lit(None).cast("array<array<double>>")
    pending = blocks.select(*block_keys).distinct().withColumn(ENTRY, null_states)
    transitions = None
    active_blocks = blocks
    for num_passes in count(1):
        simulated = (
            _distribute_blocks(active_blocks, pending)
            .groupBy(PARTITION, *block_keys)
            .applyInArrow(simulate, schema)
        )
        combined = (
            simulated if transitions is None else transitions.unionByName(simulated)
        )
        by_run_and_policy = combined.groupBy(*run_keys, "policy")
        merged = by_run_and_policy.applyInArrow(
            lambda table: replay_tasks.merge_run_crossings(table, num_passes), schema
        )
        transitions, previous = materialize(merged), transitions
        if previous is not None:
            release(previous)
        min_block, max_block = (
            transitions.filter(size("asks") > 0).agg(F.min(BLOCK), F.max(BLOCK)).first()
        )
        if min_block is None:
            return collect_block_states(transitions, "entry")
        pending = collect_block_states(transitions, "asks").filter(
            size(flatten(ENTRY)) > 0
        )
        active_blocks = blocks.filter(col(BLOCK).between(min_block, max_block))


def _distribute_blocks(blocks: DataFrame, entry_states: DataFrame) -> DataFrame:
    """Partition the blocks in ``entry_states`` round-robin, with ``ENTRY`` on their first rows."""
    run_keys = _get_run_keys(blocks)
    block_keys = [*run_keys, BLOCK]
    block_index = expr(f"(step - 1) DIV {get_series_limit(blocks.sparkSession)}")
    joined = blocks.join(materialize(entry_states), block_keys)
    joined = joined.withColumn(ENTRY, when(col("step") == col(BLOCK), col(ENTRY)))
    return partition_blocks_round_robin(joined, run_keys, block_index)


def _extend_schema_ddl(df: DataFrame, *extra_fields: str) -> str:
    return ", ".join([df.schema.toNullable().toDDL(), *extra_fields])
