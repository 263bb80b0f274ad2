"""Resolve the entry state of each block of a long reorder simulation, in parallel.

A state is (stock, units on order, steps until arrival). Blocks are simulated independently from
candidate entry states. Chaining the results from the start of the run is exact as long as each
block's true entry state is among its candidates. Three properties make that likely:

- A stockout erases the effect of the initial stock, so a wrong entry still gives the right exit.
- With enough stock no order is placed, and the exit state follows from the block's total demand.
- Otherwise the policy tends to cycle through a few states, which show up in the resolved blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from shelfcast.kernels.reorder_rule import (
    reorder_point_and_quantity,
    simulate_run,
    simulate_runs,
)

State = tuple[float, float, float]

# Limits on the candidate states simulated at once per block and on the ledger cells held in memory.
# Both affect only how quickly the exact states are found, not the result.
_LIKELY_STATES = 256
_MAX_CELLS = 1_000_000


@dataclass(frozen=True)
class BlockTransitions:
    """Known state transitions of one block under one policy, stored as flattened arrays.

    Attributes:
        entries, exits: The simulated entry states and their exit states. The last pair is the most
            likely.
        visited: The most frequent states in the latest simulation from the most likely entry.
        quiet: The minimum entry stock that triggers no order, and the block's total demand.
    """

    entries: np.ndarray
    exits: np.ndarray
    visited: np.ndarray
    quiet: np.ndarray

    def merge(self, newer: BlockTransitions) -> BlockTransitions:
        entries = np.append(self.entries, newer.entries)
        exits = np.append(self.exits, newer.exits)
        return replace(
            newer if len(newer.entries) else self, entries=entries, exits=exits
        )

    def exit_from(self, state: State) -> State | None:
        """Return the exact exit state for an entry state, or None if it is unknown."""
        (stock, _, steps_left), (min_stock, total_demand) = state, self.quiet
        if not steps_left and stock >= min_stock:
            return stock - total_demand, 0.0, 0.0
        matches = np.flatnonzero((self.entries.reshape(-1, 3) == state).all(axis=1))
        return tuple(self.exits.reshape(-1, 3)[matches[0]]) if len(matches) else None


def simulate_block(
    demand, forecast, lead_time: float, safety_factor: float, entries: np.ndarray
) -> BlockTransitions:
    """Simulate a block from each candidate entry state. The last candidate is the most likely."""
    reorder_points, _ = reorder_point_and_quantity(forecast, lead_time, safety_factor)
    cum_demand = np.cumsum(demand)
    no_order_stats = np.array(
        [np.max(cum_demand + np.maximum(reorder_points, 0.0)), cum_demand[-1]]
    )
    exits = entries.astype(float)
    visited = np.empty(0)
    if len(entries):
        _, ordered, stock = simulate_run(
            demand, forecast, lead_time, safety_factor, exits[-1]
        )
        visited = _frequent_states(stock, ordered, lead_time)
    if (num_others := len(entries) - 1) > 0:
        params = np.full((2, 1, num_others), [[[lead_time]], [[safety_factor]]])
        chunk_size = _MAX_CELLS // num_others
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(demand), chunk_size)
        ):
            forecasts = np.broadcast_to(
                forecast[chunk, None], (len(demand[chunk]), num_others)
            )
            simulate_runs(
                demand[chunk],
                forecasts,
                np.zeros(1, int),
                *params,
                exits[:-1].T[:, None],
            )
    return BlockTransitions(
        entries.ravel(), exits.ravel(), visited.ravel(), no_order_stats
    )


def resolve_entry_states(
    blocks: Sequence[BlockTransitions], num_passes: int
) -> Iterator[tuple[State, list[State]]]:
    """Yield each block's most likely entry state and the candidate states to simulate next.

    If no block has candidates left, all entry states are exact. Blocks after the first unresolved
    one are retried with exponential backoff, so even when speculation always fails, only a
    logarithmic number of simulations is wasted per block.
    """
    state = tuple(blocks[0].entries[:3])
    is_exact = True
    likely_states = []
    should_speculate = num_passes <= 4 or num_passes.bit_count() == 1
    for block in blocks:
        exit_state = block.exit_from(state)
        entry_is_exact = is_exact
        is_exact &= exit_state is not None
        if is_exact and num_passes > 1 and state == tuple(block.entries[-3:]):
            visited = map(tuple, block.visited.reshape(-1, 3))
            likely_states = list(dict.fromkeys([*visited, *likely_states]))[
                :_LIKELY_STATES
            ]
        candidates = (
            []
            if is_exact
            else (
                [*likely_states, state]
                if should_speculate
                else [state] * entry_is_exact
            )
        )
        yield state, [
            candidate for candidate in candidates if block.exit_from(candidate) is None
        ]
        state = exit_state or tuple(block.exits[-3:])


def _frequent_states(
    stock: np.ndarray, ordered: np.ndarray, lead_time: float
) -> np.ndarray:
    """Return the most frequent end-of-step states in a ledger, from its first order onward."""
    steps = np.arange(len(stock))
    last_order = np.maximum.accumulate(np.where(ordered > 0, steps, -1))
    steps_left = np.maximum(lead_time - (steps - last_order), 0.0)
    states = np.column_stack(
        [stock, ordered[last_order] * (steps_left > 0), steps_left]
    )[last_order >= 0]
    unique_states, counts = np.unique(states, axis=0, return_counts=True)
    return unique_states[np.argsort(-counts, kind="stable")[:_LIKELY_STATES]]
