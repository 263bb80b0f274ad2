"""Double-array trie over bytes (Aoe, "An Efficient Digital Search Algorithm", 1989).

The child of node ``n`` for byte ``b`` is slot ``base[n] + b``, provided that the slot's ``check``
is ``n``. A transition takes two array reads, so NumPy can traverse from all text positions at once.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

# Beyond this many consecutive collisions, leave the gaps to single-child nodes, which fit anywhere.
_MAX_PLACEMENT_ATTEMPTS = 32


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Byte trie rooted at node 0. ``value`` holds the id of the key ending at each node, or -1."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, ids: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie from a mapping of non-empty keys to non-negative ids."""
        allocator, nodes = _SlotAllocator(), []
        queue = deque([(0, -1, 0, sorted(ids))])
        while queue:
            node, parent, depth, keys = queue.popleft()
            value, branches = -1, defaultdict(list)
            for key in keys:
                if len(key) == depth:
                    value = ids[key]
                else:
                    branches[key[depth]].append(key)
            base = allocator.reserve(list(branches)) if branches else 0
            nodes.append((node, base, parent, value))
            queue.extend(
                (base + byte, node, depth + 1, child_keys)
                for byte, child_keys in branches.items()
            )
        slots, *fields = np.array(nodes, np.int32).T
        arrays = np.full((3, slots.max() + 257), -1, np.int32)
        arrays[:, slots] = fields
        return cls(*arrays)

    def find_all(self, data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the starts, ends and ids of all matches in ``data`` with ``end <= limits[start]``.

        Matches are ordered by increasing length.
        """
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros_like(starts)
        matches = [(starts[:0],) * 3]
        length = 0
        while len(starts):
            children = self.base[nodes] + data[starts + length]
            has_child = self.check[children] == nodes
            starts = starts[has_child]
            nodes = children[has_child]
            length = length + 1
            ids = self.value[nodes]
            match_starts = starts[ids >= 0]
            matches.append((match_starts, match_starts + length, ids[ids >= 0]))
            in_bounds = starts + length < limits[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return tuple(np.concatenate(field) for field in zip(*matches))


class _SlotAllocator:
    """Allocates free array slots for each node's children."""

    def __init__(self) -> None:
        self._taken = bytearray([1]) + bytearray(1024)
        self._search_from = {True: 256, False: 256}

    def reserve(self, labels: list[int]) -> int:
        """Reserve slot ``base + label`` for each label and return ``base``. Labels must be sorted."""
        is_single, collisions = len(labels) == 1, 0
        slot = self._search_from[is_single] = self._taken.index(
            0, self._search_from[is_single]
        )
        while any(self._taken[slot - labels[0] + label] for label in labels):
            slot, collisions = self._taken.index(0, slot + 1), collisions + 1
        if collisions > _MAX_PLACEMENT_ATTEMPTS:
            self._search_from[is_single] = slot
        for label in labels:
            self._taken[slot - labels[0] + label] = 1
        self._taken.extend(bytes(max(0, slot + 1024 - len(self._taken))))
        return slot - labels[0]
