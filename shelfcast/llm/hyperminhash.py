"""Shingle sets and their HyperMinHash sketches (Yu and Weber, "HyperMinHash", 2020).

The top bits of a hash select a bucket. Each bucket's 16-bit register encodes its minimum hash
suffix as a leading-zero count plus the mantissa bits after the first set bit. Empty buckets are
filled from another bucket's register and flagged, so that LSH banding also works for short texts
(Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfcast.llm.words import hash_strings, mix64, split_words

BUCKET_BITS, MANTISSA_BITS, MAX_ZEROS = 8, 10, 31
BUCKETS = 1 << BUCKET_BITS
REGISTER = np.dtype("<u2")
BORROWED_FLAG = 1 << 15

# Limit the hash suffix to a width that a double represents exactly.
_REST_BITS = 52


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer words produces one shingle, and a text with no words produces none.
    """
    words = split_words(texts)
    hashes = words.each(hash_strings(words.vocabulary))
    remaining_words = words.offsets[1:][words.owners] - np.arange(len(hashes))
    shingles = np.zeros(len(hashes), np.uint64)
    for offset in range(width):
        shingles = mix64(
            shingles + np.roll(hashes, -offset) * (remaining_words > offset)
        )
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        _distinct(shingles[start : start + n])
        for start, n in zip(words.offsets, counts)
    ]


def sketch_sets(sets: list[np.ndarray]) -> np.ndarray:
    """Build a sketch of ``BUCKETS`` registers for each sorted hash set, one per row."""
    hashes = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    flat_indices = rows * BUCKETS + (hashes >> (64 - BUCKET_BITS)).astype(np.int64)
    min_positions = np.flatnonzero(np.diff(flat_indices, prepend=-1))
    suffixes = (hashes[min_positions] << BUCKET_BITS) >> (64 - _REST_BITS)
    fraction, bit_length = np.frexp(np.maximum(suffixes, 1).astype(np.float64))
    leading_zeros = np.minimum(_REST_BITS - bit_length, MAX_ZEROS)
    mantissa = np.ldexp(2 * fraction - 1, MANTISSA_BITS).astype(np.int64)
    registers = np.full(len(sets) * BUCKETS, BORROWED_FLAG, REGISTER)
    registers[flat_indices[min_positions]] = leading_zeros << MANTISSA_BITS | mantissa
    return _densify_registers(registers.reshape(-1, BUCKETS))


def estimate_similarity(
    sketch: np.ndarray, size: int, others: np.ndarray, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity to each other sketch and the number of buckets used.

    Short registers can match by chance, so the expected number of collisions is subtracted.
    """
    filled = sketch < BORROWED_FLAG
    n_matches = np.count_nonzero((others == sketch) & filled, axis=1)
    n_used = np.count_nonzero((others < BORROWED_FLAG) | filled, axis=1)
    return (
        np.maximum(n_matches - expected_collisions(size, other_sizes), 0) / n_used,
        n_used,
    )


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum is approximately exponential, with a rate equal to its expected hash count.
    Two minima collide if they have the same leading-zero count (octave) and the same mantissa.
    """
    rate = size / BUCKETS
    other_rates = other_sizes[:, None] / BUCKETS
    joint_rate = rate + other_rates
    bounds = 0.5 ** np.arange(1, MAX_ZEROS + 2)
    octave_weights = (
        rate
        * other_rates
        / joint_rate
        * (np.exp(-joint_rate * bounds) - np.exp(-2 * joint_rate * bounds))
    )
    return BUCKETS * (octave_weights @ bounds) / (1 << MANTISSA_BITS)


def band_bounds(threshold: float, miss_rate: float) -> list[tuple[int, int]]:
    """Return the widest LSH bands with a false negative rate within ``miss_rate`` at ``threshold``."""
    widths = [
        w
        for w in range(1, BUCKETS + 1)
        if (1 - threshold**w) ** (BUCKETS // w) <= miss_rate
    ]
    return list(pairwise(range(0, BUCKETS + 1, max(widths, default=1))))


def _densify_registers(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its fixed probe sequence."""
    filled = registers < BORROWED_FLAG
    rows, buckets = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    for probes in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        candidates = registers[rows, probes[buckets]]
        found = candidates < BORROWED_FLAG
        registers[rows[found], buckets[found]] = candidates[found] | BORROWED_FLAG
        rows, buckets = rows[~found], buckets[~found]
    return registers


def _distinct(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return sorted_hashes[is_first]


# Column b is the probe sequence used to fill bucket b: a permutation of all buckets.
_DENSIFICATION_ORDER = (
    mix64(np.arange(BUCKETS**2, dtype=np.uint64)).reshape(BUCKETS, -1).argsort(axis=0)
)
_DENSIFICATION_ORDER = _DENSIFICATION_ORDER.astype(np.min_scalar_type(BUCKETS - 1))
