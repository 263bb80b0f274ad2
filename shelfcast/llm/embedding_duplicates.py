"""Group near-duplicate embeddings using an exact epsilon grid order join.

Unit vectors with cosine similarity of at least ``c`` lie within ``epsilon = sqrt(2 - 2c)`` of each
other. Vectors are sorted by label, then by cell in an epsilon-wide grid on the leading principal
axes. The sorted sequence is self-joined recursively: a pair of intervals is pruned as soon as their
bounding boxes on those axes are more than epsilon apart, and is otherwise split into smaller pairs
(Böhm et al., "Epsilon Grid Order", 2001). Spark prunes down to block level, and tasks continue the
recursion locally. Matches are counted and merged within each task, so the full edge list is never
materialised.

Pruning efficiency depends on the data. Unless a few axes explain much of a label's variance, most
pairs within that label are compared by matrix multiplication.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.batches import (
    Columns,
    list_array,
    lengths_to_offsets,
    iter_slices,
    with_computed_columns,
)
from shelfcast.llm.components import (
    connected_components,
    find_local_components,
    with_component,
)
from shelfcast.llm.groups import with_group_aggregates
from shelfcast.operators.ordering import number_rows
from shelfcast.skew import get_shuffle_partitions
from shelfcast.sources.scratch import materialize, release

# Maximum number of dimensions used for PCA. The join is exact regardless of the axes chosen.
_MAX_BASIS_WIDTH = 1_024
_BRANCH_BITS = 4
_LEAF_ROWS = 256
_MAX_BLOCK_VALUES = 1 << 21

# Added to epsilon squared so that rounding error never prunes a pair exactly at the threshold.
_TOLERANCE = 1e-9

_MATCH_SCHEMA = "fingerprint string, links bigint, node bigint, root bigint"


@dataclass(frozen=True)
class GridOrderConfig:
    """Join settings: minimum cosine similarity, number of principal axes and vectors per block.

    A vector is shuffled once for each block pair it belongs to. By default, blocks are therefore as
    large as task memory allows while leaving at least one block per shuffle partition.
    """

    threshold: float = 0.93
    axes: int = 8
    block_rows: int | None = None

    def __post_init__(self) -> None:
        if not -1 <= self.threshold <= 1 or self.axes < 1 or (self.block_rows or 1) < 1:
            raise ValueError(
                "Give a cosine from -1 to 1, an axis and a row for each block."
            )

    @property
    def epsilon_squared(self) -> float:
        return 2 - 2 * self.threshold + _TOLERANCE


def embedding_groups(
    embeddings: DataFrame, config: GridOrderConfig = GridOrderConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Rows match if they have the same ``label`` and equal-length ``embedding`` vectors whose
    double-precision cosine similarity meets the threshold; identical vectors always meet it. The
    minimum id in a connected component is its ``component_id`` and is marked ``kept``. A row has no
    matches if its id, label or vector is null, or its vector is empty, zero or contains a null or
    non-finite value. Rows that share an id count as separate vectors in one component. Other
    columns are not read or returned, and empty input produces empty output.
    """
    hashed_df = _with_fingerprint(embeddings)
    valid_df = hashed_df.filter(isnotnull("fingerprint"))
    by_vector = valid_df.groupBy("fingerprint", "group", "embedding")
    distinct_df = materialize(
        by_vector.agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
    )
    matches_df = materialize(_self_join(_with_grid_order(distinct_df, config), config))
    release(distinct_df)

    aggregates = {
        "first": F.min("vec_id"),
        "n_links": count("vec_id") - 1 + coalesce(F.sum("links"), lit(0)),
    }
    combined_df = valid_df.select("fingerprint", "vec_id").unionByName(
        matches_df.groupBy("fingerprint").agg(F.sum("links").alias("links")),
        allowMissingColumns=True,
    )
    stats_df = with_group_aggregates(combined_df, "fingerprint", "vec_id", aggregates)
    counts_df = materialize(
        stats_df.filter(isnotnull("vec_id")).select("vec_id", *aggregates)
    )
    edges = matches_df.select("node", "root").union(counts_df.select("vec_id", "first"))
    components = connected_components(edges.filter("node != root"))
    release(matches_df)
    clustered_df = with_component(
        counts_df.select("vec_id", "n_links"), components, "vec_id"
    )
    invalid_df = hashed_df.filter(isnull("fingerprint"))
    return clustered_df.union(
        invalid_df.select("vec_id", lit(0), col("vec_id"), lit(True))
    )


def principal_axes(vectors: DataFrame, n_axes: int) -> np.ndarray:
    """Return the leading principal axes of the normalised vectors as orthonormal columns."""
    dim = min(vectors.agg(F.max(size("embedding"))).first()[0] or 1, _MAX_BASIS_WIDTH)

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim + 1, dim + 1))
        for chunk in (
            chunk for batch in batches for chunk in iter_slices(batch["embedding"])
        ):
            augmented = np.column_stack(
                [_unit_vectors(chunk, dim), np.ones(len(chunk))]
            )
            gram += augmented.T @ augmented
        indices = np.flatnonzero(gram)
        yield pa.record_batch({"cell": indices, "total": gram.flat[indices]})

    partial_df = vectors.select("embedding").mapInArrow(
        accumulate_moments, "cell bigint, total double"
    )
    totals = partial_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    moments = np.zeros((dim + 1, dim + 1))
    moments.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    sums = moments[-1, :-1]
    scatter = moments[:-1, :-1] - np.outer(sums, sums) / max(moments[-1, -1], 1)
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :n_axes]


def candidate_block_pairs(ordered_df: DataFrame, config: GridOrderConfig) -> DataFrame:
    """Return the block pairs ``left <= right`` that may contain a match, pruning top-down.

    ``ordered_df`` must have each vector's ``block``, ``group`` and ``place`` (its PCA coordinates).
    """
    axes = range(config.axes)
    dimensions = {"group": col("group"), **{str(i): col("place")[i] for i in axes}}
    lower_bounds = [
        F.min(value).alias(f"low_{name}") for name, value in dimensions.items()
    ]
    upper_bounds = [
        F.max(value).alias(f"high_{name}") for name, value in dimensions.items()
    ]
    blocks = materialize(ordered_df.groupBy("block").agg(*lower_bounds, *upper_bounds))
    last_block = blocks.agg(F.max("block")).first()[0] or 0

    bounding_box = struct(
        *(F.min(f"low_{name}").alias(f"low_{name}") for name in dimensions),
        *(F.max(f"high_{name}").alias(f"high_{name}") for name in dimensions),
    )
    a, b = col("a"), col("b")
    gaps = [
        greatest(
            a[f"low_{i}"] - b[f"high_{i}"], b[f"low_{i}"] - a[f"high_{i}"], lit(0.0)
        )
        for i in axes
    ]
    within_epsilon = sum(gap * gap for gap in gaps) <= config.epsilon_squared
    pairs = ordered_df.sparkSession.range(1).select(
        *(col("id").alias(s) for s in ("left", "right"))
    )
    for shift in reversed(range(0, last_block.bit_length(), _BRANCH_BITS)):
        for side in ("left", "right"):
            first_child = shiftleft(side, _BRANCH_BITS)
            children = sequence(first_child, first_child + 2**_BRANCH_BITS - 1)
            pairs = pairs.withColumn(side, explode(children))
        boxes = blocks.groupBy(shiftright("block", shift)).agg(bounding_box)
        joined = pairs.filter(col("left") <= col("right")).join(
            boxes.toDF("left", "a"), "left"
        )
        joined = joined.join(boxes.toDF("right", "b"), "right")
        pairs = joined.filter(
            within_epsilon & (a["high_group"] >= b["low_group"])
        ).select("left", "right")
    return pairs


def candidate_interval_pairs(
    coords: np.ndarray, left: range, right: range, epsilon_squared: float
) -> Iterator[tuple[range, range]]:
    """Recursively bisect two equal or disjoint row ranges, yielding leaf pairs that may match."""
    a = coords[left.start : left.stop]
    b = coords[right.start : right.stop]
    gaps = np.maximum(
        0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0))
    )
    if gaps @ gaps > epsilon_squared:
        return
    if max(len(left), len(right)) <= _LEAF_ROWS:
        yield left, right
        return
    for left_child in _split_range(left):
        for right_child in _split_range(right):
            if left_child.start <= right_child.start:
                yield from candidate_interval_pairs(
                    coords, left_child, right_child, epsilon_squared
                )


def _split_range(rows: range) -> list[range]:
    return (
        [rows]
        if len(rows) <= _LEAF_ROWS
        else [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    )


def _with_fingerprint(embeddings: DataFrame) -> DataFrame:
    """Add a ``group`` blocking key and, for valid rows, a 128-bit hash of the group and vector."""
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = isnotnull("vec_id") & isnotnull("label") & is_finite
    is_valid &= exists(vector, lambda value: value != 0)
    group = concat_ws(":", size(vector), col("label").cast("string"))
    hashes = [F.hex(xxhash64(lit(seed), group, vector)) for seed in (1, 2)]
    return embeddings.select(
        col("vec_id").cast("bigint"),
        vector,
        group.alias("group"),
        when(is_valid, concat_ws(":", *hashes)).alias("fingerprint"),
    )


def _with_grid_order(vectors: DataFrame, config: GridOrderConfig) -> DataFrame:
    """Add each vector's PCA coordinates (``place``) and grid order ``position`` and ``block``."""
    fitted_axes = principal_axes(vectors, config.axes)
    axes = np.pad(fitted_axes, [(0, 0), (0, config.axes - fitted_axes.shape[1])])

    def project(chunk: pa.Array) -> Columns:
        coords = (_unit_vectors(chunk, len(axes)) @ axes).ravel()
        cells = np.floor(coords / math.sqrt(config.epsilon_squared)).astype(np.int32)
        offsets = config.axes * np.arange(len(chunk) + 1)
        return {
            "place": list_array(coords, offsets),
            "cell": list_array(cells, offsets),
        }

    schema_ddl = "place array<double>, cell array<int>"
    projected_df = with_computed_columns(vectors, col("embedding"), schema_ddl, project)
    ordered_df = number_rows(projected_df, ["group", "cell", "fingerprint"])
    block_size = config.block_rows or _choose_block_size(vectors)
    return ordered_df.withColumn(
        "block", expr(f"(position - 1) DIV {block_size}")
    ).drop("cell")


def _choose_block_size(vectors: DataFrame) -> int:
    n_rows, dim = vectors.agg(count("*"), F.max(size("embedding"))).first()
    rows_per_partition = n_rows // get_shuffle_partitions(vectors.sparkSession)
    return max(_LEAF_ROWS, min(rows_per_partition, _MAX_BLOCK_VALUES // (dim or 1)))


def _self_join(ordered_df: DataFrame, config: GridOrderConfig) -> DataFrame:
    pairs = candidate_block_pairs(ordered_df, config)
    pair_blocks = pairs.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    tiles = ordered_df.join(pair_blocks, "block").groupBy("left", "right")
    return tiles.applyInArrow(lambda tile: _join_blocks(tile, config), _MATCH_SCHEMA)


def _join_blocks(tile: pa.Table, config: GridOrderConfig) -> pa.Table:
    """Return the match count and local component root of each matched vector in a block pair."""
    tile = tile.sort_by("position").combine_chunks()
    ids = tile["vec_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    match_counts = np.zeros(len(ids), np.int64)
    roots = ids.copy()
    for rows, columns, is_match in _iter_match_masks(tile, config):
        match_counts[rows] += is_match @ copies[columns]
        match_counts[columns] += copies[rows] @ is_match
        i, j = np.nonzero(is_match & (roots[rows, None] != roots[columns]))
        if len(i):
            old_roots, new_roots = find_local_components(
                roots[rows][i], roots[columns][j]
            )
            changed = np.isin(roots, old_roots)
            roots[changed] = new_roots[np.searchsorted(old_roots, roots[changed])]
    result = {
        "fingerprint": tile["fingerprint"],
        "links": match_counts,
        "node": ids,
        "root": roots,
    }
    return pa.table(result).filter(match_counts > 0)


def _iter_match_masks(
    tile: pa.Table, config: GridOrderConfig
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield a sorted tile's matching leaf interval pairs, with masks that mark each match once."""
    coords = tile["place"].chunk(0).flatten().to_numpy().reshape(tile.num_rows, -1)
    block = tile["block"].to_numpy()
    group = tile["group"].chunk(0).dictionary_encode().indices
    starts = lengths_to_offsets(np.bincount(group.to_numpy())).tolist()
    boundary = int(np.searchsorted(block, block[-1]))
    for start, end in zip(starts, starts[1:]):
        if boundary and not start < boundary < end:
            continue
        vectors = tile["embedding"].chunk(0)[start:end]
        normalized = _unit_vectors(vectors, len(vectors[0]))
        indices = range(end - start)
        sides = (
            (indices[: boundary - start], indices[boundary - start :])
            if boundary
            else (indices, indices)
        )
        for a, b in candidate_interval_pairs(
            coords[start:end], *sides, config.epsilon_squared
        ):
            is_match = (
                normalized[a.start : a.stop] @ normalized[b.start : b.stop].T
                >= config.threshold
            )
            if (is_match := np.triu(is_match, 1) if a == b else is_match).any():
                rows, columns = (
                    slice(start + side.start, start + side.stop) for side in (a, b)
                )
                yield rows, columns, is_match


def _unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalise the vectors in double precision, then truncate or zero-pad them to ``dim``."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    lengths = vectors.value_lengths().to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    # Prescaling by a power of two is exact and prevents overflow or underflow when squaring.
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), starts))
    values = np.ldexp(values, -np.repeat(exponents, lengths))
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths)
    indices = np.arange(dim)
    return values.take(starts[:, None] + indices, mode="clip") * (
        indices < lengths[:, None]
    )
