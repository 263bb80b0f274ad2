"""Compute connected components for graphs of integer ids, of any size and topology.

The algorithm follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), with a
per-partition union-find in place of the small-star step.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    greatest,
    inline,
    least,
    struct,
)

from shelfcast.llm.groups import with_group_aggregates
from shelfcast.sources.scratch import materialize, release

EDGE_SCHEMA = "node bigint, root bigint"

# Number of Arrow batches that a task merges at once: two million edges by default.
_BATCHES_PER_MERGE = 200


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node to the minimum id in its component, given (``node``, ``root``) edges.

    Returns a scratch table with the same two columns. Nodes that are themselves the minimum of
    their component are omitted.
    """
    cols = ("node", "root")
    forest = _contract_edges(
        links.select(greatest(*cols).alias("node"), least(*cols).alias("root"))
    )
    if _is_star_forest(forest):
        return forest
    # Most duplicates are leaf nodes. Exclude them from the loop, then assign their parent's root.
    flagged = materialize(_with_leaf_flag(forest))
    core = _contract_edges(flagged.filter(~F.col("leaf")).drop("leaf"))
    while not _is_star_forest(core):
        core, previous = _contract_edges(_skip_to_grandparents(core)), core
        release(previous)
    components = materialize(
        _skip_to_grandparents(core.union(flagged.filter("leaf").drop("leaf")))
    )
    release(forest, flagged, core)
    return components


def with_component(rows: DataFrame, components: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id`` and a ``kept`` flag marking each component's representative."""
    row_id = F.col(id_column)
    component = coalesce("root", row_id)
    joined = rows.join(components, row_id == F.col("node"), "left")
    return joined.select(
        *rows.columns,
        component.alias("component_id"),
        component.eqNullSafe(row_id).alias("kept"),
    )


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run an in-memory union-find over the edges and return the non-root ids and their roots."""
    ids, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(ids))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = roots != np.arange(len(ids))
    return ids[has_parent], ids[roots[has_parent]]


def _contract_edges(links: DataFrame) -> DataFrame:
    """Co-locate each node's edges to smaller ids and contract every partition to a star forest."""
    partitioned = links.repartition("node").sortWithinPartitions("node")
    return materialize(partitioned.mapInArrow(_contract_partition, EDGE_SCHEMA))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    carryover: list[pa.RecordBatch] = []
    for chunk in batched(batches, _BATCHES_PER_MERGE):
        nodes, roots = (
            col.to_numpy()
            for col in pa.Table.from_batches([*carryover, *chunk]).columns
        )
        stars = pa.record_batch(
            list(find_local_components(nodes, roots)), names=["node", "root"]
        )
        # Carry the last node over so that it is merged with any edges it has in the next chunk.
        is_last_node = stars["node"].to_numpy() == nodes[-1]
        carryover = [stars.filter(is_last_node)]
        yield stars.filter(~is_last_node)
    yield from carryover


def _symmetrize_edges(forest: DataFrame) -> DataFrame:
    directions = [
        struct(F.col(src).alias("hub"), F.col(dst).alias("other"))
        for src, dst in (("node", "root"), ("root", "node"))
    ]
    return forest.select(inline(array(*directions)))


def _skip_to_grandparents(forest: DataFrame) -> DataFrame:
    edges = with_group_aggregates(
        _symmetrize_edges(forest), "hub", "other", {"least": F.min("other")}
    )
    children = edges.filter(F.col("other") > F.col("hub"))
    return children.select(
        F.col("other").alias("node"), least("hub", "least").alias("root")
    )


def _with_leaf_flag(forest: DataFrame) -> DataFrame:
    edges = with_group_aggregates(
        _symmetrize_edges(forest), "hub", "other", {"links": count("*")}
    )
    return edges.filter("other < hub").selectExpr(
        "hub node", "other root", "links = 1 leaf"
    )


def _is_star_forest(forest: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller id has degree one."""
    by_node = _symmetrize_edges(forest).groupBy("hub")
    node_stats = by_node.agg(count("*").alias("links"), F.min("other").alias("least"))
    return node_stats.filter(
        (F.col("links") > 1) & (F.col("least") < F.col("hub"))
    ).isEmpty()
