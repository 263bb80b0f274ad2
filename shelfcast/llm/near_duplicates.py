"""Find near-duplicate documents with HyperMinHash and verify them against full shingle sets.

1. Compute a sketch for each text. Texts with identical shingle sets share one representative.
2. Split the sketches into LSH bands and bucket the texts by band.
3. Compare each bucket's members only with its most central member, the **pivot**. This resolves a
   group of duplicates in linear rather than quadratic time.
4. Compare members still outside their pivot's component with the rest, unless an upper bound on
   their shingle overlap rules out any match. Bucket sizes are not capped.

Each comparison first estimates similarity from the sketches, and computes the exact intersection
only if the estimate is near or above the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from shelfcast.llm import hyperminhash
from shelfcast.llm.batches import (
    Columns,
    bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    text_or_empty,
    with_computed_columns,
)
from shelfcast.llm.components import EDGE_SCHEMA, connected_components, with_component
from shelfcast.llm.groups import broadcast_if_small, with_group_aggregates
from shelfcast.sources.scratch import materialize, release

_SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, sketch binary"

# Skip exact verification if a pair's estimate is this many standard errors below the threshold.
_ESTIMATE_MARGIN = 5

# Limit non-probe blocks to this multiple of the total probe size. This balances tasks cheaply when
# there are few probes to replicate.
_BLOCK_PER_PROBE = 16

# Groups with at most this many unmatched members are compared without computing an overlap bound.
_UNMATCHED_COUNT_THRESHOLD = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and tuning parameters for near-duplicate detection.

    ``miss_rate`` bounds the probability that a pair exactly at ``threshold`` shares no band; more
    similar pairs are much less likely to be missed. ``block_shingles`` is about half the number of
    shingles held by one comparison task.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5
    block_shingles: int = 1 << 16

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]."
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ASCII letters are lowercased. Texts are linked if the Jaccard similarity of their shingle sets
    meets the threshold. The smallest ID in each connected component is kept and used as the
    component ID. A text shorter than a shingle forms a single shingle. Rows with null text, no
    words or a null ID are never linked and always kept. Rows with the same ID belong to the same
    component and can be linked through any of their texts. Other columns are not read or returned.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    sketches = materialize(_compute_sketches(texts, similarity, _SKETCH_SCHEMA))
    valid_sketches = sketches.filter(isnotnull("doc_id") & (col("n_shingles") > 0))
    candidates = _build_candidate_groups(valid_sketches, similarity)
    shingle_sets = materialize(
        _compute_candidate_shingles(texts, candidates, similarity)
    )

    pivot_edges = _compare(_pivots_as_probes(candidates), shingle_sets, similarity)
    components = connected_components(
        pivot_edges.unionByName(_link_identical_sets(valid_sketches))
    )
    extra_edges = _link_unmatched_members(
        candidates, components, shingle_sets, similarity
    )
    if not extra_edges.isEmpty():
        components, old_components = (
            connected_components(components.union(extra_edges)),
            components,
        )
        release(old_components)
    release(candidates, shingle_sets, extra_edges)
    return with_component(sketches.select("doc_id", "n_shingles"), components, "doc_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, with all their columns.

    Rows that share a kept ID are deduplicated, keeping the one with the smallest text hash.
    """
    groups = near_duplicate_groups(docs, similarity).filter(isnotnull("doc_id"))
    id_counts = groups.groupBy("doc_id", "kept").count()
    affected_ids = materialize(id_counts.filter(~col("kept") | (col("count") > 1)))
    unique_docs = docs.join(
        broadcast_if_small(affected_ids.select("doc_id")), "doc_id", "anti"
    )
    duplicate_ids = affected_ids.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_docs = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "semi")
    representative = min_by(struct("*"), xxhash64("text")).alias("row")
    return unique_docs.union(
        duplicate_docs.groupBy("doc_id").agg(representative).select("row.*")
    )


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, schema: str
) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> Columns:
        sets = hyperminhash.shingle_sets(
            pc.ascii_lower(batch), similarity.shingle_words
        )
        sizes = np.array([len(shingles) for shingles in sets])
        return {
            "n_shingles": sizes,
            "fingerprint": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            ),
            "sketch": pa.array(
                [sketch.tobytes() for sketch in hyperminhash.sketch_sets(sets)]
            ),
            "shingles": list_array(
                np.concatenate(sets).view(np.int64), lengths_to_offsets(sizes)
            ),
        }

    return with_computed_columns(texts, text_or_empty(), schema, sketch_batch).drop(
        "text"
    )


def _link_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return edges from each document to the smallest ID with an identical shingle set."""
    duplicates = with_group_aggregates(
        sketches.select("doc_id", "fingerprint"),
        key="fingerprint",
        spread_by="doc_id",
        summary={"root": F.min("doc_id")},
        having=count("*") > 1,
    )
    return duplicates.select(col("doc_id").alias("node"), "root").filter("node != root")


def _build_candidate_groups(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize each ``pivot`` paired with every member of its buckets, including itself."""
    unique_sketches = sketches.groupBy("fingerprint", "sketch", "n_shingles").agg(
        F.min("doc_id").alias("doc_id")
    )
    itemsize = hyperminhash.REGISTER.itemsize
    bands = [
        xxhash64(
            lit(start),
            substring("sketch", itemsize * start + 1, itemsize * (end - start)),
        )
        for start, end in hyperminhash.band_bounds(
            similarity.threshold, similarity.miss_rate
        )
    ]
    banded = unique_sketches.select(
        "doc_id", "n_shingles", explode(array(*bands)).alias("bucket")
    )
    size = count("doc_id")
    collisions = with_group_aggregates(
        banded, "bucket", "doc_id", {"size": size}, having=size > 1
    )
    centrality = F.sum("size").over(Window.partitionBy("doc_id"))
    members = materialize(collisions.withColumn("centrality", centrality))
    most_central = max_by("doc_id", struct("centrality", "doc_id"))
    with_pivot = with_group_aggregates(
        members, "bucket", "doc_id", {"pivot": most_central}
    )
    candidates = materialize(
        with_pivot.select("pivot", "doc_id", "n_shingles").distinct()
    )
    release(members)
    return candidates


def _compute_candidate_shingles(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the sketch and ``shingles`` for each text that shares a bucket with another."""
    candidate_ids = broadcast_if_small(candidates.select("doc_id"))
    candidate_texts = texts.join(candidate_ids, "doc_id", "semi").distinct()
    return _compute_sketches(
        candidate_texts, similarity, f"{_SKETCH_SCHEMA}, shingles array<bigint>"
    )


def _pivots_as_probes(candidates: DataFrame) -> DataFrame:
    return candidates.select(
        col("pivot").alias("arena"),
        "doc_id",
        "n_shingles",
        col("doc_id").alias("component_id"),
        (col("doc_id") == col("pivot")).alias("probe"),
    )


def _link_unmatched_members(
    candidates: DataFrame,
    components: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Materialize the edges between components that the pivot comparisons missed."""
    may_match = _may_match(similarity.exact_threshold)
    members = materialize(
        _with_group_sizes(_unmatched_as_probes(candidates, components))
    )
    eligible = materialize(_with_overlap_bound(members, sets).filter(may_match))
    # Pruning often removes the smallest sets, so recomputing group sizes tightens the bound.
    edges = materialize(
        _compare(_with_group_sizes(eligible).filter(may_match), sets, similarity)
    )
    release(members, eligible)
    return edges


def _unmatched_as_probes(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """Mark members outside their pivot's component as probes.

    Only candidate groups that span multiple components are kept. They are merged into one
    comparison group (``arena``) per pivot component.
    """
    component = col("component_id")
    mixed_groups = with_group_aggregates(
        with_component(candidates, components, "doc_id"),
        key="pivot",
        spread_by="doc_id",
        summary={"arena": F.max(when(col("doc_id") == col("pivot"), component))},
        having=F.min(component) != F.max(component),
    )
    is_probe = (component != col("arena")).alias("probe")
    return mixed_groups.select(
        "arena", "doc_id", "n_shingles", component, is_probe
    ).distinct()


def _with_overlap_bound(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``shared``, an upper bound on each member's shingle overlap with another component.

    The bound is low for heavily edited copies and texts that only share a long passage. With few
    unmatched members, comparing is cheaper than counting, so the bound defaults to ``n_shingles``.
    """
    needs_bound = col("outsiders") > _UNMATCHED_COUNT_THRESHOLD
    with_shingles = members.filter(needs_bound).join(
        sets.select("doc_id", "shingles"), "doc_id"
    )
    exploded = with_shingles.select(
        *members.columns, explode("shingles").alias("shingle")
    )
    overlaps = with_group_aggregates(
        exploded.withColumn("shingle", xxhash64("arena", "shingle")),
        key="shingle",
        spread_by="doc_id",
        summary={},
        having=F.min("component_id") != F.max("component_id"),
    )
    with_counts = members.join(
        overlaps.groupBy("arena", "doc_id").count(), ["arena", "doc_id"], "left"
    )
    max_overlap = when(needs_bound, coalesce("count", lit(0))).otherwise(
        col("n_shingles")
    )
    return with_counts.select(*members.columns, max_overlap.alias("shared"))


def _with_group_sizes(members: DataFrame) -> DataFrame:
    aggregates = {"outsiders": count_if("probe"), "fewest": F.min("n_shingles")}
    return with_group_aggregates(
        members.drop(*aggregates), "arena", "doc_id", aggregates
    )


def _may_match(threshold: Fraction) -> Column:
    """Check whether the overlap bound can meet the threshold, given the group's smallest set."""
    max_overlap = col("shared")
    min_union = col("n_shingles") + greatest(col("fewest") - max_overlap, lit(0))
    return max_overlap * threshold.denominator >= min_union * threshold.numerator


def _compare(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each ``probe`` with the rest of its group (``arena``) and return component edges.

    Probes and non-probes are partitioned into blocks of bounded size, with probe blocks numbered
    first. Each tile pairs a probe block with itself or with a later block.
    """
    is_probe = col("probe")
    row_size = col("n_shingles") + hyperminhash.BUCKETS
    total_probe_size = F.sum(when(is_probe, row_size))

    def count_blocks(condition: Column, block_size: Column) -> Column:
        return least(
            count_if(condition), ceil(F.sum(when(condition, row_size)) / block_size)
        )

    max_block_size = lit(similarity.block_shingles)
    aggregates = {
        "probes": count_if(is_probe),
        "probe_blocks": count_blocks(is_probe, max_block_size),
        "other_blocks": count_blocks(
            ~is_probe, least(max_block_size, _BLOCK_PER_PROBE * total_probe_size)
        ),
    }
    has_pairs = bool_or(is_probe) & (count("*") > 1)
    groups = with_group_aggregates(
        members, "arena", "doc_id", aggregates, having=has_pairs
    )

    row_hash = xxhash64("arena", "doc_id")
    n_probe_blocks = col("probe_blocks")
    block = when(is_probe, pmod(row_hash, n_probe_blocks))
    block = block.otherwise(n_probe_blocks + pmod(row_hash, col("other_blocks")))
    first_block = (is_probe & (col("probes") == 1)).cast("bigint")
    last_block = n_probe_blocks + when(is_probe, col("other_blocks")).otherwise(0) - 1
    with_shingles = groups.join(sets.select("doc_id", "sketch", "shingles"), "doc_id")
    paired_block = explode(sequence(first_block, last_block)).alias("to")
    tiles = with_shingles.select("*", block.alias("block"), paired_block).select(
        "arena",
        least("block", "to").alias("row"),
        greatest("block", "to").alias("column"),
        "block",
        "component_id",
        "sketch",
        "shingles",
    )
    by_tile = tiles.groupBy("arena", "row", "column")
    return by_tile.applyInArrow(
        lambda tile: _link_tile(tile, similarity.exact_threshold), EDGE_SCHEMA
    )


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return only the edges needed to merge the components of the tile's similar pairs."""
    block = tile["block"].to_numpy()
    old_ids = tile["component_id"].to_numpy()
    is_probe, is_pending = (
        block == tile[axis].to_numpy() for axis in ("row", "column")
    )
    registers, _ = bytes_and_offsets(tile["sketch"].combine_chunks())
    sketches = registers.view(hyperminhash.REGISTER).reshape(len(block), -1)
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    new_ids = old_ids.copy()
    cutoff = float(threshold)
    for i in np.flatnonzero(is_probe):
        is_pending[i] = False
        candidates = np.flatnonzero(is_pending & (new_ids != new_ids[i]))
        estimates, n_buckets = hyperminhash.estimate_similarity(
            sketches[i], sizes[i], sketches[candidates], sizes[candidates]
        )
        margins = (
            _ESTIMATE_MARGIN * np.sqrt(cutoff * (1 - cutoff) / n_buckets)
            + 1 / n_buckets
        )
        to_verify = candidates[estimates + margins >= cutoff]
        if len(to_verify):
            intersection = _count_shared_shingles(sets, i, to_verify)
            union = sizes[i] + sizes[to_verify] - intersection
            matches = to_verify[
                intersection * threshold.denominator >= union * threshold.numerator
            ]
            ids_to_merge = new_ids[np.append(matches, i)]
            new_ids[np.isin(new_ids, ids_to_merge)] = ids_to_merge.min()
    return pa.table(
        {"node": old_ids[old_ids != new_ids], "root": new_ids[old_ids != new_ids]}
    )


def _count_shared_shingles(
    sets: pa.ListArray, probe: int, candidates: np.ndarray
) -> np.ndarray:
    probe_hashes = sets[probe].values.to_numpy().view(np.uint64)
    candidate_sets = sets.take(candidates)
    candidate_hashes = candidate_sets.values.to_numpy().view(np.uint64)
    is_shared = (
        probe_hashes.take(np.searchsorted(probe_hashes, candidate_hashes), mode="clip")
        == candidate_hashes
    )
    return np.add.reduceat(
        is_shared, candidate_sets.offsets.to_numpy()[:-1], dtype=np.int64
    )
