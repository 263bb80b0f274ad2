"""Deterministic, size-limited sampling of whole documents for model training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from shelfcast.llm.batches import text_or_empty
from shelfcast.sources.scratch import materialize, release

MAX_CLASSES = 1_000


@dataclass(frozen=True)
class SampleLimit:
    """Maximum document count and total text size in bytes for a sample."""

    documents: int = 6_000
    text_bytes: int = 24 << 20


@dataclass(frozen=True)
class Sample:
    """Sampled texts and labels, with per-label document counts for the full table."""

    texts: pa.Array
    labels: np.ndarray
    population: dict


def unambiguous_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for ids labelled 0 or 1, dropping ids labelled as both."""
    int_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    grouped = int_labels.filter(col("label").isin(0, 1)).groupBy("doc_id")
    label_ranges = grouped.agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter(col("label") == col("highest")).drop("highest")


def binary_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return the ``unambiguous_labels`` whose ``doc_id`` appears in ``docs``."""
    return unambiguous_labels(labels, label_col).join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )


def draw_balanced_sample(
    docs: DataFrame, doc_labels: DataFrame, limit: SampleLimit, seed: int = 0
) -> Sample:
    """Draw a roughly class-balanced sample of the documents in ``doc_labels`` by hashing their ids.

    A small class's unused quota goes to the other classes. Rows with a null id or label are
    excluded, an id with multiple texts uses the first in sort order, and identical texts are
    deduplicated. A text that would exceed the byte limit is skipped rather than truncated.
    """
    doc_labels = doc_labels.select("doc_id", "label").dropna()
    class_counts = dict(
        doc_labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"A model can learn at most {MAX_CLASSES} different labels.")
    if not class_counts:
        return Sample(pa.array([], pa.string()), np.array([], int), class_counts)

    count_map = create_map(
        *(lit(part) for entry in class_counts.items() for part in entry)
    )
    uniform_hash = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 11) / 2.0**53
    approx_rank = uniform_hash * count_map[col("label")]
    # Each class has about one document per unit of approx_rank, so this pre-filter only drops rows
    # that the limit would discard anyway.
    candidates = doc_labels.filter(approx_rank <= 2 * limit.documents + 100).distinct()
    sampled = (
        candidates.orderBy(approx_rank, "doc_id", "label")
        .limit(limit.documents)
        .toArrow()
    )
    ranks = pa.table({"doc_id": sampled["doc_id"], "rank": np.arange(sampled.num_rows)})
    fetched = _fetch_texts(
        docs, docs.sparkSession.createDataFrame(ranks), limit.text_bytes
    )
    texts = fetched["text"].combine_chunks()
    labels = sampled["label"].take(fetched["rank"]).to_numpy()
    return Sample(texts, labels, class_counts)


def _fetch_texts(docs: DataFrame, ranks: DataFrame, byte_budget: int) -> pa.Table:
    """Collect the ranked ids' distinct texts that fit in ``byte_budget``, lowest rank first."""
    matches = docs.select("doc_id", "text").join(broadcast(ranks), "doc_id")
    texts = materialize(
        matches.groupBy("rank").agg(F.min(text_or_empty()).alias("text"))
    )
    skipped_ranks = []
    for rank, n_bytes in sorted(texts.select("rank", octet_length("text")).collect()):
        if n_bytes <= byte_budget:
            byte_budget -= n_bytes
        else:
            skipped_ranks.append(rank)
    skipped = pa.table({"rank": pa.array(skipped_ranks, pa.int64())})
    selected = texts.join(
        broadcast(docs.sparkSession.createDataFrame(skipped)), "rank", "anti"
    )
    deduplicated = (
        selected.groupBy("text")
        .agg(F.min("rank").alias("rank"))
        .orderBy("rank")
        .toArrow()
    )
    release(texts)
    return deduplicated
