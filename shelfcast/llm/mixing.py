"""Mix sources to target weights by upsampling or downsampling their documents.

Only one row per source is shuffled. A document's copy count depends on its source's sampling rate
and a hash of its ID, so it is deterministic across runs and retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    conv,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    least,
    lit,
    md5,
    regexp_count,
    sequence,
    substring,
    try_divide,
    when,
)

from shelfcast.llm.batches import text_or_empty
from shelfcast.llm.groups import with_lookup
from shelfcast.llm.words import WORD_PATTERN
from shelfcast.operators.ordering import number_rows
from shelfcast.sources.scratch import materialize, release

# Number of hex digits of a hash that a double can represent exactly.
_SAMPLING_HASH_DIGITS = 13


def word_count() -> Column:
    """Count the words in ``text``, as a size measure for documents that are not yet tokenized."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")


def sampling_key() -> Column:
    """Return a document's sampling key: its ``doc_id``, or a hash of its text if the ID is null."""
    return coalesce(col("doc_id").cast("string"), md5(text_or_empty()))


def source_rates(
    docs: DataFrame,
    size: Column,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float = 1.0,
    max_rate: float = 3.0,
) -> DataFrame:
    """Compute the ``source_size``, ``target`` size and sampling ``rate`` for each ``source``.

    ``weights`` is either a mapping by source (unlisted sources get weight 0) or a sequence cycled
    over the sources in code point order. Null counts as a source and sorts last. A total of
    ``budget`` times the input size is allocated by weight. Each target is capped at ``max_rate``
    times its source's size, and the excess is redistributed to the other sources. Null and negative
    sizes count as 0, and a source of size 0 gets rate 0.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_rate) < 0:
        raise ValueError(
            "Give at least one weight, and no negative weight, budget or rate."
        )
    source_size = F.sum(greatest(size, lit(0))).cast("bigint").alias("source_size")
    totals = materialize(docs.groupBy("source").agg(source_size))
    sources = materialize(_with_weight(totals, weights))
    release(totals)
    cap = col("source_size") * float(max_rate)
    target = least(cap, col("weight") * _solve_size_per_weight(sources, cap, budget))
    rate = least(try_divide(target, col("source_size")), lit(float(max_rate)))
    rate = when(col("source_size") > 0, rate).otherwise(0.0)
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    list_unused: bool = False,
    key: Column | str = "doc_id",
) -> DataFrame:
    """Emit each row ``floor(rate)`` times, plus once more with probability ``rate - floor(rate)``.

    Adds the source's columns from ``rates``, the number of ``copies`` and a 1-based ``copy`` index.
    With ``list_unused``, unsampled rows are emitted once with a null ``copy``. Sources without a
    rate are not sampled. The random value depends only on ``seed`` and ``key``, so rows with equal
    keys share it, as do rows with null keys. Use ``sampling_key`` if IDs may be missing. Text is
    passed through unchanged. Empty input produces empty output, and existing columns with the
    output names are overwritten.
    """
    seeded_key = concat_ws(":", lit(str(seed)), key)
    key_hash = conv(substring(md5(seeded_key), 1, _SAMPLING_HASH_DIGITS), 16, 10).cast(
        "bigint"
    )
    rate = coalesce("rate", lit(0.0))
    has_extra_copy = key_hash / float(16**_SAMPLING_HASH_DIGITS) < rate - floor(rate)
    with_copies = with_lookup(docs, rates, "source").withColumn(
        "copies", floor(rate) + has_extra_copy.cast("bigint")
    )
    copy_indices = when(col("copies") > 0, sequence(lit(1), col("copies")))
    return with_copies.withColumn(
        "copy", (explode_outer if list_unused else explode)(copy_indices)
    )


def _with_weight(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weight_lookup = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return with_lookup(sources, weight_lookup, "source").fillna({"weight": 0.0})
    weight_array = array(*(lit(float(weight)) for weight in weights))
    numbered = number_rows(sources, [col("source").asc_nulls_last()])
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    return numbered.withColumn("weight", get(weight_array, weight_index))


def _solve_size_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Find the target size per unit of weight, iterating until no more sources reach their cap."""
    size_per_weight = 0.0
    while True:
        is_capped = cap <= col("weight") * size_per_weight
        remaining = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        (updated,) = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if updated is None or updated <= size_per_weight:
            return size_per_weight
        size_per_weight = updated
