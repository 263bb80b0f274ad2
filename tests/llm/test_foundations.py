"""Tests for batch slicing, word splitting, salted aggregation, connected components and sampling."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, spark_partition_id

from shelfcast.llm import components
from shelfcast.llm.batches import iter_slices, text_or_empty, with_computed_columns
from shelfcast.llm.groups import with_group_aggregates, with_lookup
from shelfcast.llm.samples import SampleLimit, binary_labels, draw_balanced_sample
from shelfcast.llm.words import WordEncoder, split_words
from tests.helpers import make_df, create_isolated_session
from tests.llm.helpers import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_numbered_documents,
    find_connected_components,
    words_of,
)


@given(st.lists(st.text("ab é\t\n\r\x0b\x0c\x1c\x85 ", max_size=12), max_size=5))
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.vocabulary.take(words.codes).to_pylist() == words_of(" ".join(texts))


def test_slices_respect_byte_and_row_limits_without_data_loss():
    texts = pa.array(["x" * 3_000_000, *["y" * 1_000] * 3_000, *[""] * 10_000])
    batches = list(iter_slices(texts))
    assert pa.concat_arrays(batches).equals(texts)
    assert len(batches[0]) == 1
    assert all(batch.nbytes < 1 << 20 and len(batch) <= 4096 for batch in batches[1:])


def test_word_encodings_are_cached_until_cache_is_full(monkeypatch):
    def encode_as_length(words):
        cache_misses.extend(words.to_pylist())
        return np.array([len(word) for word in words.to_pylist()]), np.arange(
            len(words) + 1
        )

    cache_misses = []
    encoder = WordEncoder(encode_as_length)
    words = split_words(pa.array(["a bb a", "bb"]))
    for _ in range(2):
        ids, offsets = encoder.encode(words)
    assert (ids.tolist(), offsets.tolist(), cache_misses) == (
        [1, 2, 1, 2],
        [0, 3, 4],
        ["a", "bb"],
    )
    monkeypatch.setattr("shelfcast.llm.words._CACHE_BYTES", 0)
    assert encoder.encode(words)[0].tolist() == [1, 2, 1, 2] and len(cache_misses) == 4


def test_computed_columns_evaluate_udf_once_and_replace_invalid_utf8(spark, capsys):
    malformed_df = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text, 'old' AS ECHO")
    computed_df = with_computed_columns(
        malformed_df, text_or_empty(), "echo string", lambda batch: {"echo": batch}
    )
    result_df = computed_df.filter("echo != ''").select("echo")
    result_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert result_df.collect() == [("a�",)]


def test_group_aggregates_spread_skewed_key_across_partitions(spark):
    conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    ids_df = create_isolated_session(spark, conf).range(9_000)
    skewed_df = ids_df.selectExpr("id", "if(id % 3 > 0, id, 0) k")
    result_df = with_group_aggregates(
        skewed_df, "k", "id", {"n": count("*")}, having=count("*") > 1
    )
    partition_counts = result_df.groupBy(spark_partition_id(), "n").count().collect()
    assert (
        {row.n for row in partition_counts}
        == {3_000}
        == {sum(row["count"] for row in partition_counts)}
    )
    assert max(row["count"] for row in partition_counts) < 500


@pytest.mark.parametrize("max_rows", [0, 10])
def test_lookup_join_is_null_safe_with_or_without_broadcast(
    scattered, capsys, max_rows
):
    df = make_df(scattered, [("a", 0), (None, 0), ("b", 0)], "key string, value int")
    lookup_df = make_df(scattered, [("a", 1), (None, 2)], "key string, value int")
    result_df = with_lookup(df, lookup_df, "key", max_rows)
    result_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == bool(max_rows)
    assert dict(result_df.collect()) == {"a": 1, None: 2, "b": None}


def test_connected_components_handles_long_chains_stars_and_duplicate_edges(scattered):
    chain = random.Random(1).sample(range(-100, 200), 300)
    star_edges = [(5_000, leaf) for leaf in range(1_000, 1_200)]
    edges = [
        *zip(chain, chain[1:]),
        *star_edges,
        *star_edges[:5],
        (7_000, 7_000),
        (2**63 - 1, -(2**63)),
    ]
    actual = components.connected_components(
        make_df(scattered, edges, components.EDGE_SCHEMA)
    ).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_contraction_keeps_one_edge_per_node_across_merges(monkeypatch):
    monkeypatch.setattr(components, "_BATCHES_PER_MERGE", 1)
    batches = [pa.record_batch({"node": [9], "root": [root]}) for root in (3, 1, 2)]
    merged = pa.Table.from_batches(components._contract_partition(iter(batches)))
    assert sorted(zip(*merged.to_pydict().values())) == [(2, 1), (3, 1), (9, 1)]


def test_sample_is_balanced_bounded_and_independent_of_partitioning(spark):
    docs_df = make_numbered_documents(
        spark, [f"text {doc_id:04}" for doc_id in range(2_000)]
    )
    labels_df = docs_df.select(
        "doc_id", (col("doc_id") < 60).cast("int").alias("label")
    )
    sample = draw_balanced_sample(docs_df, labels_df, SampleLimit(documents=100))
    assert sample.population == {0: 1_940, 1: 60}
    assert len(sample.texts) == 100 and 40 <= Counter(sample.labels)[1] <= 60
    assert [
        int(text[5:]) < 60 for text in sample.texts.to_pylist()
    ] == sample.labels.tolist()
    capped_sample = draw_balanced_sample(
        docs_df.repartition(3), labels_df.repartition(4), SampleLimit(100, 95)
    )
    assert capped_sample.texts.equals(sample.texts[:10])


def test_binary_labels_drops_invalid_conflicting_and_unmatched_labels(spark):
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (2, 0),
        (3, 7),
        (None, 1),
        (99, 1),
    ]
    labels_df = binary_labels(
        make_numbered_documents(spark, EDGE_CASE_TEXTS),
        make_df(spark, label_rows, LABELS_SCHEMA),
        "quality",
    )
    assert sorted(labels_df.collect()) == [(0, 1), (2, 0)]
