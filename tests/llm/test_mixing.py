"""Tests for source mixing, using hand-computed targets and the resulting copy counts."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from shelfcast.llm.mixing import sampling_key, mix_sources, source_rates, word_count
from tests.helpers import make_df
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    assert_input_preserved,
    make_edge_case_documents,
    words_of,
)


def compute_source_targets(spark, sizes: dict, weights, **kwargs) -> dict:
    docs_df = make_df(spark, list(sizes.items()), "source string, size bigint")
    rates = source_rates(docs_df, col("size"), weights, **kwargs).collect()
    assert all(row.rate * row.source_size == pytest.approx(row.target) for row in rates)
    return {row.source: row.target for row in rates}


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(scattered):
    sizes = dict.fromkeys([None, "😀", "￿", "a", "B", ""], 200)
    expected = {"": 100, "B": 200, "a": 300, "￿": 100, "😀": 200, None: 300}
    assert compute_source_targets(scattered, sizes, [1, 2, 3]) == pytest.approx(
        expected
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # "c" is capped first, and redistributing its excess pushes "b" over its cap too.
    sizes = {"a": 700, "b": 100, "c": 10, "d": 190, "e": 0}
    expected = {"a": 335, "b": 300, "c": 30, "d": 335, "e": 0}
    assert compute_source_targets(spark, sizes, [1, 2, 3]) == pytest.approx(expected)


def test_named_weights_exclude_unlisted_sources_even_when_under_budget(spark):
    sizes = {"a": 100, None: 100, "b": 800, "c": None}
    targets = compute_source_targets(
        spark, sizes, {"a": 1, None: 5, "absent": 9}, budget=2, max_rate=4
    )
    assert targets == {"a": 400, None: 400, "b": 0, "c": 0}
    with pytest.raises(ValueError):
        compute_source_targets(spark, sizes, [1, -1])


def test_copy_counts_use_reproducible_stochastic_rounding_of_rate(spark):
    docs_df = spark.range(30_000).selectExpr("id doc_id", "string(id % 3) source")
    rates_df = make_df(
        spark, [("0", 0.25), ("1", 2.6), ("2", 3.0)], "source string, rate double"
    )
    mixed_pdf = mix_sources(docs_df, rates_df).toPandas()
    copy_counts = mixed_pdf.groupby(["source", "doc_id"]).size()
    assert [set(copy_counts[source]) for source in "012"] == [{1}, {2, 3}, {3}]
    assert Counter(mixed_pdf.source) == pytest.approx(
        {"0": 2_500, "1": 26_000, "2": 30_000}, abs=150
    )
    assert not mixed_pdf.duplicated(["doc_id", "copy"]).any()
    rerun_pdf, reseeded_pdf = (
        mix_sources(docs_df.repartition(5), rates_df, seed).toPandas()
        for seed in (0, 1)
    )
    assert (
        Counter(rerun_pdf.doc_id)
        == Counter(mixed_pdf.doc_id)
        != Counter(reseeded_pdf.doc_id)
    )


def test_documents_with_null_ids_are_sampled_independently(spark):
    columns = "if(id % 3 > 0, id, NULL) doc_id", "string(id) text", "'web' source"
    docs_df = spark.range(9_000).selectExpr(*columns)
    rates_df = make_df(spark, [("web", 0.4)], "source string, rate double")
    sampled_ids = mix_sources(docs_df, rates_df, key=sampling_key()).toPandas().doc_id
    assert sampled_ids.isna().sum() == pytest.approx(1_200, abs=100)
    assert set(sampled_ids.dropna()) == set(
        mix_sources(docs_df, rates_df).toPandas().doc_id.dropna()
    )


def test_mix_sources_handles_edge_cases_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark)
    sizes = Counter()
    for _, text, _, source in EDGE_CASE_ROWS:
        sizes[source] += len(words_of(text))
    mixed_df = mix_sources(
        docs_df, source_rates(docs_df, word_count(), [1]), list_unused=True
    )
    output_cols = ["source_size", "target", "rate", "copies", "copy"]
    for row in assert_input_preserved(
        mixed_df.where("copy IS NULL OR copy = 1"), output_cols
    ):
        assert row["source_size"] == sizes[row["source"]]
        assert row["copies"] == 3 or row["source"] == "books"
    empty_df = docs_df.limit(0)
    assert (
        mix_sources(empty_df, source_rates(empty_df, word_count(), [1])).collect() == []
    )
