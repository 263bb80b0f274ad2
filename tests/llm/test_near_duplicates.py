"""Tests for HyperMinHash sketches and for near-duplicate grouping against a brute-force baseline."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from shelfcast.llm import hyperminhash, near_duplicates
from shelfcast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.helpers import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    find_connected_components,
    with_conflicting_columns,
    words_of,
)


def shingles(text: str | None, width: int) -> set:
    words = words_of((text or "").encode().lower().decode())
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def brute_force_duplicate_groups(rows, width: int) -> list[tuple]:
    doc_shingles = [(row[0], shingles(row[1], width)) for row in rows]
    valid_docs = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if doc_id is not None and shingle_set
    ]
    pairs = combinations(valid_docs, 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    roots = find_connected_components({doc_id for doc_id, _ in doc_shingles}, edges)
    return sorted(
        (
            (n, len(shingle_set), roots[n], roots[n] == n)
            for n, shingle_set in doc_shingles
        ),
        key=repr,
    )


def collect_duplicate_groups(docs_df, config: SimilarityConfig) -> list[tuple]:
    return sorted(
        map(tuple, near_duplicate_groups(docs_df, config).collect()), key=repr
    )


def make_word_sequence(start: int, stop: int) -> str:
    return " ".join(f"w{index}" for index in range(start, stop))


def make_random_hashes(seed: int, size: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, size, np.uint64)


@given(
    st.lists(st.text("ab  \n", max_size=24), min_size=2, max_size=2), st.integers(1, 5)
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, width):
    left, right = hyperminhash.shingle_sets(pa.array(texts), width)
    a, b = (shingles(text, width) for text in texts)
    assert (len(left), len(right), len(np.intersect1d(left, right))) == (
        len(a),
        len(b),
        len(a & b),
    )


def test_register_stores_leading_zeros_and_mantissa_of_bucket_min_hash():
    min_hash = int("00000011" "0001" "1010000001".ljust(64, "0"), 2)
    (sketch,) = hyperminhash.sketch_sets(
        [np.array([min_hash, min_hash + 2**54], np.uint64)]
    )
    assert sketch[3] == 3 << 10 | 0b1010000001
    assert set(np.delete(sketch, 3)) == {sketch[3] | hyperminhash.BORROWED_FLAG}


@pytest.mark.parametrize("size", [9, 180, 45_000])
def test_estimates_and_register_match_rates_approximate_jaccard_similarity(size):
    estimates, match_rates = [], []
    for seed in range(40):
        union = make_random_hashes(seed, size * 10 // 9)
        a, b = hyperminhash.sketch_sets([np.sort(union[:size]), np.sort(union[-size:])])
        estimates.append(
            hyperminhash.estimate_similarity(a, size, b[None], np.array([size]))[0]
        )
        match_rates.append(np.mean(a == b))
    assert [np.mean(estimates), np.mean(match_rates)] == pytest.approx(
        [0.8, 0.8], abs=0.015
    )


def test_expected_collisions_match_observed_for_disjoint_sets():
    sketches = hyperminhash.sketch_sets(
        [np.sort(make_random_hashes(seed, 3_000)) for seed in range(300)]
    )
    observed = np.mean([np.count_nonzero(a == b) for a, b in combinations(sketches, 2)])
    (expected,) = hyperminhash.expected_collisions(3_000, np.array([3_000]))
    assert observed == pytest.approx(expected, rel=0.1) and expected > 0.01


def test_selects_widest_lsh_bands_within_false_negative_rate():
    assert hyperminhash.band_bounds(0.8, 1e-5) == [
        (start, start + 6) for start in range(0, 252, 6)
    ]
    assert hyperminhash.band_bounds(1.0, 1e-5) == [(0, 256)]


def test_groups_match_brute_force_across_partitions_batches_and_blocks(scattered):
    original, passage = prose(1, 200), prose(2, 100)
    texts = [
        *(replace_words(original, seed, seed % 12) for seed in range(70)),
        *(f"{passage} {prose(seed, 5 + seed % 40)}" for seed in range(100, 150)),
        *(make_word_sequence(start, start + 100) for start in range(0, 240, 8)),
        *(
            replace_words(replace_words(original, 99, 9), seed, 1)
            for seed in range(200, 204)
        ),
        make_word_sequence(1_000, 1_103),
        make_word_sequence(1_000, 1_083),
        make_word_sequence(2_000, 2_103),
        make_word_sequence(2_000, 2_082),
        *("One two", "one\tTWO ", "one two three", "É", "é"),
        *map(prose, range(300, 320)),
    ]
    rows = [(index * 37 % 1_009, text) for index, text in enumerate(texts)]
    expected = brute_force_duplicate_groups(rows, width=4)
    assert 40 < sum(is_kept for *_, is_kept in expected) < len(rows) - 60
    assert (
        collect_duplicate_groups(
            documents(scattered, rows), SimilarityConfig(4, block_shingles=3_000)
        )
        == expected
    )


def test_comparison_count_is_bounded_for_large_group_and_shared_passage(
    spark, monkeypatch
):
    def compare_spy(members, sets, similarity):
        candidate_groups = members.groupBy("arena").agg(
            expr("count_if(probe) * (count(*) - 1) AS pairs")
        )
        pair_counts.append(sum(group.pairs for group in candidate_groups.collect()))
        return original_compare(members, sets, similarity)

    pair_counts = []
    original_compare = near_duplicates._compare
    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    original, passage = prose(1, 200), prose(2, 100)
    variants = [
        original,
        *(replace_words(original, seed, 3 if seed % 5 else 9) for seed in range(1_000)),
    ]
    overlapping_texts = [
        f"{passage} {prose(seed // 2, 30)} {seed}" for seed in range(1_000, 2_000)
    ]
    groups_pdf = near_duplicate_groups(
        make_numbered_documents(spark, variants + overlapping_texts)
    ).toPandas()
    assert (groups_pdf.component_id == 0).sum() > 800
    assert groups_pdf.kept[groups_pdf.doc_id > 1_000].sum() == 500
    # Comparing all pairs within the two groups would take 500 comparisons per text.
    assert pair_counts[0] < 10 * len(groups_pdf) and pair_counts[1] < len(groups_pdf)


def test_grouping_handles_edge_cases_and_very_long_near_duplicates(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (30, LONG_TEXT[20_000:]),
        (31, prose(3)),
        (32, replace_words(prose(4), 1, 1)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    actual = collect_duplicate_groups(docs_df, SimilarityConfig())
    assert actual == brute_force_duplicate_groups(rows, width=5)
    duplicates = {
        doc_id: component_id
        for doc_id, _, component_id, is_kept in actual
        if not is_kept
    }
    assert duplicates == {30: 20, 31: 23, 32: 23, 2**63 - 1: 21}


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = make_edge_case_documents(spark)
    deduplicated = drop_near_duplicates(docs_df).toArrow()
    assert deduplicated.column_names == docs_df.columns
    assert sorted(deduplicated["doc_id"].drop_null().to_pylist()) == [
        *range(-3, 8),
        20,
        21,
        22,
        23,
    ]
    assert deduplicated["doc_id"].null_count == 2
    assert {
        value
        for name in CONFLICTING_COLUMNS
        for value in deduplicated[name].to_pylist()
    } == {"theirs"}


def test_rejects_invalid_similarity_config():
    for kwargs in ({"shingle_words": 0}, {"threshold": 0}, {"threshold": 1.1}):
        with pytest.raises(ValueError):
            SimilarityConfig(**kwargs)
