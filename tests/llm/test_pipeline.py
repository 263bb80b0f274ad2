"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from shelfcast.sources.scratch import materialize
from tests.llm.helpers import (
    CONFLICTING_COLUMNS,
    documents,
    replace_words,
    junk,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    write_tables,
)

# Uppercase prose passes every quality rule, so only the classifier can reject it.
TEXTS = {
    "clean": [prose(seed) for seed in range(120)],
    "breaks a rule": [None, "", prose(1, 20), *(junk(seed) for seed in (1, 2, 4, 5))],
    "shouted": [junk(3 * seed) for seed in range(100, 130)],
    "copy": [
        prose(0),
        prose(0),
        prose(1).replace(" ", "  "),
        replace_words(prose(2), 1, 1),
    ],
}
KINDS = [kind for kind, texts in TEXTS.items() for _ in texts]
ROWS = [
    (doc_id, text, "aa", "a" if doc_id % 4 else "b")
    for doc_id, text in enumerate(text for texts in TEXTS.values() for text in texts)
]


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    labels = [
        (doc_id, int(kind in ("clean", "copy")), 0) for doc_id, kind in enumerate(KINDS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("corpus"), documents=ROWS, labels=labels
    )


@pytest.fixture(scope="module")
def outputs(spark, corpus) -> dict[str, list[dict]]:
    docs = with_conflicting_columns(documents(spark, ROWS))
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus))
        rows_by_stage[name] = docs.toArrow().to_pylist()
    return rows_by_stage


@pytest.mark.parametrize(
    "stage, left",
    [
        ("quality_rules", ["clean", "shouted", "copy"]),
        ("quality_classifier", ["clean", "copy"]),
        ("near_duplicates", ["clean"]),
    ],
)
def test_each_filter_drops_only_targeted_documents(outputs, stage, left):
    expected = [doc_id for doc_id, kind in enumerate(KINDS) if kind in left]
    assert sorted(row["doc_id"] for row in outputs[stage]) == expected


def test_source_mix_upsamples_and_downsamples_by_weight(outputs):
    source_counts = Counter(row["source"] for row in outputs["source_mix"])
    assert source_counts == pytest.approx({"a": 40, "b": 80}, abs=10)


def test_filters_preserve_row_values_and_every_copy_is_encoded(outputs):
    *filter_outputs, encoded = outputs.values()
    for rows in filter_outputs:
        for row in rows:
            assert tuple(row.values()) == (
                *ROWS[row["doc_id"]],
                *["theirs"] * len(CONFLICTING_COLUMNS),
            )
    assert sorted(row["doc_id"] for row in encoded) == sorted(
        row["doc_id"] for row in filter_outputs[-1]
    )
    assert all(row["round_trip"] and row["n_tokens"] > 120 for row in encoded)


def test_end_to_end_run_matches_stage_by_stage_output(spark, corpus, outputs, tmp_path):
    corpus_pipeline.main([corpus, str(tmp_path / "ids")])
    actual = (
        spark.read.parquet(str(tmp_path / "ids"))
        .select("doc_id", "token_ids")
        .collect()
    )
    expected = [(row["doc_id"], row["token_ids"]) for row in outputs["sentence_pieces"]]
    assert sorted(actual) == sorted(expected)


def test_every_stage_handles_edge_cases_and_keeps_long_clean_document(spark, corpus):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            20
            in stage(spark, make_edge_case_documents(spark), corpus)
            .toArrow()["doc_id"]
            .to_pylist()
        )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=[], labels=[])
    assert corpus_pipeline.run_pipeline(spark, data_dir).collect() == []
