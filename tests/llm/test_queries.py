"""The named corpus queries on the given tables, on odd ones and on empty ones."""

import zlib
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shelfcast.llm import queries, queries_sql
from tests.compare import assert_same_rows
from tests.llm.helpers import EDGE_CASE_TEXTS, replace_words, junk, prose, write_tables

REFERENCE_SQL = {
    queries.near_duplicate_documents: queries_sql.NEAR_DUPLICATE_DOCUMENTS,
    queries.near_duplicate_embeddings: queries_sql.NEAR_DUPLICATE_EMBEDDINGS,
    queries.quality_rule_verdicts: queries_sql.QUALITY_RULE_VERDICTS,
    queries.source_mix: queries_sql.SOURCE_MIX,
}
MODEL_QUERIES = [
    queries.quality_scores,
    queries.toxicity_scores,
    queries.document_languages,
]
OTHER_QUERIES = [
    queries.document_licenses,
    queries.packed_token_checksums,
    queries.sentence_piece_round_trip,
]


def table(data_dir: str, name: str = "documents") -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def make_embedding_table(vectors: list, labels: list) -> pa.Table:
    columns = {
        "vec_id": pa.array(range(len(vectors)), pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
        "label": pa.array(labels, pa.int32()),
    }
    return pa.table(columns)


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    copies = [replace_words(prose(1), seed, seed) for seed in range(8)]
    texts = [*EDGE_CASE_TEXTS * 2, *copies, *map(junk, range(6)), *map(prose, range(9))]
    sources = ["web", None, "", "Web", "é", "web", "web"]
    docs = [
        (n, text, "aa" if n % 9 else None, sources[n % 7])
        for n, text in enumerate(texts)
    ]
    arc = [[np.cos(turn), np.sin(turn)] for turn in np.arange(12) ** 2 / 40]
    vectors = [*arc, *arc, None, [0, 0], [1, None], [1, float("nan")], [1, 0, 0]]
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=docs,
        labels=[(n, n % 2, None if n % 5 else n % 2) for n in range(-2, 40)],
        embeddings=make_embedding_table(
            vectors, [None if n == 3 else n // 18 for n in range(29)]
        ),
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_corpus"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_a_query_equals_its_sql(spark, request, folder, query):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(REFERENCE_SQL[query]).to_arrow_table()
    assert_same_rows(query(spark, data_dir), expected)


def test_a_mix_meets_its_targets_when_no_document_has_an_id(spark, tmp_path):
    docs = [(None, f"word {number}", "aa", "ab"[number % 2]) for number in range(3_000)]
    mixed = queries.source_mix(spark, write_tables(tmp_path, documents=docs)).toPandas()
    taken = mixed.groupby("target").taken.sum()
    assert taken.tolist() == pytest.approx([2_000, 4_000], rel=0.05)


@pytest.mark.parametrize(
    "query", [*REFERENCE_SQL, *MODEL_QUERIES, *OTHER_QUERIES], ids=lambda q: q.__name__
)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    folder = write_tables(
        tmp_path, documents=[], labels=[], embeddings=make_embedding_table([], [])
    )
    assert query(spark, folder).collect() == []


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_labels_are_predicted(spark, medium_dir, query, label):
    scored = query(spark, medium_dir).toPandas()
    assert sorted(scored.doc_id) == sorted(table(medium_dir).doc_id)
    assert scored.held_out.equals(scored.doc_id.map(is_held_out))
    unseen = scored[scored.held_out].merge(table(medium_dir, "labels"))
    assert (unseen.predicted == unseen[label]).groupby(
        unseen[label]
    ).mean().min() > 0.85


def test_held_out_languages_are_predicted(spark, medium_dir):
    found = (
        queries.document_languages(spark, medium_dir)
        .toPandas()
        .merge(table(medium_dir))
    )
    assert (found.lang_pred == found.lang)[found.held_out].mean() > 0.98


@pytest.mark.parametrize("query", MODEL_QUERIES, ids=lambda query: query.__name__)
def test_held_out_labels_sources_and_row_order_change_no_score(
    spark, odd_corpus, tmp_path, query
):
    def rows(name: str) -> list[dict]:
        return pq.read_table(Path(odd_corpus, f"{name}.parquet")).to_pylist()[::-1]

    def falsify(row: dict, **values) -> dict:
        return row | values if is_held_out(row["doc_id"]) else row

    docs = [falsify(row, lang="zz") | {"source": "other"} for row in rows("documents")]
    labels = [
        falsify(row, quality=1 - row["quality"], toxic=1) for row in rows("labels")
    ]
    changed = write_tables(tmp_path, documents=docs, labels=labels)
    assert_same_rows(query(spark, changed), query(spark, odd_corpus))


def test_every_licence_line_is_found_and_nothing_else(spark, medium_dir):
    notices = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License",
        "GPL-3.0-only": "General Public License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "All-Rights-Reserved": "All rights reserved",
    }
    found = (
        queries.document_licenses(spark, medium_dir).toPandas().merge(table(medium_dir))
    )
    expected = [
        {name for name, words in notices.items() if words in text}
        for text in found.text
    ]
    assert list(map(set, found.licenses)) == expected and any(expected)


def test_checksums_are_those_of_the_tokenizers_ids(spark, small_dir):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER_FILE))
    docs = table(small_dir).sort_values("doc_id")
    ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in docs.text
    ]
    sizes = list(map(len, ids))
    sums = [zlib.crc32(np.array(each, "<u4")) for each in ids]
    found = queries.packed_token_checksums(spark, small_dir).collect()
    assert sorted(found) == list(zip(docs.doc_id, accumulate([0, *sizes]), sizes, sums))


def test_every_text_survives_the_round_trip_through_pieces(spark, small_dir):
    found = (
        queries.sentence_piece_round_trip(spark, small_dir)
        .toPandas()
        .merge(table(small_dir))
    )
    assert found.round_trip.all() and len(found) == len(table(small_dir))
    assert 2 < found.n_chars.sum() / found.n_tokens.sum() < 5
