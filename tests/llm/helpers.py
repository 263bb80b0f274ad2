"""Helpers for building small test corpora, with synthetic prose generated from syllables."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_arrow_table, make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es ing ly wh".split(),
    "bb": "sch ung ich keit ver ge ü ä ein tz pf ach ber zu ie ß".split(),
    "cc": "по ра не ст ов ен ни ко ли ть ый ое жи ды му щё".split(),
}

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = """
    score kept label rank root node _salt size count position weight rate copy copies threshold
    token_ids n_tokens row rows lookup component_id n_shingles sketch bucket licenses lang_pred
    rejected_by n_words target source_size start shard group block fingerprint a.b c`d
""".split()


def prose(seed: int, words: int = 120, lang: str = "aa") -> str:
    """Generate sentences of random words, with a few sentences per line."""
    rng, parts = random.Random(seed), []
    for _ in range(words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        starts_sentence = not parts or parts[-1][-2] == "."
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
    return "".join(parts).rstrip()


def junk(seed: int, words: int = 120) -> str:
    """Generate low-quality text: all caps, symbol-heavy or a single repeated word."""
    parts = prose(seed, words).split()
    variants = [
        "!! ".join(parts).upper(),
        "### ".join(parts),
        " ".join([parts[0]] * words),
    ]
    return variants[seed % 3]


def replace_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text."""
    parts = text.split()
    for index in random.Random(seed).sample(range(len(parts)), num_replacements):
        parts[index] = f"new{seed}x{index}"
    return " ".join(parts)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Exceeds the slice size limit, so it is processed in a slice of its own.
LONG_TEXT = prose(0, 220_000)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !?",
    "  Two  spaces and others \x1c\x00\x85 ",
    "İSTANBUL ΟΔΟΣ é ́ ǅ ﬁ",
    "▁marker ▁ <s> </s> <0x41> <|endoftext|> it's",
    "😀 𝔘𝔫𝔦 日本語のテキスト �",
    "a" * 5_000,
    "line\r\nline\r\nline\n\n \nline",
]

# Covers nulls in every column, all edge-case texts, a very long text, a duplicate row and an ID
# shared by two different texts.
EDGE_CASE_ROWS = [
    *((doc_id, text, "aa", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS, -3)),
    (20, LONG_TEXT, "aa", "books"),
    (21, prose(1), None, None),
    (22, prose(2), "aa", "web"),
    (22, prose(2), "aa", "web"),
    (23, prose(3), "aa", "web"),
    (23, prose(4), "aa", "Web"),
    (None, prose(5), "aa", "web"),
    (None, None, None, None),
    (2**63 - 1, prose(1), "aa", ""),
]


def documents(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        lit("theirs").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_cols)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def assert_input_preserved(
    result_df: DataFrame, output_cols: Sequence[str]
) -> list[dict]:
    """Assert that the result matches ``make_edge_case_documents`` and return its rows.

    Only ``output_cols`` may have been added or overwritten.
    """
    rows = result_df.toArrow().to_pylist()
    assert sorted(result_df.columns) == sorted(
        {"doc_id", "text", "lang", "source", *CONFLICTING_COLUMNS, *output_cols}
    )
    actual = [(row["doc_id"], row["text"], row["lang"], row["source"]) for row in rows]
    assert sorted(actual, key=repr) == sorted(EDGE_CASE_ROWS, key=repr)
    assert {
        row[name]
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in output_cols
    } == {"theirs"}
    return rows


def write_tables(output_dir: Path, **tables: pa.Table | Sequence[Sequence]) -> str:
    """Write Parquet tables to ``output_dir``. Pass ``documents`` and ``labels`` as rows."""
    schemas = {"documents": DOCUMENTS_SCHEMA, "labels": LABELS_SCHEMA}
    for name, data in tables.items():
        table = make_arrow_table(data, schemas[name]) if name in schemas else data
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component, using set unions."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
