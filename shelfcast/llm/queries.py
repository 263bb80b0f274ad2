"""Named queries that apply each corpus operator to full tables with production settings.

Each query takes a SparkSession and a directory containing ``documents.parquet``,
``labels.parquet`` and ``embeddings.parquet``. The classifiers train on 75% of the documents and
flag the rest as ``held_out``, so accuracy can be evaluated from the output.
"""

from __future__ import annotations

import os
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from shelfcast.llm import (
    embedding_duplicates,
    language_id,
    licenses,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    sentence_pieces,
    token_files,
    toxicity,
)
from shelfcast.sources.scratch import materialize, create_scratch_folder
from shelfcast.sources.tables import table_path

MIN_QUALITY = 0.7
SOURCE_WEIGHTS = (1, 2, 3)
PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

_REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``data_dir`` with all of its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def held_out() -> Column:
    """Return a predicate that selects the 25% of documents held out from training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for the training split."""
    return read_corpus_table(spark, data_dir, "labels").filter(~held_out())


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and the ids of its legal sentences."""
    scanned = licenses.scan_licenses(read_corpus_table(spark, data_dir))
    return scanned.select("doc_id", "licenses", "sentence_ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and whether it meets ``MIN_QUALITY``."""
    docs = read_corpus_table(spark, data_dir)
    model = quality_classifier.train_quality_model(
        docs, read_training_labels(spark, data_dir)
    )
    return quality_classifier.score_quality(docs, model).select(
        *_prediction_columns(MIN_QUALITY)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the default and per-language thresholds."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_training_labels(spark, data_dir)
    model = toxicity.train_toxicity_model(docs, labels)
    scored = materialize(
        toxicity.score_toxicity(docs, model).select("doc_id", "lang", "score")
    )
    flagged = toxicity.flag_toxic(
        scored, materialize(toxicity.language_thresholds(scored, labels))
    )
    return flagged.select(
        *_prediction_columns(toxicity.DEFAULT_THRESHOLD), "threshold", "flagged"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.8."""
    config = near_duplicates.SimilarityConfig(shingle_words=4, threshold=0.8)
    return near_duplicates.near_duplicate_groups(
        read_corpus_table(spark, data_dir), config
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, including repeats."""
    docs = read_corpus_table(spark, data_dir)
    size = mixing.word_count().alias("size")
    key = mixing.sampling_key().alias("key")
    doc_sizes = materialize(docs.select("doc_id", "source", size, key))
    rates = mixing.source_rates(doc_sizes, col("size"), SOURCE_WEIGHTS)
    mixed = mixing.mix_sources(doc_sizes, rates, list_unused=True, key="key").fillna(
        {"copy": 0}
    )
    last_copies = mixed.filter(col("copy") == col("copies"))
    sampled_words = (col("size") * col("copy")).alias("taken")
    return last_copies.select("doc_id", "size", "source_size", "target", sampled_words)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality metrics and whether it passes all rules.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    docs = read_corpus_table(spark, data_dir)
    evaluated = quality_rules.apply_quality_rules(docs, report=_REPORTED_MEASURES)
    n_words = col("n_words")
    is_repetitive = (
        100 * col("n_repeat_words") > quality_rules.MAX_REPEAT_PERCENT * n_words
    )
    base_failed = ((n_words < quality_rules.MIN_WORDS) | is_repetitive).alias(
        "base_failed"
    )
    return evaluated.select("doc_id", *_REPORTED_MEASURES, base_failed, "kept")


def packed_token_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to scratch and read back each document's offset, length and CRC-32."""
    files = token_files.write_token_files(
        read_corpus_table(spark, data_dir),
        create_scratch_folder(spark, "tokens"),
        tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        END_ID,
    )
    return files.digests("ids_crc32 bigint", _checksums)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and prediction score."""
    docs = read_corpus_table(spark, data_dir)
    model = language_id.train_language_model(docs.filter(~held_out()))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select("doc_id", _held_out_flag(), "lang_pred", "score")


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = sentence_pieces.PieceModel.load(
        tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    encoded = sentence_pieces.encode_pieces(
        read_corpus_table(spark, data_dir), model, verify=True
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings with cosine similarity >= 0.93 and count each one's neighbors."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return embedding_duplicates.embedding_groups(
        embeddings, embedding_duplicates.GridOrderConfig(0.93)
    )


def _held_out_flag() -> Column:
    """Build the ``held_out`` column. Null ids are never trained on, so they count as held out."""
    return coalesce(held_out(), lit(True)).alias("held_out")


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return [col("doc_id"), _held_out_flag(), col("score"), predicted]


def _checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )
