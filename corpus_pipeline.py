"""Convert raw documents to token ids: filter by rules and classifier, deduplicate, mix, tokenize.

Each stage takes a SparkSession, the previous stage's output and the input data directory. All
stages except the last preserve the input schema. The first stage drops null and empty texts, and
deduplication keeps one row per duplicate group. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from shelfcast.llm import (
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    sentence_pieces,
)
from shelfcast.llm.queries import (
    MIN_QUALITY,
    PIECE_MODEL_FILE,
    SOURCE_WEIGHTS,
    read_corpus_table,
    tokenizer_path,
    read_training_labels,
)
from shelfcast.session import build_session
from shelfcast.sources.scratch import materialize, release


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all null and empty texts."""
    return _unnest_rows(
        quality_rules.apply_quality_rules(_nest_rows(docs)).filter("kept")
    )


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below ``MIN_QUALITY``, including all null and empty texts.

    The model is trained on the unfiltered corpus because the rules leave few negative examples.
    """
    model = quality_classifier.train_quality_model(
        read_corpus_table(spark, sf_dir), read_training_labels(spark, sf_dir)
    )
    scored_df = quality_classifier.score_quality(_nest_rows(docs), model)
    return _unnest_rows(scored_df.filter(col("score") >= MIN_QUALITY))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per group.

    The similarity threshold is 0.8 on five-word shingles. Rows with no words or a null id are
    never grouped and are always kept.
    """
    return _unnest_rows(near_duplicates.drop_near_duplicates(_nest_rows(docs)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source's word share matches ``SOURCE_WEIGHTS``.

    Upsampled rows keep their ``doc_id``. A null source is treated as a separate source, and
    documents with a null id use their text as the sampling key.
    """
    rates = mixing.source_rates(docs, mixing.word_count(), SOURCE_WEIGHTS)
    return _unnest_rows(
        mixing.mix_sources(_nest_rows(docs), rates, key=mixing.sampling_key())
    )


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, token count and a round-trip decoding check.

    Null and empty texts produce no ids. Every copy of a document is encoded.
    """
    model = sentence_pieces.PieceModel.load(tokenizer_path(PIECE_MODEL_FILE))
    return sentence_pieces.encode_pieces(docs, model, verify=True).drop("text")


STAGES = [
    ("quality_rules", keep_by_rules),
    ("quality_classifier", keep_by_classifier),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_to_weights),
    ("sentence_pieces", encode_as_pieces),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing each to a scratch Parquet table."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
        release(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and save its result."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the Parquet table of token ids")
    args = parser.parse_args(argv)
    run_pipeline(build_session(), args.data_dir).write.parquet(args.output)


def _nest_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row so added columns cannot overwrite it."""
    return docs.select("doc_id", "text", "source", struct("*").alias("row"))


def _unnest_rows(df: DataFrame) -> DataFrame:
    return df.select("row.*")


if __name__ == "__main__":
    main()
