"""On-disk storage for token ids, bit-packed at the minimum width for the vocabulary.

A token folder contains:

- ``blocks``: the token ids of all documents in ``doc_id`` order, one file per shard. Each row is a
  block of whole documents: the packed ``payload``, the ``doc_ids``, their token ``offsets`` within
  the block, and the block's ``start`` offset within its shard. Parquet is only used as a container,
  so that Spark can commit the files safely on any storage and skip directly to a block.
- ``shards``: each shard's start offset in the global token stream.
- ``format.json``: the bit width and totals. It is written last and acts as the commit marker.

Token ``i`` of a block starts at bit ``i * bits`` of its payload, which allows random access.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from shelfcast.llm import bit_packing
from shelfcast.llm.batches import (
    limit_arrow_batch_size,
    list_array,
    slice_bounds,
    text_or_empty,
)
from shelfcast.llm.text_encoder import TextEncoder
from shelfcast.operators.ordering import MAX_SORTED_FILES
from shelfcast.skew import get_shuffle_partitions
from shelfcast.sources.files import join_path, list_names, read_json, write_json
from shelfcast.sources.scratch import materialize

# Maps a block's token ids and document offsets to one value per document.
Digest = Callable[[np.ndarray, np.ndarray], pa.Array]

_BLOCK_SCHEMA = (
    "shard int, start bigint, n_tokens bigint, first_id bigint, last_id bigint, "
    "doc_ids array<bigint>, offsets array<bigint>, payload binary"
)
_SHARD_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint"

# Bit-packed ids compress poorly, and small row groups keep random reads cheap.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "8",
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = 1 << 15,
) -> TokenFiles:
    """Tokenize each text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    Null or empty text is stored as just ``end_id``, and a block grows to fit an oversized document.
    Rows with duplicate ids are all stored, ordered by text hash; null ids sort last.
    Other columns are dropped. Empty input produces a valid folder with no tokens. The number of
    shards never exceeds the number of shuffle partitions.

    Raises:
        FileExistsError: If the folder is not empty. Its contents are left unchanged.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_file)
    if end_id < 0 or block_tokens < 1:
        raise ValueError(
            "The end id must not be negative, and a block must hold a token."
        )
    if list_names(spark, folder):
        raise FileExistsError(
            f"{folder} is not empty; token files need a folder of their own."
        )
    bits = bit_packing.required_bits(max(end_id, *tokenizer.get_vocab().values()) + 1)
    encoder = TextEncoder(tokenizer)
    limit_arrow_batch_size(spark)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for rows in (
            batch[bounds] for batch in batches for bounds in slice_bounds(batch["text"])
        ):
            ids, offsets = encoder.encode(rows["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield _pack_blocks(rows, ids, offsets, tokens_written, bits, block_tokens)
            tokens_written += len(ids)

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    # Only rows with the same id and text tie on the hash, so their order does not affect the output.
    texts = texts.withColumns(
        {"hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    sort_keys = [col("doc_id").asc_nulls_last(), "hash", "origin"]
    partition_limit = (
        [MAX_SORTED_FILES] if get_shuffle_partitions(spark) > MAX_SORTED_FILES else []
    )
    ordered = texts.repartitionByRange(
        *partition_limit, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    shards = ordered.select("doc_id", "text", spark_partition_id().alias("shard"))
    blocks = shards.mapInArrow(encode_shard, _BLOCK_SCHEMA)
    blocks.write.options(**_PARQUET_OPTIONS).parquet(join_path(folder, "blocks"))
    total_tokens = _write_shard_index(spark, folder)
    metadata = {"bits": bits, "end_id": end_id, "tokens": total_tokens}
    write_json(spark, join_path(folder, "format.json"), metadata)
    return TokenFiles(spark, folder)


class TokenFiles:
    """Reader for a folder committed by ``write_token_files``."""

    def __init__(self, spark: SparkSession, folder: str):
        metadata = read_json(spark, join_path(folder, "format.json"))
        if not metadata:
            raise FileNotFoundError(f"{folder} holds no finished token files.")
        limit_arrow_batch_size(spark)
        self.bits: int = metadata["bits"]
        self.tokens: int = metadata["tokens"]
        self._blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(
            join_path(folder, "blocks")
        )
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(
            join_path(folder, "shards")
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, global ``start``, ``n_tokens`` and ``token_ids``."""
        return self._unpack(self._blocks, "token_ids array<int>", _as_lists)

    def digests(self, column_ddl: str, digest_fn: Digest) -> DataFrame:
        """Like ``documents``, but reduce the ids on read to the column defined by ``column_ddl``."""
        return self._unpack(self._blocks, column_ddl, digest_fn)

    def document(self, doc_id: int) -> DataFrame:
        """Return the ``documents`` rows for ``doc_id``, reading only blocks that may contain it."""
        in_id_range = (col("first_id") <= doc_id) & (col("last_id") >= doc_id)
        candidates = self._unpack(
            self._blocks.filter(in_id_range), "token_ids array<int>", _as_lists
        )
        return candidates.filter(col("doc_id") == doc_id)

    def read_range(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` token ids from stream offset ``start``, e.g. one training sequence."""
        if not 0 <= start <= start + count <= self.tokens:
            raise IndexError(f"The stream has {self.tokens} tokens.")
        start_col = col("shard_start")
        end_col = col("shard_start") + col("shard_tokens")
        shards = self._shards.filter(
            (start_col < start + count) & (end_col > start)
        ).collect()
        chunks = [np.zeros(0, "<u4")]
        for shard, shard_start, _ in sorted(shards):
            local_start = start - shard_start
            local_end = start + count - shard_start
            blocks = self._blocks.filter(
                (col("shard") == shard) & (col("start") < local_end)
            )
            (scan_start,) = (
                blocks.filter(col("start") <= max(local_start, 0))
                .agg(F.max("start"))
                .first()
            )
            overlapping = blocks.filter(col("start") >= scan_start).select(
                "start", "n_tokens", "payload"
            )
            for block_start, n_tokens, payload in sorted(overlapping.collect()):
                lo = max(local_start - block_start, 0)
                hi = min(local_end - block_start, n_tokens)
                chunks.append(bit_packing.unpack(payload, self.bits, lo, hi - lo))
        return np.concatenate(chunks)

    def _unpack(
        self, blocks: DataFrame, column_ddl: str, digest_fn: Digest
    ) -> DataFrame:
        bits = self.bits
        names = ["doc_id", "start", "n_tokens", column_ddl.split()[0]]

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, doc_ids, doc_offsets, payload in zip(*batch.columns):
                    offsets = doc_offsets.values.to_numpy()
                    ids = bit_packing.unpack(
                        payload.as_buffer(), bits, 0, int(offsets[-1])
                    )
                    span_cols = [start.as_py() + offsets[:-1], np.diff(offsets)]
                    yield pa.record_batch(
                        [doc_ids.values, *span_cols, digest_fn(ids, offsets)], names
                    )

        # The shard index is safe to broadcast: it has at most MAX_SORTED_FILES rows.
        global_blocks = blocks.join(broadcast(self._shards), "shard").select(
            (col("shard_start") + col("start")).alias("start"),
            "doc_ids",
            "offsets",
            "payload",
        )
        schema = f"doc_id bigint, start bigint, n_tokens bigint, {column_ddl}"
        return global_blocks.mapInArrow(unpack_blocks, schema)


def _as_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return list_array(ids.view(np.int32), offsets)


def _pack_blocks(
    rows: pa.RecordBatch,
    ids: np.ndarray,
    offsets: np.ndarray,
    start: int,
    bits: int,
    block_tokens: int,
) -> pa.RecordBatch:
    """Pack rows into blocks of about ``block_tokens`` tokens, from shard offset ``start``."""
    first_rows = np.flatnonzero(np.diff(offsets[:-1] // block_tokens, prepend=-1))
    bounds = np.append(first_rows, rows.num_rows)
    spans = list(pairwise(bounds))
    n_non_null = rows.num_rows - rows["doc_id"].null_count
    return pa.record_batch(
        {
            "shard": rows["shard"].take(first_rows),
            "start": start + offsets[first_rows],
            "n_tokens": np.diff(offsets[bounds]),
            "first_id": rows["doc_id"].take(first_rows),
            "last_id": rows["doc_id"].take(
                np.maximum(first_rows, np.minimum(bounds[1:], n_non_null) - 1)
            ),
            "doc_ids": list_array(rows["doc_id"], bounds),
            "offsets": [offsets[lo : hi + 1] - offsets[lo] for lo, hi in spans],
            "payload": [
                bit_packing.pack(ids[offsets[lo] : offsets[hi]], bits)
                for lo, hi in spans
            ],
        }
    )


def _write_shard_index(spark: SparkSession, folder: str) -> int:
    """Write each shard's start offset and return the total token count."""
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(join_path(folder, "blocks"))
    shard_sizes = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col("shard_tokens")
    index = materialize(
        shard_sizes.withColumn("shard_start", start), join_path(folder, "shards")
    )
    return index.agg(F.sum("shard_tokens")).first()[0] or 0
