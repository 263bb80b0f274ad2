"""Tests for bit packing and token files, using the tokenizer's output as the reference."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfcast.llm import bit_packing
from shelfcast.llm.queries import WORD_TOKENIZER_FILE, tokenizer_path
from shelfcast.llm.text_encoder import TextEncoder
from shelfcast.llm.token_files import TokenFiles, write_token_files
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
)

TEXT_FRAGMENTS = [
    *"aZéİΣ.,'!7 \n\t́ \x1c中",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
EDGE_CASE_TEXTS = st.text() | st.lists(
    st.sampled_from(TEXT_FRAGMENTS), max_size=30
).map("".join)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def tokenizer_and_encoder(request):
    tokenizer = Tokenizer.from_file(tokenizer_path(request.param))
    encoder = TextEncoder(tokenizer)
    assert encoder.by_word == (request.param == WORD_TOKENIZER_FILE)
    return tokenizer, encoder


@pytest.fixture
def five_bit_tokenizer(tmp_path) -> str:
    """Save a tokenizer with one token ID per number from 0 to 19 and return its path."""
    tokenizer = Tokenizer(
        models.WordLevel({str(n): n for n in range(20)}, unk_token="0")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "numbers.json"))
    return str(tmp_path / "numbers.json")


@pytest.mark.parametrize("bits", range(1, 33))
def test_packs_values_contiguously_and_unpacks_any_range(bits):
    values = np.append(
        np.random.default_rng(bits).integers(0, 2**bits, 20), 2**bits - 1
    )
    packed = bit_packing.pack(values, bits)
    expected_int = sum(int(value) << i * bits for i, value in enumerate(values))
    assert packed == expected_int.to_bytes(-(-21 * bits // 8), "little")
    for start in range(22):
        for stop in range(start, 22):
            actual = bit_packing.unpack(packed, bits, start, stop - start)
            assert actual.tolist() == values[start:stop].tolist()


def test_bit_width_is_minimal_and_out_of_range_input_raises():
    assert [bit_packing.required_bits(n) for n in (1, 2, 3, 32_768, 32_769)] == [
        1,
        1,
        2,
        15,
        16,
    ]
    for values in ([8], [-1]):
        with pytest.raises(ValueError):
            bit_packing.pack(np.array(values), 3)
    with pytest.raises(ValueError):
        bit_packing.unpack(bytes(2), 9, 0, 2)


@settings(max_examples=400, deadline=None)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=4))
def test_encoder_ids_match_tokenizer(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_edge_case_rows_are_ordered_by_doc_id_across_shards(scattered, tmp_path):
    path = tokenizer_path(WORD_TOKENIZER_FILE)
    files = write_token_files(
        make_edge_case_documents(scattered), str(tmp_path), path, 2, block_tokens=200
    )
    hashes = dict(
        make_edge_case_documents(scattered)
        .selectExpr("text", "xxhash64(nvl(text, ''))")
        .collect()
    )
    rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is None, row[0], hashes[row[1]])
    )
    tokenizer = Tokenizer.from_file(path)
    ids = [
        [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2]
        for row in rows
    ]
    sizes = list(map(len, ids))
    expected = list(zip([row[0] for row in rows], accumulate([0, *sizes]), sizes, ids))
    assert sorted(files.documents().collect(), key=lambda row: row.start) == expected
    assert (files.bits, files.tokens) == (16, sum(sizes))
    for doc_id in (23, 2**63 - 1, 15):
        actual = sorted(files.document(doc_id).collect())
        assert actual == [row for row in expected if row[0] == doc_id]


def test_heavily_duplicated_row_is_distributed_across_shards(
    scattered, tmp_path, five_bit_tokenizer
):
    docs = scattered.range(1_000, numPartitions=10).selectExpr(
        "7L doc_id", "'1 2' text"
    )
    files = write_token_files(docs, str(tmp_path / "out"), five_bit_tokenizer, end_id=0)
    assert files.read_range(0, 3_000).tolist() == [1, 2, 0] * 1_000
    assert (
        max(pq.read_table(tmp_path / "out" / "shards")["shard_tokens"].to_pylist())
        <= 900
    )


def test_five_bit_token_stream_supports_range_reads(
    scattered, tmp_path, five_bit_tokenizer
):
    sequences = [
        [(doc_id + i) % 20 for i in range(doc_id % 13)] for doc_id in range(200)
    ]
    docs = make_numbered_documents(
        scattered, [" ".join(map(str, ids)) for ids in sequences]
    )
    write_token_files(
        docs, str(tmp_path / "out"), five_bit_tokenizer, end_id=31, block_tokens=25
    )
    files = TokenFiles(scattered, str(tmp_path / "out"))
    stream = [token for ids in sequences for token in (*ids, 31)]
    for start, count in ((0, 0), (3, 1), (101, 500), (len(stream) - 9, 9)):
        assert files.read_range(start, count).tolist() == stream[start : start + count]
    with pytest.raises(IndexError):
        files.read_range(len(stream), 1)
    blocks = pq.read_table(tmp_path / "out" / "blocks").to_pylist()
    assert len({block["shard"] for block in blocks}) == 5
    assert all(
        len(block["payload"]) == -(-5 * block["n_tokens"] // 8) for block in blocks
    )


def test_existing_files_are_not_overwritten(spark, tmp_path, five_bit_tokenizer):
    output_dir = str(tmp_path / "out")
    write_token_files(
        make_numbered_documents(spark, ["1 2"]),
        output_dir,
        five_bit_tokenizer,
        end_id=40,
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            make_numbered_documents(spark, ["3"]),
            output_dir,
            five_bit_tokenizer,
            end_id=40,
        )
    assert TokenFiles(spark, output_dir).read_range(0, 3).tolist() == [1, 2, 40]


def test_empty_input_writes_dataset_with_no_tokens(spark, tmp_path, five_bit_tokenizer):
    output_dir = str(tmp_path / "out")
    docs = make_numbered_documents(spark, [prose(1)])
    files = write_token_files(docs.limit(0), output_dir, five_bit_tokenizer, end_id=40)
    assert (files.bits, files.tokens, files.documents().collect()) == (6, 0, [])


def test_failed_write_leaves_no_readable_output(spark, tmp_path, five_bit_tokenizer):
    output_dir = str(tmp_path / "out")
    failing_df = spark.range(2).selectExpr(
        "id doc_id", "if(id = 1, raise_error('lost'), '1') text"
    )
    with pytest.raises(PySparkException, match="lost"):
        write_token_files(failing_df, output_dir, five_bit_tokenizer, end_id=40)
    with pytest.raises(FileNotFoundError):
        TokenFiles(spark, output_dir)
