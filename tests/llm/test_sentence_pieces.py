"""Check the trie and Viterbi against exhaustive search, and token IDs against SentencePiece."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from shelfcast.llm.batches import list_array
from shelfcast.llm.double_array import DoubleArrayTrie
from shelfcast.llm.queries import PIECE_MODEL_FILE, tokenizer_path
from shelfcast.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from shelfcast.llm.words import WordEncoder
from tests.llm.helpers import (
    SYLLABLES,
    assert_input_preserved,
    make_edge_case_documents,
    prose,
)

TEXTS = st.lists(
    st.text(max_size=30) | st.text("the ing▁\n é😀", max_size=30), min_size=1
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def piece_scores(model, library) -> dict[bytes, float]:
    ids = range(len(library))
    usable_ids = [
        n for n in ids if not (library.is_control(n) or library.is_unknown(n))
    ]
    return {model.surfaces[n].as_py(): model.scores[n] for n in usable_ids}


def encode(model: PieceModel, texts: list[str]) -> pa.ListArray:
    return list_array(*WordEncoder(model.segment).encode(model.split(pa.array(texts))))


@given(
    st.sets(st.text("ab\x00\xff", min_size=1, max_size=4)),
    st.text("ab\x00\xff", max_size=30),
)
def test_trie_finds_every_key_at_every_position(keys, text):
    ids = {key.encode("latin-1"): key_id for key_id, key in enumerate(keys)}
    data = text.encode("latin-1")
    limits = np.full(len(data), len(data))
    actual = DoubleArrayTrie.build(ids).find_all(np.frombuffer(data, np.uint8), limits)
    matches = [
        (i, key) for key in ids for i in range(len(data)) if data.startswith(key, i)
    ]
    expected = [(i, i + len(key), ids[key]) for i, key in matches]
    assert sorted(zip(*actual)) == sorted(expected)


@settings(deadline=None)
@given(TEXTS)
def test_segmentation_maximizes_score(model, piece_scores, texts):
    @cache
    def best_score(suffix: bytes) -> float:
        prefixes = [
            suffix[:n] for n in range(1, len(suffix) + 1) if suffix[:n] in piece_scores
        ]
        return max(
            (
                piece_scores[prefix] + best_score(suffix[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    for text, ids in zip(texts, encode(model, texts).to_pylist()):
        assert model.scores[ids].sum() == pytest.approx(
            best_score(f" {text}".encode()) if text else 0
        )


@settings(deadline=None)
@given(TEXTS)
def test_model_and_sentencepiece_decode_ids_to_original_text(model, library, texts):
    ids = encode(model, texts)
    assert model.decode(ids).cast(pa.string()).to_pylist() == texts
    assert [
        library.decode(sequence) if sequence else "" for sequence in ids.to_pylist()
    ] == texts


def test_unigram_model_ids_match_sentencepiece(model, library, tmp_path):
    # Add noise to the scores to break ties between segmentations.
    scores = model.scores - np.random.default_rng(0).random(len(model.scores))
    unigram = ModelProto.FromString(library.serialized_model_proto())
    unigram.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece, score in zip(unigram.pieces, scores):
        piece.score = score if piece.type == piece.NORMAL else 0
    path = tmp_path / "unigram.model"
    path.write_bytes(unigram.SerializeToString())
    texts = [prose(seed, 12, lang) for seed in range(5) for lang in SYLLABLES]
    texts += ["Internationalisation isn't\ttrivial: 𝔘 ↯ 日本語\n", ""]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert encode(PieceModel.load(str(path)), texts).to_pylist() == expected


def test_round_trip_handles_edge_cases_and_empty_input(scattered, model):
    docs = make_edge_case_documents(scattered)
    decoded_df = decode_pieces(encode_pieces(docs, model, verify=True), model)
    for row in assert_input_preserved(
        decoded_df, ["token_ids", "n_tokens", "round_trip", "decoded"]
    ):
        assert row["round_trip"] and row["decoded"] == (row["text"] or "")
        assert row["n_tokens"] == len(row["token_ids"])
        assert bool(row["n_tokens"]) == bool(row["text"])
    assert decode_pieces(encode_pieces(docs.limit(0), model), model).collect() == []


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    word_id, lead_byte_id = library.piece_to_id(["▁the", "<0xC3>"])
    sequences = [
        None,
        [],
        [1, word_id, word_id, 2],
        [word_id, 0, None, -1, 10**6],
        [word_id, lead_byte_id],
    ]
    encoded_df = spark.createDataFrame(
        [(ids,) for ids in sequences], "token_ids array<int>"
    )
    actual = [row.decoded for row in decode_pieces(encoded_df, model).collect()]
    assert actual == ["", "", "the the", "the" + " ⁇ " * 4, "the�"]
