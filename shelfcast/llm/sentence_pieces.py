"""Lossless SentencePiece encoding and decoding with the unigram model.

Text is segmented into the sequence of pieces with the highest total log score (Kudo, "Subword
Regularization", 2018). A double-array trie finds the candidate pieces at each position, and the
Viterbi algorithm selects the best path, vectorized over all distinct words in a batch slice.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from shelfcast.llm.batches import (
    Columns,
    binary_array,
    bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    text_or_empty,
    with_computed_columns,
)
from shelfcast.llm.double_array import DoubleArrayTrie
from shelfcast.llm.words import Encoded, WordEncoder, TokenizedTexts

SPACE_MARKER = "▁"

# SentencePiece's surface form for an unknown id, and its penalty relative to the lowest piece score.
_UNKNOWN_SURFACE = " ⁇ ".encode()
_FALLBACK_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """SentencePiece vocabulary: each id's log score and surface bytes, and a trie of the surfaces.

    The last entry in ``surfaces`` is used for out-of-vocabulary ids.
    """

    scores: np.ndarray
    surfaces: pa.Array
    trie: DoubleArrayTrie
    spans_words: bool

    @classmethod
    def load(cls, model_file: str) -> PieceModel:
        """Load the vocabulary of a SentencePiece model with byte fallback.

        Unigram scores are used unchanged. A BPE model stores merge ranks instead, so its pieces
        are assigned Zipf log probabilities by id. The resulting ids work with any SentencePiece
        decoder but may differ from those produced by BPE merges. The model's normalization rules
        are not applied because they are lossy.
        """
        processor = SentencePieceProcessor(model_file=model_file)
        ids = list(range(len(processor)))
        surfaces, byte_pieces, normal_pieces = [], {}, {}
        for piece_id, piece in enumerate(processor.id_to_piece(ids)):
            if processor.is_byte(piece_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                byte_pieces[surfaces[-1]] = piece_id
            elif processor.is_unknown(piece_id) or processor.is_control(piece_id):
                surfaces.append(
                    _UNKNOWN_SURFACE if processor.is_unknown(piece_id) else b""
                )
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                if not processor.is_unused(piece_id):
                    normal_pieces[surfaces[-1]] = piece_id
        if len(byte_pieces) < 256:
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode every text."
            )
        scores = np.array(processor.get_score(ids), np.float32)
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum()).astype(np.float32)
        scores[list(byte_pieces.values())] = scores.min() - _FALLBACK_PENALTY
        return cls(
            scores.astype(np.float64),
            pa.array([*surfaces, _UNKNOWN_SURFACE], pa.large_binary()),
            DoubleArrayTrie.build(byte_pieces | normal_pieces),
            spans_words=any(b" " in surface.lstrip(b" ") for surface in normal_pieces),
        )

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Prefix non-empty texts with a space; split before space runs unless pieces span words."""
        data, offsets = bytes_and_offsets(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + lengths_to_offsets(is_nonempty)
        is_separator = (data == ord(" ")) & (not self.spans_words)
        is_word_start = is_separator & ~np.roll(is_separator, 1)
        is_word_start[offsets[:-1][is_nonempty]] = True
        starts = np.flatnonzero(is_word_start)
        word_counts = np.diff(np.searchsorted(starts, offsets))
        return TokenizedTexts.of(
            binary_array(data, np.append(starts, len(data))), word_counts
        )

    def segment(self, words: pa.Array) -> Encoded:
        """Return each word's highest-scoring segmentation. Ties prefer the longer final piece."""
        data, offsets = bytes_and_offsets(words)
        starts, ends, ids = self.trie.find_all(
            data, np.repeat(offsets[1:], np.diff(offsets))
        )
        path = _viterbi_path(starts, ends, self.scores[ids], len(data))
        return ids[path], np.searchsorted(starts[path], offsets)

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each id sequence to bytes, stripping the leading space added during encoding."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        surface_indices = np.where(
            (ids >= 0) & (ids < len(self.scores)), ids, len(self.scores)
        )
        data, starts = bytes_and_offsets(self.surfaces.take(surface_indices))
        lengths = pc.list_value_length(sequences).fill_null(0).to_numpy()
        texts = binary_array(data, starts[lengths_to_offsets(lengths)])
        stripped = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), stripped, texts)


def encode_pieces(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Encode each text without truncation, adding ``token_ids`` and ``n_tokens`` columns.

    Null or empty text produces no ids. Out-of-vocabulary characters fall back to UTF-8 bytes, as
    does a literal space marker to distinguish it from a space. Encoding is deterministic.
    With ``verify``, a ``round_trip`` column reports whether the ids decode to the original text.
    Empty input gives empty output, and existing columns with the output names are overwritten.
    """
    encoder = WordEncoder(model.segment)

    def encode_batch(texts: pa.Array) -> Columns:
        ids, offsets = encoder.encode(model.split(texts))
        columns = {"token_ids": list_array(ids, offsets), "n_tokens": np.diff(offsets)}
        if verify:
            decoded = model.decode(columns["token_ids"])
            columns["round_trip"] = pc.equal(decoded, texts.cast(decoded.type))
        return columns

    schema = "token_ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return with_computed_columns(docs, text_or_empty(), schema, encode_batch)


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` text column.

    Space markers become spaces and byte pieces are combined into characters. A null list decodes to
    an empty string, control ids are dropped, null and unknown ids become " ⁇ ", and invalid
    UTF-8 bytes become U+FFFD. Empty input gives empty output, and an existing ``decoded`` column is
    overwritten.
    """
    decoded_bytes = with_computed_columns(
        encoded,
        col("token_ids"),
        "decoded binary",
        lambda ids: {"decoded": model.decode(ids)},
    )
    return decoded_bytes.withColumn(
        "decoded", make_valid_utf8(col("decoded").cast("string"))
    )


def _viterbi_path(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, n_bytes: int
) -> np.ndarray:
    """Return the ordered edge indices of the highest-scoring path from position 0 to ``n_bytes``.

    Positions that no edge spans are cut points that every path must visit. The segments between
    them are independent, so step ``k`` computes the ``k``-th position of all segments at once.
    """
    max_ends = np.zeros(n_bytes + 1, np.int32)
    np.maximum.at(max_ends, starts + 1, ends)
    positions = np.arange(n_bytes + 1, dtype=np.int32)
    is_cut_point = np.maximum.accumulate(max_ends) == positions
    steps = ends - np.maximum.accumulate(positions * is_cut_point)[starts]
    # Edges that begin a segment use position 0 as their source, since its score is always 0.
    sources = np.where(is_cut_point[starts], 0, starts)

    best_scores = np.full(n_bytes + 1, -np.inf)
    best_scores[0] = 0
    edges_by_step = np.argsort(
        steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
    )
    for lo, hi in pairwise(lengths_to_offsets(np.bincount(steps)).tolist()):
        edges = edges_by_step[lo:hi]
        np.maximum.at(
            best_scores, ends[edges], best_scores[sources[edges]] + scores[edges]
        )

    best_edges = np.flatnonzero(best_scores[sources] + scores == best_scores[ends])
    backpointers = np.zeros(n_bytes + 1, np.int64)
    np.maximum.at(backpointers, ends[best_edges], best_edges)
    on_path = np.zeros(n_bytes + 1, bool)
    frontier = np.flatnonzero(is_cut_point)[1:]
    while len(frontier):
        on_path[frontier] = True
        frontier = sources[backpointers[frontier]]
        frontier = frontier[frontier > 0]
    return backpointers[on_path]
