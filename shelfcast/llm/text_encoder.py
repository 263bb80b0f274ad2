"""Text encoding with Hugging Face ``tokenizers``, reusing the token ids of repeated words."""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfcast.llm.batches import binary_array, bytes_and_offsets
from shelfcast.llm.words import Encoded, WordEncoder, split_words

# Cased Latin, Greek and Cyrillic letters whose lowercase form is a single character.
_LETTERS = "".join(
    letter
    for letter in map(chr, range(0x530))
    if unicodedata.category(letter) in ("Lu", "Ll") and len(letter.lower()) == 1
)

# Covers every letter in every word position, plus words, punctuation and digits separated by every
# kind of ASCII whitespace.
_PROBE_TEXT = " ".join(
    [
        " Isn't it\t3 , 14\n\nor  so ?\r\n(é)\x0b中\x0cit's, wait... 1.5, a.b,c",
        *(f"{letter} {letter}a a{letter}a a{letter}" for letter in _LETTERS),
        *(f"{letter}. a{letter}," for letter in string.ascii_letters),
        _LETTERS,
    ]
)


class TextEncoder:
    """Encodes texts like ``tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    If the tokenizer uses an end-of-word suffix and discards whitespace, each distinct word is
    encoded only once, and words of plain letters go directly to the BPE model. This fast path is
    several times faster. If it changes the ids of a probe text, whole texts are encoded instead.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._words = WordEncoder(self._encode_words)
        self._spelling = {ord(letter): self._spell(letter) for letter in _LETTERS}
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join(
            [_PROBE_TEXT, *(f"{token} a{token}a {token}. " for token in added_tokens)]
        )
        self.by_word = bool(getattr(tokenizer.model, "end_of_word_suffix", None))
        self.by_word &= self.encode(pa.array([probe]))[0].tolist() == self._ids(probe)

    def encode(self, texts: pa.Array) -> Encoded:
        if self.by_word:
            return self._words.encode(
                split_words(_separate_trailing_punctuation(texts))
            )
        return _flatten_token_ids(self._ids(text.as_py()) for text in texts)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _spell(self, letter: str) -> str:
        """Normalize and pre-tokenize a letter into the form the BPE model receives."""
        if (normalizer := self._tokenizer.normalizer) is not None:
            letter = normalizer.normalize_str(letter)
        if (pre_tokenizer := self._tokenizer.pre_tokenizer) is not None:
            letter = "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
        return letter

    def _encode_words(self, words: pa.Array) -> Encoded:
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        alpha_mask = np.asarray(
            pc.match_substring_regex(words, f"^[{_LETTERS}]+$")
        ).tolist()
        return _flatten_token_ids(
            (
                [token.id for token in tokenize(word.translate(char_map))]
                if is_alpha
                else self._ids(word)
            )
            for word, is_alpha in zip(words.to_numpy(zero_copy_only=False), alpha_mask)
        )


def _flatten_token_ids(sequences: Iterable[list[int]]) -> Encoded:
    ids, offsets = [], [0]
    for sequence in sequences:
        ids += sequence
        offsets.append(len(ids))
    return np.array(ids, np.int32), np.array(offsets)


def _separate_trailing_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between an ASCII letter and a following period or comma.

    This reduces the number of distinct words to encode.
    """
    data, offsets = bytes_and_offsets(texts)
    punct_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev_lower = data[punct_indices - 1] | 0x20
    punct_indices = punct_indices[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]
    spaced = np.insert(data, punct_indices, ord(" "))
    return binary_array(spaced, offsets + np.searchsorted(punct_indices, offsets)).cast(
        pa.string()
    )
