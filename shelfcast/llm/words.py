"""Tokenize batches of texts into dictionary-encoded words or lines."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfcast.llm.batches import binary_array, bytes_and_offsets, lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Concatenated token ids of several inputs, and the start offset of each input.
Encoded = tuple[np.ndarray, np.ndarray]

_CACHE_BYTES = 16 << 20


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens for a batch of texts.

    ``codes`` holds the vocabulary index of every token in order, and ``counts`` the number of
    tokens per text. Values that depend only on the token are computed once per ``vocabulary`` entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, counts: np.ndarray) -> TokenizedTexts:
        encoded = tokens.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), counts
        )

    @cached_property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.counts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def each(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Look up each token's value in an array aligned with the vocabulary."""
        return np.asarray(vocab_values)[self.codes]

    def totals(self, token_values: np.ndarray) -> np.ndarray:
        """Sum integer or boolean token values per text."""
        return np.diff(lengths_to_offsets(token_values)[self.offsets])

    def of_texts(self, mask: np.ndarray) -> TokenizedTexts:
        """Filter the texts with a boolean mask."""
        return TokenizedTexts(
            self.vocabulary, self.codes[mask[self.owners]], self.counts[mask]
        )

    def in_repeated_window(self, ngram_size: int) -> np.ndarray:
        """Flag tokens covered by an n-gram that occurs more than once in the same text."""
        remaining = self.offsets[1:][self.owners] - np.arange(len(self.codes))
        starts = np.flatnonzero(remaining >= ngram_size)
        group_ids = self.owners[starts]
        # Prune candidate n-grams as soon as their prefix is unique within the text.
        for offset in range(ngram_size):
            group_ids = factorize(
                group_ids * len(self.vocabulary) + self.codes[starts + offset]
            )
            is_repeated = np.bincount(group_ids)[group_ids] > 1
            starts = starts[is_repeated]
            group_ids = group_ids[is_repeated]
        covered = np.zeros(len(self.codes), bool)
        for offset in range(ngram_size):
            covered[starts + offset] = True
        return covered

    def seen_before(self, group_ids: np.ndarray) -> np.ndarray:
        """Flag tokens that duplicate an earlier token in the same group."""
        codes = factorize(group_ids * len(self.vocabulary) + self.codes)
        return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words on ASCII whitespace."""
    return _drop_blank_tokens(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> TokenizedTexts:
    """Split each text into non-blank lines."""
    return _drop_blank_tokens(pc.split_pattern(texts, "\n"))


def factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as zero-based integer codes in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class WordEncoder:
    """Encodes texts word by word, keeping each word's token ids in a size-bounded cache."""

    def __init__(self, encode_words: Callable[[pa.Array], Encoded]):
        self._encode_words = encode_words
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, words: TokenizedTexts) -> Encoded:
        """Return the concatenated token ids and per-text offsets."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            retained = slice(len(self._words) // 4)
            self._words, self._ids = self._words[retained], self._ids[retained]
        vocabulary = words.vocabulary.cast(pa.large_binary())
        vocab_indices = pc.index_in(self._words, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = np.flatnonzero(
            vocab_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            ids, offsets = self._encode_words(words.vocabulary.take(cache_misses))
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            packed = binary_array(ids.astype(np.int32), 4 * offsets)
            self._words = pa.concat_arrays([self._words, vocabulary.take(cache_misses)])
            self._ids = pa.concat_arrays([self._ids, packed])
        data, byte_offsets = bytes_and_offsets(
            self._ids.take(words.each(cache_indices))
        )
        return data.view(np.int32), byte_offsets[words.offsets] // 4


def _drop_blank_tokens(token_lists: pa.ListArray) -> TokenizedTexts:
    tokens = TokenizedTexts.of(
        token_lists.flatten(), token_lists.value_lengths().to_numpy()
    )
    non_blank = tokens.each(
        pc.not_equal(pc.ascii_ltrim_whitespace(tokens.vocabulary), "")
    )
    return TokenizedTexts(
        tokens.vocabulary, tokens.codes[non_blank], tokens.totals(non_blank)
    )
