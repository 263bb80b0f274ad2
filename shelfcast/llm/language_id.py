"""Language identification using kernel ridge regression with a string kernel.

The blended spectrum presence-bits kernel counts the distinct character n-grams of length one to
four that two texts share, normalised by each text's own count (Ionescu, Popescu and Cahill,
"String Kernels for Native Language Identification", 2016). Landmark texts approximate the full
kernel matrix (Williams and Seeger, "Using the Nyström Method to Speed Up Kernel Machines", 2001),
and a one-versus-rest regression is fitted for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.llm.batches import Columns, text_or_empty, with_computed_columns
from shelfcast.llm.samples import Sample, SampleLimit, draw_balanced_sample

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

_NGRAM_HASH_BITS = 16
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MATMUL_BATCH_SIZE = 64


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier whose ``weights`` have a row per hashed n-gram and a column per language.

    A prediction is ``(text @ landmarks.T) @ coefficients``. The product of the last two factors is
    precomputed during training, so inference cost is independent of the number of landmarks.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        classes = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = _has_letter(texts)
        if self.languages and has_letter.any():
            outputs = _project_features(texts.filter(has_letter), self.weights)
            clipped = np.maximum(outputs, 1e-12)
            classes[has_letter] = outputs.argmax(axis=1)
            scores[has_letter] = (clipped.max(axis=1) / clipped.sum(axis=1)).round(9)
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(classes),
            "score": scores,
        }


def train_language_model(
    docs: DataFrame,
    landmarks: int = 256,
    ridge: float = 0.01,
    sample: SampleLimit = SampleLimit(documents=4_000),
    seed: int = 0,
) -> LanguageModel:
    """Train on documents that have a ``lang`` and contain a letter, up to the ``sample`` limit.

    Landmarks are allocated round-robin across languages, at least one each, and use 256 KB apiece
    during fitting. If no document qualifies, the model predicts ``und`` for every text.
    """
    labels_df = docs.select("doc_id", col("lang").cast("string").alias("label"))
    return fit_language_model(
        draw_balanced_sample(docs, labels_df, sample, seed), landmarks, ridge
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the predicted language's share of all positive outputs.

    Predictions depend only on the full text, so duplicate texts get the same result. Text that is
    null or has no letters gets ``und`` with score 0. Ties resolve to the language that sorts first.
    Empty input produces empty output, and existing columns with the same names are replaced.
    """
    schema_ddl = "lang_pred string, score double"
    return with_computed_columns(docs, text_or_empty(), schema_ddl, model.predict)


def fit_language_model(sample: Sample, landmarks: int, ridge: float) -> LanguageModel:
    """Fit one-versus-rest ridge regressions in the feature space spanned by the landmarks."""
    has_letter = _has_letter(sample.texts)
    if not has_letter.any():
        return LanguageModel((), np.zeros((1 << _NGRAM_HASH_BITS, 0)))
    texts = sample.texts.filter(has_letter)
    languages, classes = np.unique(sample.labels[has_letter], return_inverse=True)
    targets = np.eye(len(languages))[classes]
    rank_in_class = (targets.cumsum(axis=0) * targets).sum(axis=1)
    landmark_indices = np.argsort(rank_in_class, kind="stable")[
        : max(landmarks, len(languages))
    ]

    basis = ngram_presence(texts.take(landmark_indices)).T.astype(np.float32, order="C")
    basis /= np.sqrt(basis.sum(axis=0))
    kernel = _project_features(texts, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(kernel[landmark_indices])
    above_tolerance = eigenvalues > 1e-6 * eigenvalues[-1]
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = kernel @ whitening
    regularized_gram = features.T @ features + ridge * np.eye(features.shape[1])
    coefficients = whitening @ np.linalg.solve(regularized_gram, features.T @ targets)
    weights = basis @ coefficients.astype(np.float32)
    return LanguageModel(tuple(languages.tolist()), weights.astype(np.float64))


def ngram_presence(texts: pa.Array) -> np.ndarray:
    """Return a row of hashed n-gram presence bits for each lowercased, space-padded text."""
    presence = np.zeros((len(texts), 1 << _NGRAM_HASH_BITS), bool)
    for bits, text in zip(
        presence, pc.utf8_lower(texts).to_numpy(zero_copy_only=False)
    ):
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ code_points[offset:]) * _NGRAM_HASH_MULTIPLIER
            bits[(hashes >> (32 - _NGRAM_HASH_BITS)).astype(np.intp)] = True
    return presence


def _project_features(texts: pa.Array, matrix: np.ndarray) -> np.ndarray:
    """Multiply the texts' L2-normalised presence vectors by a matrix with one row per n-gram."""

    def project_batches() -> Iterator[np.ndarray]:
        for start in range(0, len(texts), _MATMUL_BATCH_SIZE):
            presence = ngram_presence(texts[start : start + _MATMUL_BATCH_SIZE])
            active_features = np.flatnonzero(presence.any(axis=0))
            bits = presence.take(active_features, axis=1).astype(matrix.dtype)
            yield bits @ matrix[active_features] / np.sqrt(
                bits.sum(axis=1, keepdims=True)
            )

    return np.concatenate(list(project_batches()), dtype=np.float64)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(texts, r"\pL"), bool)
