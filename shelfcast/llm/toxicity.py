"""A convolutional toxicity classifier with per-language decision thresholds.

Words are hashed to embeddings and convolved with filters of several widths, followed by global
max pooling and a logistic output layer (Kim, "Convolutional Neural Networks for Sentence
Classification", 2014). Max pooling keeps a short insult from being diluted in a long text. Each
word vector is the sum of the word's embedding and its stem embeddings, so the model generalises
across inflections.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
)

from shelfcast.llm.batches import (
    Columns,
    binary_array,
    bytes_and_offsets,
    text_or_empty,
    with_computed_columns,
)
from shelfcast.llm.groups import with_lookup
from shelfcast.llm.samples import (
    Sample,
    SampleLimit,
    binary_labels,
    unambiguous_labels,
    draw_balanced_sample,
)
from shelfcast.llm.training import (
    Adam,
    Weights,
    mini_batches,
    prior_shift,
    sigmoid,
    single_class_score,
)
from shelfcast.llm.words import TokenizedTexts, hash_strings, mix64, split_words

DEFAULT_THRESHOLD = 0.3
FILTER_WIDTHS = (1, 2, 3)
STEM_LENGTHS = (3, 4, 5, 6, 7)

# A large hash space makes collisions between benign and toxic words negligible. Only buckets seen
# in training are stored; all others map to row 0, which stays zero.
_BUCKETS = 1 << 32
_DIMENSIONS, _FILTERS_PER_WIDTH = 12, 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WINDOW_BATCH_SIZE = 8_192
_STEPS = 500
_BATCH = 32
_EMBEDDING_RATE = 0.1
_WORD_DROPOUT = 0.1
_THRESHOLD_STEPS = 100

# Z-score for the Wilson bound on a word's toxic rate; set high to allow for multiple comparisons.
_SMOOTHING = 4

# Filters are zero-padded to the maximum width.
_WIDTHS = np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * _DIMENSIONS) < _DIMENSIONS * _WIDTHS[:, None]
)

# ASCII punctuation delimits words; the Unicode marks below are only trimmed from both ends.
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation)),
    np.uint8,
)
_UNICODE_PUNCTUATION = "¡¿«»‹›‘’‚“”„…–—"


class ConvolutionPass:
    """A forward pass over a batch of texts that retains its activations for backpropagation.

    Each text is a sequence of row indices into ``vectors``, where row 0 is the zero padding vector.
    """

    def __init__(self, vectors: np.ndarray, weights: Weights, texts: list[np.ndarray]):
        self._vectors, self._weights = vectors, weights
        self.windows = np.stack(
            [self._strongest_windows(token_ids) for token_ids in texts]
        )
        self._inputs = vectors[self.windows].reshape(
            len(texts), *weights["filters"].shape
        )
        activations = (self._inputs * weights["filters"]).sum(axis=2) + weights[
            "filter_bias"
        ]
        self._pooled = np.maximum(activations, 0)
        self.logits = (self._pooled * weights["output"]).sum(axis=1) + weights[
            "output_bias"
        ]

    def gradients(self, labels: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Return gradients of the mean log loss for the weights and each word in ``windows``."""
        d_logits = (sigmoid(self.logits) - labels) / len(labels)
        d_activations = (
            np.outer(d_logits, self._weights["output"]) * (self._pooled > 0)
        )[..., None]
        weight_grads = {
            "filters": (d_activations * self._inputs).sum(axis=0) * _FILTER_MASK,
            "filter_bias": d_activations.sum(axis=(0, 2)),
            "output": d_logits @ self._pooled,
            "output_bias": d_logits.sum(keepdims=True),
        }
        return weight_grads, (d_activations * self._weights["filters"]).reshape(
            *self.windows.shape, -1
        )

    def _strongest_windows(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the token ids of each filter's highest-activation window in one text."""
        filters = self._weights["filters"]
        padded = np.concatenate(
            [token_ids, np.zeros(_MAX_FILTER_WIDTH, token_ids.dtype)]
        )
        offsets = np.arange(_MAX_FILTER_WIDTH)
        running_max = np.full(len(filters), -np.inf)
        best_starts = np.zeros(len(filters), int)
        for batch_start in range(0, len(token_ids), _WINDOW_BATCH_SIZE):
            starts = np.arange(
                batch_start, min(batch_start + _WINDOW_BATCH_SIZE, len(token_ids))
            )
            inputs = self._vectors.take(padded[starts[:, None] + offsets], axis=0)
            activations = filters @ inputs.reshape(len(starts), -1).T
            batch_max = activations.max(axis=1)
            best_starts = np.where(
                batch_max > running_max,
                batch_start + activations.argmax(axis=1),
                best_starts,
            )
            running_max = np.maximum(running_max, batch_max)
        return padded[best_starts[:, None] + offsets]


@dataclass(frozen=True)
class ToxicityModel:
    """Trained network parameters, or a ``constant`` score if training had fewer than two classes.

    ``buckets`` is sorted, and ``buckets[i]`` maps to row ``i + 1`` of ``embeddings``.
    """

    buckets: np.ndarray | None = None
    embeddings: np.ndarray | None = None
    weights: Weights | None = None
    constant: float | None = None

    def score(self, texts: pa.Array) -> Columns:
        words, buckets = _hashed_words(texts)
        scores = self.constant
        if scores is None:
            vectors = _word_vectors(
                self.embeddings, _lookup_embedding_rows(buckets, self.buckets)
            )
            sequences = np.split(words.codes + 1, words.offsets[1:-1])
            scores = sigmoid(
                ConvolutionPass(vectors, self.weights, sequences).logits.astype(
                    np.float64
                )
            )
        return {"score": scores * (words.counts > 0)}


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    sample: SampleLimit = SampleLimit(),
    seed: int = 0,
) -> ToxicityModel:
    """Train on a balanced sample of labelled documents (1 = toxic), capped by ``sample``.

    Null and conflicting labels are ignored. With only one class, the model returns that label as
    a constant score; with no labels, it returns 0.
    """
    training_sample = draw_balanced_sample(
        docs, binary_labels(docs, labels, label_col), sample, seed
    )
    return fit_toxicity_model(training_sample, seed)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1.

    The score depends only on the full, untruncated text, so duplicates get the same score. Texts
    that are null or contain only whitespace and ASCII punctuation score 0. Empty input gives empty
    output, and an existing ``score`` column is overwritten.
    """
    return with_computed_columns(docs, text_or_empty(), "score double", model.score)


def language_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    default: float = DEFAULT_THRESHOLD,
    min_examples: int = 5,
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that maximises F1 over all its labelled rows.

    Thresholds are searched in steps of 0.01. Ties go to the one closest to ``default``, then to
    the lower one. Null is treated as a separate language. Languages with fewer than
    ``min_examples`` of either class are omitted.
    """
    labelled = scored.select("doc_id", "lang", "score").join(
        unambiguous_labels(labels, label_col), "doc_id"
    )
    histogram = labelled.groupBy(
        "lang", floor(col("score") * _THRESHOLD_STEPS).alias("level")
    ).agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
    candidates = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    flagged = (col("level") >= col("cut")).cast("int")
    confusion_counts = candidates.groupBy(
        "lang", (col("cut") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(
        F.sum(flagged * col("toxic")).alias("hits"),
        F.sum(flagged * col("clean")).alias("false_alarms"),
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
    )
    f1 = try_divide(2 * col("hits"), col("hits") + col("false_alarms") + col("toxic"))
    sort_key = struct(f1, -F.abs(col("threshold") - default), -col("threshold"))
    eligible = confusion_counts.filter(least("toxic", "clean") >= min_examples)
    return eligible.groupBy("lang").agg(
        max_by("threshold", sort_key).alias("threshold")
    )


def flag_toxic(
    scored: DataFrame, thresholds: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add the per-language ``threshold`` (or ``default``) and ``flagged`` (score >= threshold)."""
    threshold = coalesce("threshold", lit(default))
    joined = with_lookup(scored, thresholds.select("lang", "threshold"), "lang")
    return joined.withColumns(
        {"threshold": threshold, "flagged": col("score") >= threshold}
    )


def fit_toxicity_model(sample: Sample, seed: int = 0) -> ToxicityModel:
    """Jointly train the embeddings, filters and output layer on document-level labels."""
    if (constant := single_class_score(sample, default=0)) is not None:
        return ToxicityModel(constant=constant)
    words, features = _hashed_words(sample.texts)
    texts = np.split(words.codes, words.offsets[1:-1])
    rng = np.random.default_rng(seed)
    buckets, embeddings = _initial_embeddings(texts, features, sample.labels, rng)
    features = _lookup_embedding_rows(features, buckets)
    weights = initial_weights(rng)
    optimiser = Adam(weights, rate=0.01, decay=0.01)
    for batch in mini_batches(len(texts), _BATCH, _STEPS, rng):
        embedding_ids = features[np.concatenate([texts[i] for i in batch])]
        # Word dropout makes the filters learn every toxic term, not just the strongest in a text.
        masked_ids = np.arange(1, len(embedding_ids) + 1) * (
            rng.random(len(embedding_ids)) >= _WORD_DROPOUT
        )
        masked_texts = np.split(
            masked_ids, np.cumsum([len(texts[i]) for i in batch[:-1]])
        )
        forward = ConvolutionPass(
            _word_vectors(embeddings, embedding_ids), weights, masked_texts
        )
        weight_grads, word_grads = forward.gradients(sample.labels[batch])
        optimiser.step(weight_grads)
        non_padding = forward.windows > 0
        update = (_EMBEDDING_RATE * word_grads[non_padding][:, None]).astype(np.float32)
        np.subtract.at(
            embeddings, embedding_ids[forward.windows[non_padding] - 1], update
        )
        embeddings[0] = 0
    weights["output_bias"] += prior_shift(sample)
    return ToxicityModel(buckets, embeddings, weights)


def initial_weights(rng: np.random.Generator) -> Weights:
    """Initialise the weights, with random filters biased toward the first embedding dimension."""
    filters = rng.normal(0, 0.1, _FILTER_MASK.shape)
    filters[:, ::_DIMENSIONS] += 0.5
    weights = {
        "filters": filters * _FILTER_MASK,
        "filter_bias": np.zeros(len(filters)),
        "output": np.full(len(filters), 0.3),
        "output_bias": np.full(1, -3.0),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _initial_embeddings(
    texts: list[np.ndarray],
    features: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that occur in at least two texts, and their initial embeddings.

    Max pooling passes gradients only to the top-scoring words, so random initialisation overfits
    to rare words. The first dimension is therefore seeded with a toxicity prior: how far the Wilson
    lower bound of the word's toxic rate exceeds the base rate.
    """
    buckets, bucket_indices = np.unique(features, return_inverse=True)
    counts = np.zeros((2, len(buckets)))
    for text, label in zip(texts, labels):
        counts[label, bucket_indices[text]] += 1
    # Bucket 0 is the placeholder for stem lengths that exceed the word's length.
    is_frequent = (counts.sum(axis=0) > 1) & (buckets > 0)
    (clean, toxic), base_rate = counts[:, is_frequent], labels.mean()
    margin = _SMOOTHING * np.sqrt(toxic * clean / (toxic + clean) + _SMOOTHING**2 / 4)
    lower_bound = (toxic + _SMOOTHING**2 / 2 - margin) / (toxic + clean + _SMOOTHING**2)
    embeddings = rng.normal(0, 0.01, (len(lower_bound) + 1, _DIMENSIONS)).astype(
        np.float32
    )
    embeddings[1:, 0], embeddings[0] = (
        np.maximum(0, lower_bound - base_rate) / (1 - base_rate),
        0,
    )
    return buckets[is_frequent], embeddings


def _hashed_words(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return punctuation-stripped words and each vocabulary entry's word and stem hash buckets."""
    data, offsets = bytes_and_offsets(texts)
    words = split_words(
        binary_array(_PUNCTUATION_TO_SPACE[data], offsets).cast(pa.string())
    )
    normalised = pc.utf8_lower(pc.utf8_trim(words.vocabulary, _UNICODE_PUNCTUATION))
    prefixes = normalised.to_numpy(zero_copy_only=False).astype(f"U{max(STEM_LENGTHS)}")
    code_points = prefixes.view(np.uint32).reshape(len(normalised), max(STEM_LENGTHS))
    hashes = [hash_strings(normalised)]
    stem_hash = np.zeros(len(normalised), np.uint64)
    for length, code_point in enumerate(code_points.T, 1):
        stem_hash = mix64(stem_hash + code_point)
        if length in STEM_LENGTHS:
            hashes.append(stem_hash * (code_point > 0))
    return words, (np.column_stack(hashes) % _BUCKETS).astype(np.uint32)


def _lookup_embedding_rows(
    buckets: np.ndarray, known_buckets: np.ndarray
) -> np.ndarray:
    """Map each bucket to its embedding row index, or 0 if the bucket is unknown."""
    indices = pc.index_in(pa.array(buckets.ravel()), pa.array(known_buckets))
    return indices.fill_null(-1).to_numpy().reshape(buckets.shape) + 1


def _word_vectors(embeddings: np.ndarray, embedding_ids: np.ndarray) -> np.ndarray:
    """Sum the embeddings of each word, reserving row 0 for the zero padding vector."""
    vectors = np.zeros((len(embedding_ids) + 1, _DIMENSIONS), embeddings.dtype)
    for feature_ids in embedding_ids.T:
        vectors[1:] += embeddings.take(feature_ids, axis=0)
    return vectors
