"""A quality classifier that learns which passages matter from labels on whole documents.

A document is a bag of passages. Every passage is encoded, gated attention weighs the encodings, and
their weighted mean is scored (Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance
Learning", 2018).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.llm.batches import (
    Columns,
    list_array,
    lengths_to_offsets,
    iter_slices,
    text_or_empty,
    with_computed_columns,
)
from shelfcast.llm.samples import (
    Sample,
    SampleLimit,
    binary_labels,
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
from shelfcast.llm.words import hash_strings, split_words

PASSAGE_WORDS = 64

# Kinds of words whose share describes a passage: those with a letter, a digit, a symbol or a run of
# marks, and those that end a sentence or a clause.
_WORD_TYPE_PATTERNS = (
    r"\pL",
    r"\d",
    r"[#*$%&|<>=+@~^_\\/]",
    r"[[:punct:]]{2}",
    r"[.!?]$",
    r"[,;:]$",
)
_WORD_BUCKETS = 128
_ENCODING_SIZE, _ATTENTION_SIZE = 32, 16
_STEPS, _BATCH = 600, 48


@dataclass(frozen=True)
class PassageBags:
    """One row of ``features`` for each passage, and how many passages each document has."""

    features: np.ndarray
    counts: np.ndarray

    @classmethod
    def concatenate(cls, parts: list[PassageBags]) -> PassageBags:
        features, counts = zip(*((part.features, part.counts) for part in parts))
        return cls(np.concatenate(features), np.concatenate(counts))

    @cached_property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.counts)

    def sums(self, per_passage: np.ndarray) -> np.ndarray:
        return np.add.reduceat(per_passage, self.offsets[:-1])

    def spread(self, per_document: np.ndarray) -> np.ndarray:
        return np.repeat(per_document, self.counts, axis=0)

    def take(self, documents: np.ndarray) -> PassageBags:
        parts = [
            self.features[self.offsets[i] : self.offsets[i + 1]] for i in documents
        ]
        return PassageBags(np.concatenate(parts), self.counts[documents])


class AttentionPass:
    """One pass of the network over some bags, which can be followed backwards."""

    def __init__(self, weights: Weights, bags: PassageBags):
        self._weights, self._bags = weights, bags
        self._encoded = np.tanh(
            bags.features @ weights["encoder"] + weights["encoder_bias"]
        )
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = sigmoid(self._encoded @ weights["gate"])
        energy = (self._content * self._gate) @ weights["attention"]
        mass = np.exp(
            energy - bags.spread(np.maximum.reduceat(energy, bags.offsets[:-1]))
        )
        self.attention = mass / bags.spread(bags.sums(mass))
        self._pooled = bags.sums(self.attention[:, None] * self._encoded)
        self.logits = self._pooled @ weights["output"] + weights["output_bias"]

    def gradients(self, labels: np.ndarray) -> Weights:
        """The gradient of the mean log loss for every weight."""
        weights = self._weights
        bags = self._bags
        content = self._content
        gate = self._gate
        d_logits = (sigmoid(self.logits) - labels) / len(labels)
        share = bags.spread(d_logits) * self.attention
        d_energy = share * (
            (self._encoded - bags.spread(self._pooled)) @ weights["output"]
        )
        d_gated = np.outer(d_energy, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = np.outer(share, weights["output"])
        d_encoded += d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_encoded *= 1 - self._encoded**2
        return {
            "encoder": bags.features.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": self._encoded.T @ d_content,
            "gate": self._encoded.T @ d_gate,
            "attention": (content * gate).T @ d_energy,
            "output": self._pooled.T @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }


@dataclass(frozen=True)
class QualityModel:
    """The network's weights, or a ``constant`` score where the labels left nothing to learn."""

    weights: Weights | None
    constant: float | None = None

    def score(self, texts: pa.Array) -> Columns:
        bags = extract_passage_features(texts)
        if self.weights is None:
            scores = self.constant
            attention = bags.spread(1 / bags.counts)
        else:
            found = AttentionPass(self.weights, bags)
            scores = sigmoid(found.logits).round(9)
            attention = found.attention
        has_words = bags.features[bags.offsets[:-1]].any(axis=1)
        return {
            "score": scores * has_words,
            "attention": list_array(attention, bags.offsets),
        }


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample: SampleLimit = SampleLimit(),
    seed: int = 0,
) -> QualityModel:
    """Fit the model on at most ``sample`` of the documents that ``labels`` marks good (1) or bad.

    Null and contradictory labels are ignored. If only one label occurs, it is every text's score;
    without any, nothing speaks against a text and the score is 1.
    """
    drawn = draw_balanced_sample(docs, binary_labels(docs, labels, label), sample, seed)
    return fit_quality_model(drawn, seed)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the ``score`` from 0 to 1 that a text is good, and the ``attention`` on each passage.

    Only the text is read, so repeated texts score alike. A longer text has more passages, and a
    null or wordless one scores 0. An empty table stays empty, and input columns with the added
    names are replaced.
    """
    layout = "score double, attention array<float>"
    return with_computed_columns(docs, text_or_empty(), layout, model.score)


def extract_passage_features(texts: pa.Array) -> PassageBags:
    """Cut each text into equal passages of at most ``PASSAGE_WORDS`` words and describe them.

    The features are the shares of a passage's words by kind, length and repetition, and its
    distinct words by hashed spelling. A text without words is one passage of zeros.
    """
    words = split_words(texts)
    counts = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    owners = words.owners
    first = lengths_to_offsets(counts)
    total = counts.sum()
    place = np.arange(len(owners)) - words.offsets[owners]
    passages = first[owners] + place * counts[owners] // words.counts[owners]

    entries = words.vocabulary
    length = words.each(pc.utf8_length(words.vocabulary))
    again = words.seen_before(passages)
    marks = [
        *(
            words.each(pc.match_substring_regex(entries, kind))
            for kind in _WORD_TYPE_PATTERNS
        ),
        words.each(pc.utf8_is_upper(entries)),
        words.each(pc.utf8_is_title(entries)),
        length <= 3,
        length >= 12,
        np.minimum(length, 20) / 20,
        again,
        again & (words.codes == np.roll(words.codes, 1)),
        words.in_repeated_window(3),
    ]
    buckets = words.each(
        (hash_strings(pc.utf8_lower(entries)) % _WORD_BUCKETS).astype(np.int64)
    )
    spelling = np.bincount(
        passages * _WORD_BUCKETS + buckets, ~again, total * _WORD_BUCKETS
    )
    sizes = np.maximum(1, np.bincount(passages, minlength=total))
    shares = [np.bincount(passages, mark, total) / sizes for mark in marks]
    features = np.column_stack([*shares, spelling.reshape(total, -1) / PASSAGE_WORDS])
    return PassageBags(features.astype(np.float32), counts)


def fit_quality_model(sample: Sample, seed: int = 0) -> QualityModel:
    """Train the encoder, the attention and the output together on the documents' labels."""
    if (constant := single_class_score(sample, default=1)) is not None:
        return QualityModel(None, constant)
    bags = PassageBags.concatenate(
        [extract_passage_features(part) for part in iter_slices(sample.texts)]
    )
    # The floor on the scale keeps features that hardly vary from being blown up into noise.
    center = bags.features.mean(axis=0)
    scale = np.array([c.std() for c in bags.features.T]) + 0.1
    bags.features[:] -= center
    bags.features[:] /= scale

    random = np.random.default_rng(seed)
    weights = initial_weights(len(center), random)
    optimiser = Adam(weights, rate=0.01, decay=0.1)
    for batch in mini_batches(len(sample.labels), _BATCH, _STEPS, random):
        optimiser.step(
            AttentionPass(weights, bags.take(batch)).gradients(sample.labels[batch])
        )

    weights["encoder"] /= scale[:, None]
    weights["encoder_bias"] -= center @ weights["encoder"]
    weights["output_bias"] += prior_shift(sample)
    return QualityModel(weights)


def initial_weights(features: int, random: np.random.Generator) -> Weights:
    """Small random weights for passages with this many features."""
    shapes = {
        "encoder": (features, _ENCODING_SIZE),
        "encoder_bias": (_ENCODING_SIZE,),
        "content": (_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": (_ENCODING_SIZE, _ATTENTION_SIZE),
        "attention": (_ATTENTION_SIZE,),
        "output": (_ENCODING_SIZE,),
        "output_bias": (1,),
    }
    return {name: random.normal(0, 0.05, shape) for name, shape in shapes.items()}
