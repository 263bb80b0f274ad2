"""Shared utilities for the small neural classifiers: optimiser, batching and score calibration."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shelfcast.llm.samples import Sample

Weights = dict[str, np.ndarray]


class Adam:
    """In-place Adam optimiser with decoupled weight decay (AdamW; Loshchilov and Hutter, 2019)."""

    def __init__(self, weights: Weights, rate: float, decay: float):
        self._weights = weights
        self._rate = rate
        self._decay = decay
        self._steps = 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            mean = self._means[name] / (1 - 0.9**self._steps)
            rms = np.sqrt(self._squares[name] / (1 - 0.999**self._steps)) + 1e-8
            self._weights[name] -= self._rate * (
                mean / rms + self._decay * self._weights[name]
            )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def mini_batches(
    num_examples: int, batch_size: int, num_steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield shuffled example indices for each step, using every example once per epoch."""
    pending = np.array([], int)
    for _ in range(num_steps):
        if len(pending) < batch_size:
            pending = np.concatenate([pending, rng.permutation(num_examples)])
        yield pending[:batch_size]
        pending = pending[batch_size:]


def single_class_score(sample: Sample, default: int) -> float | None:
    """Return the sample's only label, ``default`` if it is empty, or None if both classes occur."""
    classes = set(sample.labels.tolist()) or {default}
    return float(classes.pop()) if len(classes) == 1 else None


def prior_shift(sample: Sample) -> float:
    """Return the logit offset that corrects a balanced sample's class prior to the population's."""
    class_counts = np.bincount(sample.labels)
    return float(
        np.log(
            sample.population[1]
            / sample.population[0]
            * class_counts[0]
            / class_counts[1]
        )
    )
