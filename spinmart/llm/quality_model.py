"""Logistic regression on hashed word and character n-grams, with calibrated probabilities."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

FEATURE_BITS = 18
WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (3,)
_FOLDS = 4
_EPOCHS = 3
_LEARNING_RATE = 0.2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Features = tuple[np.ndarray, np.ndarray]


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def gram_hashes(tokens: np.ndarray, order: int) -> np.ndarray:
    """Return a 64-bit hash for each n-gram of `order` consecutive tokens."""
    count = max(len(tokens) - order + 1, 0)
    hashes = np.full(count, order, np.uint64)
    for offset in range(order):
        hashes += tokens[offset : offset + count]
        hashes *= _HASH_MULTIPLIER
    return hashes


def features(text: bytes, hashed_words: np.ndarray) -> Features:
    """Return a sparse unit vector: n-gram hash buckets and square roots of relative frequencies."""
    code_points = np.frombuffer(text.decode().encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    hashes = [gram_hashes(hashed_words, order) for order in WORD_ORDERS]
    hashes += [gram_hashes(code_points, order) for order in CHARACTER_ORDERS]
    ngram_buckets = (np.concatenate(hashes) >> (64 - FEATURE_BITS)).astype(np.int32)
    buckets, counts = np.unique(ngram_buckets, return_counts=True)
    return buckets, np.sqrt(counts.astype(np.float32) / max(len(ngram_buckets), 1))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier with fixed-size weights that already incorporate the calibration."""

    weights: np.ndarray
    intercept: float

    def probability(self, feature_vector: Features) -> float:
        buckets, values = feature_vector
        return float(_sigmoid(float(self.weights[buckets] @ values) + self.intercept))

    @classmethod
    def fit(cls, examples: Sequence[Features], labels: np.ndarray) -> QualityModel:
        """Train with AdaGrad on pre-shuffled examples, then calibrate with Platt scaling.

        One model is trained per fold, with that fold held out. The calibration is fitted on the
        out-of-fold margins and applied to the averaged model weights.
        """
        weights = np.zeros((1 << FEATURE_BITS, _FOLDS), np.float32)
        grad_sq_sums = np.full_like(weights, 1e-4)
        prior_log_odds = np.log((labels.sum() + 1) / (np.sum(~labels) + 1))
        for _ in range(_EPOCHS):
            for i, (buckets, values) in enumerate(examples):
                active_weights = weights.take(buckets, axis=0)
                errors = (
                    _sigmoid(values @ active_weights + prior_log_odds) - labels[i]
                ).astype(np.float32)
                errors[i % _FOLDS] = 0
                gradient = np.outer(values, errors)
                grad_sq_sums[buckets] = active_sq_sums = (
                    grad_sq_sums.take(buckets, axis=0) + gradient**2
                )
                weights[buckets] = active_weights - _LEARNING_RATE * gradient / np.sqrt(
                    active_sq_sums
                )
        held_out_margins = [
            values @ weights[indices, n % _FOLDS]
            for n, (indices, values) in enumerate(examples)
        ]
        slope, intercept = _platt_scaling(np.array(held_out_margins, float), labels)
        return cls(np.float32(slope) * weights.mean(axis=1), intercept)


def _platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the calibration slope and intercept with Newton's method.

    Label smoothing keeps the coefficients finite when the classes are perfectly separable.
    """
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / (np.sum(~labels) + 2)
    )
    has_both_classes = labels.any() and not labels.all()
    inputs = np.stack([margins * has_both_classes, np.ones(len(margins))], axis=1)
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = _sigmoid(inputs @ coefficients)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + 1e-2 * np.eye(2)
        coefficients -= (
            np.linalg.solve(hessian, inputs.T @ (probabilities - targets)) / 2
        )
    return float(coefficients[0]), float(coefficients[1])
