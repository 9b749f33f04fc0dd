"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over hashed span features.

A sequence is split into segments, each either a single non-entity token (label 0) or an entity of
bounded length. Entities are scored on span-level features, and every segment also gets a
transition score from the previous label.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 17
_BATCH_SIZE = 16
_LEARNING_RATE = 0.5
_LOG_ZERO = -1e9

Segment = tuple[int, int, int]


class Candidates(NamedTuple):
    """Candidate entity spans, sorted by end position, with one feature row per span."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class Example(NamedTuple):
    """A training sequence of `length` tokens with gold entities as (start, end, label)."""

    length: int
    candidates: Candidates
    entities: Sequence[Segment]


@dataclass(frozen=True)
class SemiCrf:
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, candidates: Candidates) -> np.ndarray:
        scores = self.weights.take(candidates.features, axis=0).sum(axis=1)
        scores[:, 0] = _LOG_ZERO
        return scores

    def best_entities(self, length: int, chunks: Iterable[Candidates]) -> list[Segment]:
        """Run Viterbi decoding over chunks of candidates streamed in order of end position."""
        labels = np.arange(len(self.transitions))
        # Indexed by position and label: the best score for starting a segment there, the previous
        # label on that path, and the start of the best segment that ends there.
        prefix_scores = np.zeros((length + 1, len(labels)))
        prev_labels = np.zeros(prefix_scores.shape, np.int8)
        best_starts = np.zeros(prefix_scores.shape, np.int32)
        prefix_scores[0] = self.transitions[0]
        end_groups = (
            group
            for chunk in chunks
            for group in _group_by_end(chunk, self.scores(chunk))
        )
        end, starts, scores = next(end_groups, (0, None, None))
        for position in range(1, length + 1):
            best_scores = np.full(len(labels), _LOG_ZERO)
            if position == end:
                totals = prefix_scores[starts] + scores
                best_scores, best_starts[position] = (
                    totals.max(axis=0),
                    starts[totals.argmax(axis=0)],
                )
                end, starts, scores = next(end_groups, (0, None, None))
            best_scores[0], best_starts[position, 0] = (
                prefix_scores[position - 1, 0],
                position - 1,
            )
            next_scores = best_scores[:, None] + self.transitions
            prefix_scores[position], prev_labels[position] = next_scores.max(
                axis=0
            ), next_scores.argmax(axis=0)

        entities, position, label = [], length, 0
        while position:
            label = int(prev_labels[position, label])
            start = int(best_starts[position, label])
            if label:
                entities.append((start, position, label))
            position = start
        return entities[::-1]

    @classmethod
    def fit(cls, examples: Sequence[Example], n_labels: int, epochs: int) -> SemiCrf:
        """Train with AdaGrad to maximize the likelihood of the gold segmentations."""
        model = cls(
            np.zeros((1 << FEATURE_BITS, n_labels), np.float32),
            np.zeros((n_labels, n_labels)),
        )
        weight_accum = np.full_like(model.weights, 0.1)
        transition_accum = np.ones((n_labels, n_labels))
        for _ in range(epochs):
            for offset in range(0, len(examples), _BATCH_SIZE):
                feature_ids, weight_grad, transition_grad = model.gradient(
                    examples[offset : offset + _BATCH_SIZE]
                )
                weight_accum[feature_ids] += weight_grad**2
                transition_accum += transition_grad**2
                model.weights[feature_ids] -= (
                    _LEARNING_RATE * weight_grad / np.sqrt(weight_accum[feature_ids])
                )
                model.transitions[:] -= (
                    _LEARNING_RATE * transition_grad / np.sqrt(transition_accum)
                )
        return model

    def gradient(
        self, batch: Sequence[Example]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return feature ids, their per-label gradients and the transition gradient.

        Each gradient is the expected count minus the observed count.
        """
        spans = Candidates(
            *map(np.concatenate, zip(*(example.candidates for example in batch)))
        )
        seq_ids = np.repeat(
            np.arange(len(batch)), [len(e.candidates.ends) for e in batch]
        )
        # Pad every sequence with at least one non-entity token.
        length = 1 + max(example.length for example in batch)
        span_grad, transition_grad = self._expectations(
            spans, seq_ids, len(batch), length
        )

        for seq_id, example in enumerate(batch):
            path, position = [0], 0
            for start, end, label in sorted(example.entities):
                is_entity = (
                    (seq_ids == seq_id) & (spans.starts == start) & (spans.ends == end)
                )
                span_grad[is_entity, label] -= 1
                path += [0] * (start - position) + [label]
                position = end
            path += [0] * (length - position)
            np.subtract.at(transition_grad, (path[:-1], path[1:]), 1)

        is_significant = np.abs(span_grad).max(axis=1, initial=0) > 1e-3
        feature_ids, inverse = np.unique(
            spans.features[is_significant], return_inverse=True
        )
        feature_grads = np.repeat(
            span_grad[is_significant], spans.features.shape[1], axis=0
        )
        label_grads = [
            np.bincount(inverse.ravel(), column, len(feature_ids))
            for column in feature_grads.T
        ]
        return feature_ids, np.stack(label_grads, axis=1), transition_grad

    def _expectations(
        self, spans: Candidates, seq_ids: np.ndarray, batch_size: int, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get per-label span marginals and expected transition counts."""
        scores = self.scores(spans)
        exp_transitions = np.exp(self.transitions)
        # Forward (alpha) and backward (beta) log sums over all paths leading to and from a segment
        # that starts or ends at each position.
        shape = (4, length + 1, batch_size, len(exp_transitions))
        alpha_start, alpha_end, beta_start, beta_end = np.full(shape, _LOG_ZERO)
        alpha_end[0, :, 0] = beta_end[length, :, 0] = 0
        for end in range(1, length + 1):
            alpha_start[end - 1] = _log_matmul(alpha_end[end - 1], exp_transitions)
            idx = np.flatnonzero(spans.ends == end)
            forward_scores = alpha_start[spans.starts[idx], seq_ids[idx]] + scores[idx]
            _logsumexp_into(alpha_end[end], seq_ids[idx], forward_scores)
            alpha_end[end, :, 0] = alpha_start[end - 1, :, 0]
        for start in range(length - 1, -1, -1):
            idx = np.flatnonzero(spans.starts == start)
            backward_scores = beta_end[spans.ends[idx], seq_ids[idx]] + scores[idx]
            _logsumexp_into(beta_start[start], seq_ids[idx], backward_scores)
            beta_start[start, :, 0] = beta_end[start + 1, :, 0]
            beta_end[start] = _log_matmul(beta_start[start], exp_transitions.T)

        log_z = alpha_end[length, :, :1]
        path_scores = (
            alpha_start[spans.starts, seq_ids] + scores + beta_end[spans.ends, seq_ids]
        )
        transition_log_probs = (
            (alpha_end - log_z)[..., :, None]
            + self.transitions
            + beta_start[..., None, :]
        )
        return _clipped_exp(path_scores - log_z[seq_ids]), _clipped_exp(
            transition_log_probs
        ).sum(axis=(0, 1))


def _group_by_end(
    spans: Candidates, scores: np.ndarray
) -> Iterable[tuple[int, np.ndarray, np.ndarray]]:
    ends, offsets = np.unique(spans.ends, return_index=True)
    return zip(ends, np.split(spans.starts, offsets[1:]), np.split(scores, offsets[1:]))


def _clipped_exp(log_values: np.ndarray) -> np.ndarray:
    """Exponentiate, clipping the input to avoid underflow, which CPUs handle slowly."""
    return np.exp(np.maximum(log_values, -200))


def _log_matmul(log_values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    row_max = log_values.max(axis=1, keepdims=True)
    return np.log(_clipped_exp(log_values - row_max) @ matrix) + row_max


def _logsumexp_into(
    target: np.ndarray, seq_ids: np.ndarray, log_values: np.ndarray
) -> None:
    """Write each sequence's log-sum-exp to its row of `target`. `seq_ids` must be sorted."""
    if len(seq_ids):
        offsets = np.flatnonzero(np.diff(seq_ids, prepend=-1))
        target[seq_ids[offsets]] = np.logaddexp.reduceat(log_values, offsets)
