"""A product quantizer with coarse inverted lists (Jegou, Douze and Schmid, 2011).

The lists form an inverted multi-index (Babenko and Lempitsky, 2012): each half of a vector is
assigned to one of k centroids, giving k^2 lists. A small sample can therefore train enough lists
for billions of vectors. Each vector's residual from its list centroid is encoded as one byte per
subspace.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_CODEWORDS = 256
_SAMPLED_ROWS_PER_CENTROID = 4
_LLOYD_PASSES = 6


@dataclass(frozen=True)
class ProductQuantizer:
    """Quantizes unit vectors that have been resized to the index width with `pad_or_truncate`."""

    centroids: np.ndarray
    codebooks: np.ndarray
    spread: float

    @classmethod
    def train(cls, sample: np.ndarray, lists: int, subspaces: int) -> ProductQuantizer:
        """Train about `lists` inverted lists. Sample width must be divisible by 2 and `subspaces`."""
        halves = np.split(sample, 2, axis=1)
        centroids = np.stack(
            [_k_means(half, math.ceil(math.sqrt(lists))) for half in halves]
        )
        assigned_centroids = np.hstack(
            [
                codebook[_nearest_centroids(half, codebook)]
                for half, codebook in zip(halves, centroids)
            ]
        )
        residuals = np.split(sample - assigned_centroids, subspaces, axis=1)
        codebooks = np.stack(
            [_k_means(subvector, _CODEWORDS) for subvector in residuals]
        )
        # `spread` is the typical fraction of a small displacement perpendicular to a list boundary.
        moments = sample.T @ sample
        return cls(
            centroids,
            codebooks,
            np.linalg.norm(moments) / max(np.trace(moments), 1e-12),
        )

    @property
    def width(self) -> int:
        return 2 * self.centroids.shape[2]

    def centre(self, list_ids: np.ndarray | int) -> np.ndarray:
        first_ids, second_ids = np.divmod(list_ids, self.centroids.shape[1])
        return np.concatenate(
            [self.centroids[0][first_ids], self.centroids[1][second_ids]], axis=-1
        )

    def probes(self, vectors: np.ndarray, reach: float) -> list[np.ndarray]:
        """Return list ids to probe per vector: its own, then all with a boundary within `reach`."""
        halves = zip(np.split(vectors, 2, axis=1), self.centroids)
        probe_ids = []
        for first_sq, second_sq in zip(
            *(_boundary_distances(*half) ** 2 for half in halves)
        ):
            rows = np.flatnonzero(first_sq <= reach**2)
            columns = np.flatnonzero(second_sq <= reach**2)
            sq_distances = (first_sq[rows, None] + second_sq[columns]).ravel()
            probe_order = np.argsort(sq_distances, kind="stable")[
                : np.sum(sq_distances <= reach**2)
            ]
            probe_ids.append(
                (rows[:, None] * len(second_sq) + columns).ravel()[probe_order]
            )
        return probe_ids

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's residual codes and L2 reconstruction error."""
        residuals = vectors - self.centre(list_ids)
        subvectors = np.split(residuals, len(self.codebooks), axis=1)
        codes = [
            _nearest_centroids(subvector, codebook)
            for subvector, codebook in zip(subvectors, self.codebooks)
        ]
        decoded = np.hstack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes)]
        )
        return np.stack(codes, axis=1).astype(np.uint8), np.linalg.norm(
            residuals - decoded, axis=1
        )

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from unquantized queries to a list's codes via lookup tables."""
        subvectors = np.split(
            queries - self.centre(list_id), len(self.codebooks), axis=1
        )
        tables = (
            _squared_distances(subvector, codebook)
            for subvector, codebook in zip(subvectors, self.codebooks)
        )
        return np.sqrt(sum(table[:, code] for table, code in zip(tables, codes.T)))


def pad_or_truncate(vectors: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate vectors to `width`. Distances never increase, so no matches are lost."""
    resized = np.zeros((*vectors.shape[:-1], width))
    resized[..., : vectors.shape[-1]] = vectors[..., :width]
    return resized


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    sq_norm_sums = np.sum(points**2, axis=1)[:, None] + np.sum(centroids**2, axis=1)
    return np.maximum(sq_norm_sums - 2 * points @ centroids.T, 0)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = np.sum(centroids**2, axis=1) / 2
    batches = np.split(points, range(512, len(points), 512))
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _boundary_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each point's distance to the bisector between its nearest centroid and every other."""
    sq_distances = _squared_distances(points, centroids)
    centroid_distances = np.sqrt(
        _squared_distances(centroids[sq_distances.argmin(axis=1)], centroids)
    )
    return (sq_distances - sq_distances.min(axis=1, keepdims=True)) / np.maximum(
        2 * centroid_distances, 1e-12
    )


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Fit up to `k` centroids, initialized from the first points. Assumes random input order."""
    k = max(1, min(k, len(points) // _SAMPLED_ROWS_PER_CENTROID))
    centroids = np.unique(points[:k], axis=0)
    for _ in range(_LLOYD_PASSES):
        assignments = _nearest_centroids(points, centroids)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(assignments, coords, len(centroids)) for coords in points.T],
            axis=1,
        )
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
