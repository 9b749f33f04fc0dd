"""Reduces a task's edges to a minimal set with the same connected components."""

from __future__ import annotations

import numpy as np


def build_spanning_stars(
    src_ids: np.ndarray, dst_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each id to the minimum id in its connected component, without self-loops.

    A task therefore emits n - 1 edges for a cluster of n near-duplicates instead of O(n^2).
    """
    ids = np.union1d(src_ids, dst_ids)
    src = np.searchsorted(ids, src_ids)
    dst = np.searchsorted(ids, dst_ids)
    parent = np.arange(len(ids))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    is_non_root = ids[parent] != ids
    return ids[is_non_root], ids[parent[is_non_root]]
