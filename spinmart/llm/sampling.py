"""Size-bounded sampling for fitting models and indexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def bounded_sample(rows: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the lowest `hash_col` (a 64-bit hash), sorted by it.

    A plain top-k would collect k rows from every task. Hashes very unlikely to be selected are
    filtered out first, so all tasks combined send only about twice the sample size.
    """
    fraction = (2 * max_rows + 100) / max(rows.count(), 1)
    candidates = (
        rows.filter(hash_col <= int(fraction * 2**64) - 2**63) if fraction < 1 else rows
    )
    return candidates.orderBy(hash_col).limit(max_rows)
