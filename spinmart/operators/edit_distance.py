"""Fuzzy join on edit distance without an all-pairs comparison.

If a string is split into k + 1 segments, k edits leave at least one unchanged, with a bounded
shift. Joining on segments therefore finds every match (Li et al., "Pass-Join", 2011).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.operators.skew import skew_join


def join_by_edit_distance(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_col: str,
    right_col: str,
    max_edits: int,
) -> DataFrame:
    """Return distinct pairs that match on `on` with an edit `distance` of at most `max_edits`."""
    num_segments = max_edits + 1
    index_specs = [(0, segment, 0) for segment in range(num_segments)]
    # Some unchanged segment always has no more edits on either side than it has segments there.
    probe_specs = [
        (length_diff, segment, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    pairs = skew_join(
        _explode_segments(left, left_col, num_segments, probe_specs),
        _explode_segments(right, right_col, num_segments, index_specs),
        [*on, "_piece"],
    )
    distance = F.levenshtein(left_col, right_col, max_edits)
    matches = (
        pairs.drop("_piece")
        .withColumn("distance", distance)
        .filter(F.col("distance") >= 0)
    )
    return matches.distinct()


def _explode_segments(
    rows: DataFrame, text_col: str, num_segments: int, specs: list[tuple[int, int, int]]
) -> DataFrame:
    """Emit one row with a segment hash per (length_diff, segment, shift) spec. Segment bounds are
    computed for a string shorter by `length_diff`, then offset by `shift` characters.
    """
    length_diff, segment, shift = (F.col("_cut")[n] for n in range(3))
    length = F.length(text_col) - length_diff
    start, end = (
        F.floor(length * n / num_segments).cast("int") for n in (segment, segment + 1)
    )
    substring = F.substr(F.col(text_col), start + shift + 1, end - start)
    return (
        rows.withColumn("_cut", F.explode(F.lit([list(spec) for spec in specs])))
        .withColumn("_piece", F.xxhash64(length, segment, substring))
        .drop("_cut")
    )
