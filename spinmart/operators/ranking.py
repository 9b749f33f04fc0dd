"""Top-N selection per key and global row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinmart.operators.frames import nested_literal
from spinmart.operators.skew import balanced_sort
from spinmart.sources.scratch import materialize


def nulls_last(*columns: str) -> list[Column]:
    return [F.asc_nulls_last(name) for name in columns]


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    count: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `count` rows per key, with their 1-based rank in `rank_col`.

    Spark applies the window group limit both before and after the shuffle, so a hot key shuffles
    at most `count` rows per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, rank).filter(F.col(rank_col) <= count)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in `order` without mixing values across rows."""
    return top_per_key(rows, keys, order, 1, "_place").drop("_place")


def number_rows(
    rows: DataFrame, order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Assign consecutive 0-based row numbers in `order`, without using a single partition.

    The sorted partitions are materialized first, so that their sizes and row positions come from
    the same computation. Only one row per shuffle partition is collected to compute the offsets.
    """
    sorted_rows = materialize(
        balanced_sort(rows, order).withColumns(
            {
                "_block": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        ),
        "sorted",
    )
    partition_stats = (
        sorted_rows.groupBy("_block").agg(F.min("_position"), F.count("*")).collect()
    )
    offsets, running_total = {}, 0
    for partition, first_position, size in sorted(partition_stats):
        offsets[partition], running_total = (
            running_total - first_position,
            running_total + size,
        )
    offset_array = [
        offsets.get(partition, 0) for partition in range(max(offsets, default=0) + 1)
    ]
    row_number = F.col("_position") + F.get(
        nested_literal(offset_array, "array<bigint>"), F.col("_block")
    )
    return sorted_rows.withColumn(output_col, row_number).drop("_block", "_position")
