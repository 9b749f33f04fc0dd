"""Join each row to the candidate with the nearest value, without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinmart.operators.skew import balanced_sort
from spinmart.sources.scratch import materialize


def join_nearest(
    rows: DataFrame, candidates: DataFrame, keys: Sequence[str], value: str, choice: str
) -> DataFrame:
    """Add the `choice` column from the candidate with matching `keys` and the nearest `value`.

    Ties are broken by the smallest `choice`. Null or non-finite distances tie for last, and keys
    without candidates yield null. Join keys must not be null.

    Rows and candidates are sorted together, so each row is compared only with the preceding and
    following candidates. A hot key spans several partitions, so each partition is also joined to
    the nearest candidates beyond its boundaries.
    """
    finite_value = F.when(F.abs(value) < float("inf"), F.col(value))
    deduplicated = candidates.groupBy(*keys, finite_value.alias("_at")).agg(
        F.min(choice).alias(choice)
    )
    combined = deduplicated.select(
        *keys, "_at", F.struct("_at", choice).alias("_offer")
    ).unionByName(rows.withColumn("_at", finite_value), allowMissingColumns=True)
    ordered = balanced_sort(combined, [*keys, "_at", F.isnull("_offer")])
    points = materialize(ordered.withColumn("_slice", F.spark_partition_id()), "points")

    partition_keys = [*keys, "_slice"]
    finite_candidate = F.when(F.isnotnull("_at"), F.col("_offer"))
    partition_bounds = (
        points.groupBy(partition_keys)
        .agg(
            F.min(finite_candidate).alias("_lowest"),
            F.max(finite_candidate).alias("_highest"),
            F.min(F.col("_offer")[choice]).alias("_smallest"),
        )
        .select(
            *partition_keys,
            _forward_fill(F.col("_highest"), keys, F.asc("_slice")).alias("_below"),
            _forward_fill(F.col("_lowest"), keys, F.desc("_slice")).alias("_above"),
            F.min("_smallest").over(Window.partitionBy(*keys)).alias("_smallest"),
        )
    )

    def find_nearest(direction: Column, boundary_col: str) -> Column:
        local_candidate = _forward_fill(
            finite_candidate, partition_keys, direction, F.isnull("_offer")
        )
        candidate = F.coalesce(local_candidate, boundary_col)
        distance = F.abs(candidate["_at"] - F.col("_at"))
        return F.when(
            distance < float("inf"), F.struct(distance, candidate[choice].alias(choice))
        )

    nearest = F.least(
        find_nearest(F.asc("_at"), "_below"), find_nearest(F.desc("_at"), "_above")
    )
    return (
        points.join(partition_bounds, partition_keys)
        .withColumn(choice, F.coalesce(nearest[choice], "_smallest"))
        .filter(F.isnull("_offer"))
        .select(*rows.columns, choice)
    )


def _forward_fill(value: Column, keys: Sequence[str], *order: Column) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last(value, ignorenulls=True).over(window)
