"""Skew-aware joins and sorts that distribute a hot key across many tasks.

One shared account or one hit title can account for a large share of all rows. A join side whose
estimated size is within the broadcast threshold is broadcast. Otherwise hot keys are detected and
salted. Salting affects only partitioning, never the result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLED_SHARE = 0.02
_MIN_SAMPLED_ROWS = 5
# A join with at most this many matches per row cannot overload the task that processes the row.
_MAX_SAFE_FANOUT = 64
_ROWS_PER_RANGE = 1_000_000
_SAMPLED_ROWS_PER_RANGE = 32


@dataclass(frozen=True)
class Sample:
    """A precomputed sample with fraction `SAMPLED_SHARE`, used to avoid rescanning the source."""

    rows: DataFrame


def deterministic_salt(rows: DataFrame) -> Column:
    """Return a hash that differs between rows, and between duplicates in different partitions.

    A retried task must send every row to the same partition again, so the hash depends neither on
    row order nor on floating-point columns, whose sums vary with that order.
    """
    hash_cols = [
        name
        for name, dtype in rows.dtypes
        if "double" not in dtype and "float" not in dtype
    ]
    return F.xxhash64(*hash_cols, F.spark_partition_id())


def balanced_sort(rows: DataFrame, sort_cols: Sequence[str | Column]) -> DataFrame:
    """Sort globally, salting ties on `sort_cols` so they can span adjacent partitions."""
    return (
        rows.withColumn("_tie", deterministic_salt(rows))
        .orderBy(*sort_cols, "_tie")
        .drop("_tie")
    )


def sort_by_sampled_ranges(
    rows: DataFrame,
    sort_cols: Sequence[str],
    sample: Sample,
    within: Sequence[str] = (),
) -> DataFrame:
    """Sort like `balanced_sort`, taking range bounds from `sample` so `rows` is computed only once.

    Each partition is sorted by the `within` columns, then by `sort_cols`.
    """
    max_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_count = sample.rows.count()
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism, sample_count // 500
    )
    num_ranges = min(
        max_partitions,
        max(1, parallelism, math.ceil(sample_count / SAMPLED_SHARE / _ROWS_PER_RANGE)),
    )
    keys = sample.rows.select(
        F.struct(*sort_cols, F.xxhash64(F.rand(1)).alias("tie")).alias("key")
    )
    sampled_keys = keys.orderBy(F.xxhash64("key")).limit(
        num_ranges * _SAMPLED_ROWS_PER_RANGE
    )
    bounds = sampled_keys.agg(F.sort_array(F.collect_list("key"))).scalar()

    # Binary search for each row's range id, one bit at a time.
    sort_key = F.struct(*sort_cols, deterministic_salt(rows).alias("tie"))
    range_id = F.col("_range")
    bucketed = rows.withColumns({"_key": sort_key, "_range": F.lit(0)})
    for bit in reversed(range((num_ranges - 1).bit_length())):
        at_or_above_bound = F.col("_key") >= F.get(
            bounds, (range_id + 2**bit) * _SAMPLED_ROWS_PER_RANGE
        )
        bucketed = bucketed.withColumn(
            "_range", F.when(at_or_above_bound, range_id + 2**bit).otherwise(range_id)
        )
    partitioned = bucketed.drop("_key").repartitionById(num_ranges, "_range")
    return partitioned.drop("_range").sortWithinPartitions(*within, *sort_cols)


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether Spark sizes `rows` within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


class HotKeys:
    """The keys of a table that would overload a shuffle partition, and their salt counts.

    A key is hot if its input rows or its join output rows exceed half of an average partition.
    For each criterion there are therefore fewer than twice as many hot keys as shuffle partitions,
    regardless of table size, and only their hashes are collected.

    Args:
        fanout: The number of join `matches` for each high-fanout `key` hash.
    """

    def __init__(
        self,
        rows: DataFrame | Sample,
        keys: Sequence[str],
        fanout: DataFrame | None = None,
    ):
        key_hash = F.xxhash64(*keys)
        if not isinstance(rows, Sample):
            rows = Sample(rows.select(*keys).sample(SAMPLED_SHARE, seed=1))
        sample = rows.rows.select(key_hash.alias("key"))
        salt_counts = _salt_counts_by_load(sample, F.lit(1))
        self.multiplied = {}
        if fanout is not None:
            joined = sample.groupBy("key").count().join(fanout, "key", "left")
            self.multiplied = _salt_counts_by_load(
                joined, F.col("count") * F.nvl("matches", F.lit(1))
            )

        hashes_by_salt_count = defaultdict(list)
        for key in sorted({*salt_counts, *self.multiplied}):
            hashes_by_salt_count[
                max(salt_counts.get(key, 1), self.multiplied.get(key, 1))
            ].append(key)

        self.found = bool(hashes_by_salt_count)
        self.salts = F.coalesce(
            *(
                F.when(key_hash.isin(hashes), n)
                for n, hashes in hashes_by_salt_count.items()
            ),
            F.lit(1),
        )
        self.is_hot = self.salts > 1

    def split(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row one of its key's salt values."""
        return rows.withColumn(
            salt_col, F.pmod(deterministic_salt(rows), self.salts).cast("int")
        )

    def repeat(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return rows.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), self.salts - 1))
        )


def _salt_counts_by_load(sample: DataFrame, load: Column) -> dict[int, int]:
    """Return the salt count for each key hash with over half of an average partition's `load`."""
    max_hot_keys = 2 * int(sample.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    totals = (
        sample.select("key", load.alias("load"))
        .rollup("key")
        .agg(F.sum("load").alias("load"))
    )
    top_loads = totals.orderBy(F.desc("load"), "key").take(max_hot_keys + 1)
    return {
        key: 2 ** math.ceil(math.log2(load_ratio))
        for key, key_load in top_loads[1:]
        if (load_ratio := max_hot_keys * key_load / top_loads[0].load) > 1
        and key_load >= _MIN_SAMPLED_ROWS
    }


class SaltedRows:
    """Rows whose hot keys are detected and salted once, for reuse across joins on those keys.

    Args:
        num_partitions: Repartition and sort `rows` into this many partitions for a sort-merge
            join. Once cached, they are not shuffled again.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: Sequence[str],
        skewed_like: DataFrame | None = None,
        num_partitions: int | None = None,
    ):
        hot_keys = (
            None
            if is_broadcastable(rows)
            else HotKeys(rows if skewed_like is None else skewed_like, on)
        )
        self._hot = hot_keys if hot_keys and hot_keys.found else None
        self._on = [*on, "_salt"] if self._hot else list(on)
        self._tasks = num_partitions
        self.rows = self._hot.split(rows, "_salt") if self._hot else rows
        if num_partitions:
            self.rows = self.rows.repartition(
                num_partitions, *self._on
            ).sortWithinPartitions(self._on)

    def join(self, table: DataFrame, how: str = "inner") -> DataFrame:
        if self._hot:
            table = self._hot.repeat(table, "_salt")
        if self._tasks:
            table = table.repartition(self._tasks, *self._on).hint("merge")
        joined = self.rows.join(table, self._on, how)
        return joined.drop("_salt") if self._hot else joined


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, which may have hot keys, to a lookup `table` with few rows per key.

    Args:
        how: inner, left, left_semi or left_anti.
        skewed_like: A DataFrame with the same hot keys that is cheaper to scan than `rows`.
    """
    if is_broadcastable(table):
        # Without the hint, adaptive execution may fall back to an unsalted shuffle join.
        return rows.join(F.broadcast(table), list(on), how)
    return SaltedRows(rows, on, skewed_like).join(table, how)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    skewed_like: DataFrame | Sample | None = None,
) -> DataFrame:
    """Perform an inner or left join in which either side may have hot keys.

    The left side is salted by each key's output size (left rows times right rows). A key that is
    also hot on the right is salted on both sides, so that no single task processes all its rows.
    """
    right = right.dropna(subset=list(on))
    match_counts = right.groupBy(F.xxhash64(*on).alias("key")).agg(
        F.count("*").alias("matches")
    )
    fanout = match_counts.filter(F.col("matches") > _MAX_SAFE_FANOUT)
    can_broadcast = is_broadcastable(right)
    is_low_fanout = fanout.isEmpty()
    if can_broadcast and is_low_fanout:
        return left.join(F.broadcast(right), list(on), how)

    skew_source = left if skewed_like is None else skewed_like
    left_hot_keys = HotKeys(skew_source, on, None if is_low_fanout else fanout)

    def repartition_by_salt(rows: DataFrame, *salt_cols: str) -> DataFrame:
        # Adaptive execution sees only the small input, and would coalesce the salted partitions.
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (
            rows.repartition(num_partitions, *on, *salt_cols)
            if left_hot_keys.multiplied
            else rows
        )

    salted_left = left_hot_keys.split(left, "_row")
    if can_broadcast:
        return (
            repartition_by_salt(salted_left, "_row")
            .drop("_row")
            .join(F.broadcast(right), list(on), how)
        )
    right_hot_keys = None if is_low_fanout else HotKeys(right, on)
    if right_hot_keys is None or not right_hot_keys.found:
        replicated_right = left_hot_keys.repeat(right, "_row")
        return (
            repartition_by_salt(salted_left, "_row")
            .join(replicated_right, [*on, "_row"], how)
            .drop("_row")
        )

    joined = repartition_by_salt(
        right_hot_keys.repeat(salted_left, "_column"), "_row", "_column"
    ).join(
        left_hot_keys.repeat(right_hot_keys.split(right, "_column"), "_row").withColumn(
            "_met", F.lit(True)
        ),
        [*on, "_row", "_column"],
        how,
    )
    # A key that is hot on the right always matches, so drop unmatched rows from empty salt buckets.
    return joined.filter(F.col("_met") | ~right_hot_keys.is_hot).drop(
        "_row", "_column", "_met"
    )
