"""Tests that salting distributes hot keys across partitions without changing results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spinmart.operators import skew
from tests.support import (
    NO_BROADCAST_CONF,
    get_physical_plan,
    collect_multiset,
    settings,
)

HOT_KEY = 7


@pytest.fixture(autouse=True)
def plain_shuffles(spark):
    """Disable broadcast joins and adaptive execution so Spark does not mitigate skew itself."""
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        yield


def make_skewed_df(
    spark,
    num_rows: int,
    value_col: str,
    hot_key: int | None = HOT_KEY,
    hot_every: int = 3,
):
    """Build a (key, value) DataFrame with one hot key, some null keys and otherwise unique keys."""
    row_id = F.col("id")
    key = F.when(row_id % hot_every == 0, F.lit(hot_key)).when(row_id % 50 != 1, row_id)
    return spark.range(0, num_rows, numPartitions=4).select(
        key.alias("key"), row_id.alias(value_col)
    )


def get_max_partition_fraction(rows) -> float:
    sizes = [size for _, size in rows.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def digest(rows) -> tuple:
    return tuple(rows.agg(F.count("*"), F.sum(F.hash(*sorted(rows.columns)))).first())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "hot_key", [HOT_KEY, 8, None], ids=["matched", "unmatched", "null"]
)
def test_salted_lookup_matches_unsalted_join(spark, how, hot_key):
    df = make_skewed_df(spark, 6000, "row", hot_key)
    lookup_df = spark.range(1, 6000, 2).select(
        F.col("id").alias("key"), F.explode(F.lit([1, 2]))
    )
    salted = skew.lookup(df, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(salted)
    assert collect_multiset(salted) == collect_multiset(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key", [HOT_KEY, None])
def test_lookup_distributes_hot_key_across_partitions(spark, hot_key):
    df = make_skewed_df(spark, 30_000, "row", hot_key)
    lookup_df = spark.range(100).toDF("key")
    assert get_max_partition_fraction(df.join(lookup_df, "key", "left")) > 1 / 3
    assert get_max_partition_fraction(skew.lookup(df, lookup_df, ["key"])) < 1 / 4


@pytest.mark.parametrize(("keys", "broadcast"), [(100, True), (5000, False)])
def test_lookup_broadcasts_only_tables_within_threshold(spark, keys, broadcast):
    df = make_skewed_df(spark, 30_000, "row")
    lookup_df = spark.range(keys).toDF("key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        plan = get_physical_plan(skew.lookup(df, lookup_df, ["key"]))
    assert ("BroadcastHashJoin" in plan, "_salt" in plan) == (broadcast, not broadcast)


def test_slightly_underestimated_table_size_does_not_cause_unsalted_shuffle(spark):
    counts = make_skewed_df(spark, 30_000, "row").groupBy("key").count()
    lookup_df = spark.range(5000).select((F.col("id") * 2).alias("key")).distinct()
    aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "50k",
        "spark.sql.adaptive.enabled": "true",
    }
    with settings(spark, aqe_conf):
        joined = skew.lookup(counts, lookup_df, ["key"], "left_anti")
        joined.collect()
    assert "SortMergeJoin" not in get_physical_plan(joined)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_splits_key_that_is_hot_on_both_sides(spark, how):
    left = make_skewed_df(spark, 3000, "left")
    right = make_skewed_df(spark, 2000, "right")
    joined = skew.skew_join(left, right, ["key"], how)
    assert digest(joined) == digest(left.join(right, "key", how))
    assert get_max_partition_fraction(joined) < 1 / 3


def test_empty_salt_buckets_from_duplicates_do_not_produce_unmatched_rows(spark):
    left = make_skewed_df(spark, 30, "left")
    duplicates = spark.range(0, 2000, numPartitions=1).select(
        F.lit(HOT_KEY).cast("bigint").alias("key")
    )
    right = duplicates.withColumn("right", F.lit(1))
    joined = skew.skew_join(left, right, ["key"], "left")
    assert collect_multiset(joined) == collect_multiset(left.join(right, "key", "left"))


def test_salts_are_stable_across_retries_with_different_order_and_rounding(spark):
    def collect_salts(order, rounding_error: float):
        df = make_skewed_df(spark, 100, "row").withColumn(
            "total", F.lit(0.3 + rounding_error)
        )
        df = df.sortWithinPartitions(order)
        return collect_multiset(df.select("row", skew.deterministic_salt(df)))

    assert collect_salts(F.asc("row"), 0.0) == collect_salts(F.desc("row"), 1e-16)


def test_balanced_sort_distributes_duplicates_and_returns_sorted_rows(spark):
    sorted_df = skew.balanced_sort(
        make_skewed_df(spark, 30_000, "row").select("key").dropna(), ["key"]
    )
    keys = [key for (key,) in sorted_df.collect()]
    assert keys == sorted(keys)
    assert (
        max(collect_multiset(sorted_df.select(F.spark_partition_id())).values())
        < len(keys) / 4
    )


@pytest.mark.parametrize("limit", ["-1", "10m"], ids=["shuffled", "broadcast"])
def test_skew_join_splits_key_with_few_rows_and_high_fanout(spark, limit):
    left, right = (
        make_skewed_df(spark, 100_000, side, hot_every=100)
        for side in ("left", "right")
    )
    aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": limit,
        "spark.sql.adaptive.enabled": "true",
    }
    with settings(spark, aqe_conf):
        joined = skew.skew_join(left.coalesce(1), right, ["key"])
        assert digest(joined) == digest(left.join(right, "key"))
        assert get_max_partition_fraction(joined) < 1 / 3


def test_sort_by_sampled_ranges_is_ordered_and_balanced(spark):
    df = make_skewed_df(spark, 300_000, "row").dropna()
    sample = skew.Sample(df.sample(skew.SAMPLED_SHARE, seed=1))
    sorted_df = skew.sort_by_sampled_ranges(df, ["key"], sample)
    keys = sorted_df.toArrow()["key"].to_pylist()
    assert keys == sorted(keys) and len(keys) == df.count()
    assert get_max_partition_fraction(sorted_df) < 2 / min(
        8, spark.sparkContext.defaultParallelism
    )
