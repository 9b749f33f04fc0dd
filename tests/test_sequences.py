"""Tests that distributed window operations and row numbering match single-task results."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from spinmart.operators.nearest import join_nearest
from spinmart.operators.ranking import number_rows
from tests.support import NO_BROADCAST_CONF, collect_multiset, settings, table

_rng = random.Random(1)
GROUPS = {
    "hot": _rng.sample(range(-500, 9000), 8000),
    "also hot": _rng.sample(range(5000), 4000),
    "sparse": _rng.sample(range(-900, 2000), 40),
    "single": [5],
    "complete": [0, 1, 2],
}


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with settings(
        spark,
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield


@pytest.fixture
def numbers(spark):
    return table(
        spark,
        "name string, n int",
        [(name, n) for name, values in GROUPS.items() for n in values],
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5000).select((F.hash("id") % 40).alias("n"))
    numbered = sorted(
        collect_multiset(number_rows(df, ["n"], "number"), "number", "n").elements()
    )
    assert numbered == list(enumerate(sorted(n for (n,) in df.collect())))


def test_nearest_join_matches_brute_force(spark):
    rng = random.Random(2)
    values = [n / 4 for n in range(-8, 40)] + [
        None,
        math.nan,
        math.inf,
        -math.inf,
        1e7,
        2e7,
    ]
    candidates = [(rng.choice("aaabbc"), rng.choice(values), n) for n in range(40)]
    candidates += [("unmeasured", None, 2), ("unmeasured", math.nan, 1)]
    keys = ["a", "b", "c", "unmeasured", "unknown"]
    query_rows = [(key, value) for key in keys for value in values]

    def find_nearest(key, value):
        def distance(other):
            diff = math.inf if None in (value, other) else abs(value - other)
            return diff if math.isfinite(diff) else math.inf

        ranked = sorted(
            (distance(other), candidate_id)
            for k, other, candidate_id in candidates
            if k == key
        )
        return ranked[0][1] if ranked else None

    actual_df = join_nearest(
        table(
            spark,
            "id int, key string, at double",
            [(n, *row) for n, row in enumerate(query_rows)],
        ),
        table(spark, "key string, at double, pick int", candidates),
        keys=["key"],
        value="at",
        choice="pick",
    )
    assert collect_multiset(actual_df, "id", "pick") == Counter(
        (n, find_nearest(*row)) for n, row in enumerate(query_rows)
    )
