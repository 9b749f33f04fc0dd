"""Helpers for building, caching and repartitioning DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(
    frames: Iterable[DataFrame], *, fill_missing: bool = False
) -> DataFrame:
    """Union DataFrames by column name. With `fill_missing`, fill missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), frames)


def prepend_literal_columns(rows: DataFrame, **literals: object) -> DataFrame:
    """Add literal columns before the existing columns."""
    return rows.select(
        *(F.lit(value).alias(name) for name, value in literals.items()), "*"
    )


def nested_literal(value: object, data_type: str) -> Column:
    """Build a literal from nested lists and dicts via JSON, avoiding a Spark call per value."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within a `with` block and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def ensure_min_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan with fewer partitions than cores, before expensive per-row work.

    An input that already has enough partitions is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
