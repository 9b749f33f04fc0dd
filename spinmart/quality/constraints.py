"""Checks for key, not-null and text length constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinmart.operators.frames import prepend_literal_columns, union_by_name
from spinmart.tables import DIMENSIONS, FACT_SONGPLAY, TEXT, Table

# Default size of a SQL warehouse text column declared without a length.
TEXT_LIMIT_BYTES = 256


def compute_metrics(table: Table, rows: DataFrame, metrics: list[Column]) -> DataFrame:
    """Evaluate structs of aggregates in a single pass, returning one report row per struct."""
    report = rows.agg(F.array(*metrics).alias("measures")).select(F.inline("measures"))
    return prepend_literal_columns(report, table_name=table.name)


def repeated_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the duplicated primary key values in each table."""

    def check_table(table: Table, rows: DataFrame) -> DataFrame:
        key_counts = rows.groupBy(table.key).count()
        totals = key_counts.agg(
            F.sum("count").alias("row_count"),
            F.count(table.key).alias("distinct_keys"),
            F.count_if(F.col("count") > 1).alias("repeated_keys"),
            F.max("count").alias("most_copies"),
        )
        return prepend_literal_columns(
            totals.fillna(0), table_name=table.name, key_column=table.key
        )

    return union_by_name(check_table(table, rows) for table, rows in tables.items())


def count_required_nulls(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the nulls in each required column."""

    def build_metric(name: str) -> Column:
        null_count = F.count("*") - F.count(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            null_count.alias("null_rows"),
            (null_count == 0).alias("passed"),
        )

    return union_by_name(
        compute_metrics(
            table, rows, [build_metric(name) for name in table.required_names]
        )
        for table, rows in tables.items()
    )


def count_oversized_text(
    tables: Mapping[Table, DataFrame], limit: int = TEXT_LIMIT_BYTES
) -> DataFrame:
    """Count the values in each text column that exceed `limit` bytes in UTF-8."""

    def build_metric(name: str) -> Column:
        oversized_count = F.count_if(F.octet_length(name) > limit)
        return F.struct(
            F.lit(name).alias("column_name"),
            oversized_count.alias("too_long"),
            F.max(F.octet_length(name)).alias("max_bytes"),
            (oversized_count == 0).alias("passed"),
        )

    return union_by_name(
        compute_metrics(
            table,
            rows,
            [build_metric(c.name) for c in table.columns if c.dataType == TEXT],
        )
        for table, rows in tables.items()
    )


def count_orphan_rows(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count, per foreign key, the fact rows that reference a value missing from the dimension.

    Fact and dimension keys are unioned into one aggregation instead of four joins, so the fact
    table is scanned once and its hot keys are partially aggregated before the shuffle.
    """
    keys = [table.key for table in DIMENSIONS]
    exploded_key_names = F.explode(F.lit(keys)).alias("column_name")
    fact = tables[FACT_SONGPLAY]
    fact_keys = (
        fact.select(*keys, exploded_key_names, F.lit(1).alias("uses"))
        .withColumns(
            {key: F.when(F.col("column_name") == key, F.col(key)) for key in keys}
        )
        .dropna(how="all", subset=keys)
    )
    dimension_keys = [
        prepend_literal_columns(tables[t].select(t.key), column_name=t.key, uses=0)
        for t in DIMENSIONS
    ]
    placeholder_rows = prepend_literal_columns(
        fact.sparkSession.range(1).select(exploded_key_names), uses=0
    )
    reference_counts = (
        union_by_name([fact_keys, *dimension_keys, placeholder_rows], fill_missing=True)
        .groupBy("column_name", *keys)
        .agg(F.sum("uses").alias("uses"), (F.min("uses") > 0).alias("orphaned"))
    )
    return reference_counts.groupBy("column_name").agg(
        F.sum("uses").alias("checked_rows"),
        F.sum(F.when(F.col("orphaned"), F.col("uses")).otherwise(0)).alias(
            "orphan_rows"
        ),
        F.count_if("orphaned").alias("orphan_keys"),
    )
