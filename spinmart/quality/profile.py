"""Data profiling for staged columns and raw log keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from spinmart.functions import json_text
from spinmart.operators.frames import prepend_literal_columns, ensure_min_parallelism
from spinmart.tables import BIGINT, DOUBLE, INT, TEXT, Table

_VALUE_TYPES = {"text": TEXT, "whole": BIGINT, "real": DOUBLE}


def profile_columns(table: Table, rows: DataFrame) -> DataFrame:
    """Compute each column's null, blank and exact distinct counts, and its top value frequency."""

    def build_stack_args(position: int, column: StructField) -> str:
        """Return `stack` arguments: the column's position and its value in the field of its type."""
        target_type = BIGINT if column.dataType == INT else column.dataType
        cast_exprs = (
            f"CAST({column.name if dtype == target_type else 'NULL'} AS {dtype.simpleString()})"
            for dtype in _VALUE_TYPES.values()
        )
        return ", ".join([str(position), *cast_exprs])

    stack_args = ", ".join(
        build_stack_args(*indexed_column) for indexed_column in enumerate(table.columns)
    )
    frequencies = (
        rows.selectExpr(f"stack({len(table.columns)}, {stack_args})")
        .toDF("position", *_VALUE_TYPES)
        .groupBy("position", *_VALUE_TYPES)
        .count()
    )
    is_null = F.isnull("text") & F.isnull("whole") & F.isnull("real")
    count = F.col("count")
    profile = frequencies.groupBy("position").agg(
        F.sum(count).alias("row_count"),
        F.sum(F.when(is_null, count)).alias("null_rows"),
        F.sum(F.when(F.trim("text") == "", count)).alias("blank_rows"),
        F.count_if(~is_null).alias("distinct_values"),
        F.max(F.when(~is_null, count)).alias("top_value_rows"),
    )
    schema_columns = rows.sparkSession.range(1).select(
        F.posexplode(F.lit(table.names)).alias("position", "column_name")
    )
    report = schema_columns.join(profile, "position", "left").drop("position").fillna(0)
    return prepend_literal_columns(report, table_name=table.name)


def detect_key_drift(lines: DataFrame, json_paths: DataFrame) -> DataFrame:
    """Report each top-level JSON key and value type, when it was seen and whether it is mapped."""
    entries = json_text.explode_top_level_keys(
        ensure_min_parallelism(lines, "line_id"), F.col("raw_line")
    )
    key_stats = entries.groupBy("json_key", "json_type").agg(
        F.count("*").alias("line_count"),
        F.min("delivered_at").alias("first_seen"),
        F.max("delivered_at").alias("last_seen"),
    )
    path_matches_key = F.col("json_path") == F.concat(
        F.lit("$['"), "json_key", F.lit("']")
    )
    return key_stats.join(
        json_paths.select("json_path").distinct(), path_matches_key, "left"
    ).select(*key_stats.columns, F.isnotnull("json_path").alias("mapped"))
