"""Load JSON lines into the two typed staging tables.

Every line is skipped (blank), accepted or rejected. Rejected lines go to `load_errors` with their
raw text and reason. In strict mode a single rejected line fails the load, and nothing is stored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from spinmart.errors import LoadRejectedError
from spinmart.functions import json_text
from spinmart.operators.frames import union_by_name, ensure_min_parallelism
from spinmart.operators.skew import lookup
from spinmart.sources import files
from spinmart.sources.scratch import materialize
from spinmart.sources.warehouse import Transaction
from spinmart.tables import LOAD_ERRORS, STAGING_EVENTS, STAGING_SONGS, TEXT, Table


def parse_logs(
    lines: DataFrame, keys: Mapping[str, str], max_text_bytes: int | None = None
) -> DataFrame:
    """Parse activity log lines into typed columns, using `keys` to map columns to JSON keys."""
    return _parse_lines(lines, "logs", STAGING_EVENTS, keys, max_text_bytes)


def parse_songs(lines: DataFrame, max_text_bytes: int | None = None) -> DataFrame:
    """Parse song metadata lines into typed columns, each from the JSON key of the same name."""
    keys = {name: name for name in STAGING_SONGS.names}
    return _parse_lines(lines, "songs", STAGING_SONGS, keys, max_text_bytes)


def _parse_lines(
    lines: DataFrame,
    source: str,
    table: Table,
    keys: Mapping[str, str],
    max_text_bytes: int | None,
) -> DataFrame:
    """Return one row per non-blank line, with the columns of both `table` and `load_errors`.

    `reason` is null for an accepted line. Otherwise it is the first match among unread_file,
    malformed, bad_value, missing_required and too_long, and `column_name` is the first invalid
    column.
    """
    json_keys = sorted(set(keys.values()))
    raw_line = F.col("raw_line")
    text_keys = [
        keys[c.name] for c in table.columns if c.dataType == TEXT and c.name in keys
    ]
    values = json_text.extract_exact_values(raw_line, json_keys, text_keys)
    # explode() stops predicate pushdown from duplicating the expression, so lines are parsed once.
    extracted = (
        ensure_min_parallelism(lines, "line_id")
        .filter(raw_line.isNull() | ~json_text.is_blank(raw_line))
        .select(
            "line_id",
            "file_path",
            "raw_line",
            F.explode(F.array(values)).alias("found"),
        )
    )

    def build_text_expr(column: StructField) -> str:
        if column.name not in keys:
            return "string(NULL)"
        field_name = f"v{json_keys.index(keys[column.name])}"
        if column.dataType == TEXT:
            return f"found.{field_name}"
        return f"trim(found.{field_name})"

    numeric_fields = [column for column in table.columns if column.dataType != TEXT]
    typed = (
        extracted.selectExpr(
            "*",
            *(
                f"{build_text_expr(column)} AS {column.name}"
                for column in table.columns
            ),
        )
        .withColumn("given", F.struct(*(column.name for column in numeric_fields)))
        .withColumns(
            {c.name: json_text.to_number(c.name, c.dataType) for c in numeric_fields}
        )
        .withColumn("fault", _first_validation_error(table, max_text_bytes))
    )
    return typed.select(
        F.lit(source).alias("source"),
        "line_id",
        "file_path",
        *table.names,
        "fault.reason",
        "fault.column_name",
        F.when(F.col("fault").isNotNull(), F.nvl(raw_line, F.lit(""))).alias(
            "raw_line"
        ),
    )


def _first_validation_error(table: Table, max_text_bytes: int | None) -> Column:
    text_cols = [column.name for column in table.columns if column.dataType == TEXT]
    numeric_cols = [name for name in table.names if name not in text_cols]
    checks = [
        (f"given.{name} <> '' AND {name} IS NULL", "bad_value", name)
        for name in numeric_cols
    ]
    checks += [
        (f"{name} IS NULL", "missing_required", name) for name in table.required_names
    ]
    if max_text_bytes is not None:
        checks += [
            (f"octet_length({name}) > {max_text_bytes}", "too_long", name)
            for name in text_cols
        ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN ('{reason}', '{name}')"
        for condition, reason, name in checks
    )
    line_error = "(if(raw_line IS NULL, 'unread_file', 'malformed'), NULL)"
    first_error = F.expr(
        f"CASE WHEN found IS NULL THEN {line_error} {when_clauses} END"
    )
    return first_error.cast("struct<reason: string, column_name: string>")


def is_rejected() -> Column:
    return F.col("reason").isNotNull()


def get_rejected_lines(*parsed: DataFrame) -> DataFrame:
    """Return the rejected lines from the parsed sources, using the `load_errors` schema."""
    return union_by_name(
        lines.filter(is_rejected()).select(LOAD_ERRORS.names) for lines in parsed
    )


def stage(
    changes: Transaction, table: Table, parsed: DataFrame, *, strict: bool = False
) -> None:
    """Append accepted lines to a staging table and rejected ones to `load_errors`, in one pass.

    Raises:
        LoadRejectedError: In strict mode, if any line is rejected.
    """
    changes.create(LOAD_ERRORS)
    prior_folder_count = len(changes.folders(LOAD_ERRORS))
    target_table = F.when(is_rejected(), LOAD_ERRORS.name).otherwise(table.name)
    changes.append_split(parsed, target_table, (table, LOAD_ERRORS))
    if strict and (
        new_error_folders := changes.folders(LOAD_ERRORS)[prior_folder_count:]
    ):
        first_error = (
            changes.read_folders(LOAD_ERRORS, new_error_folders)
            .drop("raw_line")
            .first()
        )
        files.remove_owned_folder(changes.spark, changes.written[-1])
        column_detail = (
            f" in column {first_error.column_name}" if first_error.column_name else ""
        )
        raise LoadRejectedError(
            f"{table.name}: {first_error.reason}{column_detail}, {first_error.file_path}"
        )


def stage_valid_files(
    changes: Transaction, lines: DataFrame, keys: Mapping[str, str]
) -> DataFrame:
    """Stage only the log files with no rejected lines, and return the status of each file."""
    parsed = materialize(parse_logs(lines, keys), "parsed-logs")
    rejected_lines = get_rejected_lines(parsed)
    file_errors = rejected_lines.groupBy("file_path").agg(
        F.count("*").alias("bad_lines"), F.min("line_id").alias("first_bad_line")
    )
    changes.append(
        STAGING_EVENTS, lookup(parsed, file_errors, ["file_path"], "left_anti")
    )
    changes.append(LOAD_ERRORS, rejected_lines)

    line_counts = lines.groupBy("file_path").agg(F.count("*").alias("line_count"))
    return (
        line_counts.join(file_errors, "file_path", "left")
        .fillna({"bad_lines": 0})
        .withColumn(
            "status", F.when(F.col("bad_lines") == 0, "loaded").otherwise("refused")
        )
    )
