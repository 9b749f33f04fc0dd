"""Orchestrate the load as seven separately committed steps: reset, rebuild, append and resume."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.errors import TableNotFoundError
from spinmart.operators.frames import (
    nested_literal,
    prepend_literal_columns,
    union_by_name,
)
from spinmart.operators.skew import is_broadcastable
from spinmart.plans import staging, star
from spinmart.sources.json_lines import JsonSources, read_lines, read_log_keys
from spinmart.sources.scratch import noting_intermediates
from spinmart.sources.warehouse import Snapshot, Transaction, Warehouse
from spinmart.tables import (
    CORE_TABLES,
    DIMENSIONS,
    FACT_SONGPLAY,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    Table,
)

log = logging.getLogger(__name__)

_JOB = "load"


@dataclass(frozen=True)
class LoadStep:
    """The writes that populate one table."""

    table: Table
    write: Callable[[Transaction], None]


@dataclass(frozen=True)
class Rules:
    """Validation settings for a load.

    Attributes:
        strict: Fail a step on its first invalid line or event, instead of quarantining it.
        max_text_bytes: Reject lines with a text value longer than this many bytes.
    """

    strict: bool = False
    max_text_bytes: int | None = None


LENIENT_RULES = Rules()


def log_step(
    spark: SparkSession, logs_path: str, mapping_path: str, rules: Rules = LENIENT_RULES
) -> LoadStep:
    """Build the step that stages the activity logs, using the key mapping at `mapping_path`."""
    keys = read_log_keys(spark, mapping_path)
    parsed = staging.parse_logs(
        read_lines(spark, logs_path), keys, rules.max_text_bytes
    )
    return _staging_step(STAGING_EVENTS, parsed, rules)


def song_step(
    spark: SparkSession, songs: str, rules: Rules = LENIENT_RULES
) -> LoadStep:
    """Build the step that stages the song metadata at `songs`."""
    parsed = staging.parse_songs(read_lines(spark, songs), rules.max_text_bytes)
    return _staging_step(STAGING_SONGS, parsed, rules)


def _staging_step(table: Table, parsed: DataFrame, rules: Rules) -> LoadStep:
    return LoadStep(
        table, partial(staging.stage, table=table, parsed=parsed, strict=rules.strict)
    )


def json_steps(
    spark: SparkSession, sources: JsonSources, rules: Rules = LENIENT_RULES
) -> list[LoadStep]:
    """Build steps that stage both JSON sources, then load the star tables from all staged rows."""
    return [
        log_step(spark, sources.logs, sources.mapping, rules),
        song_step(spark, sources.songs, rules),
        *_steps_from_staging(rules.strict),
    ]


def catalogue_steps(
    spark: SparkSession, songs: str, rules: Rules = LENIENT_RULES
) -> list[LoadStep]:
    """Build steps that stage song metadata and load its two dimensions before streaming logs."""
    inserts = (star.INSERT_SONGS, star.INSERT_ARTISTS)
    return [song_step(spark, songs, rules), *_steps_from_staging(rules.strict, inserts)]


def typed_steps(
    events: DataFrame, songs: DataFrame, *, strict: bool = False
) -> list[LoadStep]:
    """Build steps that stage already typed rows, then load the star tables from all staged rows."""
    return [
        LoadStep(table, partial(Transaction.append, table=table, rows=df))
        for table, df in zip(STAGING_TABLES, (events, songs))
    ] + _steps_from_staging(strict)


def star_steps(
    events: DataFrame, songs: DataFrame, *, strict: bool = False
) -> list[LoadStep]:
    """Build steps that load the star tables from rows staged outside the warehouse."""
    return [
        LoadStep(
            insert.table,
            partial(insert.write, events=events, songs=songs, strict=strict),
        )
        for insert in star.INSERTS
    ]


class _ValidationCache:
    """Caches the validation result for the staged events across the steps of one load.

    The result is recomputed if staging changes between steps, or if its files were cleaned up.
    """

    def __init__(self) -> None:
        self._staged: list[str] | None = None
        self._folders: list[str] = []
        self._rows: DataFrame | None = None

    def rows(self, txn: Transaction, events: DataFrame) -> DataFrame:
        staging_folders = txn.folders(STAGING_EVENTS)
        if staging_folders != self._staged or not txn.hold(self._folders):
            intermediate_folders: list[str] = []
            with noting_intermediates(intermediate_folders):
                self._rows = star.validate_and_sample(events)
            self._staged, self._folders = staging_folders, intermediate_folders
        return self._rows


def _steps_from_staging(
    strict: bool, inserts: Sequence[star.StarInsert] = star.INSERTS
) -> list[LoadStep]:
    validation_cache = _ValidationCache()

    def write(insert: star.StarInsert, txn: Transaction) -> None:
        events = txn.read(STAGING_EVENTS, tracking=True)
        songs = txn.read(STAGING_SONGS)
        use_cache = insert.is_unfit and not is_broadcastable(events)
        validation_result = validation_cache.rows(txn, events) if use_cache else None
        insert.write(txn, events, songs, strict=strict, screened=validation_result)

    return [LoadStep(insert.table, partial(write, insert)) for insert in inserts]


def reset(warehouse: Warehouse) -> None:
    """Drop all tables, including derived ones, and recreate the core tables empty."""
    with warehouse.transaction() as txn:
        _reset_tables(txn)


def _reset_tables(txn: Transaction) -> None:
    for table in (*STAGING_TABLES, FACT_SONGPLAY, *DIMENSIONS):
        txn.drop(table.name)
    for name in txn.table_names:
        txn.drop(name)
    txn.forget_progress()
    txn.create(*CORE_TABLES)


def rebuild(
    warehouse: Warehouse,
    sources: JsonSources,
    rules: Rules = LENIENT_RULES,
    *,
    swap: bool = False,
) -> None:
    """Replace the warehouse contents with a full reload of the JSON sources.

    Args:
        swap: Commit atomically instead of step by step. Readers see the old tables until all new
            ones are complete, but an interrupted load cannot be resumed.
    """
    # Open the sources first, so that a mistyped path fails before any table is dropped.
    steps = json_steps(warehouse.spark, sources, rules)
    if swap:
        with warehouse.transaction() as txn:
            _reset_tables(txn)
            for step in steps:
                _run_step(step, txn, run_no=1)
    else:
        reset(warehouse)
        resume(warehouse, steps)


def append(warehouse: Warehouse, steps: Sequence[LoadStep]) -> None:
    """Run every step in append mode. Nothing is merged, so a rerun creates duplicate rows."""
    with warehouse.transaction() as txn:
        txn.create(*CORE_TABLES)
        txn.note_progress(_JOB, {})
    resume(warehouse, steps)


def resume(warehouse: Warehouse, steps: Sequence[LoadStep]) -> None:
    """Run the latest load's uncommitted steps. If one fails, earlier steps stay committed."""
    committed = committed_steps(warehouse.snapshot())
    run_no = max(committed.values(), default=0) + 1
    for step in steps:
        if step.table.name not in committed:
            with warehouse.transaction() as txn:
                _run_step(step, txn, run_no)


def _run_step(step: LoadStep, txn: Transaction, run_no: int) -> None:
    log.info("loading %s", step.table.name)
    step.write(txn)
    txn.note_progress(_JOB, committed_steps(txn) | {step.table.name: run_no})


def committed_steps(snapshot: Snapshot) -> dict[str, int]:
    """Map each table committed by the latest load to the number of the run that wrote it."""
    return snapshot.progress(_JOB, {})


def row_count(
    snapshot: Snapshot, table: Table, output_col: str = "row_count"
) -> DataFrame:
    return snapshot.count(table).toDF(output_col)


def describe_tables(snapshot: Snapshot) -> DataFrame:
    """Return one row per column of each stored table, along with the table's row count."""

    def describe_columns(table: Table) -> DataFrame:
        columns = [
            {
                "column_no": column_no,
                "column_name": column.name,
                "data_type": column.dataType.simpleString(),
                "required": not column.nullable,
            }
            for column_no, column in enumerate(table.columns, start=1)
        ]
        columns_array = nested_literal(
            columns,
            "array<struct<column_no int, column_name string, data_type string, required boolean>>",
        )
        description = row_count(snapshot, table).select(
            F.inline(columns_array), "row_count"
        )
        return prepend_literal_columns(description, table_name=table.name)

    if not snapshot.table_names:
        raise TableNotFoundError(f"no tables in {snapshot.root}")
    return union_by_name(
        describe_columns(snapshot.definition(name)) for name in snapshot.table_names
    )
