"""Load corrected versions of rejected lines, each exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.lifecycle.removal import remove_rows
from spinmart.operators.frames import union_by_name
from spinmart.operators.ranking import first_per_key
from spinmart.plans import staging
from spinmart.sources.scratch import materialize
from spinmart.sources.warehouse import Transaction
from spinmart.tables import (
    BIGINT,
    LOAD_ERRORS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TEXT,
    Table,
    required,
)

REPAIRED_LINES = Table(
    "repaired_lines",
    (
        required("source", TEXT),
        required("line_id", BIGINT),
        required("repair_id", BIGINT),
    ),
)


def reload_repairs(
    changes: Transaction,
    log_repairs: DataFrame,
    song_repairs: DataFrame,
    log_keys: Mapping[str, str],
) -> None:
    """Stage the first valid repair for each rejected line, clear its error and record the repair.

    Repairs are validated like any other line. Blank, invalid and subsequent repairs are ignored,
    as are repairs for lines with no load error, so the job is idempotent.
    """
    changes.create(LOAD_ERRORS)
    sources = [
        (
            "logs",
            STAGING_EVENTS,
            log_repairs,
            lambda lines: staging.parse_logs(lines, log_keys),
        ),
        ("songs", STAGING_SONGS, song_repairs, staging.parse_songs),
    ]
    applied = []
    for source, table, repairs, parse in sources:
        errors = changes.read(LOAD_ERRORS).filter(F.col("source") == source)
        repaired = materialize(
            _select_first_valid_repairs(errors, repairs, parse), "repaired-lines"
        )
        changes.append(table, repaired)
        applied.append(repaired.select(REPAIRED_LINES.names))
    changes.append(REPAIRED_LINES, union_by_name(applied))
    remove_rows(changes, LOAD_ERRORS, union_by_name(applied).drop("repair_id"))


def _select_first_valid_repairs(
    errors: DataFrame, repairs: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    # Deduplicate identical submissions for a line so that each is parsed only once.
    first_submission = F.min(F.struct("submitted_at", "repair_id")).alias("turn")
    rejected = errors.groupBy("line_id").agg(F.min("file_path").alias("file_path"))
    candidates = (
        repairs.groupBy("line_id", "raw_line")
        .agg(first_submission)
        .join(rejected, "line_id")
    )
    # The parser passes `line_id` through unchanged, so pack the sort key (`turn`) into it.
    candidates = materialize(
        candidates.withColumn("line_id", F.struct("line_id", "turn")), "offers"
    )
    valid_repairs = (
        materialize(parse(candidates), "parsed-offers")
        .filter(~staging.is_rejected())
        .withColumns(
            {"turn": F.col("line_id.turn"), "line_id": F.col("line_id.line_id")}
        )
    )
    earliest_repairs = first_per_key(valid_repairs, ["line_id"], ["turn"])
    return earliest_repairs.withColumn("repair_id", F.col("turn.repair_id"))
