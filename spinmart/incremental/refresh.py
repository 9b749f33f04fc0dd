"""Daily refresh job that applies all incremental merges in a single commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.incremental import (
    backfill,
    daily_plays,
    dimensions,
    ledger,
    level_history,
)
from spinmart.operators.skew import lookup
from spinmart.plans import staging, star
from spinmart.sources.json_lines import JsonSources, read_lines, read_log_keys
from spinmart.sources.scratch import materialize
from spinmart.sources.warehouse import Snapshot, Transaction, Warehouse
from spinmart.tables import CORE_TABLES, LOAD_ERRORS, STAGING_EVENTS, STAGING_SONGS

MAINTAINED_TABLES = (*CORE_TABLES, daily_plays.DAILY_PLAYS, level_history.LEVEL_HISTORY)

_JOB = "refresh"


def prepare(changes: Transaction) -> None:
    """Sync the event ledger, daily summary and level history with the staged events.

    Processed staging folders are checkpointed, so only folders added since by another job are
    read. If a processed folder no longer exists, all three are rebuilt.
    """
    processed_folders = changes.progress(_JOB)
    staged_folders = changes.folders(STAGING_EVENTS)
    if processed_folders is None or not set(processed_folders) <= set(staged_folders):
        events = changes.read(STAGING_EVENTS)
        ledger.initialize_ledger(changes, events)
        daily_plays.initialize_summary(changes)
        level_history.start_history(changes, events)
    elif new_folders := set(staged_folders) - set(processed_folders):
        events = ledger.record_new_events(
            changes, changes.read_folders(STAGING_EVENTS, new_folders)
        )
        _update_summaries(changes, events)
    changes.note_progress(_JOB, staged_folders)


def is_prepared(snapshot: Snapshot) -> bool:
    return snapshot.progress(_JOB) is not None


@contextmanager
def keeping_summaries(changes: Transaction) -> Iterator[None]:
    """Sync the summaries before a block that rewrites staged events, and checkpoint after it.

    The block must keep the summaries consistent itself. This is a no-op until `prepare` has run.
    """
    if is_prepared(changes):
        prepare(changes)
    yield
    if is_prepared(changes):
        changes.note_progress(_JOB, changes.folders(STAGING_EVENTS))


def refresh(warehouse: Warehouse, new_events: DataFrame, new_songs: DataFrame) -> None:
    """Merge batches of events and songs into a fully loaded warehouse.

    New plays are matched against all staged song rows, including the new ones, as in a full load.
    Staging, the star tables and the summaries are updated atomically.
    """
    with warehouse.transaction() as changes:
        _merge(changes, new_events, new_songs)


def ingest(warehouse: Warehouse, sources: JsonSources, batch_date: date) -> None:
    """Refresh the warehouse from the JSON files for `batch_date`, quarantining invalid lines."""
    spark = warehouse.spark
    log_keys = read_log_keys(spark, sources.mapping)
    logs = materialize(
        staging.parse_logs(read_lines(spark, sources.logs), log_keys), "logs"
    )
    songs = materialize(staging.parse_songs(read_lines(spark, sources.songs)), "songs")

    def get_valid_rows(parsed: DataFrame) -> DataFrame:
        return parsed.filter(~staging.is_rejected()).withColumn(
            "batch_date", F.lit(batch_date)
        )

    with warehouse.transaction() as changes:
        changes.create(LOAD_ERRORS)
        join_keys = ["source", "file_path", "raw_line"]
        existing_errors = changes.read(LOAD_ERRORS).select(join_keys).distinct()
        changes.append(
            LOAD_ERRORS,
            lookup(
                staging.get_rejected_lines(logs, songs),
                existing_errors,
                join_keys,
                "left_anti",
            ),
        )
        _merge(changes, get_valid_rows(logs), get_valid_rows(songs))


def _merge(changes: Transaction, new_events: DataFrame, new_songs: DataFrame) -> None:
    prepare(changes)
    with keeping_summaries(changes):
        _ingest_songs(changes, new_songs)
        _ingest_events(changes, ledger.record_new_events(changes, new_events))


def _ingest_songs(changes: Transaction, songs: DataFrame) -> None:
    incoming = songs.select(STAGING_SONGS.names).distinct()
    song_ids = songs.select("song_id").distinct()
    staged = lookup(changes.read(STAGING_SONGS), song_ids, ["song_id"], "left_semi")
    changes.append(
        STAGING_SONGS, incoming.subtract(staged.select(incoming.columns).distinct())
    )
    dimensions.merge_songs(changes, songs)
    dimensions.merge_artists(changes, songs)
    backfill.backfill_songs(changes, songs)


def _ingest_events(changes: Transaction, events: DataFrame) -> None:
    changes.append(STAGING_EVENTS, events)
    dimensions.merge_users(changes, events)
    dimensions.extend_times(changes, events)
    star.INSERT_SONGPLAYS.write(changes, events, changes.read(STAGING_SONGS))
    _update_summaries(changes, events)


def _update_summaries(changes: Transaction, new_events: DataFrame) -> None:
    daily_plays.recompute_affected_days(changes, new_events)
    level_history.merge_history(changes, new_events)
