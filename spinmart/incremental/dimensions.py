"""Upsert new events and songs into the dimension tables without rereading old input.

Each stored row tracks its recency, so a merge selects the latest of the existing and incoming
rows. Only keys in the batch are shuffled, and only changed rows are written, as a revision.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.functions import clock
from spinmart.functions.events import batch_date, has_valid_timestamp
from spinmart.operators.ranking import first_per_key, nulls_last
from spinmart.plans import star
from spinmart.sources.scratch import materialize
from spinmart.sources.warehouse import Transaction, affected_partitions
from spinmart.tables import DIM_ARTIST, DIM_SONG, DIM_TIME, DIM_USER, Table

_MERGE_SONGS_JOB = "merge_songs"


def merge_users(changes: Transaction, events: DataFrame) -> None:
    """Upsert users from events. A late event never overwrites values from a newer one."""
    _merge(changes, DIM_USER, star.user_versions(events), star.latest_users)


def merge_songs(changes: Transaction, songs: DataFrame) -> None:
    """Upsert songs, keeping one row per song id from the latest batch that contains it.

    A full load leaves duplicate ids, so the first merge after one deduplicates the whole table.
    """
    changes.create(DIM_SONG)
    select_latest = _latest_batch_selector(DIM_SONG)
    incoming = songs.select(*DIM_SONG.names, batch_date(songs).alias("last_batch"))

    def get_base_folders() -> list[str]:
        return [
            f for f in changes.folders(DIM_SONG) if f not in changes.revisions(DIM_SONG)
        ]

    if changes.progress(_MERGE_SONGS_JOB) == get_base_folders():
        _merge(changes, DIM_SONG, incoming, select_latest)
    else:
        changes.overwrite(
            DIM_SONG,
            select_latest(changes.read(DIM_SONG, tracking=True).union(incoming)),
        )
    changes.note_progress(_MERGE_SONGS_JOB, get_base_folders())


def merge_artists(changes: Transaction, songs: DataFrame) -> None:
    """Upsert artists, keeping one row per id from the latest batch with a song by that artist."""
    incoming = star.artist_versions(songs, batch_date(songs).alias("last_batch"))
    _merge(changes, DIM_ARTIST, incoming, _latest_batch_selector(DIM_ARTIST))


def _latest_batch_selector(table: Table) -> Callable[[DataFrame], DataFrame]:
    order = [F.desc_nulls_last("last_batch"), *nulls_last(*table.names[1:])]
    return lambda versions: first_per_key(versions, [table.key], order)


def _merge(
    changes: Transaction,
    table: Table,
    incoming: DataFrame,
    select_latest: Callable[[DataFrame], DataFrame],
) -> None:
    changes.create(table)
    upserts = select_latest(incoming)
    if changes.folders(table):
        upserts = materialize(upserts, "arrivals")
        existing = changes.read(table, tracking=True).join(
            upserts, table.key, "left_semi"
        )
        existing = materialize(existing, "rivals")
        upserts = select_latest(existing.unionByName(upserts)).subtract(existing)
    changes.revise(table, upserts)


def extend_times(changes: Transaction, events: DataFrame) -> None:
    """Append missing timestamps to the time dimension, each with its earliest batch date.

    Only the month partitions covered by the events are read.
    """
    changes.create(DIM_TIME)
    timestamps = (
        events.filter(has_valid_timestamp())
        .groupBy(clock.event_time().alias("start_time"))
        .agg(F.min(batch_date(events)).alias("first_batch"))
    )
    if changes.folders(DIM_TIME):
        timestamps = materialize(timestamps, "seconds")
        existing = changes.read(
            DIM_TIME, partitions=affected_partitions(DIM_TIME, timestamps)
        )
        timestamps = timestamps.join(existing, "start_time", "left_anti")
    changes.append(DIM_TIME, star.with_calendar_fields(timestamps))


def with_merge_outcome(table: Table, before: DataFrame, after: DataFrame) -> DataFrame:
    """Mark each row of a merged dimension as inserted, updated or kept."""
    values = F.struct(*table.names[1:])
    previous = before.select(table.key, values.alias("old"))
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(F.col("old") == values, "kept")
        .otherwise("updated")
    )
    return (
        after.join(previous, table.key, "left")
        .withColumn("outcome", outcome)
        .drop("old")
    )
