"""Backfill song and artist ids on stored plays when song metadata arrives late."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.operators.skew import skew_join, lookup
from spinmart.sources.scratch import materialize
from spinmart.sources.warehouse import Transaction, partition_of
from spinmart.tables import FACT_SONGPLAY, UNMATCHED

TITLE_BUCKETS = 16

# Bucket rewritten rows by title so that later backfills rewrite only the affected buckets.
_BUCKETED_FACT_SONGPLAY = replace(
    FACT_SONGPLAY,
    partition=f"concat('{UNMATCHED}-', pmod(hash(unmatched_title), {TITLE_BUCKETS}))",
)
_MATCH_COLUMNS = ("songplay_id", "song_id", "artist_id", "resolved_on")


def backfill_songs(changes: Transaction, new_songs: DataFrame) -> None:
    """Resolve each originally unmatched play to one row per new (song, artist) with its title.

    Resolved rows get new ids, the song's first arrival date as `resolved_on`, and the play's
    original id as `replaces_id`. They retain their title so that later songs can still match, and
    daily runs give the same result as a single pass. All other rows keep their ids, and only
    folders that contain a matching title are rewritten.
    """
    join_keys = ["unmatched_title"]
    incoming = new_songs.groupBy(
        F.col("title").alias(*join_keys), "song_id", "artist_id"
    )
    incoming = materialize(
        incoming.agg(F.min("batch_date").alias("resolved_on")), "new-songs"
    )
    titles = incoming.select(join_keys).distinct()
    unmatched_folders = [
        f
        for f in changes.folders(_BUCKETED_FACT_SONGPLAY)
        if partition_of(f).startswith(UNMATCHED)
    ]
    affected = lookup(
        changes.read_located(_BUCKETED_FACT_SONGPLAY, unmatched_folders),
        titles,
        join_keys,
        "left_semi",
    )
    affected = materialize(affected, "resolved-plays")
    folders = changes.folders_of(_BUCKETED_FACT_SONGPLAY, affected)
    if not folders:
        return

    affected = affected.drop("folder").withColumn(
        "replaces_id", F.nvl("replaces_id", "songplay_id")
    )
    plays = affected.drop(*_MATCH_COLUMNS).distinct()
    resolved = (
        skew_join(plays, incoming, join_keys, skewed_like=affected)
        .unionByName(affected.filter(F.isnotnull("song_id")), allowMissingColumns=True)
        .groupBy(*plays.columns, "song_id", "artist_id")
        .agg(
            F.min("songplay_id").alias("songplay_id"),
            F.min("resolved_on").alias("resolved_on"),
        )
    )
    unaffected = lookup(
        changes.read_folders(_BUCKETED_FACT_SONGPLAY, folders),
        titles,
        join_keys,
        "left_anti",
    )
    changes.replace_folders(
        _BUCKETED_FACT_SONGPLAY, folders, unaffected.unionByName(resolved)
    )
