"""Micro-batch jobs that wrap the batch load steps, so batch and streaming share the same logic."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from spinmart.incremental import dimensions
from spinmart.plans import staging, star
from spinmart.sources.json_lines import number_lines
from spinmart.sources.warehouse import Transaction
from spinmart.streaming.catalogue import Catalogue
from spinmart.streaming.runner import BatchJob
from spinmart.tables import CORE_TABLES, STAGING_EVENTS, STAGING_SONGS


def stage_log_lines(key_mapping: Mapping[str, str]) -> BatchJob:
    """Return a job that stages log lines, quarantining invalid ones without failing the stream."""

    def process_batch(txn: Transaction, lines: DataFrame) -> None:
        staging.stage(
            txn, STAGING_EVENTS, staging.parse_logs(number_lines(lines), key_mapping)
        )

    return process_batch


def append_songplays(songs: DataFrame, catalogue: Catalogue) -> BatchJob:
    """Return a job that matches plays against static `songs` and appends them to the fact table."""

    def process_batch(txn: Transaction, events: DataFrame) -> None:
        star.INSERT_SONGPLAYS.write(txn, events, catalogue.songs_of(events, songs))

    return process_batch


def load_log_lines(key_mapping: Mapping[str, str], catalogue: Catalogue) -> BatchJob:
    """Return a job that loads log lines into the staging, user, time and fact tables.

    All four are committed atomically, so readers never see a play whose user or time is missing.
    Plays are matched against the songs already staged when their batch starts.
    """

    def process_batch(txn: Transaction, lines: DataFrame) -> None:
        txn.create(*CORE_TABLES)
        stage_log_lines(key_mapping)(txn, lines)
        events = txn.read_added(STAGING_EVENTS)
        dimensions.merge_users(txn, events)
        dimensions.extend_times(txn, events)
        songs = txn.read(STAGING_SONGS)
        version = txn.folders(STAGING_SONGS)
        star.INSERT_SONGPLAYS.write(
            txn, events, catalogue.songs_of(events, songs, version)
        )

    return process_batch
