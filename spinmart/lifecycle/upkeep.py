"""The auxiliary tables that jobs may write, and their compaction."""

from __future__ import annotations

from collections import Counter

from spinmart.incremental.daily_plays import DAILY_PLAYS
from spinmart.incremental.ledger import EVENT_LEDGER
from spinmart.incremental.level_history import LEVEL_HISTORY, LEVEL_OBSERVATIONS
from spinmart.incremental.refresh import keeping_summaries
from spinmart.plans.publish import WITHHELD_EVENTS
from spinmart.quality.delivery import DISTINCT_EVENTS
from spinmart.reports.wide import SONGPLAY_WIDE
from spinmart.sources.warehouse import Warehouse, partition_of
from spinmart.streaming.sessions import LISTENING_SESSIONS
from spinmart.tables import LOAD_ERRORS, QUARANTINED_EVENTS, STAGING_TABLES

AUXILIARY_TABLES = (
    *STAGING_TABLES,
    LOAD_ERRORS,
    QUARANTINED_EVENTS,
    WITHHELD_EVENTS,
    DISTINCT_EVENTS,
    EVENT_LEDGER,
    DAILY_PLAYS,
    LEVEL_OBSERVATIONS,
    LEVEL_HISTORY,
    LISTENING_SESSIONS,
    SONGPLAY_WIDE,
)


def compact_auxiliary_tables(warehouse: Warehouse) -> None:
    """Compact partitions that appends have split across folders, in tables outside the star schema."""
    for table in filter(warehouse.snapshot().exists, AUXILIARY_TABLES):
        with warehouse.transaction() as changes, keeping_summaries(changes):
            folder_counts = Counter(map(partition_of, changes.folders(table)))
            if fragmented := {
                partition for partition, count in folder_counts.items() if count > 1
            }:
                rows = changes.read(table, tracking=True, partitions=fragmented)
                changes.overwrite(table, rows, fragmented)
