"""Ingest each event exactly once, even though events have no id and may be redelivered.

A ledger stores a SHA-256 digest of every event seen, partitioned by event date. Duplicates share
a timestamp, so a batch only needs to be checked against the date partitions it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.functions import clock
from spinmart.functions.events import batch_date, is_play
from spinmart.sources.scratch import materialize
from spinmart.sources.warehouse import Transaction, affected_partitions
from spinmart.tables import (
    BIGINT,
    BINARY,
    BOOLEAN,
    DATE,
    EVENT_COLUMNS,
    Table,
    date_partition_expr,
    optional,
    required,
)

EVENT_LEDGER = Table(
    "event_ledger",
    (
        required("digest", BINARY),
        optional("event_date", DATE),
        optional("is_play", BOOLEAN),
        optional("userid", BIGINT),
    ),
    key="digest",
    partition=date_partition_expr("event_date"),
)


def _with_ledger_columns(events: DataFrame) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0; the two are equal but would serialize differently.
    event = F.struct(*EVENT_COLUMNS).withField("length", F.col("length") + 0.0)
    return events.withColumns(
        {
            "digest": F.unhex(F.sha2(F.to_json(event), 256)),
            "event_date": clock.event_date(),
            "is_play": is_play(),
        }
    )


def initialize_ledger(changes: Transaction, staged_events: DataFrame) -> None:
    """Initialize the ledger with the events from the full load.

    Digests do not compress, so a single shuffle is used to both deduplicate and partition by date.
    Each date is salted into one bucket per core.
    """
    salt = F.pmod(F.xxhash64("digest"), changes.spark.sparkContext.defaultParallelism)
    entries = _with_ledger_columns(staged_events).select(
        *EVENT_LEDGER.names, salt.alias("slice")
    )
    entries = entries.repartition("event_date", "slice").distinct()
    changes.create(EVENT_LEDGER)
    changes.replace_folders(
        EVENT_LEDGER, changes.folders(EVENT_LEDGER), entries, placed=True
    )


def record_new_events(changes: Transaction, events: DataFrame) -> DataFrame:
    """Record and return previously unseen events, deduplicated, with their earliest batch_date."""
    days = affected_partitions(EVENT_LEDGER, _with_ledger_columns(events))
    existing = changes.read(EVENT_LEDGER, partitions=days)
    incoming = events.select(*EVENT_COLUMNS, batch_date(events).alias("batch_date"))
    # The join co-locates duplicate events, so deduplicating them needs no second shuffle.
    unseen = _with_ledger_columns(incoming).join(existing, "digest", "left_anti")
    grouped = unseen.groupBy(unseen.drop("batch_date").columns)
    new_events = materialize(
        grouped.agg(F.min("batch_date").alias("batch_date")), "new-events"
    )
    changes.append(EVENT_LEDGER, new_events)
    return new_events.select(incoming.columns)
