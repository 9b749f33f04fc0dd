"""Audit daily event batches and publish each one to the fact table atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.functions.events import is_incomplete_play
from spinmart.plans import star
from spinmart.sources.scratch import materialize
from spinmart.sources.warehouse import Snapshot, Transaction
from spinmart.tables import (
    BIGINT,
    BOOLEAN,
    DATE,
    FACT_SONGPLAY,
    STAGING_EVENTS,
    Table,
    required,
)

BATCH_AUDIT = Table(
    "batch_audit",
    (
        required("batch_date", DATE),
        required("event_count", BIGINT),
        required("null_times", BIGINT),
        required("bad_plays", BIGINT),
        required("published", BOOLEAN),
    ),
    key="batch_date",
)

WITHHELD_EVENTS = Table(
    "withheld_events",
    (*STAGING_EVENTS.columns, required("batch_date", DATE)),
    partition="batch_date",
)


def publish_batches(txn: Transaction, events: DataFrame, songs: DataFrame) -> None:
    """Publish batches with no missing required values, and withhold the others for repair.

    Already published batches are skipped. A withheld batch can be resubmitted once it is
    repaired, and then replaces its withheld copy.
    """
    txn.create(BATCH_AUDIT)
    previous_audit = txn.read(BATCH_AUDIT)
    audit = materialize(
        _audit_batches(events).join(
            previous_audit.filter("published"), "batch_date", "left_anti"
        ),
        "audit",
    )
    passed_by_date = dict(
        audit.select(F.col("batch_date").cast("string"), "published").collect()
    )

    def filter_batches(published: bool) -> DataFrame:
        batch_dates = [
            F.lit(day).cast(DATE)
            for day, passed in passed_by_date.items()
            if passed == published
        ]
        return events.filter(F.col("batch_date").isin(batch_dates))

    txn.append(FACT_SONGPLAY, star.songplays(filter_batches(published=True), songs))
    txn.overwrite(
        WITHHELD_EVENTS, filter_batches(published=False), partitions=passed_by_date
    )
    txn.overwrite(
        BATCH_AUDIT, previous_audit.join(audit, "batch_date", "left_anti").union(audit)
    )


def _audit_batches(events: DataFrame) -> DataFrame:
    counts = events.groupBy("batch_date").agg(
        F.count("*").alias("event_count"),
        F.count_if(F.isnull("ts")).alias("null_times"),
        F.count_if(is_incomplete_play()).alias("bad_plays"),
    )
    return counts.withColumn("published", F.col("null_times") + F.col("bad_plays") == 0)


def publication_report(snapshot: Snapshot) -> DataFrame:
    """Return each audited batch with its row count in the published fact table."""
    fact = snapshot.read(FACT_SONGPLAY, tracking=True)
    fact_counts = fact.groupBy("batch_date").agg(F.count("*").alias("fact_rows"))
    return (
        snapshot.read(BATCH_AUDIT)
        .join(fact_counts, "batch_date", "left")
        .fillna({"fact_rows": 0})
    )
