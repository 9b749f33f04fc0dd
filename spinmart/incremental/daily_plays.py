"""Daily play and listener counts, recomputed when late events arrive for a day already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.functions import clock
from spinmart.functions.events import is_play, all_not_null
from spinmart.incremental.ledger import EVENT_LEDGER
from spinmart.sources.warehouse import Transaction, affected_partitions
from spinmart.tables import BIGINT, DATE, Table, date_partition_expr, required

DAILY_PLAYS = Table(
    "daily_plays",
    (
        required("play_date", DATE),
        required("plays", BIGINT),
        required("listeners", BIGINT),
    ),
    key="play_date",
    partition=date_partition_expr("play_date"),
)


def initialize_summary(changes: Transaction) -> None:
    """Build the summary for all days in the event ledger."""
    changes.overwrite(DAILY_PLAYS, _aggregate_daily_plays(changes.read(EVENT_LEDGER)))


def recompute_affected_days(changes: Transaction, events: DataFrame) -> None:
    """Recompute and overwrite only the days with plays just added to or removed from the ledger."""
    plays = events.filter(is_play("ts")).withColumn("play_date", clock.event_date())
    days = affected_partitions(DAILY_PLAYS, plays)
    changes.overwrite(
        DAILY_PLAYS,
        _aggregate_daily_plays(changes.read(EVENT_LEDGER, partitions=days)),
        days,
    )


def _aggregate_daily_plays(entries: DataFrame) -> DataFrame:
    return (
        entries.filter(F.col("is_play") & all_not_null("event_date"))
        .groupBy(F.col("event_date").alias("play_date"))
        .agg(F.count("*").alias("plays"), F.count_distinct("userid").alias("listeners"))
    )
