"""Sessionization of each user's plays, using a 30-minute inactivity gap."""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinmart.functions.clock import DAY_MS, floor_div
from spinmart.functions.events import is_paid, is_play
from spinmart.operators.frames import cached
from spinmart.sources.warehouse import Transaction
from spinmart.tables import BIGINT, Table, required

SESSION_GAP_MS = 30 * 60 * 1000


def _epoch_day_sql(millis_expr: str) -> str:
    """Return SQL for the epoch day of a timestamp, clamped between 1969-01-01 and 2100-01-01."""
    return f"least(greatest(({millis_expr}) DIV {DAY_MS}, -365), 47482)"


# Partition values encode the first and last epoch day of their sessions. This allows pruning to
# the stored sessions that a new play could affect, regardless of session length.
LISTENING_SESSIONS = Table(
    "listening_sessions",
    tuple(
        required(name, BIGINT)
        for name in ("user_id", "first_ts", "last_ts", "plays", "paid_plays")
    ),
    partition=f"concat({_epoch_day_sql('first_ts')}, '_', {_epoch_day_sql('last_ts')})",
)


def merge_plays(changes: Transaction, events: DataFrame) -> None:
    """Create, extend and merge stored sessions from new plays, however late they arrive."""
    changes.create(LISTENING_SESSIONS)
    with cached(_build_partial_sessions(events)) as partial_sessions:
        partitions = _candidate_partitions(
            changes.partitions(LISTENING_SESSIONS), partial_sessions
        )
        stored_sessions = changes.read(LISTENING_SESSIONS, partitions=partitions)
        changes.overwrite(
            LISTENING_SESSIONS,
            _merge_sessions(partial_sessions.unionByName(stored_sessions)),
            partitions,
        )


def _build_partial_sessions(events: DataFrame) -> DataFrame:
    """Pre-aggregate each user's plays into 30-minute tumbling windows.

    Plays in the same window always share a session. This caps each user at 48 rows per day,
    regardless of their play count.
    """
    return (
        events.filter(is_play("userid", "ts"))
        .groupBy(
            F.col("userid").alias("user_id"),
            floor_div(F.col("ts"), SESSION_GAP_MS).alias("period"),
        )
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("plays"),
            F.count_if(is_paid()).alias("paid_plays"),
        )
        .drop("period")
    )


def _candidate_partitions(
    partitions: set[str], partial_sessions: DataFrame
) -> set[str]:
    """Return the partitions whose day range is within the session gap of a new play."""
    if not partitions:
        return partitions
    days_expr = f"sequence({_epoch_day_sql(f'first_ts - {SESSION_GAP_MS}')}, {_epoch_day_sql(f'last_ts + {SESSION_GAP_MS}')})"
    days = sorted(
        day
        for (day,) in partial_sessions.select(F.explode(F.expr(days_expr)))
        .distinct()
        .collect()
    )

    def overlaps_affected_days(partition: str) -> bool:
        first_day, last_day = map(int, partition.split("_"))
        return bisect_left(days, first_day) < bisect_left(days, last_day + 1)

    return set(filter(overlaps_affected_days, partitions))


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("first_ts")
    prev_end_ts = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "after_pause", F.col("first_ts") - prev_end_ts > SESSION_GAP_MS
        )
        .withColumn("session", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("plays").alias("plays"),
            F.sum("paid_plays").alias("paid_plays"),
        )
    )
