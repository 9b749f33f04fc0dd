"""SCD Type 2 history of each user's subscription level (free or paid).

Periods alone are not enough to merge a late-arriving event: when it splits a period, the old level
resumes at the next event, which the period does not record. The (user, time, level) observations
are therefore stored alongside the history, partitioned by week. That next event is either in the
late event's week or is the user's first in a later week. Each user's first observation per week is
also copied to a dedicated partition, so a merge does not need to scan any other week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinmart.functions import clock
from spinmart.functions.events import has_valid_timestamp, all_not_null
from spinmart.operators.frames import union_by_name
from spinmart.operators.sequences import with_neighbour
from spinmart.operators.skew import lookup
from spinmart.sources.scratch import materialize
from spinmart.sources.warehouse import Transaction, affected_partitions
from spinmart.tables import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    TEXT,
    Table,
    date_partition_expr,
    optional,
    required,
)

_FIRST_OBSERVATIONS = "firsts"

LEVEL_OBSERVATIONS = Table(
    "level_sightings",
    (required("user_id", BIGINT), required("ts", BIGINT), required("level", TEXT)),
    partition=f"if(opens_week, '{_FIRST_OBSERVATIONS}', string({date_partition_expr('week')}))",
    tracking=(optional("week", DATE), optional("opens_week", BOOLEAN)),
)

LEVEL_HISTORY = Table(
    "user_level_history",
    (
        required("user_id", BIGINT),
        required("version", INT),
        required("level", TEXT),
        required("valid_from_ms", BIGINT),
        optional("valid_to_ms", BIGINT),
        required("is_current", BOOLEAN),
    ),
    sort_key=("user_id", "version"),
    revised_by="user_id",
)


def build_level_periods(events: DataFrame) -> DataFrame:
    """Return the level history rows derived from `events` without writing to the warehouse."""
    observations = _extract_observations(events)
    return _periods(_deduplicate_observations(observations), skewed_like=observations)


def start_history(changes: Transaction, staged_events: DataFrame) -> None:
    """Initialize the level history from the events of the full load."""
    observations = materialize(
        _deduplicate_observations(_extract_observations(staged_events)), "sightings"
    )
    boundary_candidates = materialize(
        _find_boundary_candidates(observations), "openers"
    )
    changes.overwrite(
        LEVEL_OBSERVATIONS, _to_storage_rows(observations, boundary_candidates)
    )
    changes.overwrite(LEVEL_HISTORY, _periods(boundary_candidates))


def merge_history(changes: Transaction, events: DataFrame) -> None:
    """Update the history of each user in `events`, starting at their earliest new event."""
    incoming = materialize(
        _deduplicate_observations(_extract_observations(events)), "sightings"
    )
    affected_users = incoming.groupBy("user_id").agg(F.min("ts").alias("since"))
    history = changes.read(LEVEL_HISTORY)

    period_starts = lookup(history, affected_users, ["user_id"], "left_semi").select(
        "user_id", F.col("valid_from_ms").alias("ts"), "level"
    )

    def read_affected(partitions: set[str]) -> DataFrame:
        stored = changes.read(LEVEL_OBSERVATIONS, partitions=partitions)
        matched = lookup(stored, affected_users, ["user_id"], "inner")
        return matched.filter(F.col("ts") >= F.col("since")).drop("since")

    weeks = affected_partitions(
        LEVEL_OBSERVATIONS, _with_week_columns(incoming, opens_week=False)
    )
    existing = read_affected(weeks)
    first_per_week = _first_observation_per_week(read_affected({_FIRST_OBSERVATIONS}))
    observations = _deduplicate_observations(
        union_by_name([period_starts, existing, first_per_week, incoming])
    )
    changes.revise(LEVEL_HISTORY, _periods(materialize(observations, "evidence")))
    new_observations = incoming.join(existing, LEVEL_OBSERVATIONS.names, "left_anti")
    changes.append(LEVEL_OBSERVATIONS, _to_storage_rows(new_observations))


def _event_week() -> Column:
    return clock.week_start(F.when(has_valid_timestamp(), clock.event_date()))


def _with_week_columns(sightings: DataFrame, opens_week: bool) -> DataFrame:
    return sightings.withColumns(
        {"week": _event_week(), "opens_week": F.lit(opens_week)}
    )


def _first_observation_per_week(sightings: DataFrame) -> DataFrame:
    first = F.min(F.struct("ts", "level")).alias("first")
    return (
        sightings.groupBy("user_id", _event_week())
        .agg(first)
        .select("user_id", "first.*")
    )


def _to_storage_rows(
    sightings: DataFrame, boundary_candidates: DataFrame | None = None
) -> DataFrame:
    first_per_week = _first_observation_per_week(
        sightings if boundary_candidates is None else boundary_candidates
    )
    return _with_week_columns(sightings, False).union(
        _with_week_columns(first_per_week, True)
    )


def _extract_observations(events: DataFrame) -> DataFrame:
    valid_events = events.filter(all_not_null("userid", "ts", "level"))
    return valid_events.select(F.col("userid").alias("user_id"), "ts", "level")


def _deduplicate_observations(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("user_id", "ts").agg(F.min("level").alias("level"))


def _find_boundary_candidates(sightings: DataFrame) -> DataFrame:
    """Return observations that may start a period or week: the first per hour and level changes.

    With one observation per user and timestamp, an hourly window fits in one task even for the
    most active user.
    """
    hour = clock.floor_div(clock.epoch_second(), clock.HOUR_SECONDS)
    previous_level = F.lag("level").over(
        Window.partitionBy("user_id", _event_week(), hour).orderBy("ts")
    )
    flagged = sightings.withColumn("repeats", F.col("level").eqNullSafe(previous_level))
    return flagged.filter(~F.col("repeats")).drop("repeats")


def _periods(sightings: DataFrame, skewed_like: DataFrame | None = None) -> DataFrame:
    """Build validity periods from observations deduplicated by user and timestamp."""
    window_keys = (["user_id"], ["ts"])
    period_starts = materialize(
        with_neighbour(
            sightings, *window_keys, "previous", ["level"], skewed_like=skewed_like
        )
        .filter(~F.col("level").eqNullSafe(F.col("previous.level")))
        .select(sightings.columns),
        "period-starts",
    )
    return with_neighbour(period_starts, *window_keys, "next", ["ts"]).select(
        "user_id",
        F.col("position").alias("version"),
        "level",
        F.col("ts").alias("valid_from_ms"),
        F.col("next.ts").alias("valid_to_ms"),
        F.isnull("next").alias("is_current"),
    )
