"""Capacity reports on concurrent playback load on the streaming service."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinmart.functions.clock import (
    HOUR_SECONDS,
    epoch_second,
    floor_div,
    timestamp_from_seconds,
)
from spinmart.functions.events import (
    has_valid_timestamp,
    is_play,
    valid_duration_seconds,
)
from spinmart.tables import EVENT_COLUMNS


def concurrency_deltas(plays: DataFrame, *extra_columns: str) -> DataFrame:
    """Emit a +1 and a -1 row of (hour, second, change) for each clock hour that a play overlaps.

    Plays are split at hour boundaries, so each hour starts from zero and can be summed
    independently. Plays without a valid duration are excluded.
    """
    start = epoch_second()
    end = epoch_second() + F.ceil("length")
    hour_start = F.col("hour") * HOUR_SECONDS
    hours = F.sequence(floor_div(start, HOUR_SECONDS), floor_div(end - 1, HOUR_SECONDS))
    deltas = F.array(
        F.struct(
            F.greatest(start, hour_start).alias("second"), F.lit(1).alias("change")
        ),
        F.struct(
            F.least(end, hour_start + HOUR_SECONDS).alias("second"),
            F.lit(-1).alias("change"),
        ),
    )
    return (
        plays.filter(valid_duration_seconds("length").isNotNull())
        .withColumn("hour", F.explode(hours))
        .select(*extra_columns, "hour", F.inline(deltas))
    )


def hourly_peaks(events: DataFrame) -> DataFrame:
    """Compute each hour's peak concurrency, when it was first reached, and total seconds played.

    Deltas are summed per second first, so each hourly window partition has at most 3,601 rows.
    """
    plays = (
        events.filter(is_play() & has_valid_timestamp())
        .select(EVENT_COLUMNS)
        .distinct()
    )
    hour_start = F.col("hour") * HOUR_SECONDS
    concurrency = (
        concurrency_deltas(plays)
        .groupBy("hour", "second")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "playing",
            F.sum("change").over(Window.partitionBy("hour").orderBy("second")),
        )
    )
    seconds_left = hour_start + HOUR_SECONDS - F.col("second")
    return (
        concurrency.groupBy("hour")
        .agg(
            F.max("playing").alias("peak_plays"),
            timestamp_from_seconds(
                F.max_by("second", F.struct("playing", seconds_left))
            ).alias("peak_at"),
            F.sum(F.col("change") * seconds_left).alias("play_seconds"),
        )
        .select(
            timestamp_from_seconds(hour_start).alias("hour_start"),
            "peak_plays",
            "peak_at",
            "play_seconds",
        )
    )
