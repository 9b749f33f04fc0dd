"""The most played titles over a sliding 24-hour event-time window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.functions import clock
from spinmart.functions.events import has_valid_timestamp, is_play
from spinmart.operators.frames import cached
from spinmart.operators.ranking import top_per_key
from spinmart.sources.warehouse import Transaction, affected_partitions
from spinmart.tables import (
    BIGINT,
    TEXT,
    TIMESTAMP,
    Table,
    date_partition_expr,
    required,
)

WINDOW_SECONDS = clock.DAY_SECONDS
SLIDE_SECONDS = 6 * clock.HOUR_SECONDS

WINDOW_PLAYS = Table(
    "window_plays",
    (
        required("window_start", TIMESTAMP),
        required("song", TEXT),
        required("plays", BIGINT),
    ),
    partition=date_partition_expr("date(window_start)"),
)


def count_plays(changes: Transaction, events: DataFrame) -> None:
    """Add new plays to the per-window counts, overwriting only the affected date partitions."""
    slide = clock.floor_div(clock.epoch_second(), SLIDE_SECONDS).alias("slide")
    plays = events.filter(is_play("song") & has_valid_timestamp())
    # Pre-aggregate per slide interval so that counts, not raw plays, are exploded into windows.
    with cached(plays.groupBy(slide, "song").count()) as slide_counts:
        new_counts = _explode_windows(slide_counts)
        changes.create(WINDOW_PLAYS)
        partitions = affected_partitions(WINDOW_PLAYS, new_counts)
        totals = (
            new_counts.unionByName(changes.read(WINDOW_PLAYS, partitions=partitions))
            .groupBy("window_start", "song")
            .agg(F.sum("plays").alias("plays"))
        )
        changes.overwrite(WINDOW_PLAYS, totals, partitions=partitions)


def _explode_windows(slide_counts: DataFrame) -> DataFrame:
    windows = F.sequence(
        F.col("slide") - (WINDOW_SECONDS // SLIDE_SECONDS - 1), F.col("slide")
    )
    return slide_counts.withColumn("slide", F.explode(windows)).select(
        clock.timestamp_from_seconds(F.col("slide") * SLIDE_SECONDS).alias(
            "window_start"
        ),
        "song",
        F.col("count").alias("plays"),
    )


def top_titles_per_window(window_plays: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most played titles in each window."""
    top_titles = top_per_key(
        window_plays, ["window_start"], [F.desc("plays"), "song"], top_n
    )
    return top_titles.select("window_start", "place", "song", "plays")
