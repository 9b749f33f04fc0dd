"""Listening metrics by artist, time of week and release decade."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinmart.functions import clock
from spinmart.functions.events import is_complete_play, is_paid, valid_duration_seconds
from spinmart.operators.skew import skew_join, lookup
from spinmart.reports.matched import fact_rows, count_songs_per_title, matchable_plays


def artist_audience(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute audience metrics for every catalogue artist, including those with no plays.

    A returning listener is one who played the artist on more than one day.
    """
    plays = matchable_plays(events)
    title_user_stats = plays.groupBy("title", "userid").agg(
        F.count("*").alias("count"),
        F.count_if(is_paid()).alias("paid"),
        F.min(clock.epoch_day()).alias("first_day"),
        F.max(clock.epoch_day()).alias("last_day"),
    )
    audience_stats = (
        skew_join(
            title_user_stats,
            count_songs_per_title(songs, "artist_id"),
            ["title"],
            skewed_like=plays,
        )
        .groupBy("artist_id", "userid")
        .agg(
            fact_rows().alias("rows"),
            fact_rows("paid").alias("paid_rows"),
            (F.min("first_day") < F.max("last_day")).alias("returned"),
        )
        .groupBy("artist_id")
        .agg(
            F.sum("rows").alias("plays"),
            F.count("*").alias("listeners"),
            F.count_if("returned").alias("returning_listeners"),
            (F.sum("paid_rows") / F.sum("rows")).alias("paid_share"),
        )
    )
    played_titles = plays.select("title", F.lit(True).alias("heard")).distinct()
    song_counts = (
        lookup(songs.select("title", "artist_id", "song_id"), played_titles, ["title"])
        .groupBy("artist_id", "song_id")
        .agg(F.max("heard").alias("heard"))
        .groupBy("artist_id")
        .agg(F.count("*").alias("songs"), F.count("heard").alias("songs_played"))
    )
    count_columns = [
        "songs",
        "plays",
        "songs_played",
        "listeners",
        "returning_listeners",
    ]
    return (
        song_counts.join(audience_stats, "artist_id", "left")
        .fillna(0, count_columns)
        .select("artist_id", *count_columns, "paid_share")
    )


def time_cube(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Count fact rows and listeners by weekday, hour and level, with all subtotals.

    `rolled_up` is the grouping ID, a bitmask of the rolled-up columns: 4 weekday, 2 hour, 1 level.
    """
    group_columns = ("weekday", "hour", "level")
    plays = events.filter(is_complete_play()).select(
        clock.weekday(clock.event_date()).alias("weekday"),
        F.hour(clock.event_time()).alias("hour"),
        "level",
        "userid",
        F.col("song").alias("title"),
    )
    # The cube expands its input eightfold, so pre-aggregate to one row per listener and group.
    per_listener = (
        lookup(plays, count_songs_per_title(songs), ["title"])
        .groupBy(*group_columns, "userid")
        .agg(
            F.sum(F.coalesce("copies", F.lit(1))).alias("rows"),
            F.sum(F.coalesce("copies", F.lit(0))).alias("matched_rows"),
        )
    )
    return (
        per_listener.cube(*group_columns)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("rows").alias("plays"),
            F.sum("matched_rows").alias("matched_plays"),
            F.count_distinct("userid").alias("listeners"),
        )
        .select("rolled_up", *group_columns, "plays", "matched_plays", "listeners")
    )


def release_decades(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute monthly listening metrics by song release decade. Decade 0 means unknown."""
    group_columns = ["month_start", "decade"]
    plays = matchable_plays(events).withColumn(
        "month_start", F.trunc(clock.event_date(), "month")
    )
    year = F.col("year")
    songs_with_decade = songs.select(
        "title",
        "song_id",
        F.when(year > 0, year - year % 10).otherwise(0).alias("decade"),
        F.coalesce(valid_duration_seconds("duration"), F.lit(0.0)).alias("seconds"),
    )
    play_stats = (
        lookup(
            songs_with_decade,
            plays.groupBy("title", "month_start").count(),
            ["title"],
            "inner",
        )
        .groupBy(*group_columns)
        .agg(
            F.sum("count").alias("plays"),
            F.count_distinct("song_id").alias("songs"),
            (F.sum(F.col("count") * F.col("seconds")) / clock.HOUR_SECONDS).alias(
                "song_hours"
            ),
        )
    )
    title_listeners = plays.select("title", "month_start", "userid").distinct()
    listener_counts = (
        skew_join(
            title_listeners,
            songs_with_decade.select("title", "decade").distinct(),
            ["title"],
            skewed_like=plays,
        )
        .groupBy(*group_columns)
        .agg(F.count_distinct("userid").alias("listeners"))
    )
    month_share = F.col("plays") / F.sum("plays").over(
        Window.partitionBy("month_start")
    )
    return play_stats.join(listener_counts, group_columns).select(
        *group_columns,
        "plays",
        "songs",
        "listeners",
        "song_hours",
        month_share.alias("month_share"),
    )
