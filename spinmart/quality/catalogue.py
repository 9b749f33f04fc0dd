"""Diagnostics for the join between plays and the song catalogue, and its effect on the fact table.

Both sides are aggregated by title before joining, so neither heavily played nor heavily duplicated
titles increase the size of these jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinmart.functions import clock
from spinmart.functions.events import is_complete_play, is_play, all_not_null
from spinmart.functions.text import fold
from spinmart.operators.skew import lookup
from spinmart.sources.scratch import materialize


def reconcile(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Reconcile daily plays with fact rows, counting quarantined, unmatched and matched plays."""
    plays_per_title = (
        events.filter(is_play())
        .groupBy(
            clock.event_date().alias("play_date"),
            F.col("song").alias("title"),
            is_complete_play().alias("complete"),
        )
        .agg(F.count("*").alias("title_plays"))
    )
    songs_per_title = songs.groupBy("title").agg(F.count("*").alias("song_rows"))
    match_count = F.coalesce("song_rows", F.lit(0))
    is_complete = F.col("complete")

    def sum_plays(condition: Column, rows_per_play: Column | int = 1) -> Column:
        return F.sum(
            F.when(condition, F.col("title_plays") * rows_per_play).otherwise(0)
        )

    return (
        plays_per_title.join(songs_per_title, "title", "left")
        .groupBy("play_date")
        .agg(
            F.sum("title_plays").alias("plays"),
            sum_plays(~is_complete).alias("set_aside"),
            sum_plays(is_complete & (match_count == 0)).alias("unmatched"),
            sum_plays(is_complete & (match_count == 1)).alias("matched_once"),
            sum_plays(is_complete & (match_count > 1)).alias("matched_many"),
            sum_plays(is_complete, F.greatest(match_count, F.lit(1))).alias(
                "fact_rows"
            ),
        )
    )


def shared_titles(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Find titles shared by multiple song rows and count the extra fact rows each one causes."""
    duplicate_titles = (
        songs.groupBy("title")
        .agg(
            F.count("*").alias("song_rows"),
            F.count_distinct("song_id").alias("song_ids"),
            F.count_distinct("artist_id").alias("artist_ids"),
        )
        .filter(F.col("song_rows") > 1)
    )
    plays_per_title = (
        events.filter(is_complete_play())
        .groupBy(F.col("song").alias("title"))
        .agg(F.count("*").alias("plays"))
    )
    return (
        duplicate_titles.join(plays_per_title, "title", "left")
        .fillna({"plays": 0})
        .withColumn("extra_fact_rows", F.col("plays") * (F.col("song_rows") - 1))
    )


def find_misattributed_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Find artists credited with plays that name another artist, and count those fact rows.

    The fact table joins on title only, so a cover or an unrelated song with the same title is also
    credited with the original's plays. Artist names are compared ignoring case and whitespace.
    """
    plays = events.filter(is_complete_play() & all_not_null("song", "artist"))
    plays_per_title_artist = materialize(
        plays.groupBy(
            F.col("song").alias("title"), fold("artist").alias("name")
        ).count(),
        "named",
    )
    plays_per_title = plays_per_title_artist.groupBy("title").agg(
        F.sum("count").alias("plays")
    )
    song_counts = songs.groupBy(
        "title", fold("artist_name").alias("name"), "artist_id"
    ).agg(F.count("*").alias("copies"))
    played_songs = lookup(
        song_counts, plays_per_title, ["title"], "inner", skewed_like=songs
    )
    other_artist_plays = F.col("plays") - F.coalesce("count", F.lit(0))
    return (
        lookup(
            played_songs,
            plays_per_title_artist,
            ["title", "name"],
            skewed_like=song_counts,
        )
        .groupBy("artist_id")
        .agg(
            F.sum(F.col("copies") * F.col("plays")).alias("fact_rows"),
            F.sum(F.col("copies") * other_artist_plays).alias("borrowed_rows"),
        )
        .filter(F.col("borrowed_rows") > 0)
    )


def missing_titles(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Find played titles missing from the catalogue, flagging case or whitespace variants."""
    plays = events.filter(is_play("song")).withColumnRenamed("song", "title")
    title_stats = plays.groupBy("title").agg(
        F.count("*").alias("plays"),
        F.count_distinct("userid").alias("listeners"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    catalogue_titles = songs.select("title").distinct()
    unmatched = lookup(
        title_stats, catalogue_titles, ["title"], "left_anti", skewed_like=plays
    )
    normalized_titles = songs.select(
        fold("title").alias("folded"), F.lit(True).alias("is_variant")
    )
    flagged = lookup(
        unmatched.withColumn("folded", fold("title")),
        normalized_titles.distinct(),
        ["folded"],
    )
    return flagged.drop("folded").fillna({"is_variant": False})


def find_conflicting_artists(songs: DataFrame) -> DataFrame:
    """Find artists whose song rows have conflicting names, locations or coordinates."""
    versions = songs.groupBy(
        "artist_id",
        "artist_name",
        "artist_location",
        "artist_latitude",
        "artist_longitude",
    ).count()

    def count_distinct_values(*columns: str) -> Column:
        # Wrap the columns in a struct so that null counts as a distinct value.
        return F.count_distinct(F.struct(*columns))

    return (
        versions.groupBy("artist_id")
        .agg(
            F.sum("count").alias("song_rows"),
            F.count("*").alias("versions"),
            count_distinct_values("artist_name").alias("names"),
            count_distinct_values("artist_location").alias("locations"),
            count_distinct_values("artist_latitude", "artist_longitude").alias(
                "positions"
            ),
        )
        .filter(F.col("versions") > 1)
    )
