"""Rankings of the most played songs and artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinmart.functions import clock
from spinmart.functions.events import is_paid
from spinmart.operators.ranking import first_per_key, top_per_key
from spinmart.operators.skew import skew_join, lookup
from spinmart.reports.matched import fact_rows, count_songs_per_title, matchable_plays
from spinmart.sources.scratch import materialize


def top_songs(events: DataFrame, songs: DataFrame, size: int = 100) -> DataFrame:
    """Return the top `size` songs by fact row count.

    The ranking needs only play counts per title. The expensive distinct listener count is
    computed only for the top songs.
    """
    plays = matchable_plays(events)
    plays_per_title = plays.groupBy("title").agg(
        F.count("*").alias("count"), F.count_if(is_paid()).alias("paid")
    )
    sort_order = [F.desc("plays"), "song_id"]
    ranked_songs = materialize(
        lookup(songs.select("title", "song_id"), plays_per_title, ["title"], "inner")
        .groupBy("song_id")
        .agg(F.sum("count").alias("plays"), F.sum("paid").alias("paid_plays"))
        .orderBy(*sort_order)
        .limit(size)
        .withColumn("place", F.row_number().over(Window.orderBy(*sort_order))),
        "top-songs",
    )
    song_metadata = songs.select("song_id", "title", "artist_id")
    top_song_details = materialize(
        lookup(song_metadata, ranked_songs, ["song_id"], "inner").distinct(),
        "top-names",
    )
    listener_counts = (
        skew_join(
            plays.select("title", "userid"),
            top_song_details.select("title", "song_id"),
            ["title"],
        )
        .groupBy("song_id")
        .agg(F.count_distinct("userid").alias("listeners"))
    )
    return (
        first_per_key(top_song_details, ["song_id"], ["title", "artist_id"])
        .join(listener_counts, "song_id")
        .select(
            "place", "song_id", "title", "artist_id", "plays", "listeners", "paid_plays"
        )
    )


def weekly_chart(events: DataFrame, songs: DataFrame, size: int = 20) -> DataFrame:
    """Rank each week's top songs by listeners, with the previous week's rank and weeks on chart."""
    plays = matchable_plays(events)
    week_start = clock.week_start(clock.event_date()).alias("week_start")
    per_listener = plays.groupBy(week_start, "title", "userid").count()
    per_song = (
        skew_join(
            per_listener,
            count_songs_per_title(songs, "song_id"),
            ["title"],
            skewed_like=plays,
        )
        .groupBy("week_start", "song_id")
        .agg(F.count_distinct("userid").alias("listeners"), fact_rows().alias("plays"))
    )
    sort_order = [F.desc("listeners"), F.desc("plays"), "song_id"]
    song_window = Window.partitionBy("song_id").orderBy("week_start")
    charted_last_week = (
        F.datediff("week_start", F.lag("week_start").over(song_window)) == 7
    )
    return top_per_key(per_song, ["week_start"], sort_order, size).select(
        "week_start",
        "place",
        "song_id",
        "listeners",
        "plays",
        F.when(charted_last_week, F.lag("place").over(song_window)).alias(
            "previous_place"
        ),
        F.row_number().over(song_window).alias("weeks_on_chart"),
    )


def rank_artists_by_location(
    events: DataFrame, songs: DataFrame, size: int = 3
) -> DataFrame:
    """Return the most played artists in each location.

    `lift` is the artist's share of plays in that location divided by their share in all locations.
    """
    plays = matchable_plays(events).filter(F.col("location") != "")
    title_counts = plays.groupBy("location", "title").count()
    artist_counts = materialize(
        skew_join(
            title_counts,
            count_songs_per_title(songs, "artist_id"),
            ["title"],
            skewed_like=plays,
        )
        .groupBy("location", "artist_id")
        .agg(fact_rows().alias("plays")),
        "local-plays",
    )
    top_artists = top_per_key(
        artist_counts, ["location"], [F.desc("plays"), "artist_id"], size
    )
    artist_totals = artist_counts.groupBy("artist_id").agg(
        F.sum("plays").alias("artist_plays")
    )
    location_totals = artist_counts.groupBy("location").agg(
        F.sum("plays").alias("location_plays")
    )
    local_share = F.col("plays") / F.col("location_plays")
    overall_share = F.col("artist_plays") / artist_counts.agg(F.sum("plays")).scalar()
    return (
        lookup(top_artists, artist_totals, ["artist_id"], "inner")
        .join(location_totals, "location")
        .select(
            "location",
            "place",
            "artist_id",
            "plays",
            local_share.alias("local_share"),
            (local_share / overall_share).alias("lift"),
        )
    )
