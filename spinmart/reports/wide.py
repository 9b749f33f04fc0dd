"""The fact table denormalized with its dimensions, for analysts who want a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.functions import clock
from spinmart.functions.events import is_complete_play
from spinmart.operators.ranking import first_per_key, nulls_last
from spinmart.operators.skew import skew_join, lookup
from spinmart.plans import star
from spinmart.sources.scratch import materialize
from spinmart.sources.warehouse import Snapshot
from spinmart.tables import (
    BIGINT,
    DIM_TIME,
    DIM_USER,
    DOUBLE,
    FACT_SONGPLAY,
    INT,
    TEXT,
    TIMESTAMP,
    Table,
    optional,
    required,
)

SONGPLAY_WIDE = Table(
    "songplay_wide",
    (
        required("start_time", TIMESTAMP),
        required("hour", INT),
        required("weekday", INT),
        required("user_id", BIGINT),
        optional("level", TEXT),
        optional("session_id", BIGINT),
        optional("gender", TEXT),
        optional("current_level", TEXT),
        optional("song_id", TEXT),
        optional("artist_id", TEXT),
        optional("title", TEXT),
        optional("song_year", INT),
        optional("duration", DOUBLE),
        optional("artist_name", TEXT),
    ),
)


def wide_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return exactly one row per fact row, with time, user, song and artist attributes.

    Song and artist attributes are pre-joined to the catalogue and time fields are derived inline,
    so the plays go through two joins instead of five.
    """
    deduplicated_songs = first_per_key(
        star.songs(songs), ["song_id"], nulls_last("title", "year", "duration")
    ).select("song_id", "title", F.col("year").alias("song_year"), "duration")
    artists = star.artists(songs).select(
        "artist_id", F.col("name").alias("artist_name")
    )
    song_keys = songs.select(F.col("title").alias("song"), "song_id", "artist_id")
    with_songs = lookup(song_keys, deduplicated_songs, ["song_id"])
    with_artists = lookup(with_songs, artists, ["artist_id"], skewed_like=song_keys)
    catalogue = materialize(with_artists, "catalogue")

    users = star.users(events).select(
        "user_id", "gender", F.col("level").alias("current_level")
    )
    plays = events.filter(is_complete_play()).select(
        clock.event_time().alias("start_time"),
        F.col("userid").alias("user_id"),
        "level",
        F.col("sessionid").alias("session_id"),
        "song",
    )
    with_users = lookup(plays, materialize(users, "users"), ["user_id"])
    wide = skew_join(with_users, catalogue, ["song"], "left", skewed_like=plays)
    return star.with_calendar_fields(wide).select(SONGPLAY_WIDE.names)


def plays_with_user_and_time(snapshot: Snapshot) -> DataFrame:
    """Return the stored fact rows with the user's current level and the play's week and weekday."""
    fact = snapshot.read(FACT_SONGPLAY)
    users = snapshot.read(DIM_USER).select(
        "user_id", F.col("level").alias("current_level")
    )
    times = snapshot.read(DIM_TIME).select("start_time", "week", "weekday")
    joined = lookup(
        lookup(fact, users, ["user_id"]), times, ["start_time"], skewed_like=fact
    )
    return joined.select(*fact.columns, "current_level", "week", "weekday")
