"""Match plays to songs, handling duplicate titles, spelling variants and typos."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.functions.events import is_play, all_not_null
from spinmart.functions.text import fold
from spinmart.operators.edit_distance import join_by_edit_distance
from spinmart.operators.nearest import join_nearest
from spinmart.operators.ranking import first_per_key
from spinmart.operators.skew import lookup
from spinmart.sources.scratch import materialize

# The event columns that identify a played track.
_TRACK_KEY = ("song", "artist", "length")


def resolve_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Match each play to at most one song.

    Candidates are matched on title, ignoring case and whitespace, then ranked by artist match
    and by how close their duration is to the play's length. Tracks are deduplicated first, so
    each is resolved once regardless of its play count.
    """
    plays = events.filter(is_play()).select(
        F.col("userid").alias("user_id"), "ts", F.struct(*_TRACK_KEY).alias("track")
    )
    tracks = events.filter(is_play("song")).select(*_TRACK_KEY).distinct()
    resolved_tracks = materialize(_resolve_tracks(tracks, songs), "resolved-tracks")
    return lookup(plays, resolved_tracks, ["track"]).select(
        "user_id",
        "ts",
        "track.song",
        "song_id",
        "artist_id",
        F.coalesce("match_kind", F.lit("none")).alias("match_kind"),
    )


def _resolve_tracks(tracks: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the matched song and `match_kind` for each track whose title is in the catalogue.

    Tracks match on title and artist where possible, and fall back to title only. Each song is
    therefore exploded into two candidates, with and without its artist in the join key.
    """
    catalogue = songs.select(
        fold("title").alias("title"),
        fold("artist_name").alias("by"),
        F.col("duration").alias("length"),
        F.struct("song_id", "artist_id").alias("pick"),
    )
    artist_titles = catalogue.select(
        "title", "by", F.lit("title_artist").alias("match_kind")
    ).distinct()
    normalized = tracks.withColumns({"title": fold("song"), "by": fold("artist")})
    probes = lookup(materialize(normalized, "tracks"), artist_titles, ["title", "by"])
    probes = probes.fillna({"match_kind": "title"})
    candidates = catalogue.withColumn(
        "match_kind", F.explode(F.lit(["title_artist", "title"]))
    )

    artist_key = F.when(F.col("match_kind") == "title", "").otherwise(F.col("by"))
    join_keys = ["title", "by", "match_kind"]
    resolved = join_nearest(
        probes.withColumn("by", artist_key),
        candidates.withColumn("by", artist_key),
        join_keys,
        "length",
        "pick",
    )
    track = F.struct(*_TRACK_KEY).alias("track")
    return resolved.filter(all_not_null("pick")).select(track, "pick.*", "match_kind")


def suggest_titles(
    events: DataFrame, songs: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest title by the same artist for each played title not in the catalogue.

    Suggestions must be within `max_edits` edits. Artists and titles are compared in lower case.
    """
    plays = events.filter(is_play("artist", "song"))
    play_counts = plays.groupBy("artist", "song").agg(F.count("*").alias("plays"))
    known_titles = songs.select(F.col("title").alias("song")).distinct()
    unmatched = materialize(
        lookup(play_counts, known_titles, ["song"], "left_anti", skewed_like=plays),
        "unknown-titles",
    ).withColumns({"credited": F.lower("artist"), "typed": F.lower("song")})
    catalogue = (
        songs.groupBy(F.lower("artist_name").alias("credited"), "title")
        .agg(F.min("song_id").alias("song_id"))
        .withColumn("listed", F.lower("title"))
    )
    matches = join_by_edit_distance(
        unmatched, catalogue, ["credited"], "typed", "listed", max_edits
    )
    best_matches = first_per_key(
        matches, ["artist", "song"], ["distance", "song_id", "title"]
    )
    return best_matches.select(
        "artist", "song", "song_id", "title", "distance", "plays"
    )
