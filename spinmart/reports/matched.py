"""Helpers for computing fact table metrics without building the fact table.

A play fans out to one fact row per song row with the same title. Reports therefore pre-aggregate
plays by title, then multiply by the number of matching song rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinmart.functions.events import is_complete_play, all_not_null


def matchable_plays(events: DataFrame) -> DataFrame:
    """Return plays eligible for the fact table that have a non-null `song`, renamed to `title`."""
    return events.filter(is_complete_play() & all_not_null("song")).withColumnRenamed(
        "song", "title"
    )


def count_songs_per_title(songs: DataFrame, *columns: str | Column) -> DataFrame:
    """Count song rows as `copies`, grouped by title and the given columns."""
    return songs.groupBy("title", *columns).agg(F.count("*").alias("copies"))


def fact_rows(play_count_col: str = "count") -> Column:
    """Compute the fact row count from play counts joined to `count_songs_per_title`."""
    return F.sum(F.col(play_count_col) * F.col("copies"))
