"""Song co-occurrence within sessions, and user similarity based on shared songs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.functions.events import is_play
from spinmart.operators.cooccurrence import top_similar_items
from spinmart.operators.set_similarity import find_similar_sets
from spinmart.reports.sessions import SESSION


def find_co_played_titles(events: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each title's `top_k` most similar titles, by Jaccard similarity of their sessions."""
    session_titles = events.filter(is_play(*SESSION, "song")).select(
        F.concat_ws("/", *SESSION).alias("basket"), F.col("song").alias("item")
    )
    return top_similar_items(session_titles, top_k).select(
        F.col("item").alias("song"),
        "place",
        F.col("partner").alias("other_song"),
        "together",
        "similarity",
    )


def find_similar_listeners(
    events: DataFrame, threshold: float = 0.5, min_titles: int = 10
) -> DataFrame:
    """Return all user pairs whose title sets have a Jaccard similarity of at least `threshold`."""
    user_titles = events.filter(is_play("userid", "song")).select(
        F.col("userid").alias("owner"), F.col("song").alias("item")
    )
    pairs = find_similar_sets(user_titles, threshold, min_titles)
    return pairs.toDF("user_a", "user_b", "shared_titles", "similarity")
