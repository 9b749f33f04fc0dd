"""Discovery jobs that run on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinmart.discovery import affinity
from spinmart.sources.dataset import Dataset


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar titles for each title, based on session co-occurrence.

    Titles are ranked by the Jaccard similarity of their sessions, which prevents popular songs from
    dominating every ranking. A pair must share at least two sessions.
    """
    return affinity.find_co_played_titles(Dataset(spark, data_dir).events)


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of users with ten or more titles each and a Jaccard similarity of at least 0.5.

    Useful for friend suggestions or duplicate account detection. The search is exact, with no
    false negatives.
    """
    return affinity.find_similar_listeners(Dataset(spark, data_dir).events)
