"""Entry points that run the matching jobs on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinmart.matching import artists, titles
from spinmart.sources.dataset import Dataset


def resolve_plays_to_one_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each play to its most likely song by title, artist and duration.

    Unlike the fact table, the result has exactly one row per play, so it is safe to count for
    payouts. `match_kind` indicates how closely the play matched.
    """
    data = Dataset(spark, data_dir)
    return titles.resolve_plays(data.events, data.songs)


def fuzzy_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match played titles to catalogue songs by the same artist within an edit distance of 2.

    The results are suggestions for catalogue maintainers and include the number of plays that each
    would recover.
    """
    data = Dataset(spark, data_dir)
    return titles.suggest_titles(data.events, data.songs)


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artist ids by shared name.

    An artist often has several ids, which splits their play counts. An id with no shared name forms
    a singleton cluster.
    """
    return artists.cluster_artist_ids(Dataset(spark, data_dir).songs)
