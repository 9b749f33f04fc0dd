"""Cluster artist ids that likely refer to the same artist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.operators.components import connected_components
from spinmart.operators.skew import lookup


def cluster_artist_ids(songs: DataFrame) -> DataFrame:
    """Cluster artist ids that share a name, directly or transitively.

    Names are lowercased and trimmed before comparison. The cluster id is its smallest artist id.
    """
    artist_names = (
        songs.select("artist_id", F.trim(F.lower("artist_name")).alias("name"))
        .filter(F.col("name") != "")
        .distinct()
    )
    # Linking each id to the smallest id with the same name connects them with one edge per row.
    min_ids = artist_names.groupBy("name").agg(F.min("artist_id").alias("first_id"))
    components = connected_components(
        lookup(artist_names, min_ids, ["name"], "inner").drop("name")
    )

    sizes = components.groupBy("root").agg((F.count("*") + 1).alias("size"))
    members = lookup(components, sizes, ["root"], "inner").unionByName(
        sizes.withColumn("node", F.col("root"))
    )
    return (
        songs.select("artist_id")
        .distinct()
        .join(members.withColumnRenamed("node", "artist_id"), "artist_id", "left")
        .select(
            "artist_id",
            F.coalesce("root", "artist_id").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )
