"""Connected components by star contraction (Kiveris et al., 2014).

Each iteration roughly halves every path, so long paths converge quickly, and the edge count
never grows. A node's neighbours are only aggregated to their minimum, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.operators.skew import lookup
from spinmart.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to the `root` (smallest node) of its component.

    Root nodes have no row of their own in the result.
    """
    endpoints = edges.columns
    links = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    links = materialize(
        links.filter(F.col("node") != F.col("root")).distinct(), "links"
    )
    while not _is_star_forest(links):
        links = materialize(_merge_roots(_compress_paths(links), like=links), "links")
    return links


def _min_root_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _compress_paths(links: DataFrame) -> DataFrame:
    """Replace each link's root with that root's own smallest root, if it has one."""
    joined = lookup(
        links, _min_root_per_node(links).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _merge_roots(links: DataFrame, like: DataFrame) -> DataFrame:
    """Link each node, and any other roots it has, to its smallest root."""
    joined = lookup(
        links, _min_root_per_node(links), ["node"], "inner", skewed_like=like
    )
    child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(child.alias("node"), F.col("lowest").alias("root")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every linked node has exactly one root and is not itself a root."""
    endpoints = links.selectExpr("stack(2, node, 1, root, 0) AS (member, as_node)")
    degrees = endpoints.groupBy("member").agg(
        F.max("as_node").alias("as_node"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("as_node") == 1) & (F.col("n") > 1)).isEmpty()
