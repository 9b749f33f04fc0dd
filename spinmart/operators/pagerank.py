"""Weighted PageRank, iterated until every score is within a guaranteed error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.operators.pinned import pinned
from spinmart.operators.skew import SaltedRows, lookup
from spinmart.sources.scratch import materialize

_STEPS_PER_CHECK = 6


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the `score` of each `node`, given one row per (source, target, weight) edge.

    The random walk always teleports from dangling nodes. Scores sum to 1, and each is within the
    relative `tolerance` of its converged value.
    """
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("total")
    )
    # Encode nodes as integer IDs, since every iteration sorts and shuffles them.
    indexed_nodes = materialize(
        nodes.join(out_weights, "node", "left").withColumn(
            "id", F.monotonically_increasing_id()
        ),
        "nodes",
    )
    sources = indexed_nodes.withColumnRenamed("node", "source")
    targets = indexed_nodes.select(
        F.col("node").alias("target"), F.col("id").alias("target_id")
    )
    indexed_edges = lookup(
        lookup(edges, sources, ["source"]), targets, ["target"], skewed_like=edges
    )
    damped_weight = (damping * F.col("weight") / F.col("total")).alias("share")
    # Null-weight self-loops keep nodes without incoming edges in every iteration's result.
    self_loops = indexed_nodes.select(
        "id", F.col("id").alias("target_id"), F.lit(None).alias("share")
    )
    graph = materialize(
        indexed_edges.select("id", "target_id", damped_weight).union(self_loops),
        "graph",
    )

    with pinned(graph, "id", value_bytes=16) as by_source:
        scores = _iterate_until_converged(
            by_source, _initial_scores(indexed_nodes, damping), 1 - damping, tolerance
        )
    return indexed_nodes.join(scores, "id").select("node", "score")


def _initial_scores(indexed_nodes: DataFrame, damping: float) -> DataFrame:
    """Initialize scores from weighted out-degree, which converges faster than uniform scores."""
    out_degree = F.coalesce("total", F.lit(0))
    mean_degree = indexed_nodes.agg(F.avg(out_degree)).first()[0] or 1.0
    return indexed_nodes.select(
        "id", (1 - damping + damping * out_degree / mean_degree).alias("score")
    )


def _iterate_until_converged(
    graph: SaltedRows, scores: DataFrame, teleport: float, tolerance: float
) -> DataFrame:
    """Propagate scores along the edges until they converge.

    A node's score minus its inflow is its implied teleport mass, which is equal for all nodes at
    convergence. Scores are monotonic in these masses, so the ratio of the largest to the smallest
    bounds the relative error of every score.
    """
    implied_teleport = F.col("before") - F.col("inflow")
    while True:
        for _ in range(_STEPS_PER_CHECK - 1):
            scores = _propagate_scores(graph, scores).select(
                "id", (F.col("inflow") + teleport).alias("score")
            )
        state = materialize(_propagate_scores(graph, scores), "scores")
        min_teleport, max_teleport, teleport, total = state.agg(
            F.min(implied_teleport),
            F.max(implied_teleport),
            F.avg(implied_teleport),
            F.sum("before"),
        ).first()
        scores = state.select("id", (F.col("inflow") + F.lit(teleport)).alias("score"))
        if total is None or max_teleport <= min_teleport * (1 + tolerance):
            return scores.withColumn("score", F.col("score") / F.lit(total))


def _propagate_scores(graph: SaltedRows, scores: DataFrame) -> DataFrame:
    """Return each node's summed incoming contributions (`inflow`) and previous score (`before`)."""
    return (
        graph.join(scores)
        .groupBy(F.col("target_id").alias("id"))
        .agg(
            F.coalesce(F.sum(F.col("score") * F.col("share")), F.lit(0.0)).alias(
                "inflow"
            ),
            F.max(F.when(F.isnull("share"), F.col("score"))).alias("before"),
        )
    )
