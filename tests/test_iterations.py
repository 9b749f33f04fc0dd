"""Test that large-graph iterations shuffle values, not edges, and match default-plan results."""

from __future__ import annotations

import random

import numpy as np
import pytest

from spinmart.operators import pagerank
from spinmart.sources.scratch import materialize
from tests.support import NO_BROADCAST_CONF, get_physical_plan, settings, table


@pytest.fixture(scope="module")
def links(spark):
    """Build a random skewed graph in which node 0 has enough edges to require salting."""
    rng = random.Random(4)
    pairs = {(rng.randrange(900), rng.randrange(900)) for _ in range(1_500)}
    pairs |= {pair for node in range(1, 900) for pair in ((0, node), (node, 0))}
    weighted_edges = [(*pair, rng.randint(1, 5)) for pair in sorted(pairs)]
    return materialize(
        table(spark, "row int, column int, weight bigint", weighted_edges), "links"
    )


def capture_materialized_plans(monkeypatch, module, target_label: str) -> list[str]:
    """Patch `module.materialize` to record physical plans for `target_label` in the returned list."""
    plans = []

    def materialize_spy(df, label):
        if label == target_label:
            plans.append(get_physical_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return plans


def test_pagerank_iterations_do_not_shuffle_edges(spark, links, monkeypatch):
    graph = links.selectExpr("row AS node").distinct(), links.toDF(
        "source", "target", "weight"
    )
    baseline_scores = dict(pagerank.pagerank(*graph, damping=0.3).collect())
    plans = capture_materialized_plans(monkeypatch, pagerank, "scores")
    with settings(spark, NO_BROADCAST_CONF):
        no_broadcast_scores = dict(pagerank.pagerank(*graph, damping=0.3).collect())

    required_shuffles = [
        line for line in plans[-1].splitlines() if "ENSURE_REQUIREMENTS" in line
    ]
    assert required_shuffles and all(
        "hashpartitioning(target_id" in line for line in required_shuffles
    )
    assert no_broadcast_scores == pytest.approx(baseline_scores, rel=1e-9)
