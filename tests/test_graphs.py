"""Test graph operators against a dense linear algebra reference and known components."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest
from spinmart.operators.components import connected_components
from spinmart.operators.pagerank import pagerank
from tests.support import make_event, create_input_df, song, table

NUM_TASTE_GROUPS = 3


def reference_pagerank(nodes: list, edges: list[tuple]) -> dict:
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, np.ones(len(nodes))
    )
    return dict(zip(nodes, scores / scores.sum()))


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(10_000), 700)
    chain = nodes[:400]
    star = nodes[400:690]
    cycle = nodes[690:]
    edges = [*pairwise(chain), *pairwise(cycle + cycle), (-1, -1)]
    edges += [(max(star), node) for node in star]
    actual = connected_components(table(spark, "a int, b int", edges)).collect()
    components = map(sorted, (chain, star, cycle))
    assert sorted(actual) == sorted(
        (node, root) for root, *members in components for node in members
    )


def test_pagerank_handles_hubs_cycles_dangling_and_isolated_nodes(spark):
    rng, nodes = random.Random(2), list(range(60))
    pairs = {
        (rng.randrange(40), rng.choice([0, rng.randrange(52)])) for _ in range(150)
    }
    edges = [(*pair, rng.randint(1, 9)) for pair in pairs | {(50, 51), (51, 50)}]
    scores = pagerank(
        table(spark, "node int", [(node,) for node in nodes]),
        table(spark, "source int, target int, weight bigint", edges),
    )
    assert dict(scores.collect()) == pytest.approx(
        reference_pagerank(nodes, edges), rel=1e-3
    )


@pytest.fixture(scope="module")
def planted_plays(spark):
    """Generate plays where each user favors one taste. Titles and artists are 'taste/number'."""
    rng, plays = random.Random(3), []
    for user_id in range(90):
        for position in range(30):
            taste = (
                rng.randrange(NUM_TASTE_GROUPS)
                if rng.random() < 0.05
                else user_id % NUM_TASTE_GROUPS
            )
            title = f"{taste}/{rng.randrange(15)}"
            plays.append(
                make_event(userid=user_id, ts=position, song=title, artist=title)
            )
    edge_cases = [
        make_event(userid=500, song="alone", artist=None),
        make_event(userid=None),
        make_event(song=None),
    ]
    return create_input_df(spark, "staging_events", plays + edge_cases)
