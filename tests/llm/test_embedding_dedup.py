"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from spinmart.llm import queries
from spinmart.llm.embedding_dedup import cluster_embeddings
from spinmart.llm.links import build_spanning_stars
from spinmart.llm.quantizer import ProductQuantizer
from tests.llm import corpus
from tests.support import NO_BROADCAST_CONF, collect_multiset, settings, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic vectors and their ground-truth adjacency matrix.

    Includes pairs on both sides of the similarity threshold, exact duplicates, and one dense
    cluster containing a third of the rows.
    """
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(500, 64)))
    noise = l2_normalize(rng.normal(size=(1000, 64)))
    perturbed = base + rng.uniform(0.17, 0.21, (500, 1)) * noise[:500]
    vectors = np.vstack([base, 3 * perturbed, base[0] + 0.14 * noise[500:], base[:40]])
    labels = np.concatenate([np.arange(1000) % 2, np.zeros(540, int)])
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    return (
        table(
            spark, VECTORS_SCHEMA, zip(range(1540), vectors.tolist(), labels.tolist())
        ),
        adjacency,
    )


def test_index_has_high_recall_and_no_false_positives(planted):
    vectors_df, adjacency = planted
    clusters_df = cluster_embeddings(vectors_df, list_rows=4, training_rows=800)
    actual = np.ravel(corpus.collect_ordered_by_id(clusters_df, "n_links"))
    expected = adjacency.sum(axis=1) - 1
    assert (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum()
    assert actual[1:500].sum() >= 0.97 * expected[1:500].sum()


def test_exhaustive_probing_is_exact_with_tiled_inverted_lists(spark, planted):
    vectors_df, adjacency = planted
    with settings(spark, NO_BROADCAST_CONF):
        clusters_df = cluster_embeddings(
            vectors_df, probe_deviations=math.inf, tile_rows=150
        )
        actual = corpus.collect_ordered_by_id(
            clusters_df, "n_links", "component_id", "kept"
        )
    roots = corpus.component_roots(adjacency)
    assert actual == list(
        zip(adjacency.sum(axis=1) - 1, roots, roots == np.arange(len(roots)))
    )


def test_approximate_distance_error_is_bounded_by_quantization_error():
    vectors = l2_normalize(np.random.default_rng(2).normal(size=(300, 16)))
    index = ProductQuantizer.train(vectors, lists=4, subspaces=8)
    codes, errors = index.encode(vectors, np.full(300, 3))
    exact_distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (
        np.abs(index.distances(vectors, 3, codes) - exact_distances) <= errors + 1e-6
    ).all()


def test_spanning_stars_preserve_connectivity_of_long_chain():
    chain = np.random.default_rng(3).permutation(1000) - 500
    nodes, roots = build_spanning_stars(chain[:-1], chain[1:])
    assert sorted(nodes) == list(range(-499, 500)) and set(roots) == {-500}


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    rows += [(None, [1.0, 2.0], 1), (23, [1.0, 2.0], 2)]
    matching_rows = [
        (30, [1.0, 2.0], 1),
        (31, [1e200, 2e200], 1),
        (31, [1e200, 2e200], 1),
    ]
    vectors_df = corpus.with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, rows + matching_rows)
    )
    expected = {(vec_id, 0, vec_id, True): 1 for vec_id, _, _ in rows} | {
        (30, 2, 30, True): 1
    }
    assert collect_multiset(cluster_embeddings(vectors_df)) == expected | {
        (31, 2, 30, False): 2
    }
    assert cluster_embeddings(vectors_df.limit(0)).collect() == []


def test_query_returns_every_vector(spark, sample_dir):
    vectors_df = queries.read_table(spark, sample_dir, "embeddings")
    result_df = queries.embedding_near_duplicates(spark, sample_dir)
    assert collect_multiset(result_df, "vec_id") == collect_multiset(
        vectors_df, "vec_id"
    )
    assert result_df.schema.simpleString() == (
        "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
