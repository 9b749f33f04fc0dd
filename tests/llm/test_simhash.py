"""Test SimHash clustering against reference fingerprints and all-pairs Hamming distances."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from spinmart.llm import queries
from spinmart.llm.simhash import drop_near_duplicates, cluster_by_simhash
from tests.llm import corpus
from tests.support import NO_BROADCAST_CONF, collect_multiset, settings, table


def reference_fingerprint(text: str | None) -> int:
    words = corpus.split_words(corpus.lower(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_components(fingerprints: list[int], max_distance: int) -> list[int]:
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    return corpus.component_roots(adjacency).tolist()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return edge cases, many near-duplicates, a chain of diverging texts and a very long text."""
    near_duplicates = [
        f"{corpus.random_text(0, 120)} {corpus.random_text(n, 1)}" for n in range(200)
    ]
    chain = [corpus.random_text(1, 150 + 2 * n) for n in range(60)]
    other_texts = [corpus.random_text(n, 4) for n in range(100)] + [
        near_duplicates[0].upper(),
        "la " * 70_000,
    ]
    return [
        *chain[::2],
        *corpus.EDGE_CASE_TEXTS,
        *near_duplicates,
        *other_texts,
        *chain[1::2],
    ]


@pytest.fixture(scope="module")
def prints(texts) -> list[int]:
    return [reference_fingerprint(text) for text in texts]


def test_simhash_query_matches_all_pairs_reference(spark, tmp_path, texts, prints):
    result = queries.simhash_near_duplicates(
        spark, corpus.write_corpus(tmp_path, texts)
    )
    expected = list(
        zip((f"{value:016x}" for value in prints), reference_components(prints, 3))
    )
    assert (
        corpus.collect_ordered_by_id(result, "fingerprint", "component_id") == expected
    )


def test_clusters_match_reference_with_small_chunks_and_four_segments(
    spark, texts, prints
):
    with settings(spark, NO_BROADCAST_CONF):
        docs = corpus.create_documents_df(spark, texts)
        clusters_df = cluster_by_simhash(docs, max_distance=4, segments=4, chunk_rows=5)
        actual = [
            component
            for (component,) in corpus.collect_ordered_by_id(
                clusters_df, "component_id"
            )
        ]
    assert actual == reference_components(prints, 4)


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = corpus.random_text(5)
    rows = [(4, text), (2, text.upper()), (2, text.upper()), (7, None), (8, " ")]
    rows += [(None, "x"), (None, "x"), (None, "y")]
    docs = corpus.with_conflicting_columns(
        table(spark, "doc_id int, text string", rows)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_multiset(deduplicated_df, "doc_id", "key") == {
        (2, "mine"): 1,
        (7, "mine"): 1,
        (None, "mine"): 2,
    }


@pytest.mark.parametrize("step", [1, -1])
def test_deduplication_keeps_cluster_representative_when_texts_share_id(spark, step):
    first_text = corpus.random_text(1)
    second_text = corpus.random_text(2)
    rows = [(1, first_text), (2, first_text), (2, second_text), (3, second_text)][
        ::step
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, "doc_id long, text string", rows)
    )
    assert collect_multiset(deduplicated_df, "doc_id", "text") == {
        (1, first_text): 1,
        (2, second_text): 1,
    }
