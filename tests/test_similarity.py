"""Tests that filtered similarity joins exactly match a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from spinmart.operators.cooccurrence import top_similar_items
from spinmart.operators.edit_distance import join_by_edit_distance
from spinmart.operators.set_similarity import find_similar_sets
from tests.support import collect_multiset, table


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(
                min(prev_costs[j] + (x != y), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def generate_skewed_sets(
    seed: int, count: int, items: int, sizes: list[int]
) -> list[set[int]]:
    """Generate random sets from a Zipf distribution that favors low-numbered items."""
    rng = random.Random(seed)
    weights = [1 / (n + 1) for n in range(items)]
    return [
        set(rng.choices(range(items), weights, k=rng.choice(sizes)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)

    def generate_texts(name: str):
        words = ("".join(rng.choices("ab🎵", k=rng.randrange(10))) for _ in range(150))
        rows = {(rng.randrange(2), word) for word in words}
        return rows, table(spark, f"block int, {name} string", rows)

    (left_rows, left_df), (right_rows, right_df) = generate_texts("a"), generate_texts(
        "b"
    )
    expected = Counter(
        (block, a, b, distance)
        for block, a in left_rows
        for other_block, b in right_rows
        if block == other_block and (distance := edit_distance(a, b)) <= max_edits
    )
    actual_df = join_by_edit_distance(left_df, right_df, ["block"], "a", "b", max_edits)
    assert collect_multiset(actual_df, "block", "a", "b", "distance") == expected


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_jaccard_similarity_join_matches_brute_force(spark, threshold):
    sets = generate_skewed_sets(1, count=150, items=60, sizes=[2, 5, 8, 12, 40, 200])
    sets += [items | {100 + n} for n, items in enumerate(sets[:20])] + sets[:10]
    expected = Counter(
        (n, m, len(a & b), len(a & b) / len(a | b))
        for (n, a), (m, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 3 and len(a & b) / len(a | b) >= threshold
    )
    memberships = [
        (set_id, item) for set_id, items in enumerate(sets) for item in items
    ] * 2
    actual_df = find_similar_sets(
        table(spark, "owner int, item int", memberships), threshold, least_size=3
    )
    assert collect_multiset(actual_df) == expected


@pytest.mark.parametrize(
    "giant_above", [1, 12, 1000], ids=["about 100", "some", "none"]
)
def test_top_similar_items_are_exact_for_any_large_basket_threshold(spark, giant_above):
    baskets = generate_skewed_sets(
        2, count=120, items=150, sizes=[1, 2, 3, 5, 8] * 5 + [30, 900]
    )
    baskets_by_item = defaultdict(set)
    for basket_id, items in enumerate(baskets):
        for item in items:
            baskets_by_item[item].add(basket_id)

    expected = Counter()
    for item, item_baskets in baskets_by_item.items():
        neighbors = sorted(
            (
                -len(item_baskets & neighbor_baskets)
                / len(item_baskets | neighbor_baskets),
                neighbor,
                len(item_baskets & neighbor_baskets),
            )
            for neighbor, neighbor_baskets in baskets_by_item.items()
            if neighbor != item and len(item_baskets & neighbor_baskets) >= 2
        )
        for rank, (neg_similarity, neighbor, cooccurrences) in enumerate(
            neighbors[:4], start=1
        ):
            expected[item, neighbor, cooccurrences, -neg_similarity, rank] += 1

    memberships = [
        (basket_id, item)
        for item, basket_ids in baskets_by_item.items()
        for basket_id in basket_ids
    ] * 2
    actual_df = top_similar_items(
        table(spark, "basket int, item int", memberships), 4, giant_above
    )
    assert collect_multiset(actual_df) == expected


def test_items_in_same_large_baskets_are_grouped_before_pairing(spark):
    items = spark.range(60_000).toDF("item")
    actual_df = top_similar_items(
        items.withColumn("basket", F.explode(F.lit([1, 2]))), count=2
    )
    assert collect_multiset(actual_df, "partner") == Counter(
        {(0,): 59_999, (1,): 59_999, (2,): 2}
    )
