"""Set similarity self-join that generates candidates from each set's rarest items.

Sets with a large overlap must share one of their rarest items, so frequent items need not generate
candidates. This is the prefix and positional filtering of Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection", 2008. It has no false negatives.

Items are bucketed into frequency tiers, and a prefix consists of whole tiers. Each prefix is
derived from a histogram of a few hundred rows, so no set is ever sorted or collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinmart.operators.skew import skew_join, lookup
from spinmart.sources.scratch import materialize

_TIERS_PER_DOUBLING = 8
# Extend the minimum prefix so that the positional filter can prune coincidental matches.
_EXTRA_PREFIX_ITEMS = 1
_EPSILON = 1e-6


def find_similar_sets(
    members: DataFrame, threshold: float, least_size: int = 1
) -> DataFrame:
    """Return pairs of owners whose item sets have a Jaccard similarity of at least `threshold`.

    Args:
        members: Rows of (owner, item), without nulls.
        least_size: Minimum set size. Owners with fewer distinct items are excluded.

    Returns:
        (owner_a, owner_b, shared, similarity), with owner_a < owner_b.
    """
    members = materialize(members.select("owner", "item").distinct(), "members")
    tiers = members.groupBy("item").agg(
        F.floor(F.log2(F.count("*")) * _TIERS_PER_DOUBLING).alias("tier")
    )
    members = materialize(lookup(members, tiers, ["item"], "inner"), "tiered")
    candidates = materialize(
        _find_candidate_pairs(members, threshold, least_size), "candidates"
    )

    smaller_sets = members.filter(F.col("tier") > 0).select(
        F.col("owner").alias("small"), "item"
    )
    larger_sets = members.filter(F.col("tier") > 0).select(
        F.col("owner").alias("large"), "item"
    )
    similarity = F.col("shared") / (F.col("sizes") - F.col("shared"))
    return (
        skew_join(smaller_sets, candidates, ["small"])
        .join(larger_sets, ["large", "item"], "left_semi")
        .groupBy("small", "large", "sizes")
        .agg(F.count("*").alias("shared"))
        .select(
            F.least("small", "large").alias("owner_a"),
            F.greatest("small", "large").alias("owner_b"),
            "shared",
            similarity.alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )


def _build_prefixes(members: DataFrame, threshold: float, least_size: int) -> DataFrame:
    """Return each set's prefix items, with its prefix bounds as the smaller and the larger set.

    A bound holds the last `tier` in the prefix and the suffix length (`beyond`).
    """
    owner_window = Window.partitionBy("owner")
    size = F.sum("count").over(owner_window)
    count = F.col("count")
    histogram = (
        members.groupBy("owner", "tier")
        .count()
        .withColumns(
            {
                "size": size,
                "beyond": size - F.sum(count).over(owner_window.orderBy("tier")),
            }
        )
        .filter(F.col("size") >= least_size)
    )

    def get_bound(min_overlap_ratio: float) -> Column:
        in_prefix = F.col(
            "beyond"
        ) + count + _EXTRA_PREFIX_ITEMS >= min_overlap_ratio * F.col("size")
        return F.max(F.when(in_prefix, F.struct("tier", "beyond")))

    prefix_bounds = histogram.groupBy("owner", "size").agg(
        get_bound(2 * threshold / (1 + threshold)).alias("as_small"),
        get_bound(threshold).alias("as_large"),
    )
    # Items in tier 0 have a single owner and cannot be shared.
    shared_items = members.filter(F.col("tier") > 0)
    with_bounds = lookup(shared_items, prefix_bounds, ["owner"], "inner")
    return materialize(
        with_bounds.filter(F.col("tier") <= F.col("as_large.tier")), "prefixes"
    )


def _find_candidate_pairs(
    members: DataFrame, threshold: float, least_size: int
) -> DataFrame:
    """Return the pairs (small, large, sizes) that pass the prefix, size and positional filters."""
    prefixes = _build_prefixes(members, threshold, least_size)

    def select_prefix(side: str) -> DataFrame:
        set_info = F.struct("size", "owner", f"as_{side}.tier", f"as_{side}.beyond")
        prefix_items = prefixes.filter(F.col("tier") <= F.col(f"as_{side}.tier"))
        return prefix_items.select("item", set_info.alias(side))

    small, large = F.col("small"), F.col("large")
    total_size = small["size"] + large["size"]
    suffix_length = F.when(small["tier"] <= large["tier"], small["beyond"]).otherwise(
        large["beyond"]
    )
    min_overlap = F.col("sizes") * threshold / (1 + threshold)
    return (
        skew_join(select_prefix("large"), select_prefix("small"), ["item"])
        .filter((small < large) & (small["owner"] != large["owner"]))
        .filter(small["size"] + _EPSILON >= threshold * large["size"])
        .groupBy(
            small["owner"].alias("small"),
            large["owner"].alias("large"),
            total_size.alias("sizes"),
            suffix_length.alias("unseen"),
        )
        .count()
        .filter(F.col("count") + F.col("unseen") + _EPSILON >= min_overlap)
        .select("small", "large", "sizes")
    )
