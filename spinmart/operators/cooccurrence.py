"""Exact top-k item similarity by basket co-occurrence, for baskets of any size.

Pair generation is quadratic in basket size, so each basket is split into tiles with a bounded
number of pairs. Within large baskets, items that belong to the same set of large baskets form an
equivalence class (`kind`) and are paired as a unit. This helps most when large baskets are few or
similar. Many dissimilar large baskets still have quadratic cost, distributed evenly across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.operators.ranking import number_rows, top_per_key
from spinmart.operators.skew import skew_join, lookup
from spinmart.sources.scratch import materialize

_MIN_COOCCURRENCES = 2


def top_similar_items(
    members: DataFrame, count: int, size_threshold: int = 256
) -> DataFrame:
    """Return each item's top `count` neighbours by Jaccard similarity, breaking ties by name.

    Args:
        members: Rows of (basket, item), without nulls.
        size_threshold: Item count above which a basket is large. Affects performance only.

    Returns:
        (item, partner, together, similarity, place), for pairs that share at least two baskets.
    """
    members = materialize(
        members.select("basket", F.col("item").alias("name")).distinct(), "held"
    )
    sizes = members.groupBy("basket").count().filter(F.col("count") > size_threshold)
    large_baskets = materialize(
        sizes.select("basket", F.lit(True).alias("giant")), "giants"
    )
    members = lookup(members, large_baskets, ["basket"])

    # Fingerprint each item's set of large baskets with two 64-bit hashes.
    hashes = (
        F.bit_xor(F.when(F.col("giant"), F.xxhash64(F.lit(n), "basket")))
        for n in range(2)
    )
    item_stats = members.groupBy("name").agg(
        F.count("*").alias("baskets"),
        F.count("giant").alias("giants"),
        F.array(*hashes).alias("kind"),
    )
    # Encode items as integer IDs, assigned in name order, to reduce the size of the pair shuffle.
    items = number_rows(
        item_stats.filter(F.col("baskets") >= _MIN_COOCCURRENCES), ["name"], "item"
    )
    encoded = materialize(
        lookup(members, items, ["name"], "inner").drop("name"), "pairable"
    )

    small_members = encoded.filter(F.isnull("giant"))
    if large_baskets.isEmpty():
        top_pairs = _top_by_jaccard(
            count_pairs(small_members, ["item", "baskets"], size_threshold), count
        )
    else:
        pairs = count_pairs(small_members, ["item", "baskets", "kind"], size_threshold)
        top_pairs = _top_with_large_baskets(
            pairs, encoded.filter(F.col("giant")), items, count, size_threshold
        )
    return _with_item_names(materialize(top_pairs, "partners"), items)


def count_pairs(members: DataFrame, columns: list[str], block_size: int) -> DataFrame:
    """Count shared baskets per pair of distinct members, as (a, b, together) in both directions.

    A member is a struct of `columns`. Each tile pairs two blocks of about `block_size` members.
    """
    block_counts = members.groupBy("basket").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    block = F.col("block")
    other_block = F.col("other")
    member = F.struct(*columns)
    num_blocks = F.nvl("blocks", F.lit(1))
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = (
        lookup(members, block_counts.filter(F.col("blocks") > 1), ["basket"])
        .withColumn("block", F.pmod(F.xxhash64(member), num_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least(block, other_block), "high": F.greatest(block, other_block)}
        )
        .repartition(num_partitions, "basket", "low", "high")
        .groupBy("basket", "low", "high")
        .agg(
            F.collect_list(F.when(block <= other_block, member)).alias("lows"),
            F.collect_list(F.when(block >= other_block, member)).alias("highs"),
        )
    )
    pair_counts = (
        tiles.withColumn("a", F.explode("lows"))
        .withColumn("b", F.explode("highs"))
        .filter((F.col("low") < F.col("high")) | (F.col("a") < F.col("b")))
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.count("*").alias("together"))
    )
    return pair_counts.selectExpr("stack(2, a, b, b, a) AS (a, b)", "together")


def _top_by_jaccard(pairs: DataFrame, count: int) -> DataFrame:
    overlap = F.col("together")
    scored = pairs.filter(overlap >= _MIN_COOCCURRENCES).select(
        F.col("a.item").alias("item"),
        F.col("b.item").alias("partner"),
        overlap,
        (overlap / (F.col("a.baskets") + F.col("b.baskets") - overlap)).alias(
            "similarity"
        ),
    )
    return _rank_by_similarity(scored, count)


def _rank_by_similarity(scored: DataFrame, count: int) -> DataFrame:
    return top_per_key(scored, ["item"], [F.desc("similarity"), "partner"], count)


def _top_with_large_baskets(
    pairs: DataFrame,
    large_members: DataFrame,
    items: DataFrame,
    count: int,
    block_size: int,
) -> DataFrame:
    """Rank small-basket `pairs` with large-basket counts added, plus pairs only in large baskets."""
    classes = materialize(large_members.select("basket", "kind").distinct(), "kinds")
    self_pairs = classes.groupBy("kind").count().select("kind", "kind", "count")
    class_pairs = count_pairs(classes, ["kind"], block_size).select(
        "a.kind", "b.kind", "together"
    )
    class_pairs = materialize(
        class_pairs.union(self_pairs).toDF("kind", "other_kind", "shared"), "kind-pairs"
    )

    keyed = pairs.withColumns({"kind": F.col("a.kind"), "other_kind": F.col("b.kind")})
    total_overlap = F.col("together") + F.zeroifnull("shared")
    joined = lookup(materialize(keyed, "pairs"), class_pairs, ["kind", "other_kind"])
    initial_top = materialize(
        _top_by_jaccard(joined.withColumn("together", total_overlap), count),
        "near-partners",
    )

    # Similarity from large baskets alone is at most the fraction of an item's baskets that are large.
    cutoffs = initial_top.filter(F.col("place") == count).select("item", "similarity")
    eligible_items = items.filter(F.col("giants") >= _MIN_COOCCURRENCES)
    probe_items = eligible_items.join(cutoffs, "item", "left").filter(
        F.col("giants") / F.col("baskets") >= F.zeroifnull("similarity")
    )
    # Within a class, the items in the fewest baskets are the most similar to any other item. Keep
    # only the first `count`, plus one to allow for a self-match.
    top_per_class = top_per_key(
        eligible_items, ["kind"], ["baskets", "item"], count + 1
    )
    member = F.struct("item", "baskets")
    candidates = lookup(
        class_pairs.filter(F.col("shared") >= _MIN_COOCCURRENCES).withColumnRenamed(
            "shared", "together"
        ),
        top_per_class.select(F.col("kind").alias("other_kind"), member.alias("b")),
        ["other_kind"],
        "inner",
    )
    matches = skew_join(
        candidates, probe_items.select("kind", member.alias("a")), ["kind"]
    )
    combined = initial_top.unionByName(
        _top_by_jaccard(matches.filter(F.col("a") != F.col("b")), count)
    )
    max_exprs = (F.max(name).alias(name) for name in ("together", "similarity"))
    return _rank_by_similarity(
        combined.groupBy("item", "partner").agg(*max_exprs), count
    )


def _with_item_names(pairs: DataFrame, items: DataFrame) -> DataFrame:
    decoded = pairs
    for id_col in ("item", "partner"):
        names = items.select(F.col("item").alias(id_col), "name")
        decoded = lookup(decoded, names, [id_col], skewed_like=pairs)
        decoded = decoded.withColumn(id_col, F.col("name")).select(pairs.columns)
    return decoded
