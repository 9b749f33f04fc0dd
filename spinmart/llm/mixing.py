"""Block-level mixing of data sources to target weights, using only DataFrame functions.

Each source's words are packed into fixed-length blocks. Each output shard randomly allocates its
slots among the sources. A source's slots are then mapped through a pseudorandom permutation of
its blocks, and blocks are joined to slots on the block index.

The allocation is multinomial conditioned on each source's total, so individual shards vary while
the overall mix meets its target word counts exactly. All randomness comes from seeded hashes, so
reruns and task retries are deterministic. Planning uses only word counts; document text is
shuffled once, in `build_mixed_documents`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinmart.llm.text import (
    WHITE_SPACE,
    join_to_documents,
    bind,
    document_key,
    sanitize_text,
)
from spinmart.operators.ranking import number_rows
from spinmart.operators.skew import lookup
from spinmart.sources.scratch import materialize

_SHUFFLE_ROUNDS = 24
_PREFIX_SUM_BUCKET_SIZE = 256

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mix:
    """The sampling plan for a data mix.

    Attributes:
        sizes: Each document's `key`, `stream` (its source) and `size` in words.
        sources: Each `stream`'s `weight`, plus its `source_size` and `target` in words.
        pieces: One row per sampled word span: its output `shard`, `slot` and `block_offset`, the
            `epoch` of its source, and the document's `key`, `first_word` and `words`.
    """

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 1024,
    shard_blocks: int = 256,
    seed: int = 0,
) -> Mix:
    """Allocate `budget` times the total word count across sources by weight.

    Each target is capped at `max_epochs` times the source's size, and the excess is redistributed
    to the other sources. Null or empty text has size zero, and null is treated as its own source.
    Rows are deduplicated on id, text and source, including rows with a null id.

    Args:
        weights: A mapping from source to weight, where missing sources get zero; or a sequence of
            weights assigned round-robin to the sources in code point order, nulls last.
    """
    sizes = docs.select(
        document_key("source").alias("key"),
        # A struct makes the join key null-safe, so the null source needs no special case.
        F.struct("source").alias("stream"),
        F.regexp_count(sanitize_text(), F.lit(r"\S+")).cast("long").alias("size"),
    )
    sizes = materialize(sizes.distinct(), "document-sizes")
    sources = _with_targets(_weighted_sources(sizes, weights), budget, max_epochs)
    sources = _with_draws(sources, block_words)

    blocks = _pack_blocks(sizes, sources, block_words, seed)
    slots = _fill_slots(
        _allocate_shard_slots(sources, shard_blocks, seed), sources, block_words, seed
    )
    sampled_words = F.least("words", F.col("room") - F.col("block_offset")).alias(
        "words"
    )
    spans = (
        slots.join(blocks, ["stream", "block"])
        .select(
            "shard",
            "slot",
            "block_offset",
            "stream",
            "epoch",
            "key",
            "first_word",
            sampled_words,
        )
        .filter(F.col("words") > 0)
    )
    return Mix(
        sizes, sources.select("stream", "weight", "source_size", "target"), spans
    )


def count_sampled_words(mix: Mix) -> DataFrame:
    """Return each document's `doc_id`, `source`, `size`, sampled words (`taken`) and source totals."""
    sampled_counts = mix.pieces.groupBy("key").agg(F.sum("words").alias("taken"))
    documents = lookup(mix.sizes, mix.sources, ["stream"]).join(
        sampled_counts, "key", "left"
    )
    metric_cols = [
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
    ]
    return documents.select("key.doc_id", *metric_cols, "stream.source")


def build_mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the sampled documents with their original columns, one row per document and epoch.

    Fully sampled documents keep their text. For partially sampled documents, the text is replaced
    with the sampled excerpts joined by newlines. Unsampled documents are omitted.
    """
    excerpts = mix.pieces.groupBy("key", "epoch").agg(
        F.array_sort(F.collect_list(F.struct("first_word", "words"))).alias("runs"),
        F.sum("words").alias("words"),
    )
    doc_samples = excerpts.groupBy("key").agg(
        F.collect_list(F.struct("runs", "words")).alias("uses")
    )
    doc_samples = doc_samples.join(mix.sizes.select("key", "size"), "key")
    sampled_docs = join_to_documents(
        docs, document_key("source"), doc_samples, "inner"
    ).dropDuplicates(["key"])

    def join_excerpts(words: Column) -> Column:
        def extract_excerpt(span: Column) -> Column:
            span_words = F.slice(
                words, (span["first_word"] + 1).cast("int"), span["words"].cast("int")
            )
            return F.btrim(F.array_join(span_words, ""), F.lit(WHITE_SPACE))

        return F.array_join(F.transform("runs", extract_excerpt), "\n")

    excerpt_text = bind(
        F.regexp_extract_all(sanitize_text("doc.text"), F.lit(r"\S+\s*"), 0),
        join_excerpts,
    )
    text = F.when(F.col("words") == F.col("size"), F.col("doc.text")).otherwise(
        excerpt_text
    )
    doc_epochs = sampled_docs.select("doc", "size", F.inline("uses"))
    return doc_epochs.select(F.col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of [0, `count`) determined by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which avoids a sort.
    """

    def swap_or_not(position: Column, round_key: Column) -> Column:
        partner = F.pmod(F.pmod(round_key, count) - position, count)
        return F.when(
            F.xxhash64(round_key, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    rounds = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))
    round_keys = F.transform(rounds, lambda round_number: F.xxhash64(key, round_number))
    return F.aggregate(round_keys, index.cast("long"), swap_or_not)


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _block_count(word_count: Column, block_words: int) -> Column:
    return _div(word_count + block_words - 1, block_words)


def _repartition_for_explode(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before an explode, with an explicit count so AQE cannot coalesce the small input."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _weighted_sources(sizes: DataFrame, weights: Weights) -> DataFrame:
    sources = sizes.groupBy("stream").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    source = F.col("stream.source")
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return materialize(
            sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0))),
            "sources",
        )
    round_robin_weight = F.lit([float(value) for value in weights])[
        F.col("turn") % len(weights)
    ]
    return number_rows(sources, [source.asc_nulls_last()], "turn").withColumn(
        "weight", round_robin_weight
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add `target` by water-filling: scale weights until uncapped sources use the remaining budget."""
    weight = F.col("weight")
    cap = F.when(weight > 0, max_epochs * F.col("source_size")).otherwise(0)
    scale, next_scale = -1.0, 0.0
    while next_scale > scale:
        scale = next_scale
        is_capped = weight * next_scale >= cap
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = (
            sources.agg(remaining_budget / F.sum(F.when(~is_capped, weight))).first()[0]
            or 0.0
        )
    return sources.withColumn("target", F.least(cap, weight * scale))


def _with_draws(sources: DataFrame, block_words: int) -> DataFrame:
    """Add `quota` (the target rounded to whole words) and `draws` (the blocks needed to meet it)."""
    size = F.greatest("source_size", F.lit(1))
    quota = F.round("target").cast("long")
    full_epoch_draws = _div(quota, size) * _block_count(size, block_words)
    draws = full_epoch_draws + _block_count(quota % size, block_words)
    return sources.withColumns({"quota": quota, "draws": draws})


def _with_start_offset(
    rows: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
) -> DataFrame:
    """Add `start`, the exclusive prefix sum of `value_col` within each group.

    Rows are ordered by bucket (`stretch`), then by `order_cols`. Each bucket is summed separately
    and offset by the preceding buckets' totals, so no single task sorts a whole group.
    """
    bucket_totals = rows.groupBy(*group_cols, "stretch").agg(
        F.sum(value_col).alias("total")
    )
    bucket_offset = F.sum("total").over(
        Window.partitionBy(*group_cols).orderBy("stretch")
    ) - F.col("total")
    running_sum = F.sum(value_col).over(
        Window.partitionBy(*group_cols, "stretch").orderBy(*order_cols)
    )
    joined = rows.join(
        bucket_totals.withColumn("earlier", bucket_offset), [*group_cols, "stretch"]
    )
    return joined.withColumn("start", F.col("earlier") + running_sum - F.col(value_col))


def _pack_blocks(
    sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Pack each source's documents in random order, splitting them at block boundaries."""
    sort_key = F.xxhash64("key", F.lit(seed))
    docs = lookup(
        sizes.filter(F.col("size") > 0),
        sources.select("stream", "documents"),
        ["stream"],
    )
    docs = docs.withColumn("stretch", F.pmod(sort_key, F.ceil(F.sqrt("documents"))))
    start = F.col("start")
    end = F.col("start") + F.col("size")
    block = F.col("block")
    spanned_blocks = F.sequence(_div(start, block_words), _div(end - 1, block_words))
    span_start = F.greatest(start, block * block_words)
    return (
        _with_start_offset(docs, "size", ["stream"], [sort_key, "key"])
        .withColumn("block", F.explode(spanned_blocks))
        .select(
            "stream",
            "block",
            "key",
            (span_start - block * block_words).alias("block_offset"),
            (span_start - start).alias("first_word"),
            (F.least(end, (block + 1) * block_words) - span_start).alias("words"),
        )
    )


def _allocate_shard_slots(
    sources: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Randomly assign block draws to shards and return the slot `count` per source and `shard`."""
    last_draw = F.col("draws") - 1
    first_draw = F.col("first_draw")
    batch_starts = F.explode(
        F.sequence(F.lit(0), last_draw, F.lit(_PREFIX_SUM_BUCKET_SIZE))
    )
    (total_draws,) = sources.agg(F.zeroifnull(F.sum("draws"))).first()
    active_sources = sources.filter(last_draw >= 0).withColumn(
        "stretch", F.pmod(F.xxhash64("stream"), _PREFIX_SUM_BUCKET_SIZE)
    )
    batches = _with_start_offset(active_sources, "draws", [], ["stream"]).withColumn(
        "first_draw", batch_starts
    )
    batch_draws = F.sequence(
        first_draw, F.least(first_draw + _PREFIX_SUM_BUCKET_SIZE - 1, last_draw)
    )
    draws = _repartition_for_explode(batches, "stream", "first_draw").withColumn(
        "draw", F.explode(batch_draws)
    )
    position = permute_index(
        F.col("start") + F.col("draw"), F.lit(total_draws), F.lit(seed)
    )
    slot_counts = (
        draws.withColumn("shard", _div(position, shard_blocks))
        .groupBy("stream", "shard")
        .count()
    )
    return materialize(slot_counts, "shard-counts")


def _fill_slots(
    slot_counts: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign a `block` to each slot and compute `room`, the source's remaining word quota."""
    slot_counts = lookup(
        slot_counts, sources.select("stream", "source_size", "quota"), ["stream"]
    )
    slot_counts = slot_counts.withColumn(
        "stretch", _div(F.col("shard"), _PREFIX_SUM_BUCKET_SIZE)
    )
    size = F.col("source_size")
    draw = F.col("draw")
    start = F.col("start")
    n_blocks = _block_count(size, block_words)
    n_full_blocks = _div(size, block_words)
    epoch = _div(draw, n_blocks)
    index_in_epoch = draw % n_blocks
    # A source's trailing partial block stays last in each epoch, so all earlier blocks are full.
    permuted_block = permute_index(
        index_in_epoch, n_full_blocks, F.xxhash64("stream", epoch, F.lit(seed))
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("stream", draw, F.lit(seed))
    )
    return (
        _repartition_for_explode(
            _with_start_offset(slot_counts, "count", ["stream"], ["shard"]), "shard"
        )
        .withColumn("draw", F.explode(F.sequence(start, start + F.col("count") - 1)))
        .select(
            "stream",
            "shard",
            (F.row_number().over(shard_window) - 1).alias("slot"),
            epoch.alias("epoch"),
            F.when(index_in_epoch < n_full_blocks, permuted_block)
            .otherwise(index_in_epoch)
            .alias("block"),
            (F.col("quota") - epoch * size - index_in_epoch * block_words).alias(
                "room"
            ),
        )
    )
