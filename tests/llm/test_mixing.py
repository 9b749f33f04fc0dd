"""Test source mixing against iteratively redistributed targets and check its block layout."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spinmart.llm import mixing, queries
from tests.llm import corpus
from tests.support import (
    NO_BROADCAST_CONF,
    get_physical_plan,
    collect_multiset,
    settings,
    table,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        budget_per_weight = (
            1.5 * sum(sizes.values()) - sum(capped_targets.values())
        ) / sum(uncapped_weights.values())
        sources_over_cap = [
            source
            for source in uncapped_weights
            if budget_per_weight * uncapped_weights[source] > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: budget_per_weight * weight
                for source, weight in uncapped_weights.items()
            }
        capped_targets |= {source: 2 * sizes[source] for source in sources_over_cap}
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in sources_over_cap
        }


def test_source_mix_meets_targets_and_is_deterministic(spark, tmp_path, sample_dir):
    texts = [
        None,
        "a tiny source",
        *corpus.read_sample_texts(sample_dir),
        *corpus.EDGE_CASE_TEXTS,
    ]
    texts += ["w " * 99_999]
    source_names = [
        "hot",
        "hot",
        "hot",
        "Z",
        "",
        None,
        "\uff5e",
        "\U0001f3b5",
        "s10",
        "s9",
    ]
    sources = {n: source_names[n % len(source_names)] for n in range(len(texts))} | {
        0: "blank",
        1: "tiny",
    }
    data_dir = corpus.write_corpus(tmp_path, texts, sources)
    result_df = queries.source_mix(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    rows = sorted(result_df.collect())

    sizes, sampled_sizes = Counter(), Counter()
    for row, text in zip(rows, texts, strict=True):
        assert (
            row.size == len(corpus.split_words(text)) and 0 <= row.taken <= 2 * row.size
        )
        sizes[sources[row.doc_id]] += row.size
        sampled_sizes[sources[row.doc_id]] += row.taken
    targets = reference_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source], rel=1e-12)
        assert abs(sampled_sizes[row.source] - row.target) <= 0.5
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "3"}):
        assert sorted(queries.source_mix(spark, data_dir).collect()) == rows


def test_blocks_are_packed_shards_mix_sources_and_output_matches_plan(spark):
    rows = [
        (n, " ".join(f"{n}.{k}" for k in range(n)), "abc"[n % 3]) for n in range(120)
    ]
    docs_df = table(spark, DOCUMENTS_SCHEMA, rows)
    mix_plan = mixing.plan_mix(
        docs_df, {"a": 2, "b": 1.5}, max_epochs=3, block_words=16, shard_blocks=50
    )
    pieces = mix_plan.pieces.collect()
    blocks = defaultdict(list)
    planned_word_counts = Counter()
    for piece in pieces:
        offset = piece.block_offset
        blocks[piece.shard, piece.slot] += range(offset, offset + piece.words)
        planned_word_counts.update(
            f"{piece.key.doc_id}.{piece.first_word + k}" for k in range(piece.words)
        )
    assert sorted(blocks) == [divmod(n, 50) for n in range(len(blocks))]
    assert all(
        sorted(offsets) == list(range(len(offsets))) for offsets in blocks.values()
    )
    assert sum(len(offsets) != 16 for offsets in blocks.values()) <= 4

    source_a_blocks_per_shard = Counter(
        p.shard for p in pieces if p.stream.source == "a" and p.block_offset == 0
    )
    counts = [source_a_blocks_per_shard[shard] for shard in range(len(blocks) // 50)]
    assert len(set(counts)) > 1 and all(15 < count < 42 for count in counts)
    assert {piece.stream.source for piece in pieces} == {"a", "b"}
    with settings(spark, NO_BROADCAST_CONF):
        mixed_df = mixing.build_mixed_documents(docs_df, mix_plan)
        assert (
            "Exchange" not in get_physical_plan(mixed_df).split("ShuffledHashJoin")[0]
        )
        assert (
            Counter(word for row in mixed_df.collect() for word in row.text.split())
            == planned_word_counts
        )


def test_permute_index_is_a_permutation_for_any_length(spark):
    indices_df = table(
        spark,
        "n long, at long",
        [(n, index) for n in (1, 2, 7, 500) for index in range(n)],
    )
    permuted_df = indices_df.withColumn(
        "to", mixing.permute_index(F.col("at"), F.col("n"), F.lit(1))
    )
    assert collect_multiset(permuted_df, "n", "to") == collect_multiset(indices_df)
    assert abs(permuted_df.where("n = 500").corr("at", "to")) < 0.15


def test_duplicate_rows_count_as_one_document(spark):
    rows = [(1, " a  b ", "x")] * 2 + [
        (None, "c", None),
        (None, "d", None),
        (2, None, "y"),
    ]
    docs_df = corpus.with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    mixed_df = mixing.build_mixed_documents(
        docs_df, mixing.plan_mix(docs_df, [1], budget=5, max_epochs=2)
    )
    assert mixed_df.columns == docs_df.columns
    assert collect_multiset(mixed_df, "doc_id", "text") == {
        (1, " a  b "): 2,
        (None, "c"): 2,
        (None, "d"): 2,
    }
