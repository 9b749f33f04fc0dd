"""End-to-end pipeline tests on a small corpus that exercises every stage."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from spinmart.llm import queries
from spinmart.sources.scratch import materialize
from tests.llm import corpus
from tests.llm.corpus import random_text
from tests.support import table

FOOTER = "A footer that many documents share"


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_texts = [f"{random_text(n)}\n{FOOTER}" for n in range(40)]
    # Generate low-quality documents by corrupting clean text.
    noisy_texts = [random_text(n).replace(" ", "$$$ ") for n in range(100, 120)]
    texts = [
        *clean_texts,
        *noisy_texts,
        random_text(3),
        None,
        "",
        "too short",
        random_text(99, 20_000),
    ]
    labels = {n: int(n < 40) for n in range(10, 55)}
    corpus_dir = corpus.write_corpus(
        tmp_path, texts, {n: "ab"[n % 2] for n in range(30)}, labels
    )

    docs = queries.read_table(spark, corpus_dir, "documents")
    duplicate_df = docs.filter("doc_id = 5")
    null_id_df = duplicate_df.replace(5, None, "doc_id")
    docs = corpus.with_conflicting_columns(docs.union(duplicate_df).union(null_id_df))
    columns, results = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, corpus_dir), name)
        results.append(docs.collect())
    filtered, cleaned, deduplicated, mixed, encoded = results

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*range(40), 5, None, 60, 64]
    )
    assert len(cleaned) == len(filtered)
    assert [row.doc_id for row in cleaned if FOOTER in row.text] == [39]
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*range(40), None, 64]
    )
    assert all(row.n_chars == len(row.text) for row in cleaned + mixed)
    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (deduplicated, mixed)
    )
    assert abs(words_after - 1.5 * words_before) <= 1.5
    pieces = queries.production_vocabulary().pieces
    decoded = [
        (row.doc_id, b"".join(pieces[n] for n in row.ids).decode()) for row in encoded
    ]
    assert Counter(decoded) == Counter((row.doc_id, row.text) for row in mixed)


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [1, 1, None]),
        ("line_dedup", [1, 1, None, 2, 3]),
        ("simhash_near_dedup", [1, None, 2]),
        ("source_mixing", [1, 1, None]),
        ("bpe_encoding", [1, 1, None, 2, 3]),
    ],
)
def test_each_stage_handles_null_empty_and_duplicate_rows(spark, tmp_path, name, ids):
    rows = [(1, random_text(1), "a", 1)] * 2 + [(None, random_text(2), None, None)]
    rows += [(2, None, None, None), (3, "", "a", 0)]
    docs = table(spark, "doc_id long, text string, source string, n_chars long", rows)
    result = dict(corpus_pipeline.STAGES)[name](
        spark, docs, corpus.write_corpus(tmp_path, [])
    )
    assert Counter(row.doc_id for row in result.collect()) == Counter(ids)


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result = corpus_pipeline.run(spark, corpus.write_corpus(tmp_path, []))
    assert result.collect() == [] and "ids" in result.columns
