"""Test quality metrics against a reference implementation and the model on held-out labels."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spinmart.llm import queries
from spinmart.llm.quality import (
    METRICS,
    drop_low_quality,
    evaluate_quality,
    train_quality_model,
)
from spinmart.llm.sampling import bounded_sample
from tests.llm import corpus
from tests.support import get_physical_plan, collect_multiset, table


def plain_measures(text: str | None) -> tuple:
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_quality_metrics_match_reference(spark, tmp_path, sample_dir):
    repeated_phrase = "a b c d e"
    texts = [
        *corpus.read_sample_texts(sample_dir),
        *corpus.EDGE_CASE_TEXTS,
        corpus.random_text(1, 100_000),
    ]
    texts += [
        f"{repeated_phrase} {corpus.random_text(2, num_words)} {repeated_phrase}"
        for num_words in (39, 40)
    ]
    texts += [
        "x " * 6,
        "x " * 50_000,
        "<a>\n \n<a>\n \n<a> \n\u00a0\n\u00a0",
        corpus.random_text(3, 10),
    ]
    result = queries.quality_verdicts(spark, corpus.write_corpus(tmp_path, texts))
    expected = [(*metrics, not metrics[-1]) for metrics in map(plain_measures, texts)]
    assert (
        corpus.collect_ordered_by_id(result, *METRICS, "base_failed", "kept")
        == expected
    )


def test_model_is_accurate_and_calibrated_on_held_out_labels(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    model = train_quality_model(docs, labels.filter(~is_held_out))
    scored_df = evaluate_quality(docs.join(labels.filter(is_held_out), "doc_id"), model)
    y_true, y_prob = np.array(
        scored_df.select("quality", "verdict.probability").collect()
    ).T
    assert np.mean((y_prob >= 0.5) == y_true) >= 0.95
    assert np.mean(y_prob[y_true == 1] >= 0.5) >= 0.99
    assert abs(y_prob.mean() - y_true.mean()) < 0.04
    assert np.mean((y_prob - y_true) ** 2) < y_true.var() / 3


@pytest.mark.parametrize(
    ("labels", "kept"),
    [
        ([], True),
        ([(1, 1), (None, 0), (2, None), (9, 0)], True),
        ([(1, 0), (1, 1), (2, 0)], False),
    ],
    ids=["none", "all good", "all bad"],
)
def test_filter_handles_edge_case_rows_and_single_class_labels(spark, labels, kept):
    rows = [
        (1, corpus.random_text(1)),
        (1, corpus.random_text(1)),
        (None, corpus.random_text(2)),
        (2, None),
    ]
    docs = corpus.with_conflicting_columns(
        table(spark, "doc_id long, text string", rows)
    )
    model = train_quality_model(docs, table(spark, "doc_id long, quality int", labels))
    result = drop_low_quality(docs, model)
    expected = {(1, "mine"): 2, (None, "mine"): 1} if kept else {}
    assert (
        result.columns == docs.columns
        and collect_multiset(result, "doc_id", "verdict") == expected
    )


def test_scoring_runs_udf_once_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(queries.quality_verdicts(spark, sample_dir))
    assert plan.count("on_batch(") == 1 and "Exchange" not in plan


def test_bounded_sample_returns_rows_with_lowest_sampling_keys(spark):
    df = spark.range(100_000)
    sampling_key = F.xxhash64("id")
    assert bounded_sample(df, sampling_key, 50).collect() == df.orderBy(
        sampling_key
    ).take(50)
