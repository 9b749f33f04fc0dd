"""Quality filtering for training documents, using two heuristic rules and a classifier.

The classifier is trained on a bounded sample of labelled documents and shipped to executors in the
UDF closure. Scoring reads each full text once, in Arrow batches, without a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinmart.llm.quality_model import QualityModel, features, gram_hashes, word_hashes
from spinmart.llm.sampling import bounded_sample
from spinmart.llm.text import WHITE_SPACE, make_elementwise_udf, sanitize_text

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_NOT_A_WORD_CHARACTER = WHITE_SPACE.encode() + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the two base rules and the minimum probability required to keep a document."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_probability: float = 0.5

    def base_failed(
        self, n_words: int | Column, n_repeat_words: int | Column
    ) -> bool | Column:
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


DEFAULT_THRESHOLDS = Thresholds()


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    max_rows: int = 3_000,
) -> QualityModel:
    """Train the model on the documents listed in `labels` (`doc_id`, `quality` of 0 or 1).

    At most `max_rows` documents are sampled by id hash. Documents that fail the base rules are
    excluded from training, since they are rejected regardless of the model. Null ids and labels
    are ignored, and the minimum label is used when an id has several. With only one class, the
    model always predicts the smoothed positive rate; with no labels, it predicts 0.5.
    """
    sort_key = F.xxhash64("doc_id")
    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = bounded_sample(doc_labels, sort_key, max_rows)
    texts = docs.select("doc_id", sanitize_text().cast("binary").alias("text"))
    sample = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy("doc_id", "good")
    sample = (
        sample.agg(F.min("text").alias("text"))
        .repartition(1)
        .sortWithinPartitions(sort_key)
    )
    fit_partition = partial(_fit, thresholds=thresholds)
    model_rows = sample.mapInArrow(
        fit_partition, "weights binary, intercept double"
    ).collect()
    if not model_rows:
        return QualityModel.fit([], np.zeros(0, bool))
    return QualityModel(
        np.frombuffer(model_rows[0].weights, np.float32), model_rows[0].intercept
    )


def evaluate_quality(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add a `verdict` struct with the `METRICS` fields, `probability`, `base_failed` and `kept`.

    A document fails the base rules if it has too few words or too many words in repeated n-grams.
    Otherwise, it is kept if its probability is at or above the threshold. Null or empty text has
    zero words and fails. Rows are scored independently, so duplicates are preserved and the result
    depends only on `text`.
    """
    return_type = ", ".join(f"{name} long" for name in METRICS) + ", probability double"
    scores = make_elementwise_udf(partial(_score_text, model=model), return_type)(
        sanitize_text().cast("binary")
    )
    base_failed = thresholds.base_failed(scores["n_words"], scores["n_repeat_words"])
    passes_filter = ~base_failed & (scores["probability"] >= thresholds.min_probability)
    return docs.withColumn(
        "verdict",
        scores.withField("base_failed", base_failed).withField("kept", passes_filter),
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with their original columns."""
    scored_docs = evaluate_quality(
        docs.select("text", F.struct("*").alias("doc")), model, thresholds
    )
    return scored_docs.filter("verdict.kept").select("doc.*")


def _fit(
    batches: Iterator[pa.RecordBatch], thresholds: Thresholds
) -> Iterator[pa.RecordBatch]:
    """Train on the bounded sample on an executor so the driver collects only the model weights."""
    examples, labels = [], []
    for row in (row for batch in batches for row in batch.to_pylist()):
        words = row["text"].split()
        hashes = word_hashes(words)
        if not thresholds.base_failed(len(words), _count_repeated_words(words, hashes)):
            examples.append(features(row["text"], hashes))
            labels.append(row["good"])
    model = QualityModel.fit(examples, np.array(labels, bool))
    yield pa.record_batch(
        {"weights": [model.weights.tobytes()], "intercept": [model.intercept]}
    )


def _score_text(
    text: bytes, model: QualityModel
) -> tuple[int, int, int, int, int, float]:
    words = text.split()
    hashes = word_hashes(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NOT_A_WORD_CHARACTER)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words, hashes),
        model.probability(features(text, hashes)),
    )


def _count_repeated_words(words: list[bytes], hashes: np.ndarray) -> int:
    """Count the words covered by repeated n-grams, verifying hash matches to rule out collisions."""
    ngram_hashes = gram_hashes(hashes, REPEAT_WINDOW)
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    candidate_starts = np.flatnonzero(np.isin(ngram_hashes, duplicate_hashes))
    ngrams = [
        tuple(words[start : start + REPEAT_WINDOW])
        for start in candidate_starts.tolist()
    ]
    ngram_counts = Counter(ngrams)
    duplicate_starts = candidate_starts[[ngram_counts[ngram] > 1 for ngram in ngrams]]
    return int(
        np.minimum(np.diff(duplicate_starts, append=len(words)), REPEAT_WINDOW).sum()
    )
