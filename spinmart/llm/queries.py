"""Queries that run each operator with production settings on a full table in a data directory.

Results contain hashes and counts instead of raw text and tokens, so runs are easy to compare.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.llm import bpe, mixing
from spinmart.llm.embedding_dedup import cluster_embeddings
from spinmart.llm.html_text import extract_main_text
from spinmart.llm.license_templates import BASE_PHRASES
from spinmart.llm.licenses import scan_licenses
from spinmart.llm.line_dedup import drop_repeated_lines
from spinmart.llm.personal_data import (
    PATTERN_KINDS,
    find_personal_data,
    train_personal_data_model,
)
from spinmart.llm.personal_examples import generate_synthetic_examples
from spinmart.llm.quality import METRICS, evaluate_quality, train_quality_model
from spinmart.llm.quality_model import QualityModel
from spinmart.llm.secrets import GENERIC_RULES, find_secrets
from spinmart.llm.simhash import cluster_by_simhash
from spinmart.llm.vocabulary import Vocabulary

RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def production_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return train_quality_model(docs, labels)


def production_mix(docs: DataFrame) -> mixing.Mix:
    """Plan a mix with source weights cycling 3, 1, 2, a 150% word budget and at most 2 epochs."""
    return mixing.plan_mix(docs, (3, 1, 2), budget=1.5, max_epochs=2)


def production_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the BPE rank file from `tokenizer_dir`, falling back to `$TOKENIZER_DIR`."""
    return Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )


def token_digests(vocabulary: Vocabulary) -> list[Column]:
    """Summarize `ids` as a token count and SHA-256 hashes of the uint32 ids and decoded bytes."""
    ids = F.col("ids")
    return [
        F.array_size(ids).cast("long").alias("n_tokens"),
        F.sha2(bpe.as_uint32(ids, vocabulary), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(ids, vocabulary), 256).alias("decoded_sha256"),
    ]


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a hash of the generic-rule matches."""
    kinds = [rule.kind for rule in GENERIC_RULES]
    spans = F.col("secrets")
    generic_spans = F.filter(spans, lambda span: span["kind"].isin(kinds))
    scanned = find_secrets(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", *_span_report_columns(spans, generic_spans, kinds))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine similarity >= 0.98) and its cluster."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a hash of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = drop_repeated_lines(docs, with_counts=True)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and cluster (Hamming distance <= 3)."""
    clusters = cluster_by_simhash(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its rule-based and model filter results."""
    model = production_quality_model(spark, data_dir)
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"), model)
    fields = (*METRICS, "base_failed", "kept", "probability")
    return evaluated.select("doc_id", *(f"verdict.{name}" for name in fields))


def bpe_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded bytes."""
    vocabulary = production_vocabulary()
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return encoded.select("doc_id", *token_digests(vocabulary))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions and the labels of all matched templates."""
    matches = F.col("matches")
    base_matches = F.filter(
        matches, lambda m: (m["template"] < len(BASE_PHRASES)) & (m["score"] == 1)
    )

    def format_labels(match_array: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(match_array["label"])), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.array_size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that the production mix samples from each document."""
    return mixing.count_sampled_words(
        production_mix(read_table(spark, data_dir, "documents"))
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the pattern-based matches."""
    docs = read_table(spark, data_dir, "documents")
    model = train_personal_data_model(generate_synthetic_examples(docs))
    spans = F.col("personal_data")
    pattern_spans = F.filter(spans, lambda span: span["by_pattern"])
    scanned = find_personal_data(docs, model)
    return scanned.select(
        "doc_id", *_span_report_columns(spans, pattern_spans, PATTERN_KINDS)
    )


def _span_report_columns(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return F.array_size(
            F.filter(base_spans, lambda span: span["kind"] == kind)
        ).cast("long")

    def format_spans(span_array: Column) -> Column:
        entries = F.transform(
            span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    counts = [count_spans(kind).alias(f"n_{kind}") for kind in kinds]
    return [
        *counts,
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
