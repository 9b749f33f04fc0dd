"""Convert raw documents to training tokens: filter, clean, deduplicate, mix and encode.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
but the last preserve their input columns. Edge cases are handled as each operator documents: null
and empty texts fail the quality rules, duplicate rows are removed with the near duplicates, and
rows without an id are retained. Every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.llm import bpe, queries
from spinmart.llm.line_dedup import drop_repeated_lines
from spinmart.llm.mixing import build_mixed_documents
from spinmart.llm.quality import drop_low_quality
from spinmart.llm.simhash import drop_near_duplicates
from spinmart.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents. The model is trained on the labelled rows in `sf_dir`."""
    return drop_low_quality(docs, queries.production_quality_model(spark, sf_dir))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each widely shared line in only one document, without dropping any documents."""
    return _update_char_count(drop_repeated_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of SimHash near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice yields two rows."""
    return _update_char_count(build_mixed_documents(docs, queries.production_mix(docs)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token `ids`, with digests to verify that they decode to its text."""
    vocabulary = queries.production_vocabulary()
    encoded = bpe.encode(docs, vocabulary)
    return encoded.select("doc_id", *queries.token_digests(vocabulary), "source", "ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, storing each result as Parquet in the shared folder."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))
