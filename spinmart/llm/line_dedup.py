"""Removes lines that many documents share, such as menus and disclaimers.

Every line is reduced to the SHA-256 of its key. Bloom filters set aside the lines that are
certainly unique, and only the suspected repeats are shuffled to be counted exactly. The texts
move once, to meet the numbers of the lines that they lose.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinmart.llm.bloom import find_duplicate_candidates
from spinmart.llm.text import (
    WHITE_SPACE,
    ascii_lower,
    join_to_documents,
    bind,
    document_key,
    sanitize_text,
)
from spinmart.operators.skew import lookup
from spinmart.sources.scratch import materialize


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    first: Callable[[str], Column] = F.max,
    with_counts: bool = False,
) -> DataFrame:
    """Remove lines that are duplicated across documents from `text`.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A normalized line
    with at least `min_length` code points that appears under at least `min_documents` distinct
    ids is removed from every document except the one selected by `first`.

    Null or empty text counts as one empty line and is left unchanged. All input rows are returned.
    Rows with the same id count as one document. Rows with a null id have their duplicate lines
    removed but do not count towards `min_documents`.

    Args:
        first: Aggregate (`F.max` or `F.min`) that selects the id of the document keeping the line.
        with_counts: Whether to add `n_lines` (the count before deduplication) and `n_dropped`.
    """
    line_hashes = materialize(_hash_lines(docs, min_length), "lines")
    candidates = materialize(
        find_duplicate_candidates(line_hashes, "digest"), "suspected-lines"
    )
    duplicates = (
        candidates.groupBy("digest")
        .agg(
            F.count_distinct("key.doc_id").alias("holders"),
            first("key.doc_id").alias("keeper"),
        )
        .filter(F.col("holders") >= min_documents)
    )
    lines_to_drop = (
        lookup(candidates, duplicates, ["digest"], "inner")
        .filter(~F.col("keeper").eqNullSafe(F.col("key.doc_id")))
        .groupBy("key")
        .agg(F.collect_set("line_no").alias("dropped"))
    )

    text = F.col("doc.text")
    dropped_indices = F.col("dropped")
    original_lines = F.split(F.coalesce(text, F.lit("")), "\n")
    new_text = F.when(dropped_indices.isNull(), text).otherwise(
        _remove_lines(original_lines, dropped_indices)
    )
    cleaned = F.col("doc").withField("text", new_text)
    if with_counts:
        cleaned = cleaned.withField(
            "n_lines", F.array_size(original_lines).cast("long")
        )
        cleaned = cleaned.withField(
            "n_dropped", F.zeroifnull(F.array_size(dropped_indices)).cast("long")
        )
    return (
        join_to_documents(docs, document_key(), lines_to_drop)
        .select(cleaned.alias("doc"))
        .select("doc.*")
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    keyed_docs = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    lines = keyed_docs.select(
        "key",
        F.posexplode(F.split(ascii_lower(F.col("text")), "\n")).alias(
            "line_no", "line"
        ),
    )
    normalized_line = F.btrim("line", F.lit(WHITE_SPACE))
    return lines.filter(F.length(normalized_line) >= min_length).select(
        "key", "line_no", F.unhex(F.sha2(normalized_line, 256)).alias("digest")
    )


def _remove_lines(lines: Column, dropped_indices: Column) -> Column:
    def join_remaining_lines(line_array: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.array_size(line_array) - 1), dropped_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda i: F.get(line_array, i)), "\n"
        )

    return bind(lines, join_remaining_lines)
