"""Detect license notices by diagonal voting, using only DataFrame functions.

Each text's word k-grams are joined to the template k-grams by hash. Hits are grouped by diagonal:
the position in the text minus the position in the template. An exact notice fills one diagonal;
inserted or deleted words shift the remaining hits to a nearby one. Nearby diagonals are merged,
and the resulting span is verified against the full template.

Templates are broadcast and only hits are shuffled, so texts are scanned once and never shuffled.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spinmart.llm.license_templates import TEMPLATES, Template
from spinmart.llm.text import ascii_lower, bind, document_key, sanitize_text
from spinmart.operators.frames import nested_literal

GRAM_WORDS = 3
MAX_TEMPLATE_GRAMS = 1_000_000
# All non-alphanumeric ASCII characters are word separators.
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TEMPLATE_GRAMS_SCHEMA = (
    "array<struct<wanted: array<string>, place: int, "
    "template: struct<number: int, label: string, words: int, key_first: int, key_last: int>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.8,
    max_drift: int = 5,
) -> DataFrame:
    """Return each document's `doc_id`, `n_words` and `matches`, with matches sorted by position.

    Each match has `first_word` and `end_word` (zero-based, end exclusive), the `template` index,
    its `label` and a `score`: the fraction of words shared by the span and the template, which is
    1 only for an exact match. Matches may overlap. Null or empty texts have no words. Rows are
    deduplicated by id and text, even if the id is null; other columns are ignored.

    Args:
        max_drift: Maximum number of words inserted or deleted at any one position in a notice.
    """
    hits = _find_gram_matches(docs, _build_template_grams(docs.sparkSession, templates))
    doc_keys = ["key", "n_words"]
    match_keys = [*doc_keys, "template"]
    diagonals = hits.groupBy(
        *match_keys, (F.col("at") - F.col("place")).alias("diagonal")
    ).agg(F.collect_set("place").alias("places"), F.collect_set("at").alias("starts"))

    # A full diagonal is an exact match and gets its own span, even when adjacent to another.
    is_exact = F.array_size("places") == F.col("template.words") - GRAM_WORDS + 1
    window = Window.partitionBy(*match_keys).orderBy("diagonal")
    drift = F.col("diagonal") - F.lag("diagonal").over(window)
    is_span_start = is_exact | F.lag(is_exact).over(window) | (drift > max_drift)
    spans = (
        diagonals.repartition("key")
        .withColumn("opens_span", is_span_start)
        .withColumn("span", F.count_if("opens_span").over(window))
        .groupBy(*match_keys, "span")
        .agg(
            F.flatten(F.collect_list("places")).alias("places"),
            F.flatten(F.collect_list("starts")).alias("starts"),
            F.max(is_exact).alias("full"),
        )
    )
    matches = F.array_sort(F.collect_list(_verified_match(min_score))).alias("matches")
    return (
        spans.groupBy(*doc_keys).agg(matches).select("key.doc_id", "n_words", "matches")
    )


def _word_grams(text: str) -> list[tuple[str, ...]]:
    words = re.findall(f"[^{re.escape(_SEPARATORS)}]+", text.translate(_LOWER))
    return list(zip(*(words[i:] for i in range(GRAM_WORDS))))


def _build_template_grams(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    rows = []
    for template_idx, template in enumerate(templates):
        grams, key = _word_grams(template.text), _word_grams(
            template.key or template.text
        )
        key_starts = [
            i for i in range(len(grams)) if key and grams[i : i + len(key)] == key
        ]
        if not key_starts:
            raise ValueError(
                f"{template} needs a key of {GRAM_WORDS} words within its text"
            )
        metadata = {
            "number": template_idx,
            "label": template.label,
            "words": len(grams) + GRAM_WORDS - 1,
            "key_first": key_starts[0],
            "key_last": key_starts[0] + len(key) - 1,
        }
        rows += [
            {"wanted": gram, "place": i, "template": metadata}
            for i, gram in enumerate(grams)
        ]
    if not 0 < len(rows) <= MAX_TEMPLATE_GRAMS:
        raise ValueError(
            f"templates must hold 1 to {MAX_TEMPLATE_GRAMS} k-grams to be broadcast"
        )
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(rows, _TEMPLATE_GRAMS_SCHEMA))
    )


def _find_gram_matches(docs: DataFrame, template_grams: DataFrame) -> DataFrame:
    """Return the k-grams that match a template, plus each document's first row even if unmatched."""
    words = F.array_remove(
        F.split(ascii_lower(sanitize_text(), blanking=_SEPARATORS), " "), ""
    )
    tokenized = docs.select(document_key().alias("key"), words.alias("words"))
    tokenized = tokenized.withColumn("n_words", F.array_size("words").cast("long"))
    num_grams = F.greatest(F.array_size("words") - GRAM_WORDS + 1, F.lit(0))
    shifted = [
        F.slice("words", i + 1, num_grams).alias(f"word_{i}") for i in range(GRAM_WORDS)
    ]
    grams = tokenized.select(
        "key", "n_words", F.posexplode_outer(F.arrays_zip(*shifted)).alias("at", "gram")
    )

    gram_words = [F.col("gram")[f"word_{i}"] for i in range(GRAM_WORDS)]
    same_hash = F.xxhash64(*gram_words) == F.xxhash64("wanted")
    # Express word equality as a range predicate to keep it out of the hash join key.
    same_words = F.array(*gram_words).between(F.col("wanted"), F.col("wanted"))
    joined = grams.join(F.broadcast(template_grams), same_hash & same_words, "left")
    return joined.filter(F.col("place").isNotNull() | (F.zeroifnull("at") == 0))


def _covered_words(starts_col: str) -> Column:
    ranges = F.transform(
        starts_col, lambda start: F.sequence(start, start + GRAM_WORDS - 1)
    )
    return F.array_size(F.array_distinct(F.flatten(ranges)))


def _verified_match(min_score: float) -> Column:
    """Return a span's match struct, or null if it lacks the key phrase or scores too low."""
    template = F.col("template")
    first = F.array_min("starts")
    end = F.array_max("starts") + GRAM_WORDS
    overlap = F.least(_covered_words("places"), _covered_words("starts"))
    # Fragments that cover the template out of order count as differing by at least one word.
    overlap = F.least(overlap, template["words"] - (~F.col("full")).cast("int"))
    key_positions = F.sequence(template["key_first"], template["key_last"])
    contains_key = F.array_size(F.array_except(key_positions, F.col("places"))) == 0

    def build_match(score: Column) -> Column:
        match_struct = F.struct(
            first.cast("long").alias("first_word"),
            end.cast("long").alias("end_word"),
            template["number"].alias("template"),
            template["label"].alias("label"),
            score.alias("score"),
        )
        return F.when(contains_key & (score >= min_score), match_struct)

    return bind(overlap / F.greatest(template["words"], end - first), build_match)
