"""Byte-level BPE implemented with Spark higher-order functions and a literal rank map.

The distinct words in the corpus are counted, and the most frequent are pre-encoded into a
size-limited lookup table that is distributed to every executor. All other words are encoded inline
with the same expression, so texts and tokens are never shuffled and the table size does not affect
results. Python only splits texts into words and looks them up, so a task needs one Python worker.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.llm.text import bind, sanitize_text
from spinmart.llm.vocabulary import (
    MAX_BATCH_BYTES,
    ID_BITS,
    Vocabulary,
    Words,
    split_words,
    take_lists,
)
from spinmart.operators.frames import nested_literal
from spinmart.sources.scratch import materialize, new_folder

SESSION_LIMITS = {
    # Tokens use several times as much memory as the source text.
    "spark.sql.execution.arrow.maxBytesPerBatch": MAX_BATCH_BYTES,
    # Spark retains the string of every executed plan, which would include the entire rank map.
    "spark.sql.maxPlanStringLength": 64 << 10,
}

# Below this many parts, merging one pair at a time is cheaper than a bulk merge and is equivalent.
_MAX_SHORT_WORD_PARTS = 32
_RANK_SHIFT = ID_BITS + _MAX_SHORT_WORD_PARTS.bit_length()
_NO_RANK = (1 << ID_BITS) - 1
_LOOKUP_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})


def encode(
    docs: DataFrame, vocabulary: Vocabulary, table_bytes: int = 128 << 20
) -> DataFrame:
    """Add an `ids` column with the token ids of each full text, without special tokens.

    Null or empty texts produce no tokens. Tokens depend only on the text column, and duplicate
    rows are preserved. Letters and digits are classified according to the Unicode version of the
    installed `regex` package.

    Caps the session configs in `SESSION_LIMITS`, which limits memory without affecting results.

    Args:
        table_bytes: Maximum size of the pre-encoded word lookup table held by each task.
    """
    _apply_session_limits(docs.sparkSession)
    joinable = vocabulary.joinable_bytes()
    frequent_words = _frequent_words(docs, joinable, table_bytes)
    encoded_words = frequent_words.withColumn(
        "ids", encode_word(F.col("word"), vocabulary)
    )
    file_names = _distribute_table(encoded_words)

    @F.arrow_udf("runs array<array<int>>, rare array<binary>")
    def lookup_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = pq.read_table(
            [SparkFiles.get(n) for n in file_names],
            schema=_LOOKUP_SCHEMA,
            use_threads=False,
        )
        for texts in batches:
            chunks = [
                _lookup_token_ids(words, table)
                for words in split_words(texts, joinable)
            ]
            yield pa.concat_arrays(chunks)
        # Free the table's memory explicitly, since the Python worker is reused for other tasks.
        del table
        pa.default_memory_pool().release_unused()

    def resolve_ids(run: Column, rare_word: Column) -> Column:
        return F.when(rare_word.isNull(), run).otherwise(
            encode_word(rare_word, vocabulary)
        )

    result = lookup_words(sanitize_text())
    return docs.withColumn(
        "ids", F.flatten(F.zip_with(result["runs"], result["rare"], resolve_ids))
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The concatenated pieces that `ids` stand for. An id outside the vocabulary is an error."""
    return _concat_pieces(ids, vocabulary.pieces)


def as_uint32(ids: Column, vocabulary: Vocabulary) -> Column:
    """Serialize `ids` as little-endian 32-bit integers, the format that training jobs read."""
    return _concat_pieces(
        ids, [i.to_bytes(4, "little") for i in range(len(vocabulary.pieces))]
    )


def _concat_pieces(ids: Column, pieces: Sequence[bytes]) -> Column:
    table = nested_literal(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    )
    unknown_id_error = F.raise_error("an id outside the vocabulary")
    token_bytes = F.transform(
        ids, lambda i: F.coalesce(F.get(table, i), unknown_id_error)
    )
    # `array_join` requires strings, but neither it nor the casts validate the bytes. Cast outside
    # the lambda, which would otherwise copy every string it returns.
    return F.array_join(token_bytes.cast("array<string>"), "").cast("binary")


def encode_word(word: Column, vocabulary: Vocabulary) -> Column:
    """Encode a non-empty word as token ids."""
    rank_map = vocabulary.rank_map
    byte_ids = nested_literal(rank_map.byte_ids, "array<long>")
    chars = F.split(F.decode(word, "ISO-8859-1"), "")
    ids = F.transform(chars, lambda char: byte_ids[F.ascii(char)])

    def merge_with_rank_map(starts: Column, slots: Column) -> Column:
        def lookup_rank(left: Column, right: Column) -> Column:
            # A slot owned by another left token still has high bits set, so it is treated as empty.
            rank = slots[starts[left] + right].bitwiseXOR(F.shiftleft(left, ID_BITS))
            return F.least(rank, F.lit(_NO_RANK))

        return _apply_merges(ids, F.length(word), lookup_rank)

    starts = nested_literal(rank_map.starts, "array<long>")
    slots = nested_literal(rank_map.slots, "array<long>")
    return bind(
        starts,
        lambda starts: bind(slots, lambda slots: merge_with_rank_map(starts, slots)),
    )


def _apply_merges(
    ids: Column, length: Column, rank_fn: Callable[[Column, Column], Column]
) -> Column:
    """Merge adjacent pairs among `length` ids, lowest rank first, until no pair forms a token.

    The accumulator holds one bit-packed integer per word part. From high bits to low, it stores
    the rank of merging the part with the next one, the part's position, and its token id. The
    minimum value is therefore the leftmost merge with the lowest rank.
    """
    unmergeable = _NO_RANK << _RANK_SHIFT

    def pack(token: Column, next_token: Column, pos: Column) -> Column:
        return (
            F.shiftleft(rank_fn(token, next_token), _RANK_SHIFT)
            .bitwiseOR(pos)
            .bitwiseOR(token)
        )

    def pack_ids(ids: Column) -> Column:
        return F.transform(
            ids,
            lambda token, i: pack(
                token, F.get(ids, i + 1), _position(F.shiftleft(i, ID_BITS))
            ),
        )

    def merge_step(parts: Column, _: Column) -> Column:
        def merge_at(idx: Column) -> Column:
            merged_id = _rank(parts[idx])

            # Only the merged part and its predecessor need new ranks.
            def update_part(part: Column, i: Column) -> Column:
                merged_part = pack(
                    merged_id, _id(F.get(parts, idx + 2)), _position(part)
                )
                prev_part = pack(_id(part), merged_id, _position(part))
                cases = F.when(i > idx, part).when(i == idx, merged_part)
                return cases.when(i == idx - 1, prev_part).otherwise(part)

            single = F.transform(F.array_remove(parts, parts[idx]), update_part)
            bulk = bind(_merge_all_at_rank(parts, merged_id), pack_ids)
            is_short = F.array_size(parts) < _MAX_SHORT_WORD_PARTS
            return (
                F.when(parts[idx] >= unmergeable, parts)
                .when(is_short, single)
                .otherwise(bulk)
            )

        return bind(
            F.array_position(parts, F.array_min(parts)).cast("int") - 1, merge_at
        )

    # `aggregate` cannot exit early and copies its accumulator at every step. Group the steps into
    # rounds of doubling size so that a fully merged word skips the remaining rounds entirely.
    def merge_round(parts: Column, exponent: Column) -> Column:
        num_steps = F.least(F.array_size(parts) - 1, F.pow(2, exponent)).cast("int")
        merged = F.aggregate(F.array_repeat(F.lit(0), num_steps), parts, merge_step)
        return F.when(F.array_min(parts) >= unmergeable, parts).otherwise(merged)

    exponents = F.sequence(F.lit(4), F.greatest(F.lit(4), F.ceil(F.log2(length))))
    final_parts = F.aggregate(exponents, bind(ids, pack_ids), merge_round)
    return F.transform(final_parts, lambda part: _id(part).cast("int"))


def _rank(part: Column) -> Column:
    return F.shiftright(part, _RANK_SHIFT)


def _position(part: Column) -> Column:
    """Extract the position bits. They wrap in long words, but only single-pair merges use them."""
    return part.bitwiseAND((1 << _RANK_SHIFT) - (1 << ID_BITS))


def _id(part: Column) -> Column:
    return part.bitwiseAND((1 << ID_BITS) - 1)


def _merge_all_at_rank(parts: Column, rank: Column) -> Column:
    """Return the ids after all merges at `rank`. Overlaps, as in "aaa", resolve left to right."""
    markers = F.transform(
        parts, lambda part: F.when(_rank(part) == rank, "x").otherwise("-")
    )
    merge_mask = F.regexp_replace(F.array_join(markers, ""), "x.", "xo").cast("binary")

    def apply_mask(mask: Column) -> Column:
        def resolve_token(part: Column, i: Column) -> Column:
            marker = F.substring(mask, i + 1, 1)
            return F.when(marker == b"-", _id(part)).when(marker == b"x", rank)

        return F.filter(
            F.transform(parts, resolve_token), lambda token: token.isNotNull()
        )

    return bind(merge_mask, apply_mask)


def _frequent_words(
    docs: DataFrame, joinable: np.ndarray, table_bytes: int
) -> DataFrame:
    """Return the most frequent repeated words that fit in `table_bytes` along with their ids."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"], joinable):
                yield pa.record_batch(
                    {"word": words.distinct, "uses": np.bincount(words.sequence)}
                )

    counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_words, "word binary, uses long"
    )
    tiers = counts.groupBy("word").agg(F.floor(F.log2(F.sum("uses"))).alias("tier"))
    tiers = materialize(tiers.filter(F.col("tier") > 0), "repeated-words")
    # Each entry stores two offsets, the word, and at most one 4-byte id per byte of the word.
    sizes = (
        tiers.groupBy("tier")
        .agg(F.sum(8 + 5 * F.length("word").cast("long")))
        .collect()
    )
    selected_tiers = [
        tier
        for tier, _ in sizes
        if sum(size for t, size in sizes if t >= tier) <= table_bytes
    ]
    return tiers.filter(F.col("tier").isin(selected_tiers)).select("word")


def _distribute_table(table: DataFrame) -> list[str]:
    """Write a table to shared storage, distribute it to executors, and return its file names.

    The files are retained until the application ends because replacement executors need them too.
    """
    spark = table.sparkSession
    folder = new_folder(table.sparkSession, "word-table")
    table.write.parquet(folder)
    paths = spark.read.schema(table.schema).parquet(folder).inputFiles()
    for path in paths:
        spark.sparkContext.addFile(path)
    return [path.rpartition("/")[2] for path in paths]


def _apply_session_limits(spark: SparkSession) -> None:
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    for key, limit in SESSION_LIMITS.items():
        if parse_bytes(spark.conf.get(key)) > limit:
            spark.conf.set(key, str(limit))


def _lookup_token_ids(words: Words, table: pa.Table) -> pa.StructArray:
    """Return each text's runs of pre-encoded ids, interleaved with the words missing from `table`.

    The two lists are aligned: a rare word has an empty run, and every other run has a null word.
    """
    distinct_idx = pc.index_in(table["word"], value_set=words.distinct)
    in_batch = distinct_idx.is_valid()
    slot_by_word = np.full(len(words.distinct), -1, np.int32)
    known_ids = table["ids"].filter(in_batch).combine_chunks()
    slot_by_word[distinct_idx.filter(in_batch).to_numpy()] = np.arange(len(known_ids))

    slots = slot_by_word[words.sequence]
    ids = take_lists(known_ids, pa.array(slots, mask=slots < 0))
    misses = np.flatnonzero(slots < 0)
    text_offsets = 2 * np.searchsorted(misses, words.bounds) + np.arange(
        len(words.bounds)
    )
    run_starts = np.sort(np.concatenate([words.bounds, misses, misses + 1]))
    runs = pa.ListArray.from_arrays(ids.offsets.to_numpy()[run_starts], ids.values)
    rare_idx = np.full(len(runs), -1, np.int32)
    rare_idx[np.searchsorted(run_starts, misses, "right") - 1] = words.sequence[misses]
    rare_words = words.distinct.take(pa.array(rare_idx, mask=rare_idx < 0))
    fields = [
        pa.ListArray.from_arrays(text_offsets, values) for values in (runs, rare_words)
    ]
    return pa.StructArray.from_arrays(fields, ["runs", "rare"])
