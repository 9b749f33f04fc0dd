"""Find candidate duplicate rows using two Bloom filters: hashes seen once and hashes seen twice.

A hash already in the seen-once filter is added to the seen-twice filter. Both are partitioned into
segments whose count scales with the row count, so they never saturate, and even a heavily skewed
hash contributes at most two entries per batch to its segment. The large seen-once segments stay
local to their tasks. The seen-twice segments are sized for the duplicates only, and are the only
ones that rows are probed against. All bits for a hash fall within one 64-bit word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinmart.operators.skew import SaltedRows
from spinmart.sources.scratch import materialize

BROADCAST_BYTES = 64 << 20
_SEGMENT_WORDS = 1 << 14
_SEGMENT_BITS = 64 * _SEGMENT_WORDS
_DUPLICATES_PER_WORD = 2
# A slot is 32 bits of a hash: a 14-bit word index (high bits) and three 6-bit offsets in that word.
_BIT_FIELDS = (0, 6, 12)
_WORD_FIELD = 18


def find_duplicate_candidates(
    rows: DataFrame,
    column: str,
    bits_per_row: int = 16,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return all rows with a duplicated `column` value, with a false positive rate below 1%.

    The seen-twice filter is broadcast if it fits in `broadcast_bytes`. Otherwise the rows are
    shuffled by segment in a salted join. `rows` is read three times, so it should be materialized.
    """
    num_segments = 1 + rows.count() * bits_per_row // _SEGMENT_BITS
    hash_col = F.xxhash64(column)
    hashed_rows = rows.withColumns(
        {
            "segment": F.shiftrightunsigned(hash_col, 32) % num_segments,
            "slot": hash_col.bitwiseAND(0xFFFFFFFF),
        }
    )
    seen_twice = (
        hashed_rows.select("segment", "slot")
        .mapInArrow(_pack_slots, "segment long, slots binary")
        .groupBy("segment")
        .applyInArrow(_build_segment, "segment long, twice array<long>")
    )
    seen_twice = materialize(seen_twice, "twice-seen")
    (num_words,) = seen_twice.agg(F.zeroifnull(F.sum(F.array_size("twice")))).first()
    if 8 * num_words <= broadcast_bytes:
        joined = hashed_rows.join(F.broadcast(seen_twice), "segment")
    else:
        joined = SaltedRows(hashed_rows, ["segment"]).join(
            seen_twice.hint("shuffle_hash")
        )
    return joined.filter(_might_contain(F.col("twice"), F.col("slot"))).select(
        rows.columns
    )


def _pack_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch's slots by segment as 4-byte values, keeping at most two copies of each."""
    for batch in batches:
        if batch.num_rows:
            packed_keys = np.sort(
                batch["segment"].to_numpy() << 32 | batch["slot"].to_numpy()
            )
            packed_keys = np.concatenate(
                [packed_keys[:2], packed_keys[2:][packed_keys[2:] != packed_keys[:-2]]]
            )
            segments, offsets = np.unique(packed_keys >> 32, return_index=True)
            slots = [
                part.tobytes()
                for part in np.split(packed_keys.astype(np.uint32), offsets[1:])
            ]
            yield pa.record_batch({"segment": segments, "slots": slots})


def _build_segment(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    seen_once = np.zeros(_SEGMENT_WORDS, np.int64)
    duplicate_slots = np.empty(0, np.uint32)
    for batch in batches:
        batch_slots = np.frombuffer(b"".join(batch["slots"].to_pylist()), np.uint32)
        slots, counts = np.unique(batch_slots, return_counts=True)
        already_seen = seen_once[slots >> _WORD_FIELD] & _bit_masks(
            slots
        ) == _bit_masks(slots)
        duplicate_slots = np.union1d(
            duplicate_slots, slots[already_seen | (counts > 1)]
        )
        _insert(seen_once, slots)
    seen_twice = np.zeros(1 + len(duplicate_slots) // _DUPLICATES_PER_WORD, np.int64)[
        :_SEGMENT_WORDS
    ]
    _insert(seen_twice, duplicate_slots)
    yield pa.record_batch({"segment": [key[0].as_py()], "twice": [seen_twice]})


def _bit_masks(slots: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(
        [np.int64(1) << (slots >> shift & 63) for shift in _BIT_FIELDS]
    )


def _insert(words: np.ndarray, slots: np.ndarray) -> None:
    np.bitwise_or.at(words, (slots >> _WORD_FIELD) % len(words), _bit_masks(slots))


def _might_contain(words: Column, slot: Column) -> Column:
    word = F.get(
        words, F.shiftright(slot, _WORD_FIELD).cast("int") % F.array_size(words)
    )
    bits = (
        F.shiftright(slot, shift).bitwiseAND(63).cast("int") for shift in _BIT_FIELDS
    )
    return reduce(lambda a, b: a & b, (F.bit_get(word, bit) == 1 for bit in bits))
