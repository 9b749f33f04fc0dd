"""Byte-level BPE vocabulary and pre-tokenization of text into words."""

from __future__ import annotations

import base64
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

# Pre-tokenization pattern for the public GPT-2 family of rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_BATCH_BYTES = 8 << 20
ID_BITS = 24

_SPLIT = regex.compile(SPLIT_PATTERN)
_SPACES = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]
_MAY_START_SPACE = np.isin(np.arange(256), [space[0] for space in _SPACES])
_MAY_END_SPACE = np.isin(np.arange(256), [space[-1] for space in _SPACES])

_NOT_PLAIN, _LETTER, _DIGIT, _SIGN = range(4)
_BYTE_CLASSES = np.full(256, _NOT_PLAIN, np.uint8)
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_BYTE_CLASSES[list(string.punctuation.replace("'", "").encode())] = _SIGN


class Words(NamedTuple):
    """Dictionary-encoded words: text n is `distinct[sequence[bounds[n]:bounds[n + 1]]]`."""

    distinct: pa.BinaryArray
    sequence: np.ndarray
    bounds: np.ndarray


class RankMap(NamedTuple):
    """Rank lookup tables for bytes and token pairs, as lists because Spark map lookups are linear.

    If two tokens merge into a third, `slots[starts[left] + right]` is `left << ID_BITS | rank`.
    """

    byte_ids: list[int | None]
    starts: list[int]
    slots: list[int | None]


@dataclass(frozen=True)
class Vocabulary:
    """Token byte strings ordered by rank. A token's rank is also its id."""

    pieces: tuple[bytes, ...]

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Read a `.tiktoken` file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        by_rank = {int(rank): base64.b64decode(piece) for piece, rank in lines}
        if len({piece for piece in by_rank.values() if len(piece) == 1}) < 256:
            raise ValueError(f"{path} lacks a token for some single byte")
        return cls(tuple(by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)))

    def joinable_bytes(self) -> np.ndarray:
        """Return a 256x256 mask of the byte pairs that are adjacent in at least one token."""
        joinable = np.zeros((256, 256), bool)
        for pair in {pair for piece in self.pieces for pair in zip(piece, piece[1:])}:
            joinable[pair] = True
        return joinable

    @cached_property
    def rank_map(self) -> RankMap:
        """Lookup tables for every possible merge, since rank depends only on the merged bytes."""
        ranks = {piece: rank for rank, piece in enumerate(self.pieces)}
        merges_by_left = defaultdict(dict)
        for piece, rank in ranks.items():
            for split_idx in range(1, len(piece)):
                if piece[:split_idx] in ranks and piece[split_idx:] in ranks:
                    merges_by_left[ranks[piece[:split_idx]]][
                        ranks[piece[split_idx:]]
                    ] = rank

        # Row displacement: place the densest rows first, each at the lowest collision-free offset.
        starts, slots, occupied = [0] * len(self.pieces), {}, 0
        for left, row in sorted(merges_by_left.items(), key=lambda item: -len(item[1])):
            collisions = 0
            for right in row:
                collisions |= occupied >> right
            start = starts[left] = (collisions ^ (collisions + 1)).bit_length() - 1
            occupied |= sum(1 << right for right in row) << start
            slots |= {
                start + right: left << ID_BITS | rank for right, rank in row.items()
            }
        byte_ids = [ranks.get(bytes([byte])) for byte in range(256)]
        return RankMap(
            byte_ids, starts, [slots.get(n) for n in range(max(starts) + len(starts))]
        )


def split_words(texts: pa.Array, joinable: np.ndarray) -> Iterator[Words]:
    """Pre-tokenize a batch of texts with `SPLIT_PATTERN`, a few megabytes at a time.

    Matches are split further between bytes that are never adjacent in a token. This preserves the
    token ids, leaves fewer distinct words to merge and avoids quadratic time on very long words.
    """
    texts = texts.cast(pa.binary())
    _, batch_starts = np.unique(
        _to_bytes_and_offsets(texts)[1][:-1] // MAX_BATCH_BYTES, return_index=True
    )
    for start, end in zip(batch_starts, [*batch_starts[1:], len(texts)]):
        yield _split(texts[start:end], joinable)


def take_lists(lists: pa.ListArray, indices: pa.Array) -> pa.ListArray:
    """Return the int32 lists at `indices`, with an empty list for each null.

    Arrow's `take` is much faster on binary arrays than on list arrays.
    """
    as_binary = _slice_bytes(
        lists.values.to_numpy().view(np.uint8), 4 * lists.offsets.to_numpy()
    )
    data, offsets = _to_bytes_and_offsets(as_binary.take(indices))
    return pa.ListArray.from_arrays(offsets // 4, data.view(np.int32))


def _split(texts: pa.BinaryArray, joinable: np.ndarray) -> Words:
    # Deduplicate the chunks so the pattern runs at most once on each.
    data, text_offsets = _to_bytes_and_offsets(texts)
    chunk_offsets = _chunk_starts(data, text_offsets, joinable)
    chunks = _slice_bytes(data, chunk_offsets).dictionary_encode()

    data, dict_offsets = _to_bytes_and_offsets(chunks.dictionary)
    split_points = 1 + np.flatnonzero(~joinable[data[:-1], data[1:]])
    word_offsets = _merge_offsets(_match_starts(chunks.dictionary), split_points)
    words = _slice_bytes(data, word_offsets).dictionary_encode()

    first_words = np.searchsorted(word_offsets, dict_offsets)
    word_ids = take_lists(
        pa.ListArray.from_arrays(first_words, words.indices), chunks.indices
    )
    bounds = word_ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, text_offsets)]
    return Words(words.dictionary, word_ids.values.to_numpy(), bounds)


def _chunk_starts(
    data: np.ndarray, text_offsets: np.ndarray, joinable: np.ndarray
) -> np.ndarray:
    """Return the start offsets of chunks that can be matched independently, plus the end offset.

    No match extends from non-whitespace into a space or newline, and a newline between two
    non-whitespace characters is its own match. It is also safe to split between plain ASCII and a
    multibyte character if no token spans them, as a new match behaves like a continued one. The
    whitespace rule uses lookahead, so there is otherwise no split after whitespace.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    is_boundary[1:-1] = (before > ord(" ")) & (
        (after == ord(" ")) | (after == ord("\n"))
    )

    ascii_transitions = np.flatnonzero((before > 0x7F) != (after > 0x7F))
    pairs = before[ascii_transitions], after[ascii_transitions]
    is_boundary[
        1
        + ascii_transitions[
            ~joinable[pairs] & (_BYTE_CLASSES[np.minimum(*pairs)] != _NOT_PLAIN)
        ]
    ] = True

    multibyte_starts = np.flatnonzero(data >= 0xC0)
    multibyte_starts = multibyte_starts[_MAY_START_SPACE[data[multibyte_starts]]]
    multibyte_ends = multibyte_starts + np.where(data[multibyte_starts] < 0xE0, 2, 3)
    is_boundary[multibyte_ends[_MAY_END_SPACE[data[multibyte_ends - 1]]]] = False

    newlines = np.flatnonzero(before == ord("\n"))
    is_boundary[
        1 + newlines[is_boundary[newlines] & ~_MAY_START_SPACE[after[newlines]]]
    ] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _match_starts(chunks: pa.BinaryArray) -> np.ndarray:
    """Return the byte offset of each pattern match in `chunks`, plus the end offset.

    Most chunks are plain: visible ASCII with no apostrophe and at most one leading space. Their
    matches are just runs of letters, digits or punctuation, so only the others need the regex.
    """
    data, offsets = _to_bytes_and_offsets(chunks)
    lengths = np.diff(offsets)
    classes = _BYTE_CLASSES[data]
    leading_spaces = offsets[:-1][(data[offsets[:-1]] == ord(" ")) & (lengths > 1)]
    classes[leading_spaces] = classes[leading_spaces + 1]
    is_plain = np.ones(len(lengths), bool)
    is_plain[
        np.searchsorted(offsets, np.flatnonzero(classes == _NOT_PLAIN), "right") - 1
    ] = False
    in_plain_chunk = np.repeat(is_plain, lengths)
    class_changes = 1 + np.flatnonzero(
        (classes[1:] != classes[:-1]) & in_plain_chunk[1:]
    )

    matches = map(
        _SPLIT.findall, chunks.filter(~is_plain).cast(pa.string()).to_numpy(False)
    )
    _, regex_offsets = _to_bytes_and_offsets(
        pa.array([word for words in matches for word in words], "binary")
    )
    return _merge_offsets(
        offsets,
        np.concatenate(
            [class_changes, np.flatnonzero(~in_plain_chunk)[regex_offsets[:-1]]]
        ),
    )


def _to_bytes_and_offsets(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values' concatenated bytes and their start offsets, plus the end offset."""
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _merge_offsets(offsets: np.ndarray, extra_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[offsets] = is_boundary[extra_offsets] = True
    return np.flatnonzero(is_boundary)


def _slice_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return zero-copy slices of `data` between consecutive `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
