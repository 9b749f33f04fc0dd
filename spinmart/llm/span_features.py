"""Tokenization, candidate span generation and feature extraction for PII detection."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

from spinmart.llm.checksums import passes_luhn, passes_mod97
from spinmart.llm.semi_crf import FEATURE_BITS, Candidates

MAX_TOKENS = 16
# A candidate span must contain a digit or "@", or follow one of these name cues.
NAME_CUES = (
    "Mr",
    "Mrs",
    "Ms",
    "Dr",
    "Prof",
    "Dear",
    "Herr",
    "Frau",
    "Mme",
    "Name:",
    "name is",
)
ANCHOR = re.compile(rf"[0-9@]|\b(?:{'|'.join(NAME_CUES)})\.? (?=\w)")

_TOKEN = re.compile(r"[^\W_]+|\S|\n")
_TOKEN_BATCH_SIZE = 1024
_CONTEXT_TOKENS = 6
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
_CARD = re.compile(r"[2-6][0-9]{13,18}")
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_WELL_FORMED = re.compile(
    r"(?P<mailbox>[\w.%+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,})"
    rf"|(?P<octets>{_OCTET}(?:\.{_OCTET}){{3}})"
    r"|(?P<hextets>(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}|(?:[0-9a-f]{1,4}:)+(?::[0-9a-f]{1,4})+)"
)


class Passage:
    """Text with token offsets. A token is an alphanumeric run, a single symbol or a newline."""

    def __init__(self, text: str):
        self.text = text
        offsets = np.fromiter(
            (pos for token in _TOKEN.finditer(text) for pos in token.span()), int
        )
        self.starts = offsets[::2]
        self.ends = offsets[1::2]
        anchors = np.fromiter(
            (anchor.end() - 1 for anchor in ANCHOR.finditer(text)), int
        )
        self._anchors_before = np.searchsorted(
            anchors, np.concatenate([[0], self.ends])
        )

    def __len__(self) -> int:
        return len(self.starts)

    def candidates(self) -> Iterator[Candidates]:
        """Yield all candidate spans in chunks of bounded size."""
        for start in range(0, len(self), _TOKEN_BATCH_SIZE):
            yield self._ending_in(start, min(start + _TOKEN_BATCH_SIZE, len(self)))

    def _ending_in(self, start: int, stop: int) -> Candidates:
        offset = max(start - MAX_TOKENS - _CONTEXT_TOKENS, 0)
        starts = self.starts[offset : stop + 2]
        ends = self.ends[offset : stop + 2]
        tokens = [self.text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        is_word = np.array([token.isalnum() for token in tokens])
        can_start_span = is_word | np.array([token in "+(" for token in tokens])
        line_numbers = np.cumsum([0, *(token == "\n" for token in tokens)])

        last = np.repeat(np.arange(start, stop) - offset, MAX_TOKENS)
        first = last - np.tile(np.arange(MAX_TOKENS), stop - start)
        last, first = last[first >= 0], first[first >= 0]
        has_anchor = (
            self._anchors_before[offset + last + 1]
            > self._anchors_before[offset + first]
        )
        is_single_line = line_numbers[last] == line_numbers[first]
        is_candidate = (
            has_anchor & is_single_line & can_start_span[first] & is_word[last]
        )
        last, first = last[is_candidate], first[is_candidate]

        texts = (
            self.text[a:b] for a, b in zip(starts[first].tolist(), ends[last].tolist())
        )
        space_before = np.concatenate(
            [[True], starts[1:] > ends[:-1], [True, True]]
        ).astype(np.uint64)
        features = _extract_features(
            tokens,
            is_word,
            space_before,
            first,
            last,
            _hash_texts(map(_classify_span_format, texts)),
        )
        return Candidates(offset + first, offset + last + 1, features)


def _extract_features(
    tokens: list[str],
    is_word: np.ndarray,
    space_before: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    span_format: np.ndarray,
) -> np.ndarray:
    """Return a row of hashed feature ids for each span from token `first` to `last`, inclusive."""
    # Two empty padding tokens handle out-of-range lookups at either end.
    padded = [*tokens, "", ""]
    words = _hash_texts(token.lower() for token in padded)
    classes = _hash_texts(map(_token_class, padded))
    digits = np.array([len(token) * token.isdigit() for token in padded], np.uint64)
    token_shapes = _combine_hashes(classes, digits)
    digits_before = np.cumsum(digits) - digits
    digit_count = digits_before[last + 1] - digits_before[first]
    word_indices = np.concatenate([[-1, -1], np.flatnonzero(is_word)])
    prev_idx = np.searchsorted(word_indices, first) - 1
    prev_word = words[word_indices[prev_idx]]
    prev2_word = words[word_indices[prev_idx - 1]]

    coarse_shape = classes[first]
    shape = token_shapes[first]
    for step in range(1, MAX_TOKENS):
        active = np.flatnonzero(first + step <= last)
        idx = first[active] + step
        coarse_shape[active] = (
            coarse_shape[active] + space_before[idx]
        ) * _HASH_MULTIPLIER + classes[idx]
        shape[active] = (
            shape[active] + space_before[idx]
        ) * _HASH_MULTIPLIER + token_shapes[idx]

    templates = [
        (span_format,),
        (coarse_shape,),
        (shape, span_format),
        (digit_count, classes[first]),
        (prev_word,),
        (prev_word, coarse_shape),
        (prev2_word, prev_word),
        (words[first],),
        (words[last],),
        (words[np.minimum(first + 1, last)],),
        (classes[first - 1], space_before[first], classes[first]),
        (
            classes[last],
            space_before[last + 1],
            classes[last + 1],
            space_before[last + 2],
        ),
    ]
    hashes = [
        _combine_hashes(*parts, np.uint64(i)) for i, parts in enumerate(templates)
    ]
    return (np.stack(hashes, axis=1) >> (64 - FEATURE_BITS)).astype(np.int32)


def _token_class(token: str) -> str:
    if token.isalpha():
        return "a" if token.islower() else "A" if token.isupper() else "Aa"
    return "9" if token.isdigit() else "a9" if token.isalnum() else token


def _classify_span_format(span: str) -> str:
    """Classify a span by its syntax and check digits, or return "" if no format matches."""
    if len(span) > 254:
        return ""
    compact = span.replace(" ", "").replace("-", "")
    if _CARD.fullmatch(compact) and passes_luhn(compact):
        return "luhn"
    if _ACCOUNT.fullmatch(compact) and passes_mod97(compact):
        return "mod97"
    return match.lastgroup if (match := _WELL_FORMED.fullmatch(span)) else ""


def _hash_texts(texts: Iterable[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, map(str.encode, texts)), np.uint64)


def _combine_hashes(*parts: np.ndarray) -> np.ndarray:
    combined = parts[0] * _HASH_MULTIPLIER
    for part in parts[1:]:
        combined = (combined + part) * _HASH_MULTIPLIER
    return combined
