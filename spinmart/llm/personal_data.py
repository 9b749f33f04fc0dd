"""Detects personal data (PII) with a semi-Markov conditional random field and four regexes.

The model scores whole spans by shape, check digits and context, and dynamic programming jointly
decodes all entity boundaries and types in a passage. Every entity has an anchor, such as a digit,
so only passages around anchors are decoded. Each text is processed in full and independently,
without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.llm.checksums import passes_luhn
from spinmart.llm.sampling import bounded_sample
from spinmart.llm.semi_crf import Candidates, Example, SemiCrf
from spinmart.llm.span_features import ANCHOR, NAME_CUES, Passage
from spinmart.llm.text import make_elementwise_udf, sanitize_text

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "ssn", "iban", "birthdate", "address", "name")

# The first two patterns also consume partial matches to avoid rescanning the same characters.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_A_DIGIT = re.compile(r"[^0-9]")
# Every alternative starts with a literal, which lets `re` skip quickly to candidate positions.
_MAY_ANCHOR = re.compile("|".join([*"0123456789@", *NAME_CUES]))
_CONTEXT_CHARS = 80

Span = tuple[str, int, int]


def train_personal_data_model(
    examples: DataFrame, max_rows: int = 3_000, epochs: int = 2
) -> SemiCrf:
    """Train the model on labelled sentences with `text` and `spans` of (kind, start, end).

    Uses a hash-based sample of at most `max_rows` rows. Rows with nulls, or with a span that is
    not among the candidate spans, are skipped. A model trained on no examples detects nothing.
    """
    non_null_examples = examples.select("text", "spans").dropna()
    sample = bounded_sample(non_null_examples, F.xxhash64("text", "spans"), max_rows)
    return fit_on_sentences(sample.collect(), epochs)


def fit_on_sentences(
    sentences: Iterable[tuple[str, Iterable[Span]]], epochs: int
) -> SemiCrf:
    examples = (_as_example(text, spans) for text, spans in sentences)
    return SemiCrf.fit(
        [example for example in examples if example], 1 + len(KINDS), epochs
    )


def find_personal_data(docs: DataFrame, model: SemiCrf) -> DataFrame:
    """Add `personal_data`, an array of (kind, start, end, by_pattern) with code point offsets.

    Spans are end-exclusive and sorted by `KINDS` order, then by start. All regex matches are kept;
    model predictions are added only if they do not overlap a regex match. Null or empty text has
    no spans. Duplicate rows are preserved, and the result depends only on `text`.
    """
    return_type = (
        "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
    )
    detect_udf = make_elementwise_udf(partial(personal_spans, model=model), return_type)
    return docs.withColumn("personal_data", detect_udf(sanitize_text()))


def personal_spans(text: str, model: SemiCrf) -> list[tuple[str, int, int, bool]]:
    passages = list(_anchored_passages(text))
    if not passages:
        return []
    spans = []
    pattern_mask = np.zeros(len(text), bool)
    for kind, start, end in find_pattern_spans(text):
        spans.append((kind, start, end, True))
        pattern_mask[start:end] = True
    for passage_start, passage_end in passages:
        for kind, start, end in predict_spans(text[passage_start:passage_end], model):
            if not pattern_mask[passage_start + start : passage_start + end].any():
                spans.append((kind, passage_start + start, passage_start + end, False))
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping regex matches, skipping any that fail validation."""
    for match in _EMAIL.finditer(text) if "@" in text else ():
        if match[1]:
            yield "email", *match.span()
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0").zfill(3) for octet in match[0].split("."))
        if match[1] and all(len(octet) == 3 and octet <= "255" for octet in octets):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if 16 <= len(digits := _NOT_A_DIGIT.sub("", match[0])) <= 19 and passes_luhn(
            digits
        ):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 8 <= len(_NOT_A_DIGIT.sub("", match[0])) <= 15:
            yield "phone", *match.span()


def predict_spans(text: str, model: SemiCrf) -> Iterator[Span]:
    passage = Passage(text)
    for start, end, label in model.best_entities(len(passage), passage.candidates()):
        yield KINDS[label - 1], int(passage.starts[start]), int(passage.ends[end - 1])


def _anchored_passages(text: str) -> Iterator[tuple[int, int]]:
    """Yield (start, end) context windows around anchors, merging overlapping or adjacent ones."""
    start = end = 0
    for candidate in _MAY_ANCHOR.finditer(text):
        if ANCHOR.match(text, candidate.start()):
            if candidate.start() - _CONTEXT_CHARS > end:
                if end:
                    yield start, end
                start = candidate.start() - _CONTEXT_CHARS
            end = candidate.end() + _CONTEXT_CHARS
    if end:
        yield start, end


def _as_example(text: str, spans: Iterable[Span]) -> Example | None:
    passage = Passage(text)
    if not len(passage):
        return None
    candidates = Candidates(*map(np.concatenate, zip(*passage.candidates())))
    starts = passage.starts[candidates.starts]
    ends = passage.ends[candidates.ends - 1]
    entities = []
    for kind, start, end in spans:
        (match_indices,) = np.nonzero((starts == start) & (ends == end))
        if not len(match_indices):
            return None
        label = 1 + KINDS.index(kind)
        entities.append(
            (
                candidates.starts[match_indices[0]],
                candidates.ends[match_indices[0]],
                label,
            )
        )
    return Example(len(passage), candidates, entities)
