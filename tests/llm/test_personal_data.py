"""Test PII detection: the regex patterns, the semi-CRF model and its dynamic programming.

All personal data is fictional.
"""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinmart.llm import personal_data, queries
from spinmart.llm.personal_examples import planted_example, generate_synthetic_examples
from spinmart.llm.semi_crf import Candidates, Example, SemiCrf
from tests.llm import corpus
from tests.support import collect_multiset, table

FILLER_SENTENCES = [corpus.random_text(n, 12).capitalize().split() for n in range(200)]
FRAGMENTS = [
    *"a _ @ . . .1 .255 .256 .0007 - + +1 ( ) 0 4111 1111 111111111111 b.c".split(),
    " ",
]


def reference_scan(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card_number(value: str) -> bool:
        luhn_terms = (
            d * (1 + n % 2) for n, d in enumerate(reversed(extract_digits(value)))
        )
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(t - 9 * (t > 9) for t in luhn_terms) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model() -> SemiCrf:
    return personal_data.fit_on_sentences(
        [planted_example(n, FILLER_SENTENCES) for n in range(3_000)], 2
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_linear_time_patterns_match_reference_scan(text):
    assert list(personal_data.find_pattern_spans(text)) == reference_scan(text)


def test_query_returns_all_pattern_spans_without_false_positives(
    spark, tmp_path, sample_dir
):
    texts = [
        *corpus.read_sample_texts(sample_dir),
        *corpus.EDGE_CASE_TEXTS,
        "\U0001f3b5 a@b.c_d@e.f 1.2.3.4",
    ]
    result_df = queries.personal_data_scan(spark, corpus.write_corpus(tmp_path, texts))
    for row, text in zip(
        corpus.collect_ordered_by_id(result_df, *result_df.columns[1:]),
        texts,
        strict=True,
    ):
        spans = reference_scan(text or "")
        expected_spans = [":".join(map(str, span)) for span in spans]
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in personal_data.PATTERN_KINDS
        )
        assert row[:5] == (*counts, corpus.sha256(",".join(expected_spans)))
        actual_spans = row[5].split(",") if row[5] else []
        assert [
            span for span in actual_spans if span in expected_spans
        ] == expected_spans
        # On this data, the model may only add spans that the regexes merge, such as adjacent card numbers.
        for kind, start, end in (span.split(":") for span in actual_spans):
            span_text = text[int(start) : int(end)]
            assert (kind, 0, len(span_text)) in reference_scan(span_text)


def test_model_predicts_exact_spans_in_held_out_sentences(model):
    held_out_sentences = [
        corpus.random_text(-n, 12).split() for n in range(1_000, 1_100)
    ]
    expected, predicted = set(), set()
    for text, spans in (
        planted_example(n, held_out_sentences) for n in range(10_000, 10_500)
    ):
        expected |= {(text, *span) for span in spans}
        predicted |= {
            (text, *span) for span in personal_data.predict_spans(text, model)
        }
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_model_infers_span_boundaries_and_entity_types_from_context(model):
    text = (
        "Dear Ada Quill, born on 3 May 1961, lives at 12 Elm Street. Call (212) 555-0142 or pay to "
        "GB82 WEST 1234 5698 7654 32. Version 2.4.10 was released on 3 May 2019 and sold 12,500."
    )
    actual = [
        (kind, text[start:end])
        for kind, start, end, _ in personal_data.personal_spans(text, model)
    ]
    assert actual == [
        ("phone", "(212) 555-0142"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("birthdate", "3 May 1961"),
        ("address", "12 Elm Street"),
        ("name", "Ada Quill"),
    ]


def test_scans_very_long_text_without_truncation(model):
    text = (
        f"{'a' * 300_000}@ {'7' * 9_000}.1.1.1 " + "page 7 and SSN 078-05-1120, " * 400
    )
    assert [span[0] for span in personal_data.personal_spans(text, model)] == [
        "ssn"
    ] * 400


def segmentations(start: int, length: int) -> list[list[tuple[int, int, int]]]:
    if start == length:
        return [[]]
    ends = range(start + 1, min(start + 3, length) + 1)
    first_segments = [
        (start, start + 1, 0),
        *((start, end, label) for end in ends for label in (1, 2)),
    ]
    return [
        [first, *rest]
        for first in first_segments
        for rest in segmentations(first[1], length)
    ]


@pytest.mark.parametrize("seed", range(5))
def test_decoding_and_gradient_match_brute_force_enumeration(seed):
    rng = np.random.default_rng(seed)
    spans = [
        (start, end) for end in range(1, 6) for start in range(max(end - 3, 0), end)
    ]
    candidates = Candidates(*np.array(spans).T, np.arange(len(spans))[:, None])
    crf = SemiCrf(rng.normal(size=(len(spans), 3)), rng.normal(size=(3, 3)))

    paths = segmentations(0, 5)
    feature_counts = np.zeros((len(paths), len(spans), 3))
    transition_counts = np.zeros((len(paths), 3, 3))
    for n, path in enumerate(paths):
        labels = [0, *(label for *_, label in path), 0]
        np.add.at(transition_counts[n], (labels[:-1], labels[1:]), 1)
        for start, end, label in path:
            feature_counts[n, spans.index((start, end)), label] = label > 0
    unnormalized_probs = np.exp(
        np.tensordot(feature_counts, crf.weights)
        + np.tensordot(transition_counts, crf.transitions)
    )

    best_entities = [
        segment for segment in paths[unnormalized_probs.argmax()] if segment[2]
    ]
    assert crf.best_entities(5, [candidates]) == best_entities
    feature_indices, feature_grad, transition_grad = crf.gradient(
        [Example(5, candidates, best_entities)]
    )
    for actual, counts, indices in (
        (feature_grad, feature_counts, feature_indices),
        (transition_grad, transition_counts, ...),
    ):
        assert np.allclose(
            actual,
            (
                np.average(counts, 0, unnormalized_probs)
                - counts[unnormalized_probs.argmax()]
            )[indices],
        )


def test_preserves_null_and_duplicate_rows(spark):
    rows = [(None, "a@b.c, SSN 078-05-1120"), (1, None), (1, None)]
    docs_df = corpus.with_conflicting_columns(
        table(spark, "doc_id long, text string", rows)
    )
    assert (
        generate_synthetic_examples(docs_df, 20).count()
        == generate_synthetic_examples(docs_df.limit(0), 20).count()
        == 20
    )
    untrained_model = personal_data.train_personal_data_model(
        generate_synthetic_examples(docs_df, 0)
    )
    result_df = personal_data.find_personal_data(docs_df, untrained_model)
    assert collect_multiset(result_df.selectExpr("doc_id", "size(personal_data)")) == {
        (None, 1): 1,
        (1, 0): 2,
    }
    assert (
        personal_data.find_personal_data(docs_df.limit(0), untrained_model).collect()
        == []
    )
