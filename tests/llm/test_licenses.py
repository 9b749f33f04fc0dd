"""Test license scanning against a naive word-by-word search and on modified notices."""

from __future__ import annotations

import re

import pytest

from spinmart.llm import queries
from spinmart.llm.license_templates import NOTICES, Template
from spinmart.llm.licenses import scan_licenses
from tests.llm import corpus
from tests.support import get_physical_plan, collect_multiset, table

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_search(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.lower(text))
    matches = [
        (start, label)
        for phrase_words, label in zip(map(str.split, PHRASES), PHRASES.values())
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrase_scan_matches_reference_search(spark, tmp_path, sample_dir):
    texts = [
        *corpus.read_sample_texts(sample_dir),
        *corpus.EDGE_CASE_TEXTS,
        "cc by nc " * 5_000,
    ]
    texts += [
        "under the mit the mit license",
        "under the MIT\u00a0license",
        "cc by ncé",
    ]
    texts += [
        "under the mit under the mit license the mit license",
        "under the m\u0130t license",
    ]
    texts += [f"{corpus.random_text(1, 100_000)}\nApache\nLicense, Version 2.0"]
    texts += ["apache license version 20", "CC_BY\x00NC"]
    result_df = queries.license_scan(spark, corpus.write_corpus(tmp_path, texts))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    rows = corpus.collect_ordered_by_id(result_df, *result_df.columns[1:])
    assert [row[:5] for row in rows] == [reference_search(text) for text in texts]
    for *_, base_labels, labels, score in rows:
        assert set(labels.split(",")) - {"gpl", ""} == set(base_labels.split(",")) - {
            ""
        }
        assert score == bool(labels)


def test_notice_matching_tolerates_minor_edits_but_not_major_ones(spark):
    (notice,) = (template.text for template in NOTICES if template.label == "mit")
    edited_notice = notice.replace("hereby ", "").replace(
        "any person", "any one real person"
    )
    words = notice.split()
    texts = [
        notice,
        edited_notice,
        " ".join(words[:30]),
        " ".join(words[35:] + words[:35]),
    ]
    scanned_df = scan_licenses(
        corpus.create_documents_df(spark, (f"a b {text} c" for text in texts))
    )
    (exact_match,), (fuzzy_match,), truncated_matches, reordered_matches = (
        row[0] for row in corpus.collect_ordered_by_id(scanned_df, "matches")
    )
    assert (
        exact_match["first_word"],
        exact_match["end_word"],
        exact_match["score"],
    ) == (2, 3 + len(words), 1)
    assert (fuzzy_match["label"], fuzzy_match["end_word"]) == (
        "mit",
        exact_match["end_word"] + 1,
    )
    assert 0.9 < fuzzy_match["score"] < 1
    assert truncated_matches == reordered_matches == []


def test_distinguishes_similar_licenses(spark):
    scanned_df = scan_licenses(
        corpus.create_documents_df(spark, (template.text for template in NOTICES))
    )
    actual = [
        {m["label"] for m in matches}
        for (matches,) in corpus.collect_ordered_by_id(scanned_df, "matches")
    ]
    assert actual == [{template.label} for template in NOTICES]


def test_deduplicates_identical_rows(spark):
    rows = [(1, "cc by nc"), (1, "cc by nc"), (None, "x cc by nc"), (None, None)]
    docs_df = corpus.with_conflicting_columns(
        table(spark, "doc_id long, text string", rows)
    )
    scanned_df = scan_licenses(docs_df).selectExpr("doc_id", "n_words", "size(matches)")
    assert collect_multiset(scanned_df) == {
        (1, 3, 1): 1,
        (None, 4, 1): 1,
        (None, 0, 0): 1,
    }
    assert scan_licenses(docs_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="needs a key"):
        scan_licenses(docs_df, [Template("short", "two words")])
