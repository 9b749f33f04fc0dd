"""Test secret scanning against reference regular expressions. All credentials are fake."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinmart.llm import checksums, queries
from spinmart.llm.secrets import (
    GENERIC_RULES,
    ISSUER_RULES,
    find_secrets,
    build_secret_scanner,
)
from tests.llm import corpus
from tests.support import table

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    *"password PassWd secret TOKEN api_key apiKey secretoken AKIA akia = : \" ' - x".split(),
    *[
        " ",
        "\n",
        "\U0001f3b5",
        "to\u212aen",
        "\u017fecret",
        "ABCDEF012345",
        "0123456789abcdef",
    ],
]


def reference_scan(text: str) -> list[tuple[str, int, int]]:
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(value: int, alphabet: str, width: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[value // base**place % base] for place in reversed(range(width))
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_prefilter_has_no_false_negatives(text):
    assert build_secret_scanner(GENERIC_RULES)(text) == reference_scan(text)


def test_secret_scan_query_matches_reference(spark, tmp_path, sample_dir):
    long_text = (
        "f" * 200_000
        + " token=short " * 9_000
        + "\U0001f3b5 Secret': 'abcdefgh AKIA"
        + "Z" * 12
    )
    texts = [*corpus.read_sample_texts(sample_dir), *corpus.EDGE_CASE_TEXTS, long_text]
    result = queries.secret_scan(spark, corpus.write_corpus(tmp_path, texts))
    expected = []
    for spans in (reference_scan(text or "") for text in texts):
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == rule.kind for span in spans) for rule in GENERIC_RULES)
        expected.append((*counts, corpus.sha256(serialized_spans), serialized_spans))
    assert corpus.collect_ordered_by_id(result, *result.columns[1:]) == expected
    assert expected[-1][:3] == (1, 1, 1)


def _crc_token(prefix: str) -> str:
    body = "MadeUpForThisTestOnlyXyz012345"
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), checksums.BASE62, 6)


def _wallet_key() -> str:
    payload = bytes.fromhex("0488ade4") + bytes(9) + bytes(range(65))
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_base_n(
        int.from_bytes(payload + checksum, "big"), checksums.BASE58, 111
    )


@pytest.mark.parametrize(
    ("kind", "token"),
    [
        ("github", _crc_token("ghp_")),
        ("npm", _crc_token("npm_")),
        ("wallet", _wallet_key()),
        ("age", "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"),
    ],
    ids=["github", "npm", "wallet", "age"],
)
def test_token_is_detected_only_with_valid_checksum(kind, token):
    scan = build_secret_scanner(ISSUER_RULES)
    assert scan(f"é {token}.") == [(kind, 2, 2 + len(token))]
    assert scan(f"{token[:20]}{'X' if token[20] != 'X' else 'Z'}{token[21:]}") == []


def test_pem_block_requires_end_marker():
    scan = build_secret_scanner(ISSUER_RULES)
    header = "-----BEGIN EC PRIVATE KEY-----"
    body = "Q" * 80
    assert [
        span[0] for span in scan(f"{header}\n{body}\n{header.replace('BEGIN', 'END')}")
    ] == ["pem"]
    assert scan(f"{header}\n{body}\n") == []


def test_find_secrets_preserves_null_and_duplicate_rows(spark):
    docs = table(
        spark, "doc_id long, text string", [(None, "a" * 32), (1, None), (1, None)]
    )
    scanned_rows = find_secrets(corpus.with_conflicting_columns(docs)).collect()
    assert sorted(len(row.secrets) for row in scanned_rows) == [0, 0, 1]
    assert {row.key for row in scanned_rows} == {"mine"}
    assert find_secrets(docs.limit(0)).collect() == []
