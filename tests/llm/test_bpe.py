"""Test BPE token IDs against tiktoken and check the encode/decode round trip."""

from __future__ import annotations

import itertools
import random
import string
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spinmart.llm import bpe, queries
from spinmart.llm.vocabulary import SPLIT_PATTERN, Vocabulary, split_words
from tests.llm import corpus
from tests.support import get_physical_plan, table

TINY_VOCABULARY = Vocabulary(
    (*(bytes([n]) for n in range(256)), b"aa", b"ab", b"aaaa", b"aab", b" ab")
)


def tiktoken_encoder(vocabulary: Vocabulary) -> tiktoken.Encoding:
    ranks = {piece: rank for rank, piece in enumerate(vocabulary.pieces)}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("ast'1.   \n\t\x1c\x85\u00a0à\u2003\U0001f3b5"), min_size=1))
def test_splitting_deduplicated_chunks_matches_splitting_full_texts(texts):
    (words,) = split_words(pa.array(["skipped", *texts])[1:], np.ones((256, 256), bool))
    actual = words.distinct.cast(pa.string()).take(words.sequence).to_pylist()
    words_per_text = [
        actual[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert words_per_text == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@settings(max_examples=300, deadline=None, database=None)
@given(st.text(string.printable + " " * 20 + "\x00\x7fé"))
def test_split_matches_regex_for_all_ascii_character_classes(text):
    (words,) = split_words(pa.array([text]), np.ones((256, 256), bool))
    actual = words.distinct.cast(pa.string()).take(words.sequence).to_pylist()
    assert actual == regex.findall(SPLIT_PATTERN, text)


def test_simple_ascii_chunks_skip_regex_fallback():
    text = "Take 12kg, (or so)... it's très bien"
    with mock.patch(
        "spinmart.llm.vocabulary._SPLIT", wraps=regex.compile(SPLIT_PATTERN)
    ) as regex_spy:
        (words,) = split_words(pa.array([text]), np.ones((256, 256), bool))
    assert [call.args[0] for call in regex_spy.findall.call_args_list] == [
        " it's",
        " très",
    ]
    actual = words.distinct.cast(pa.string()).take(words.sequence).to_pylist()
    assert actual == regex.findall(SPLIT_PATTERN, text)


def test_text_adjacent_to_newlines_and_accents_skips_regex_fallback():
    text = "one.\nTwo\nthree Köln schön\nböse"
    joinable = np.ones((256, 256), bool)
    joinable[:128, 128:] = joinable[128:, :128] = False
    with mock.patch(
        "spinmart.llm.vocabulary._SPLIT", wraps=regex.compile(SPLIT_PATTERN)
    ) as regex_spy:
        list(split_words(pa.array([text]), joinable))
    assert [call.args[0] for call in regex_spy.findall.call_args_list] == ["\n", "ö"]


def test_short_words_are_split_at_unmergeable_byte_pairs_and_deduplicated():
    (words,) = split_words(
        pa.array(["abxab", "xaab", "aabx"]), TINY_VOCABULARY.joinable_bytes()
    )
    assert words.distinct.to_pylist() == [b"ab", b"x", b"aab"]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.text("arest''1.  \n\n\t\x1c\x85\u00a0àö”\u2003\u3000音\U0001f3b5"),
        min_size=1,
    ),
    st.integers(0, 99),
)
def test_splits_at_regex_match_boundaries_and_unmergeable_byte_pairs(texts, seed):
    joinable = np.random.default_rng(seed).random((256, 256)) < 0.5
    (words,) = split_words(pa.array(texts), joinable)
    actual = words.distinct.take(words.sequence).to_pylist()
    for text, start, end in zip(
        texts, words.bounds[:-1], words.bounds[1:], strict=True
    ):
        expected = []
        for match in map(str.encode, regex.findall(SPLIT_PATTERN, text)):
            split_points = [
                n for n in range(1, len(match)) if not joinable[match[n - 1], match[n]]
            ]
            expected += [
                match[a:b] for a, b in zip([0, *split_points], [*split_points, None])
            ]
        assert actual[start:end] == expected


@pytest.mark.parametrize("shuffled", [False, True])
def test_merge_ties_resolve_leftmost_regardless_of_merge_path(spark, shuffled):
    rng = random.Random(2)
    merges = [
        bytes(piece)
        for size in (2, 3, 4)
        for piece in itertools.product(b"ab", repeat=size)
    ]
    pieces = [*(bytes([n]) for n in range(256)), *merges]
    if shuffled:
        rng.shuffle(pieces)
    vocabulary = Vocabulary(tuple(pieces))
    sizes = range(1, 32 if shuffled else 150)
    texts = ["".join(rng.choices("aaabbc", k=size)) for size in sizes for _ in range(5)]
    texts_df = table(spark, "n long, text string", enumerate(texts))
    result_df = texts_df.withColumn(
        "ids", bpe.encode_word(F.col("text").cast("binary"), vocabulary)
    )
    expected = tiktoken_encoder(vocabulary).encode_ordinary_batch(texts)
    assert [row.ids for row in sorted(result_df.collect())] == expected


def test_query_matches_tiktoken(spark, tmp_path, sample_dir):
    rng = random.Random(1)
    texts = [
        *corpus.read_sample_texts(sample_dir)[:200],
        *corpus.EDGE_CASE_TEXTS,
        " " * 20_000,
    ]
    texts += ["a" * 100_001] * 2
    texts += [
        "I'll say it's 'S <|endoftext|>  12345!!!\r\n\r\n x ",
        "=" * 999,
        "音楽" * 3_000,
    ]
    texts += [
        "".join(rng.choices(letters, k=5_000))
        for letters in (string.ascii_letters, "ACGT")
    ]
    result_df = queries.bpe_tokens(spark, corpus.write_corpus(tmp_path, texts))
    encoder = tiktoken_encoder(queries.production_vocabulary())
    expected = [
        (
            len(ids),
            corpus.sha256(np.array(ids, "<u4").tobytes()),
            corpus.sha256(text or ""),
        )
        for text in texts
        for ids in [encoder.encode_ordinary(text or "")]
    ]
    assert (
        corpus.collect_ordered_by_id(
            result_df, "n_tokens", "ids_sha256", "decoded_sha256"
        )
        == expected
    )


@pytest.mark.parametrize("table_bytes", [0, 1 << 20])
def test_word_lookup_table_does_not_affect_results(spark, table_bytes):
    rows = [(1, "aaaaa ab aaab"), (1, "aaaaa ab aaab"), (None, "aaaaaaabé"), (2, None)]
    docs_df = corpus.with_conflicting_columns(
        table(spark, "doc_id long, text string", rows)
    )
    encoded_df = bpe.encode(docs_df, TINY_VOCABULARY, table_bytes).withColumn(
        "back", bpe.decode(F.col("ids"), TINY_VOCABULARY)
    )
    assert "Exchange" not in get_physical_plan(encoded_df)
    actual = encoded_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.ids == tiktoken_encoder(TINY_VOCABULARY).encode_ordinary(
            row.text or ""
        )
        assert (row.back.decode(), row.words) == (row.text or "", "mine")


def test_decoding_and_packing_are_lossless_without_python_udfs(spark):
    token_lists = [
        list(range(len(TINY_VOCABULARY.pieces))),
        [0xC3],
        [0, 0xFF, 0],
        [],
        None,
    ]
    ids = F.col("ids")
    tokens_df = table(
        spark, "n long, ids array<int>", enumerate(token_lists)
    ).repartition(2)
    result_df = tokens_df.select(
        "n",
        bpe.decode(ids, TINY_VOCABULARY).alias("a"),
        bpe.as_uint32(ids, TINY_VOCABULARY).alias("b"),
    )
    expected = [
        (
            b"".join(TINY_VOCABULARY.pieces[n] for n in tokens),
            np.array(tokens, "<u4").tobytes(),
        )
        for tokens in token_lists[:-1]
    ]
    assert corpus.collect_ordered_by_id(result_df, "a", "b") == [
        *expected,
        (None, None),
    ]
    assert "Python" not in get_physical_plan(result_df)


@pytest.mark.parametrize("token", [-1, len(TINY_VOCABULARY.pieces), None])
def test_decode_raises_on_unknown_token_id(spark, token):
    decoded = bpe.decode(F.array(F.lit(97), F.lit(token)), TINY_VOCABULARY)
    with pytest.raises(PySparkException, match="outside the vocabulary"):
        spark.range(1).select(decoded).collect()


def test_vocabulary_must_cover_every_byte(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single byte"):
        Vocabulary.read(tmp_path / "ranks")
