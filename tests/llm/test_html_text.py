"""Test article extraction on synthetic HTML pages with a variety of layouts."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest

from spinmart.llm import queries
from spinmart.llm.html_text import extract_main_text, main_text
from tests.llm import corpus
from tests.llm.corpus import random_text
from tests.support import collect_multiset, table

BLOCKS = [
    "The title",
    random_text(1, 70),
    "Short.",
    random_text(2, 50),
    random_text(3, 30),
    "The end.",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = "".join(f'<li><a href="/{n}">{random_text(n, 2)}</a></li>' for n in range(9))
COMMENTS = "".join(
    f"<div><b>reader {n}</b><p>{random_text(n, 40)}</p></div>" for n in range(4)
)
TEASER = '<article><h1>Another story</h1><p><a href="/next">Read on</a></p></article>'
BODY_HALVES = [
    "".join(f"<p>{block}</p>" for block in half) for half in (BLOCKS[1:3], BLOCKS[3:])
]

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article><header>{TITLE}"
        f"</header>{BODY}<footer>Filed under</footer></article>"
        f"<aside>{random_text(7, 300)}</aside></main>"
    ),
    "named divs": (
        f'<div id="cookieNotice">{random_text(4)}</div><div class="post">{TITLE}{BODY_HALVES[0]}'
        f'<div class="ad-slot">{random_text(5)}</div>{BODY_HALVES[1]}</div>'
        f'<div id="comments">{COMMENTS * 9}</div>'
    ),
    "nameless divs": (
        f"<div><ul>{LINKS}</ul></div><div>{random_text(4, 25)}</div><div><div>{TITLE}{BODY}</div>"
        f"<div><h3>More</h3><ul>{LINKS}</ul></div></div><div>{COMMENTS}</div>"
        f"<div>{random_text(6, 12)}</div>"
    ),
    "many remarks": f"<div>{TITLE}{BODY}</div><div><h2>Remarks</h2>{COMMENTS * 9}</div>",
    "table": (
        f"<table><tr><td colspan=2>{random_text(4, 5)}<tr><td><ul>{LINKS}</ul><td>{TITLE}"
        f"{'<br><br>'.join(BLOCKS[1:])}<tr><td>{random_text(5, 9)}</table>"
    ),
    "wrappers": f'<form><div class="has-sidebar"><div>{TITLE}{BODY}</div><nav>{LINKS}</nav>',
    "title apart": f"<div>{TITLE}</div><div>{BODY}</div><div><ul>{LINKS}</ul></div>",
    "split body": f'<div>{TITLE}<div class="x">{BODY_HALVES[0]}</div><div class="x">{BODY_HALVES[1]}</div>',
    "sections": f"<div>{TITLE}<section>{BODY_HALVES[0]}</section><section>{BODY_HALVES[1]}</section></div>",
    "main": (
        f"<div>{random_text(4)}</div><main>{TITLE}<div>{BODY_HALVES[0]}</div><div>{BODY_HALVES[1]}</div></main>"
    ),
    "inline adverts": (
        f"<div><div class=post-header>{TITLE}</div>{BODY_HALVES[0]}<ins class=ad>{random_text(4, 9)}</ins>"
        f"<div><a href=x>{random_text(5, 9)}</a></div>{BODY_HALVES[1]}</div>"
    ),
    "tagged": f'<article class="tag-social">{TITLE}{BODY}</article><div>{COMMENTS * 3}</div>',
    "teasers": f"<article>{TITLE}{BODY}</article><article><h2>Next</h2>{random_text(8, 300)}</article>",
    "titled teasers": f"<article>{TITLE}{BODY}</article>{TEASER * 3}",
    "teaser beside divs": f"<div>{TITLE}{BODY}</div><div><ul>{LINKS}</ul>{TEASER}</div>",
    "nested remarks": (
        f"<article>{TITLE}{BODY}<section>{COMMENTS.replace('div>', 'article>')}</section></article>"
    ),
    "nested entries": (
        f"<article>{TITLE}<article>{BODY_HALVES[0]}</article><article>{BODY_HALVES[1]}</article></article>"
    ),
    "unclosed": f"<div class=menu><ul>{LINKS.replace('</li>', '')}</div>{TITLE}<p><b>"
    + "<p>".join(BLOCKS[1:]),
    "unseen": (
        f"<title>t</title><script>a='<p>'</script><article>{TITLE}<style>p{{}}</style><!-- c -->"
        f"<p hidden>h</p><div style='display: none'>h</div><![if x]>{BODY}<ul>{LINKS}</ul>"
        "<form><label>Mail</label><button>Go</button></form></article><a href='cut"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a\n\t<b>b</b>c &amp;lt; &#233;&#x1F3B5; <a href=x>d</a></p>",
            "a bc &lt; \xe9\U0001f3b5 d",
        ),
        ("no markup &amp 1 < 2", "no markup & 1 < 2"),
        (
            f"<nav>{LINKS}</nav><div class=ad>{random_text(1)}</div><article></article>",
            "",
        ),
        (f"x&#{'9' * 5_000};", "x\ufffd"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        ("kept" + "<a " * 20_000, "kept"),
        ("kept" + "<!--" * 20_000, "kept"),
        ("<p>tie</p>" * 20_000, "\n".join(["tie"] * 20_000)),
    ],
    ids=[
        "references",
        "plain",
        "furniture",
        "number",
        "deep",
        "open tag",
        "open comment",
        "long",
    ],
)
def test_handles_edge_case_markup(page, text):
    assert main_text(page) == text


def test_query_returns_text_blocks_of_each_article_element(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id")
    expected = []
    for page in pages["html"].to_pylist():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((text, len(text)))
    assert (
        corpus.collect_ordered_by_id(
            queries.page_texts(spark, sample_dir), "text", "n_chars"
        )
        == expected
    )


def test_preserves_null_empty_and_duplicate_rows(spark):
    rows = [(None, "<p>a", "old"), (1, None, None), (1, None, None), (2, "", "old")]
    pages_df = table(spark, "page_id long, html string, text string", rows)
    pages_df = corpus.with_conflicting_columns(pages_df)
    expected = {(None, "a"): 1, (1, ""): 2, (2, ""): 1}
    assert collect_multiset(extract_main_text(pages_df), "page_id", "text") == expected
    assert extract_main_text(pages_df.limit(0)).collect() == []
