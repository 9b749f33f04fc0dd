"""Extract article text from web pages using tag ratios (Weninger, Hsu and Han, 2010).

Per-line text-to-tag ratios are smoothed with a Gaussian kernel and clustered into dense and sparse.
The dense lines determine the article region. The entire region is kept, including short paragraphs,
except for link lists and elements whose markup identifies them as boilerplate.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from spinmart.llm.html_lines import CONTAINERS, HEADINGS, Element, Line, LineParser
from spinmart.llm.text import make_elementwise_udf, sanitize_text

# Weights of a dense line's text in the scores of its three nearest containers, innermost first.
_VOTE_WEIGHTS = (1.0, 0.5, 0.25)


def extract_main_text(pages: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Add a `text` column with the article blocks from `html`, one per line in document order.

    Character references are decoded and whitespace is collapsed. Null, empty and boilerplate-only
    pages produce an empty string. Malformed markup is parsed as far as a browser would render it.
    Each row is processed in full and independently, without a shuffle, so duplicate rows are
    preserved and other columns do not affect the result.

    Args:
        smoothing: Standard deviation of the Gaussian kernel, in lines.
    """
    extract_udf = make_elementwise_udf(
        partial(main_text, smoothing=smoothing), "string"
    )
    return pages.withColumn("text", extract_udf(sanitize_text("html")))


def main_text(html: str, smoothing: float = 1.0) -> str:
    page = LineParser(html)
    lines = page.lines
    lengths = np.array([len(line.text) for line in lines], int)
    non_link_chars = lengths - np.array([line.linked_chars for line in lines], int)
    is_candidate = ~_boilerplate_lines(page, non_link_chars)
    if not is_candidate.any():
        return ""

    ratios = (
        is_candidate * non_link_chars / np.maximum([line.tags for line in lines], 1)
    )
    is_dense = is_candidate.copy()
    is_dense[is_candidate] = _upper_cluster(
        _smooth(np.log1p(ratios), smoothing)[is_candidate]
    )
    elements = _find_article_elements(
        page, non_link_chars * is_dense, non_link_chars * is_candidate
    )
    in_article = _coverage_mask(elements, len(lines)) & ~_comment_lines(
        page, elements[0], is_dense
    )

    is_prose = np.array(
        [line.holder.tag == "p" or line.holder.tag in HEADINGS for line in lines]
    )
    keep_mask = in_article & is_candidate & (is_prose | (2 * non_link_chars >= lengths))
    title_lines = [
        i for i in np.flatnonzero(is_candidate) if lines[i].holder.tag == "h1"
    ]
    if not keep_mask[title_lines].any():
        keep_mask[[i for i in title_lines if i < keep_mask.argmax()][-1:]] = True
    return "\n".join(lines[i].text for i in np.flatnonzero(keep_mask))


def _coverage_mask(elements: Iterable[Element], line_count: int) -> np.ndarray:
    """Return a boolean mask of the lines covered by any of the elements."""
    deltas = np.zeros(line_count + 1, int)
    for element in elements:
        deltas[element.first] += 1
        deltas[element.end] -= 1
    return np.cumsum(deltas)[:-1] > 0


def _make_range_sum(values: np.ndarray) -> Callable[[Element], int]:
    """Return a function that sums `values` over an element's lines in constant time."""
    prefix_sums = [0, *np.cumsum(values).tolist()]
    return lambda element: prefix_sums[element.end] - prefix_sums[element.first]


def _boilerplate_lines(page: LineParser, lengths: np.ndarray) -> np.ndarray:
    """Return a mask of boilerplate lines, exempting article wrappers and the article title."""
    line_count = len(page.lines)
    in_article = _coverage_mask(
        (e for e in page.elements if e.tag in ("article", "main")), line_count
    )
    is_title = np.array([line.holder.tag == "h1" for line in page.lines], bool)
    is_main = _coverage_mask((e for e in page.elements if e.tag == "main"), line_count)
    count_chars = _make_range_sum(lengths)
    count_titles = _make_range_sum(is_title)
    main_lines = np.flatnonzero(is_main)

    def wraps_article(element: Element) -> bool:
        first, end = element.first, element.end
        contains_main = (
            len(main_lines) and first <= main_lines[0] and main_lines[-1] < end
        )
        has_title_and_body = 0 < count_titles(element) < end - first
        has_most_text = 2 * count_chars(element) > count_chars(page.elements[0])
        is_article = has_title_and_body and (has_most_text or element.tag == "article")
        return element.may_wrap_article and bool(contains_main or is_article)

    boilerplate = [e for e in page.elements if e.furniture and not wraps_article(e)]
    return _coverage_mask(boilerplate, line_count) & ~(is_title & in_article)


def _smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = math.ceil(3 * sigma)
    kernel = np.exp(-((np.arange(-radius, radius + 1) / sigma) ** 2) / 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def _upper_cluster(values: np.ndarray) -> np.ndarray:
    """Return the upper cluster's mask from 1-D 2-means, maximizing between-cluster variance."""
    sorted_values = np.sort(values)
    if sorted_values[0] == sorted_values[-1]:
        return np.ones(len(values), bool)
    num_below = np.arange(1, len(values))
    centered_sums = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return (
        values
        >= sorted_values[
            1 + np.argmax(centered_sums**2 / (num_below * num_below[::-1]))
        ]
    )


def _containers(line: Line) -> Iterator[Element]:
    """Yield a line's containers, innermost first. Single-line ones are skipped as paragraphs."""
    element = line.holder
    while element.parent:
        if element.tag in CONTAINERS and element.end - element.first > 1:
            yield element
        element = element.parent
    yield element


def _densest_container(
    page: LineParser, dense_chars: np.ndarray, title_lines: np.ndarray
) -> Element:
    """Return a title's container if it directly holds enough dense text, else the top-scoring one."""
    direct_chars = Counter()
    scores = Counter({page.elements[0]: 0.0})
    for i in np.flatnonzero(dense_chars):
        direct_chars[next(_containers(page.lines[i]))] += dense_chars[i]
        for weight, container in zip(_VOTE_WEIGHTS, _containers(page.lines[i])):
            scores[container] += weight * dense_chars[i]
    title_containers = (next(_containers(page.lines[i])) for i in title_lines)
    best_titled = max(
        title_containers, key=lambda container: direct_chars[container], default=None
    )
    if direct_chars and 2 * direct_chars[best_titled] >= max(direct_chars.values()):
        return best_titled
    return max(scores, key=scores.get)


def _find_article_elements(
    page: LineParser, dense_chars: np.ndarray, lengths: np.ndarray
) -> list[Element]:
    """Return the titled `article` with the most dense text, provided it contains any.

    Otherwise return the `article` or `main` enclosing the densest container or, if there is none,
    that container and its siblings with the same tag and name.
    """
    is_title = (lengths > 0) & [line.holder.tag == "h1" for line in page.lines]
    count_dense = _make_range_sum(dense_chars)
    count_titles = _make_range_sum(is_title)
    candidates = [
        e for tag in ("article", "main") for e in page.elements if e.tag == tag
    ]
    if titled := [
        e
        for e in candidates
        if e.tag == "article" and count_titles(e) and count_dense(e)
    ]:
        return [max(titled, key=count_dense)]

    best = _densest_container(page, dense_chars, np.flatnonzero(is_title))
    if enclosing := [
        e for e in candidates if e.first <= best.first and best.end <= e.end
    ]:
        return enclosing[:1]
    sibling_key = (best.parent, best.tag, best.name)
    return [
        e
        for e in page.elements
        if e is best or e.name and (e.parent, e.tag, e.name) == sibling_key
    ]


def _comment_lines(
    page: LineParser, region: Element, is_dense: np.ndarray
) -> np.ndarray:
    """Flag nested articles (HTML's markup for user comments) if the outer one has dense prose."""
    descendants = (
        e for e in page.elements if region.first < e.first and e.end <= region.end
    )
    is_nested = _coverage_mask(
        (e for e in descendants if e.tag == region.tag == "article"), len(is_dense)
    )
    outer_lines = np.flatnonzero(
        is_dense & ~is_nested & _coverage_mask([region], len(is_dense))
    )
    return is_nested & any(
        page.lines[i].holder.tag not in HEADINGS for i in outer_lines
    )
