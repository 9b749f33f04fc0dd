"""Parse HTML into one line per text block using the standard library's HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tag names, grouped by their role in text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("article aside div footer form header main nav td".split())
_BLOCKS = (
    HEADINGS
    | CONTAINERS
    | frozenset(
        "address blockquote body br caption center dd details dialog dl dt fieldset figcaption figure "
        "hr li menu ol p pre section summary table th tr ul".split()
    )
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_CLOSED_BY = {
    "p": _BLOCKS - {"br"},
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# Combined with any of these keywords, "header" refers to the article heading, not boilerplate.
_ARTICLE_WORDS = frozenset("article content entry post story".split())
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the range of lines it spans."""

    tag: str
    name: str
    parent: Element | None
    first: int
    end: int = 0
    unseen: bool = False
    furniture: bool = False
    in_inline_furniture: bool = False

    @property
    def may_wrap_article(self) -> bool:
        """Whether this may wrap the article, as forms and classes like `has-sidebar` often do."""
        return self.tag not in _BOILERPLATE_TAGS


@dataclass(slots=True)
class Line:
    text: str
    tags: int
    linked_chars: int
    holder: Element


class LineParser(HTMLParser):
    """Parser that tracks open elements like a browser, auto-closing those with optional end tags."""

    def __init__(self, html: str):
        super().__init__()
        self.lines: list[Line] = []
        self.elements = [Element("", "", None, 0)]
        self._open = self.elements[:]
        self._open_blocks = self.elements[:]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._tags = self._linked_chars = 0
        self._has_own_text = False
        # Truncate references to avoid Python's int digit limit; eight digits already exceed Unicode.
        self.feed(
            _LONG_REFERENCE.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], html)
        )
        # Flush buffered text with a final tag. `close` takes quadratic time on unterminated markup.
        self.feed("<br>")
        self._end_line()
        for element in self._open:
            element.end = len(self.lines)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS and not self._open[-1].unseen:
            self._end_line()
        stack = self._open_blocks if tag in _BLOCKS else self._open
        while tag in _CLOSED_BY.get(stack[-1].tag, ()):
            self.handle_endtag(stack[-1].tag)
        self._tags += 1
        if tag in _VOID or tag in ("html", "head", "body"):
            return

        attributes = dict(attrs)
        name = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        element = Element(tag, name, self._open_blocks[-1], len(self.lines))
        element.furniture = (
            tag in _BOILERPLATE_TAGS or tag == "form" or _is_boilerplate_name(name)
        )
        element.unseen = (
            self._open[-1].unseen or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        )
        in_boilerplate = element.furniture or self._open[-1].in_inline_furniture
        element.in_inline_furniture = in_boilerplate and tag not in _BLOCKS
        self._open.append(element)
        self._open_tags[tag] += 1
        self.elements.append(element)
        if tag in _BLOCKS:
            self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            element = self._open.pop()
            if element.tag in _BLOCKS:
                if not self._open[-1].unseen:
                    self._end_line()
                self._open_blocks.pop()
            self._open_tags[element.tag] -= 1
            element.end = len(self.lines)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._has_own_text |= not (
                self._open[-1].in_inline_furniture or data.isspace()
            )
            if self._open_tags["a"]:
                self._linked_chars += len(data.strip())

    def _end_line(self) -> None:
        """Emit the buffered line unless it is only inline boilerplate, such as a sponsored link."""
        if self._has_own_text and (text := " ".join("".join(self._parts).split())):
            linked_chars = min(self._linked_chars, len(text))
            self.lines.append(
                Line(text, self._tags, linked_chars, self._open_blocks[-1])
            )
            self._tags = 0
        self._parts.clear()
        self._linked_chars, self._has_own_text = 0, False


def _is_boilerplate_name(name: str) -> bool:
    words = set(map(str.lower, _NAME_WORD.findall(name)))
    if words & _ARTICLE_WORDS:
        words.discard("header")
    return bool(words & _BOILERPLATE_WORDS)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )
