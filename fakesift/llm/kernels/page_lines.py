"""Parse HTML into text lines split at block boundaries, with metadata about their enclosing elements."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their effect on text flow.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("article body center div html main td".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = HEADINGS.union(
    CONTAINERS,
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer form header hgroup "
    "hr legend li menu nav ol p pre section summary table tbody tfoot th thead tr ul".split(),
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_CLOSED_BY_SIBLINGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
}
_CLOSED_BY_SIBLINGS |= {
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

# Keywords in class, id and role attributes: boilerplate labels, generic layout terms, and qualifiers that mark a name
# as a topic or layout modifier, as in "tag-social" and "has-sidebar".
_ADVERT_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored".split()
)
_HEADER_WORDS = frozenset("banner header masthead topbar".split())
_LABEL_WORDS = (_ADVERT_WORDS | _HEADER_WORDS).union(
    "alert breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog "
    "disclaimer foot footer gdpr login menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply search share sharing side sidebar signup social subscribe toolbar widget".split()
)
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box buttons col column container content form icons inner item items left "
    "link links list panel posts right section slot stories text top unit wrap wrapper".split()
)
_QUALIFIERS = frozenset(
    "and author cat category has is no tag topic with without".split()
)

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# HTMLParser fails on numeric character references that exceed Python's digit limit for int conversion.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the line indices from ``first`` (inclusive) to ``end`` (exclusive).

    ``block``, ``declared`` and ``labelled`` reference the nearest ancestor-or-self that, respectively, is block-level,
    is an article or main element, and has a ``label`` such as advert, comment or form. ``is_furniture`` marks
    boilerplate that the HTML standard defines as peripheral to an article.
    """

    tag: str
    parent: "Element | None" = None
    names: str = ""
    first: int = 0
    end: int = 0
    depth: int = 0
    label: str = ""
    block: "Element | None" = None
    declared: "Element | None" = None
    labelled: "Element | None" = None
    is_furniture: bool = False
    is_unread: bool = False
    is_link: bool = False
    holds_headline: bool = False


class Line(NamedTuple):
    """The text between two block boundaries, with the number of tags since the previous line."""

    text: str
    n_tags: int
    link_chars: int
    block: Element


def read_lines(html: str) -> list[Line]:
    """Return a page's non-empty lines, with character references decoded and whitespace collapsed."""
    reader = _LineReader()
    reader.feed(_OVERLONG_CHARREF_PATTERN.sub("�", html.removeprefix("﻿")))
    reader.close()
    return reader.lines


class _LineReader(HTMLParser):
    """HTML parser that collects text lines and implicitly closes elements with omitted end tags."""

    def __init__(self):
        super().__init__()
        root = Element("html")
        root.block = root
        self.lines: list[Line] = []
        self._blocks: list[Element] = []
        self._stack = [root]
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._texts: list[str] = []
        self._n_tags = self._link_chars = 0

    def handle_starttag(self, tag, attrs):
        if (
            tag in _BLOCK_TAGS
            and self._stack[-1].is_unread == self._stack[-1].block.is_unread
        ):
            self._end_line()
            while tag != "br" and self._stack[-1].block.tag in (
                "p",
                *_CLOSED_BY_SIBLINGS.get(tag, ()),
            ):
                self._close(self._stack[-1].block)
        self._n_tags += 1
        if tag not in _VOID_TAGS:
            self._push(tag, dict(attrs))

    def handle_endtag(self, tag):
        if self._open[tag]:
            element = self._open[tag][-1]
            if (
                tag in _BLOCK_TAGS
                or element.is_unread
                or element.is_link
                or element.block is self._stack[-1].block
            ):
                self._close(element)

    def handle_data(self, data):
        if not self._stack[-1].is_unread:
            self._texts.append(data)
            self._link_chars += len(data.strip()) * self._stack[-1].is_link

    def parse_marked_section(self, i, report=True):
        # The base class fails on unknown marked sections. Parse them all as comments, as browsers do.
        return self.parse_bogus_comment(i)

    def close(self):
        super().close()
        self._close(self._stack[0])
        for block in self._blocks:
            # Ignore labels on wrappers around the headline or main content, except for header labels.
            keeps_label = block.label and (
                block.label in _HEADER_WORDS or not block.holds_headline
            )
            block.labelled = block if keeps_label else block.parent.block.labelled
            header = block.labelled
            if (
                block.tag in HEADINGS
                and header
                and header.label in _HEADER_WORDS
                and header.declared
            ):
                block.labelled = header.parent.block.labelled

    def _push(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._stack[-1]
        element = Element(
            tag,
            parent,
            attributes.get("class") or "",
            len(self.lines),
            depth=len(self._stack),
        )
        is_main = tag == "main" or attributes.get("role") == "main"
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.declared = element if tag == "article" or is_main else parent.declared
        element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        is_boilerplate = (
            parent.is_furniture
            or tag in _BOILERPLATE_TAGS
            or (tag == "header" and not parent.declared)
        )
        element.is_furniture = is_boilerplate and not is_main
        is_inline_ad = (
            tag in ("ins", "small", "span") and element.names.lower() in _ADVERT_WORDS
        )
        is_hidden = "hidden" in attributes or (
            "style" in attributes
            and _HIDDEN_STYLE_PATTERN.search(attributes["style"] or "")
        )
        element.is_unread = bool(
            parent.is_unread or tag in _SKIPPED_TAGS or is_hidden or is_inline_ad
        )
        if tag in _BLOCK_TAGS:
            # Per the HTML standard, a nested article is a comment or other content related to the outer article.
            element.label = (
                "comment"
                if tag == "article" and self._open[tag]
                else _classify_element(tag, attributes)
            )
            self._blocks.append(element)
        wrapper = element if tag == "h1" or is_main else None
        while wrapper and not wrapper.holds_headline:
            wrapper.holds_headline, wrapper = True, wrapper.parent
        self._stack.append(element)
        self._open[tag].append(element)

    def _close(self, element: Element) -> None:
        if self._stack[-1].block.depth >= element.depth and not element.is_unread:
            self._end_line()
        while len(self._stack) > element.depth:
            closed = self._stack.pop()
            closed.end = len(self.lines)
            del self._open[closed.tag][-1:]

    def _end_line(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.lines.append(
                Line(text, self._n_tags, self._link_chars, self._stack[-1].block)
            )
            self._n_tags = 0
        self._texts, self._link_chars = [], 0


def _classify_element(tag: str, attributes: dict[str, str | None]) -> str:
    """Return an element's boilerplate label based on its tag, class, id or role, or "" if it has none.

    The last non-layout word of a name determines the label: "related-posts" matches, but "related-work" does not.
    """
    if tag in ("form", "header"):
        return tag
    if attributes and tag not in HEADINGS and tag not in ("html", "body"):
        for name in " ".join(
            attributes.get(attr) or "" for attr in ("class", "id", "role")
        ).split():
            words = [
                word
                for word in map(str.lower, _NAME_WORD_PATTERN.findall(name))
                if word not in _LAYOUT_WORDS
            ]
            if words and words[-1] in _LABEL_WORDS and _QUALIFIERS.isdisjoint(words):
                return words[-1]
    return ""
