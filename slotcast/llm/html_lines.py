"""Parse HTML into lines, one per text block, using the standard library's event-based parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile

# Standard HTML tags, grouped by behaviour.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center details div footer form header html main nav section td".split()
)
_BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address blockquote caption dd dialog dl dt fieldset figcaption figure hgroup hr legend li menu ol p pre "
        "summary table tbody tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
# Maps each start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Boilerplate is detected by tag, by ARIA role, or by a keyword in a class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment "
    "commentlist comments consent cookie cookies copyright disclaimer discussion disqus foot footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice overlay pager pagination popup promo recommended "
    "related replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
# Words that mark a class as a modifier rather than the element's role: has-sidebar, tag-social, comments-open.
_QUALIFIERS = frozenset("category has no not tag topic with without".split())
_STATE_SUFFIXES = frozenset("closed disabled enabled open".split())

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# The parser cannot convert decimal character references with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,}")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning lines ``[first, end)``. ``box`` is its nearest enclosing container."""

    tag: str
    name: str
    box: Element | None
    first: int
    end: int = 0
    is_hidden: bool = False
    is_furniture: bool = False
    is_link: bool = False


@dataclass(slots=True)
class Line:
    """A text block with its link character count and the number of tags since the previous line."""

    text: str
    link_chars: int
    tags: int
    block: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into lines and block elements, both in document order. The input need not be valid HTML."""
    parser = _LineParser()
    parser.feed(_OVERLONG_REFERENCE.sub("&#65533", html))
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("html", "", None, 0)
        self.lines: list[Line] = []
        self.blocks = [root]
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = self._tags = 0
        self._after_break = self._article_has_paragraph = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            if (
                self._open_blocks[-1].tag == "p"
                and self._open[-1].tag not in _NON_TEXT_TAGS
            ):
                self._close("p")
            while (
                self._open_blocks[-1].tag in _IMPLIED_END_TAGS.get(tag, ())
                and not self._open[-1].is_hidden
            ):
                self._close(self._open_blocks[-1].tag)
            if not self._open[-1].is_hidden:
                self._end_line()
        elif tag == "br":
            if self._after_break:
                self._end_line()
            self._parts.append(" ")
            self._after_break = True
        elif tag == "a" and self._open[-1].tag == "a":
            self._close("a")
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._begin(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        if not parent.is_hidden:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if parent.is_link else 0
            self._after_break &= data.isspace()

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self._open:
            element.end = len(self.lines)

    def _begin(self, tag: str, attrs: dict[str, str | None]) -> None:
        parent = self._open[-1]
        block = self._open_blocks[-1]
        container = block if block.tag in CONTAINER_TAGS else block.box
        element = Element(tag, attrs.get("class") or "", container, len(self.lines))
        element.is_link = parent.is_link or (tag == "a" and "href" in attrs)
        element.is_furniture = tag in _BOILERPLATE_TAGS or (
            bool(attrs) and _is_boilerplate_element(tag, attrs)
        )
        if tag == "article":
            # The HTML standard marks up reader comments as nested articles that follow the main article's text.
            self._article_has_paragraph &= self._open_tags[tag] > 0
            element.is_furniture |= self._article_has_paragraph
        element.is_hidden = (
            parent.is_hidden
            or tag in _NON_TEXT_TAGS
            or (bool(attrs) and _is_hidden_element(attrs))
        )
        # Hide inline boilerplate now, as it has no line of its own to drop later. In <pre>, a "comment" is content.
        element.is_hidden |= (
            element.is_furniture
            and tag not in _BLOCK_TAGS
            and tag != "a"
            and not self._open_tags["pre"]
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS and not parent.is_hidden:
            self._open_blocks.append(element)
            self.blocks.append(element)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._open_blocks[-1]:
                self._end_line()
                element.end = len(self.lines)
                self._open_blocks.pop()
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.lines.append(
                    Line(
                        text,
                        min(self._link_chars, len(text)),
                        self._tags,
                        self._open_blocks[-1],
                    )
                )
                self._article_has_paragraph |= (
                    self._open_blocks[-1].tag == "p" and not self._open_tags["header"]
                )
                self._tags = 0
            self._parts, self._link_chars = [], 0


def _is_boilerplate_element(tag: str, attrs: dict[str, str | None]) -> bool:
    """Check whether an element's ARIA role, classes or id mark it as boilerplate.

    A heading's id is usually a slug of its text, such as ``side-effects``, so it must match a keyword exactly.
    """
    names = (attrs.get("class") or "").split()
    element_id = attrs.get("id") or ""
    if tag not in HEADING_TAGS or element_id in _BOILERPLATE_KEYWORDS:
        names.append(element_id)
    return attrs.get("role") in _BOILERPLATE_ROLES or any(
        map(_is_boilerplate_name, names)
    )


def _is_boilerplate_name(name: str) -> bool:
    words = [word.lower() for word in _NAME_WORDS.findall(name)]
    words_before_qualifier = takewhile(lambda word: word not in _QUALIFIERS, words)
    return (
        not _BOILERPLATE_KEYWORDS.isdisjoint(words_before_qualifier)
        and words[-1] not in _STATE_SUFFIXES
    )


def _is_hidden_element(attrs: dict[str, str | None]) -> bool:
    has_hidden_style = _HIDDEN_STYLE.search(attrs.get("style") or "") is not None
    return has_hidden_style or "hidden" in attrs or attrs.get("aria-hidden") == "true"
