"""Main-content extraction from web pages using tag ratios (Weninger, Hsu and Han, 2010).

Articles have a high text-to-tag ratio and boilerplate has a low one. Per-line ratios are smoothed with a Gaussian
kernel and split into a low and a high ("dense") cluster. The content region is the element containing the most
dense text, plus any siblings with dense text of their own. These elements are extracted in full to preserve
headings and one-word paragraphs.
"""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slotcast.llm.frames import map_texts, sanitize_text
from slotcast.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    parse_lines,
)

SIGMA = 1.0
# Lines above this link density are treated as navigation, unless they are headings.
MAX_LINK_SHARE = 0.8

# Weight of a dense line in the score of its container's parent.
_OUTER_SHARE = 0.4
# Score multiplier, applied once if a line's container is part of an article and again if it has the headline.
_ARTICLE_BONUS = 4.0
_ARTICLE_DEPTH = 6
# Maximum lines between a headline and its body, allowing for a byline and a date.
_HEADLINE_GAP = 2
# Minimum number of link-only lines that count as a menu.
_MENU_LINES = 3
# Smoothing makes any label next to an article dense, so a sibling needs about a sentence of dense text.
_SENTENCE_CHARS = 60


def with_main_text(pages: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """Extract the article from ``html`` into ``text``, with blocks in document order separated by blank lines.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed.
    Character references are decoded, and whitespace within a block is collapsed. Null or empty HTML and pages
    without an article yield an empty string. Malformed markup and pages of any length are parsed in full.
    Rows are processed independently, with no deduplication or shuffle.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, sigma) for html in html_batch.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text", map_texts(extract_batch, "string", sanitize_text("html"))
    )


def main_text(html: str, sigma: float = SIGMA) -> str:
    """Extract the article text from a single page. If regions tie, the first is used."""
    lines, elements = parse_lines(html)
    content_chars = _count_content_chars(lines, elements)
    if not content_chars.any():
        return ""
    ratios = np.log1p(content_chars / np.maximum([line.tags for line in lines], 1))
    smoothed = gaussian_smooth(ratios, sigma) * (content_chars > 0)
    dense_chars = np.where(smoothed >= cluster_threshold(smoothed), content_chars, 0)
    selected = _line_coverage_mask(
        _find_content_regions(lines, elements, content_chars, dense_chars), len(lines)
    ) & (content_chars > 0)
    return "\n\n".join(
        line.text for line, is_selected in zip(lines, selected.tolist()) if is_selected
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth values with a Gaussian kernel truncated at three ``sigma``, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster under exact 2-means. An added 0 keeps a uniform page in one cluster."""
    sorted_values = np.sort(np.append(values, 0.0))
    lower_sizes = np.arange(1, len(sorted_values))
    deviations = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return sorted_values[
        np.argmax(deviations**2 / (lower_sizes * (len(sorted_values) - lower_sizes)))
        + 1
    ]


def _count_content_chars(lines: list[Line], elements: list[Element]) -> np.ndarray:
    """Count the non-link characters used in each line's tag ratio. Navigation and boilerplate lines count as 0."""
    char_counts = np.array([_count_non_link_chars(line) for line in lines], np.int64)
    cum_chars = np.append(0, np.cumsum(char_counts))
    cum_link_lines = np.append(0, np.cumsum(char_counts == 0))
    content_markers = [element for element in elements if element.tag in ("h1", "main")]
    cum_markers = np.append(
        0,
        np.cumsum(
            np.bincount(
                [marker.first for marker in content_markers], minlength=len(lines)
            )
        ),
    )

    def is_boilerplate(element: Element) -> bool:
        """Check that a flagged element, such as a form or a ``sidebar-left`` div, does not wrap the whole page."""
        wraps_page = cum_markers[element.end] > cum_markers[
            element.first
        ] and element.tag not in ("header", "nav")
        wraps_page |= (
            element.tag == "form"
            and cum_link_lines[element.end] - cum_link_lines[element.first]
            >= _MENU_LINES
        )
        wraps_page &= (
            2 * (cum_chars[element.end] - cum_chars[element.first]) > cum_chars[-1]
        )
        return element.tag not in ("html", "body", "main") and not wraps_page

    boilerplate = [
        element
        for element in elements
        if element.is_furniture and is_boilerplate(element)
    ]
    # An article's header is boilerplate except for its headings.
    article_headers = {
        node
        for node in boilerplate
        if "header" in f"{node.tag} {node.name}" and _find_enclosing_article(node)
    }
    is_heading = np.array([line.block.tag in HEADING_TAGS for line in lines], bool)
    drop_mask = _line_coverage_mask(set(boilerplate) - article_headers, len(lines)) | (
        _line_coverage_mask(article_headers, len(lines)) & ~is_heading
    )
    return np.where(drop_mask, 0, char_counts)


def _count_non_link_chars(line: Line) -> int:
    if line.block.tag in HEADING_TAGS:
        return max(len(line.text) - line.link_chars, 1)
    return (
        0
        if line.link_chars > MAX_LINK_SHARE * len(line.text)
        else len(line.text) - line.link_chars
    )


def _find_content_regions(
    lines: list[Line],
    elements: list[Element],
    content_chars: np.ndarray,
    dense_chars: np.ndarray,
) -> list[Element]:
    """Return the container with the most dense text, any elements that continue its content, and their headings."""
    headings = [
        node
        for node in elements
        if node.tag in HEADING_TAGS and content_chars[node.first : node.end].any()
    ]
    headlines = [heading for heading in headings if heading.tag == "h1"]
    densest = _find_densest_container(
        lines, dense_chars, headlines[-1] if headlines else None
    )
    if article := _find_enclosing_article(densest):
        regions = [article]
    else:
        siblings = _find_dense_siblings(lines, dense_chars, densest)
        regions = [
            node
            for node in elements
            if node is densest or node in siblings or _is_continuation(node, densest)
        ]

    start = regions[0].first
    end = max(region.end for region in regions)
    candidate_headlines = [headline for headline in headlines if headline.first < end][
        -1:
    ]
    regions += [
        headline
        for headline in candidate_headlines
        if np.count_nonzero(content_chars[headline.end : start]) <= _HEADLINE_GAP
    ]
    parents = densest.box, _find_outermost_wrapper(densest).box
    return regions + [
        heading
        for heading in headings
        if heading.box in parents and start <= heading.first < end
    ]


def _find_densest_container(
    lines: list[Line], dense_chars: np.ndarray, headline: Element | None
) -> Element:
    scores = defaultdict(float)
    for line_idx in np.flatnonzero(dense_chars).tolist():
        block = lines[line_idx].block
        is_paragraph = block.tag not in CONTAINER_TAGS or (
            block.tag == "div" and block.end - block.first == 1
        )
        container = block.box if is_paragraph else block
        has_headline = (
            headline is not None
            and container.first - _HEADLINE_GAP <= headline.end <= container.end
        )
        scores[container] += dense_chars[line_idx] * _ARTICLE_BONUS ** (
            has_headline + bool(_find_enclosing_article(container))
        )
        if container.box and container.tag != "article":
            scores[container.box] += dense_chars[line_idx] * _OUTER_SHARE
    return max(scores, key=scores.get)


def _find_dense_siblings(
    lines: list[Line], dense_chars: np.ndarray, region: Element
) -> set[Element]:
    """Return sibling containers and paragraphs with enough dense text of their own, regardless of tag or class."""
    parent = _find_outermost_wrapper(region).box
    char_counts = defaultdict(int)
    for line_idx in np.flatnonzero(dense_chars).tolist():
        block = lines[line_idx].block
        char_counts[
            block if block.tag in CONTAINER_TAGS or block.box is parent else block.box
        ] += dense_chars[line_idx]
    return {
        node
        for node, count in char_counts.items()
        if count >= _SENTENCE_CHARS and _find_outermost_wrapper(node).box is parent
    }


def _find_outermost_wrapper(element: Element) -> Element:
    """Return the outermost container spanning the same lines as the element, or the element itself if none does."""
    while element.box and (element.box.first, element.box.end) == (
        element.first,
        element.end,
    ):
        element = element.box
    return element


def _is_continuation(candidate: Element, region: Element) -> bool:
    """Check for a sibling with the same tag and class. Without a class, both must be sections or single paragraphs."""
    is_matching_sibling = (candidate.tag, candidate.name, candidate.box) == (
        region.tag,
        region.name,
        region.box,
    )
    are_paragraphs = candidate.end - candidate.first == region.end - region.first == 1
    return is_matching_sibling and (
        bool(candidate.name) or candidate.tag == "section" or are_paragraphs
    )


def _find_enclosing_article(element: Element | None) -> Element | None:
    for _ in range(_ARTICLE_DEPTH):
        if element is None or element.tag == "article":
            return element
        element = element.box
    return None


def _line_coverage_mask(elements: Iterable[Element], line_count: int) -> np.ndarray:
    deltas = [0] * (line_count + 1)
    for element in elements:
        deltas[element.first] += 1
        deltas[element.end] -= 1
    return np.cumsum(deltas[:-1]) > 0
