"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

A streaming parser splits each page into lines, one per block, without building a DOM. Prose has a high text-to-tag
ratio and boilerplate a low one. The ratios are smoothed with a Gaussian kernel and split into two clusters. Each run of
lines in the upper cluster is content, including all blocks within it and adjacent short blocks in the same container.

Link text is not counted. Markup hints, such as an enclosing ``sidebar`` class, only weight a line's ratio relative to
the other lines, so a page wrapped entirely in such an element loses no content.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from pixverdict.llm.rows import ensure_min_partitions
from pixverdict.llm.words import map_texts

SMOOTHING_SIGMA, SMOOTHING_RADIUS = 1.0, 3
# Minimum text-to-tag ratio for a page title, so that it scores at least as high as a paragraph.
MIN_TITLE_TAG_RATIO = 150
# Weight of text placed directly in a container, outside any paragraph, heading or list item.
LOOSE_TEXT_SHARE = 0.05
# Weights for lines inside suspected boilerplate, and for lines outside the page's article or main element.
FURNITURE_WEIGHT, UNDECLARED_WEIGHT = 0.1, 0.3
UNTITLED_WRAPPER_SHARE = 0.8
# An adjacent paragraph extends a content run if its own ratio is at least this multiple of the threshold.
CONTINUATION_FACTOR = 1.5

# HTML elements, grouped by their role in text extraction.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "head title script style noscript template svg iframe object video audio canvas".split()
)
FORM_CONTROL_TAGS = frozenset("button label select textarea".split())
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("body main article div td center".split())
BLOCK_TAGS = (
    frozenset(
        "p br hr pre blockquote address figure figcaption details summary fieldset hgroup section".split()
    )
    | frozenset("ul ol li dl dt dd table caption tr th".split())
    | BOILERPLATE_TAGS
    | HEADING_TAGS
    | CONTAINER_TAGS
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
    "tr": {"tr"},
}
# Class or role tokens that indicate boilerplate, and tokens that mark a name as only a layout modifier.
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar masthead footer contentinfo
    copyright sidebar aside widget complementary ad ads advert adverts advertisement sponsor sponsored promo subscribe
    newsletter signup cookie cookies consent popup modal comment comments replies""".split()
)
LAYOUT_WORDS = frozenset(
    "has with without no open closed enabled tag category topic".split()
)
# Tokens that can also appear in titles. These, and all tokens in an id, only indicate boilerplate when the rest of
# the name consists of position or structure qualifiers.
AMBIGUOUS_WORDS = frozenset(
    "search skip header banner related recommended share sharing social login notice alert dialog reply".split()
)
QUALIFIER_WORDS = frozenset(
    """top bottom left right main site page global primary user reader area bar block box buttons container form icons
    links list panel posts articles stories section wrap wrapper""".split()
)

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_GAUSSIAN_KERNEL = np.exp(
    -0.5 * (np.arange(-SMOOTHING_RADIUS, SMOOTHING_RADIUS + 1) / SMOOTHING_SIGMA) ** 2
)


@dataclass(eq=False)
class _Region:
    """The line range of a container element. ``declared`` is the nearest ``article`` or ``main``, including itself."""

    parent: _Region | None
    tag: str
    declared: _Region | None
    start: int
    stop: int | None = None


@dataclass(eq=False)
class _BoilerplateCandidate:
    """An element whose tag or attributes suggest boilerplate, with statistics about its content."""

    parent: _BoilerplateCandidate | None
    tag: str
    depth: int = 0
    n_chars: float = 0
    n_titles: int = 0
    is_closed: bool = False
    weight: float = 1.0


class _OpenElement(NamedTuple):
    """An open element and its inherited state. ``block`` is the tag of the nearest block element."""

    tag: str
    block: str
    region: _Region
    furniture: _BoilerplateCandidate
    is_unseen: bool
    in_link: bool


class _Line(NamedTuple):
    text: str
    plain_chars: int
    n_tags: int
    block: str
    region: _Region
    furniture: _BoilerplateCandidate

    @property
    def counted_chars(self) -> float:
        return self.plain_chars * (
            LOOSE_TEXT_SHARE if self.block in CONTAINER_TAGS else 1
        )

    @property
    def is_signpost(self) -> bool:
        """Whether this line is a navigation link: mostly link text, and neither a paragraph nor a heading."""
        return (
            2 * self.plain_chars < len(self.text)
            and self.block != "p"
            and self.block not in HEADING_TAGS
        )


def _is_boilerplate_name(name: str, is_id: bool) -> bool:
    words = {
        word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)
    } - QUALIFIER_WORDS
    if words and words <= BOILERPLATE_WORDS | AMBIGUOUS_WORDS:
        return True
    return not is_id and bool(words & BOILERPLATE_WORDS) and not words & LAYOUT_WORDS


def _looks_like_boilerplate(
    tag: str, attributes: dict[str, str | None], parent: _OpenElement
) -> bool:
    if tag in BOILERPLATE_TAGS:
        return tag != "header" or not parent.region.declared
    # In code blocks, classes such as "comment" are only used for syntax highlighting.
    if not attributes or tag in ("html", "body", "main") or parent.block == "pre":
        return False
    # Article and table headings may be named "header", and heading ids are generated from the heading text.
    is_heading = tag in HEADING_TAGS or tag in ("thead", "tr", "th")
    return any(
        _is_boilerplate_name(name, key == "id")
        and not ((is_heading or parent.region.declared) and "header" in name)
        for key in (("class", "role") if is_heading else ("class", "id", "role"))
        for name in (attributes.get(key) or "").split()
    )


class _LineReader(HTMLParser):
    """Parses a page into lines. In malformed markup, an element is closed at the first tag that implies its end."""

    def __init__(self, html: str):
        super().__init__()
        self.lines: list[_Line] = []
        self.furniture = [_BoilerplateCandidate(None, "")]
        self._open = [
            _OpenElement(
                "",
                "body",
                _Region(None, "body", None, 0),
                self.furniture[0],
                False,
                False,
            )
        ]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._outermost: _BoilerplateCandidate | None = None
        self._link_chars = self._n_tags = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            while tag in IMPLICITLY_CLOSED_BY.get(self._open[-1].block, ()):
                self._end_element(self._open[-1].block)
            if self._open[-1].tag == "head":
                self._end_element("head")
        elif tag == "a":
            self._end_element("a")
        self._n_tags += 1
        if tag in VOID:
            return
        parent, attributes = self._open[-1], dict(attrs)
        region = parent.region
        boilerplate = parent.furniture
        if tag in CONTAINER_TAGS and region.tag != "article":
            region = _Region(region, tag, region.declared, len(self.lines))
            region.declared = region if tag in ("article", "main") else region.declared
        if _looks_like_boilerplate(tag, attributes, parent):
            self.furniture.append(
                boilerplate := _BoilerplateCandidate(
                    boilerplate, tag, boilerplate.depth + 1
                )
            )
        is_hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
        )
        is_ignored = (
            parent.is_unseen
            or is_hidden
            or tag in NON_CONTENT_TAGS
            or tag in FORM_CONTROL_TAGS
        )
        block = tag if tag in BLOCK_TAGS else parent.block
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self._open.append(
            _OpenElement(tag, block, region, boilerplate, is_ignored, in_link)
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        self._end_element(tag)
        if tag in BLOCK_TAGS:
            self._end_line()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            self._pieces.append(data)
            self._link_chars += len(" ".join(data.split())) if element.in_link else 0
            if not data.isspace() and (
                not self._outermost or element.furniture.depth < self._outermost.depth
            ):
                self._outermost = element.furniture

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self._open:
            element.region.stop = len(self.lines)

    def _end_element(self, tag: str) -> None:
        n_open_before = self._n_open[tag]
        while n_open_before and self._n_open[tag] == n_open_before:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_line()
            element = self._open.pop()
            self._n_open[element.tag] -= 1
            if element.region is not self._open[-1].region:
                element.region.stop = len(self.lines)
            if element.furniture is not self._open[-1].furniture:
                element.furniture.is_closed = element.tag == tag

    def _end_line(self) -> None:
        text = " ".join("".join(self._pieces).split())
        element = self._open[-1]
        self._pieces.clear()
        if text or self._n_tags:
            plain_chars = max(len(text) - self._link_chars, 0)
            boilerplate = self._outermost or element.furniture
            self.lines.append(
                _Line(
                    text,
                    plain_chars,
                    self._n_tags,
                    element.block,
                    element.region,
                    boilerplate,
                )
            )
            boilerplate.n_chars += self.lines[-1].counted_chars
            boilerplate.n_titles += bool(text) and element.block == "h1"
            self._link_chars, self._n_tags, self._outermost = 0, 0, None


def _assign_boilerplate_weights(
    page: _BoilerplateCandidate, *elements: _BoilerplateCandidate
) -> None:
    """Assign weights to boilerplate candidates, which must be given in document order.

    A properly closed ``nav``, ``footer`` or similar is always boilerplate. Others may just wrap the page, as some
    frameworks' forms do, and keep full weight if they hold a title and most of the text, or nearly all of an untitled page.
    """
    confirmed = {
        element
        for element in elements
        if element.tag in BOILERPLATE_TAGS - {"form"} and element.is_closed
    }
    for element in (
        element for element in reversed(elements) if element not in confirmed
    ):
        element.parent.n_chars += element.n_chars
        element.parent.n_titles += element.n_titles
    for element in elements:
        text_share = element.n_chars / (page.n_chars or 1)
        is_wrapper = (
            text_share > 0.5
            if element.n_titles
            else text_share > UNTITLED_WRAPPER_SHARE and not page.n_titles
        )
        element.weight = element.parent.weight * (
            0 if element in confirmed else 1 if is_wrapper else FURNITURE_WEIGHT
        )


def smoothed(ratios: np.ndarray) -> np.ndarray:
    return np.convolve(ratios, _GAUSSIAN_KERNEL / _GAUSSIAN_KERNEL.sum())[
        SMOOTHING_RADIUS:-SMOOTHING_RADIUS
    ]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the two-cluster threshold that minimizes squared error, with the lower centroid fixed at zero."""
    sums = np.cumsum(np.sort(values)[::-1])
    sizes = np.arange(1, len(values) + 1)
    best_split = np.argmax(sums**2 / sizes)
    return sums[best_split] / sizes[best_split] / 2


def _text_to_tag_ratio(line: _Line) -> float:
    return max(
        line.counted_chars / max(line.n_tags, 1),
        MIN_TITLE_TAG_RATIO if line.block == "h1" and line.text else 0,
    )


def _line_weights(lines: list[_Line]) -> np.ndarray:
    """Return a weight for each line's ratio, normalized so that the highest-weighted non-link text has weight 1."""
    weights = np.array(
        [line.furniture.weight if line.text else 0 for line in lines], float
    )
    is_declared = np.array([line.region.declared is not None for line in lines])
    if (weights[is_declared] == weights.max()).any():
        weights[~is_declared] *= UNDECLARED_WEIGHT
    max_weight = weights[[line.plain_chars > 0 for line in lines]].max(initial=0)
    return np.minimum(weights / max_weight, 1) if max_weight else weights


def _expand_dense_regions(
    lines: list[_Line], is_dense: np.ndarray, is_continuation: np.ndarray
) -> np.ndarray:
    """Select dense lines, fill gaps, and expand through their container or adjacent prose up to a navigation link."""
    selected = is_dense.copy()
    n_nav_links = np.cumsum([line.is_signpost for line in lines])
    dense_indices = np.flatnonzero(is_dense).tolist()
    n_text_lines = np.cumsum([0, *(bool(line.text) for line in lines)])
    for prev_idx, next_idx in pairwise(dense_indices):
        if (
            lines[prev_idx].region is lines[next_idx].region
            or n_nav_links[prev_idx] == n_nav_links[next_idx]
        ):
            selected[prev_idx:next_idx] = True
    for article in {
        lines[idx].region for idx in dense_indices if lines[idx].region.tag == "article"
    }:
        selected[article.start : article.stop] = True
    for idx in dense_indices:
        region = lines[idx].region.declared or lines[idx].region
        # Treat a container that wraps a single block as a paragraph of its parent.
        if n_text_lines[region.stop] - n_text_lines[
            region.start
        ] == 1 and region.tag in ("div", "td"):
            region = region.parent
        for scan_range in (range(idx - 1, -1, -1), range(idx + 1, len(lines))):
            for scan_idx in scan_range:
                line = lines[scan_idx]
                is_inside = (
                    line.region is region
                    if region.tag == "body"
                    else region.start <= scan_idx < region.stop
                )
                if (
                    selected[scan_idx]
                    or line.is_signpost
                    or not (is_inside or is_continuation[scan_idx] or not line.text)
                ):
                    break
                selected[scan_idx] = True
    return selected


def extract_text(html: str) -> str:
    """Return a page's content blocks in document order, one per line, with whitespace collapsed to single spaces."""
    parser = _LineReader(html)
    if not any(line.text for line in parser.lines):
        return ""
    _assign_boilerplate_weights(*parser.furniture)
    lines = parser.lines
    weights = _line_weights(parser.lines)
    # Use a log scale so that one long paragraph does not become the only member of the upper cluster.
    ratios = np.log1p(list(map(_text_to_tag_ratio, lines))) * weights
    if not ratios.any():
        return ""
    density = smoothed(ratios)
    threshold = cluster_threshold(density[ratios > 0])
    # Smoothing inflates the density of boilerplate surrounded by prose, so apply the weights again.
    is_dense = (ratios > 0) & (density * weights >= threshold)
    is_text_block = np.array([line.block not in CONTAINER_TAGS for line in lines])
    selected = _expand_dense_regions(
        lines, is_dense, is_text_block & (ratios >= CONTINUATION_FACTOR * threshold)
    )
    return "\n".join(
        line.text
        for line in compress(
            lines, selected & (is_dense | (weights > UNDECLARED_WEIGHT))
        )
    )


def main_text(html: Column | str = "html") -> Column:
    """Extract the main text from a column of full HTML pages. Nulls and boilerplate-only pages give an empty string."""
    return map_texts(
        lambda pages: pa.array(map(extract_text, pages.to_pylist()), pa.string()),
        html,
        "string",
    )


def extract_pages(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, without a shuffle.

    Malformed markup never raises, and pages are not truncated by length or depth. Equally dense regions are all kept.
    Null ids, null URLs and duplicate rows are preserved, other columns are dropped, and empty input gives empty output.
    """
    return ensure_min_partitions(pages.select("page_id", "url", "html")).select(
        "page_id", "url", main_text().alias("text")
    )
