"""Main-text extraction from web pages using the line-block distribution.

1. Strip the markup, leaving one line per block. Each line's length is multiplied by a weight, which is reduced for
   links and for tags or element names that indicate boilerplate.
2. Insert blank lines where the layout changes, and sum the lengths over a sliding window of lines.
3. In the resulting *line-block distribution*, each run of text is a span, which is a *candidate* if its maximum is
   close enough to the page's peak. Candidates separated by a narrow gap are merged, and the span with the largest
   weighted length is the article. All lines in that span are kept, however short.

Menus, notices and comments are dropped because they fall outside the span. Only obvious boilerplate embedded in the
body text, such as a container named exactly ``ad``, is removed beforehand.

Each page is processed in full and independently, so there is no shuffle and duplicate rows get the same result. A
null, empty or boilerplate-only page yields an empty string. Ties go to the first span. Empty input returns no rows.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate, compress, groupby, pairwise, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.llm import batches
from panelwash.llm.markup import (
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    strip_markup,
)

_PAGE_TAGS = ("body", "center", "form")
_CELL_TAGS = ("td", "th")
_MENU_LINKS = 4
_HEADLINE_BOX_LINES = 3

# Minimum plain-text characters for suspected boilerplate to qualify as an article, with and without a heading.
_ARTICLE_CHARS_WITH_HEADING = 40
_ARTICLE_CHARS = 400


@dataclass(frozen=True)
class ExtractionConfig:
    """Settings for main-text extraction.

    ``window`` is the number of lines per block. A span is a candidate if one of its blocks reaches ``surge_share`` of
    the page's peak. The weights apply to link text, to text outside the ``<article>`` on pages that have one, and to
    text that follows a headline.
    """

    window: int = 3
    surge_share: float = 0.4
    link_weight: float = 0.1
    outside_weight: float = 0.3
    headline_weight: float = 3.0


def extract(
    pages: DataFrame, settings: ExtractionConfig = ExtractionConfig()
) -> DataFrame:
    """Replace the ``html`` column with the extracted ``text``, overwriting any existing ``text`` column."""
    return pages.withColumn("text", main_text(F.col("html"), settings)).drop("html")


def main_text(html: Column, settings: ExtractionConfig = ExtractionConfig()) -> Column:
    """Return a column of the article's text blocks in page order, joined by single spaces."""
    return batches.map_texts(
        html,
        lambda pages: pa.array(
            [extract_page_text(page, settings) for page in pages.to_pylist()],
            pa.string(),
        ),
        "string",
    )


def extract_page_text(
    page: str, settings: ExtractionConfig = ExtractionConfig()
) -> str:
    """Extract the main text of a single page. See :func:`main_text`."""
    texts, lengths = _Page(strip_markup(page), settings).lay_out()
    start, stop = surge_and_dive(lengths, settings)
    return " ".join(filter(None, texts[start:stop]))


def surge_and_dive(lengths: list[float], settings: ExtractionConfig) -> tuple[int, int]:
    """Return the article's half-open line range, merging candidate spans less than two windows apart."""
    if not any(lengths):
        return 0, 0
    # Block i covers the window of lines that ends just before line i. The first and last blocks are empty.
    block_sums = np.convolve([0, *lengths, 0], np.ones(settings.window))
    edges = np.flatnonzero(np.diff(block_sums > 0))
    is_candidate = (
        np.maximum.reduceat(block_sums, edges[::2])
        >= settings.surge_share * block_sums.max()
    )
    spans: list[list[int]] = []
    for start, stop in (
        edges.reshape(-1, 2)[is_candidate] - [0, settings.window - 1]
    ).tolist():
        if spans and start - spans[-1][1] < 2 * settings.window:
            spans[-1][1] = stop
        else:
            spans.append([start, stop])
    return tuple(max(spans, key=lambda span: sum(lengths[slice(*span)])))


class _Page:
    """A page's lines, their weighted ``lengths``, and the line indices directly inside each container (``boxes``)."""

    def __init__(self, lines: list[Line], settings: ExtractionConfig):
        self.lines, self.settings = lines, settings
        self.lengths = _weighted_lengths(lines, settings)
        self.boxes: dict[Element | None, list[int]] = defaultdict(list)
        for index, length in enumerate(self.lengths):
            if length:
                self.boxes[lines[index].element.container].append(index)
        main_indices = max(self.boxes.values(), key=self._mass, default=[])
        self.body = self._body_around(main_indices) if main_indices else range(0)
        self.peak = max(main_indices, key=self.lengths.__getitem__, default=0)

    def lay_out(self) -> tuple[list[str], list[float]]:
        """Return each line's text and weighted length, with blank lines inserted at layout changes."""
        content_indices = [
            i
            for i, length in enumerate(self.lengths)
            if length and not self._interrupts(i)
        ]
        wide_gap, boost, padded_lines = 2 * self.settings.window, 1.0, []
        for above, below in pairwise([-1, *content_indices, len(self.lines)]):
            n_blanks = (
                self._blanks_between(above, below)
                if above >= 0 and below < len(self.lines)
                else wide_gap
            )
            padded_lines += [("", 0.0)] * n_blanks
            if n_blanks == wide_gap:
                padded_lines += [
                    (line.text, 0.0) for line in self.lines[above + 1 : below]
                ]
                boost = 1.0
            if below < len(self.lines):
                boost = (
                    self.settings.headline_weight
                    if self._block(below) == "h1"
                    else boost
                )
                padded_lines.append(
                    (self.lines[below].text, boost * self.lengths[below])
                )
        return [text for text, _ in padded_lines], [
            length for _, length in padded_lines
        ]

    def _body_around(self, main_indices: list[int]) -> range:
        """Return the line range of the highest-scoring container, within which tables and figures are not gaps.

        A container without the headline holds only part of the article, so the range is extended to containers with
        matching names and to a headline just above.
        """
        box = self.lines[main_indices[0]].element.container
        if box is None or box.tag in _PAGE_TAGS:
            cells = takewhile(
                lambda line: line.element.block in _CELL_TAGS,
                self.lines[main_indices[-1] + 1 :],
            )
            box_range = range(main_indices[0], main_indices[-1] + 1 + len(list(cells)))
        else:
            box_range = box.lines
        headlines = [
            index
            for index in range(box_range.stop)
            if self.lengths[index] and self._block(index) == "h1"
        ]
        if box is None or (headlines and headlines[-1] in box_range):
            return box_range
        last_h1 = headlines[-1] if headlines else -1
        is_fragment = box.has_name and not box.in_article
        matches = [
            other
            for other in self.boxes
            if is_fragment and other and other.layout == box.layout
        ]
        ranges = [
            box_range,
            *(
                other.lines
                for other in matches
                if other is not box and other.lines.stop > last_h1
            ),
        ]
        start = min(span.start for span in ranges)
        stop = max(span.stop for span in ranges)
        if (
            headlines
            and self._block(start) not in HEADING_TAGS
            and self._leads_to(headlines[-1], start)
        ):
            start = min(start, headlines[-1])
        return range(start, stop)

    def _leads_to(self, headline: int, index: int) -> bool:
        """Check that the headline's container holds no article and no menu separates it from line ``index``."""
        is_standalone = (
            len(self.boxes[self.lines[headline].element.container])
            <= _HEADLINE_BOX_LINES
        )
        return (
            is_standalone
            and self.lengths[headline:index].count(0) < self.settings.window
        )

    def _interrupts(self, index: int) -> bool:
        """Return whether a line belongs to suspected boilerplate embedded in the body text."""
        suspect = self.lines[index].element.suspect
        is_title = index == self.body.start and self._block(index) == "h1"
        return (
            index in self.body
            and not is_title
            and suspect is not None
            and self.peak not in suspect.lines
        )

    def _blanks_between(self, above: int, below: int) -> int:
        """Return the gap in lines: 0 for continuous text, one window if ambiguous, two at a clear layout change."""
        upper = self.lines[above].element
        lower = self.lines[below].element
        window = self.settings.window
        if upper.container is lower.container or (
            above in self.body and below in self.body
        ):
            return 0
        if lower.block == "h1":
            return 2 * window
        if upper.block in HEADING_TAGS and below - above <= window:
            return 0
        upper_box = self.boxes[upper.container]
        lower_box = self.boxes[lower.container]
        first_tags = (self._block(upper_box[0]), self._block(lower_box[0]))
        multiline = (len(upper_box) > 1, len(lower_box) > 1)
        if upper.layout != lower.layout:
            is_self_contained = (
                first_tags[0] == "h1" or upper.in_article or lower.in_article
            )
            return window if all(multiline) and not is_self_contained else 2 * window
        first_tags_match = first_tags[0] == first_tags[1] or first_tags == ("h1", "h2")
        if first_tags_match and multiline[0] == multiline[1] and not upper.in_article:
            return 0
        return window if all(multiline) or upper.container.has_name else 2 * window

    def _mass(self, indices: list[int]) -> float:
        boost = (
            self.settings.headline_weight
            if self._block(indices[0]) == "h1" and len(indices) > 1
            else 1
        )
        return boost * sum(self.lengths[index] for index in indices)

    def _block(self, index: int) -> str:
        return self.lines[index].element.block


def _weighted_lengths(lines: list[Line], settings: ExtractionConfig) -> list[float]:
    """Compute weighted line lengths. Menu entries and suspected boilerplate too short to be an article get 0."""
    is_heading = [line.element.block in HEADING_TAGS for line in lines]
    plain_chars = (
        0 if heading else len(line.text) - line.link_chars
        for line, heading in zip(lines, is_heading)
    )
    cum_chars = [0, *accumulate(plain_chars)]
    cum_headings = [0, *accumulate(is_heading)]
    has_article = any(
        line.element.in_article and line.element.suspect is None for line in lines
    )

    def could_be_article(box: Element) -> bool:
        n_chars = cum_chars[box.lines.stop] - cum_chars[box.lines.start]
        if cum_headings[box.lines.stop] > cum_headings[box.lines.start]:
            return n_chars >= _ARTICLE_CHARS_WITH_HEADING
        return n_chars >= _ARTICLE_CHARS and box.tag not in BOILERPLATE_TAGS

    def weighted_length(line: Line, next_line: Line, in_menu: bool) -> float:
        element = line.element
        next_elem = next_line.element
        is_boilerplate = element.suspect is not None and not could_be_article(
            element.suspect
        )
        # Treat a headline in the page header as the article title if body text follows it immediately.
        is_title = (
            element.block == "h1"
            and next_elem.block == "p"
            and next_elem.suspect is None
            and not line.n_links
        )
        if in_menu or element.is_byline or (is_boilerplate and not is_title):
            return 0.0
        weight = element.weight * (
            settings.outside_weight if has_article and not element.in_article else 1
        )
        return weight * (len(line.text) - line.link_chars * (1 - settings.link_weight))

    return list(
        map(weighted_length, lines, lines[1:] + lines[-1:], _flag_menu_entries(lines))
    )


def _flag_menu_entries(lines: list[Line]) -> list[bool]:
    """Flag runs of link-only lines as menus, except short runs that follow text in the same container or table."""
    flags: list[bool] = []
    for only_links, run in groupby(
        lines, lambda line: line.only_links and line.element.block not in HEADING_TAGS
    ):
        run = list(run)
        inline_mask = [
            only_links and bool(flags) and _is_continuation(lines[len(flags) - 1], line)
            for line in run
        ]
        is_short = (
            sum(line.n_links for line in compress(run, inline_mask)) < _MENU_LINKS
        )
        flags += [
            only_links and not (is_inline and is_short) for is_inline in inline_mask
        ]
    return flags


def _is_continuation(text_line: Line, link_line: Line) -> bool:
    box = link_line.element.container
    if text_line.element.container is box:
        return link_line.element.block == "p" or (
            box is not None and box.tag not in _PAGE_TAGS
        )
    return (
        text_line.element.block in _CELL_TAGS and link_line.element.block in _CELL_TAGS
    )
