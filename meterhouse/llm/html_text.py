"""Extract the main text of web pages using the line-block distribution algorithm (Chen, 2010).

With markup removed, a page is a sequence of lines, blank where it had only structure or links.
The sliding-window sum of line lengths rises sharply where an article begins and drops to zero
where it ends.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from meterhouse.llm.batches import iter_text_slices
from meterhouse.llm.corpus import limit_arrow_batch_size, sanitize_text
from meterhouse.llm.html_lines import Line, extract_lines

# Blank lines inserted per container boundary, regardless of source formatting. A boundary adds
# only one between a title and a paragraph, and none after a section marked up as the lead.
_BLANKS_PER_EDGE = 2
_MENU_LINK_SHARE = 0.7
# Region weight multiplier, applied once each for having a title, being inside an ``article`` and
# being inside ``main``.
_DECLARED_WEIGHT = 5


class _TextRegion(NamedTuple):
    """The lines from index ``surge`` to ``dive`` (exclusive), with their dominant layout."""

    surge: int
    dive: int
    peak: int
    weight: int
    layout: tuple


def with_main_text(
    pages: DataFrame, window: int = 3, min_peak_chars: int = 120
) -> DataFrame:
    """Add a ``text`` column by applying :func:`main_text` to the full ``html``, without a shuffle.

    Null or empty HTML and boilerplate-only pages produce an empty string. Rows are processed
    independently, including duplicates, and an existing ``text`` column is overwritten.
    """
    limit_arrow_batch_size(pages.sparkSession)

    @arrow_udf("string")
    def extract_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_text_slices(batches):
            yield pa.array(
                [main_text(html, window, min_peak_chars) for html in batch.to_pylist()]
            )

    return pages.withColumn("text", extract_text(sanitize_text(pages["html"])))


def main_text(html: str, window: int = 3, min_peak_chars: int = 120) -> str:
    """Return a page's main content as text blocks in order, separated by blank lines.

    A region qualifies if some ``window`` consecutive lines contain at least ``min_peak_chars``
    characters. The main region (highest weight, first on ties) always qualifies, as does any other
    in its ``article`` element. The result spans the first through the last qualifying region that
    has the same layout as the main region.
    """
    lines = _build_spaced_lines(extract_lines(html), window)
    lengths = [_content_length(line) for line in lines]
    window_sums = [
        sum(lengths[max(end - window, 0) : end]) for end in range(1, len(lengths) + 1)
    ]
    regions = list(_find_text_regions(lines, lengths, window_sums))
    if not regions:
        return ""
    main = max(regions, key=lambda region: region.weight)
    threshold = 1 if lines[main.surge].box.article else min_peak_chars
    same_layout = (region for region in regions if region.layout == main.layout)
    selected = [
        region for region in same_layout if region is main or region.peak >= threshold
    ]
    body_lines = lines[selected[0].surge : selected[-1].dive]
    return "\n\n".join(
        line.text
        for line in body_lines
        if line and (line.is_prose or _content_length(line))
    )


def _build_spaced_lines(lines: list[Line], window: int) -> list[Line | None]:
    spaced_lines = lines[:1]
    for above, below in pairwise(lines):
        spaced_lines += [None] * _count_blank_lines(above, below, window) + [below]
    return spaced_lines


def _count_blank_lines(above: Line, below: Line, window: int) -> int:
    """Count the blank lines implied by the markup between two lines, capped at ``window``."""
    box_a, box_b, blanks = above.box, below.box, 0
    if box_a.article is not box_b.article:
        return window
    if (
        box_a.article
        or _layout(above) == _layout(below)
        or (above.in_lead and below.is_prose)
    ):
        return 0
    is_intro_paragraph = above.tag == "h1" and below.tag == "p"
    while box_a is not box_b and blanks < window:
        box_a, box_b = (
            (box_a.parent, box_b)
            if box_a.depth > box_b.depth
            else (box_a, box_b.parent)
        )
        blanks += 1 if is_intro_paragraph else _BLANKS_PER_EDGE
    return min(blanks, window)


def _content_length(line: Line | None) -> int:
    """Return the text length. Link-heavy lines count as 0, except article headings and paragraphs."""
    if line and (
        line.link_share < _MENU_LINK_SHARE or (line.is_prose and line.box.article)
    ):
        return len(line.text)
    return 0


def _layout(line: Line) -> tuple:
    return (line.box.article,) if line.box.article else (line.box.layout, line.tag)


def _find_text_regions(
    lines: list[Line | None], lengths: list[int], window_sums: list[int]
) -> Iterator[_TextRegion]:
    for has_text, indices in groupby(
        range(len(window_sums)), key=lambda i: window_sums[i] > 0
    ):
        if has_text:
            indices, chars_by_layout = list(indices), Counter()
            non_blank = [i for i in indices if lengths[i]]
            for i in non_blank:
                chars_by_layout[_layout(lines[i])] += lengths[i]
            box = lines[non_blank[0]].box
            has_title = any(lines[i].tag == "h1" for i in non_blank)
            yield _TextRegion(
                surge=non_blank[0],
                dive=non_blank[-1] + 1,
                peak=max(window_sums[i] for i in indices),
                weight=chars_by_layout.total()
                * _DECLARED_WEIGHT ** (has_title + box.in_main + bool(box.article)),
                layout=max(chars_by_layout, key=chars_by_layout.get),
            )
