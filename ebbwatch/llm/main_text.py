"""Extract the main text of a web page using line-block text density.

The page is stripped to lines of text, with blank lines inserted at container boundaries. Line
lengths are summed over a sliding window: the sum rises where body text begins and drops to zero
where it ends. Link-heavy lines count as blank. The highest-scoring region is taken as the article.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from ebbwatch.llm.frames import batched_udf, with_struct_fields
from ebbwatch.llm.markup import Element, Line, extract_text_lines
from ebbwatch.llm.words import utf8

# Score multipliers for regions that are marked as main content or have the headline.
_MAIN_WEIGHT = 4
_HEADLINE_WEIGHT = 4
# Enough lines for a headline, a byline and a lead paragraph.
_LEAD_LINES = 3


@dataclass(frozen=True)
class LineBlockSettings:
    """Settings for line-block text extraction.

    ``surge`` is the density threshold in characters per ``window`` lines, capped at the page's
    peak density. A line counts as blank if its link density exceeds ``max_link_share``.
    """

    window: int = 3
    surge: int = 120
    max_link_share: float = 0.6

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("a window needs a line")


class _TextRegion(NamedTuple):
    """A run of consecutive lines over which the sliding-window sum is nonzero."""

    lines: list[Line]
    chars: int
    peak: int

    @property
    def box(self) -> Element:
        return self.lines[0].box


def with_main_text(
    pages: DataFrame,
    settings: LineBlockSettings = LineBlockSettings(),
    html_column: str = "html",
) -> DataFrame:
    """Add the article ``text``, one line per block, and ``n_chars``, its length in code points.

    Null or empty HTML, or a page with only boilerplate and links, produces empty text. Malformed
    markup is parsed on a best-effort basis in linear time. Pages are processed independently, so
    duplicate rows get identical text and there is no shuffle.
    """

    def extract(page: bytes) -> tuple[str, int]:
        text = extract_main_text(page.decode(errors="replace"), settings)
        return text, len(text)

    extract_udf = batched_udf(extract, "text string, n_chars bigint")
    return with_struct_fields(pages, extract_udf(utf8(html_column)))


def extract_main_text(
    page: str, settings: LineBlockSettings = LineBlockSettings()
) -> str:
    """Return the text of the highest-scoring region (the first on ties) and its continuations.

    A table, image or link list may interrupt an article. A region counts as a continuation if it
    is in the same container, or reaches the density threshold in a similar sibling container. In
    between, only bare ``div`` text below the threshold is dropped, as a likely advert or notice.
    """
    regions = list(
        _find_regions(
            extract_text_lines(page.lstrip("\ufeff"), settings.surge), settings
        )
    )
    if not regions:
        return ""
    threshold = min(settings.surge, max(region.peak for region in regions))
    best_index = max(
        range(len(regions)), key=lambda index: _score_region(regions, index, threshold)
    )
    container = regions[best_index].box
    article_indices = [
        index
        for index, region in enumerate(regions)
        if region.box is container
        or (region.peak >= threshold and _are_related_sections(container, region.box))
    ]
    start = article_indices[0] - _follows_title(regions, article_indices[0], threshold)
    return "\n".join(
        line.text
        for region in regions[start : article_indices[-1] + 1]
        for line in region.lines
        if region.box is container
        or region.peak >= threshold
        or line.element.tag != "div"
    )


def _find_regions(
    lines: list[Line], settings: LineBlockSettings
) -> Iterator[_TextRegion]:
    window = settings.window
    padded_lines: list[Line | None] = []
    for previous, line in zip([None, *lines], lines):
        if previous is None or previous.box is not line.box:
            padded_lines += [None] * window
        padded_lines.append(line)
    padded_lines += [None] * window
    prefix_sums = [
        0,
        *accumulate(
            _effective_length(line, settings.max_link_share) for line in padded_lines
        ),
    ]
    window_sums = [
        after - before for before, after in zip(prefix_sums, prefix_sums[window:])
    ]
    rising_edges = [
        index
        for index in range(1, len(window_sums))
        if window_sums[index] and not window_sums[index - 1]
    ]
    for edge in rising_edges:
        start = edge + window - 1
        end = window_sums.index(0, edge)
        yield _TextRegion(
            padded_lines[start:end],
            prefix_sums[end] - prefix_sums[start],
            max(window_sums[edge:end]),
        )


def _effective_length(line: Line | None, max_link_share: float) -> int:
    if line is None:
        return 0
    non_link_chars = max(0, len(line.text) - line.link_chars)
    in_prose = line.element.in_article and line.element.tag == "p"
    return (
        non_link_chars
        if in_prose or line.link_chars <= max_link_share * len(line.text)
        else 0
    )


def _score_region(
    regions: list[_TextRegion], index: int, threshold: int
) -> tuple[bool, bool, int]:
    """Return a ranking key. An article region with the headline ranks highest at any length."""
    lines, chars, peak = regions[index]
    in_main = lines[0].element.in_main
    has_headline = any(line.element.in_headline for line in lines)
    is_titled_body = (
        has_headline and len(lines) > 1 or _follows_title(regions, index, threshold)
    )
    score = (
        chars
        * (_MAIN_WEIGHT if in_main else 1)
        * (_HEADLINE_WEIGHT if is_titled_body else 1)
    )
    return (
        has_headline and lines[0].element.in_article,
        in_main or is_titled_body or peak >= threshold,
        score,
    )


def _follows_title(regions: list[_TextRegion], index: int, threshold: int) -> bool:
    """Return whether a region has no headline and follows one with a headline and at most a lead."""
    body = regions[index]
    if index == 0 or any(line.element.in_headline for line in body.lines):
        return False
    title = regions[index - 1]
    is_intro = len(title.lines) <= _LEAD_LINES and body.box.parent is title.box
    return (
        title.lines[0].element.in_headline
        and title.box.in_main == body.box.in_main
        and (len(title.lines) == 1 or title.peak < threshold or is_intro)
    )


def _are_related_sections(a: Element, b: Element) -> bool:
    """Return whether two containers are matching siblings marked as sections or sharing a headline."""
    share_headline = (
        a.parent and a.parent.has_headline and not (a.has_headline or b.has_headline)
    )
    is_section = (
        a.tag == "section" or a.names != "" or a.tag == "div" and share_headline
    )
    return a.style == b.style and a.tag != "article" and bool(is_section)
