"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Articles have a high text-to-tag ratio and menus a low one. Per-line ratios are smoothed with a
Gaussian kernel, then clustered to find the threshold above which a line is dense. The densest
region is expanded to its element's boundaries to retain the headline and short paragraphs, then to
dense siblings that continue the text. Link text and blocks marked up as boilerplate are excluded
from the ratios, because a user comment can be as dense as the article.
"""

from collections import Counter
from functools import partial
from itertools import takewhile

import numpy as np
from pyspark.sql import Column

from moodwire.llm.columns import make_arrow_udf, to_valid_utf8
from moodwire.llm.furniture import ARTICLE_TAGS, flag_boilerplate_lines
from moodwire.llm.html_lines import HEADING_TAGS, PROSE_TAGS, Element, Page, parse

SIGMA = 1.5
# Fraction of child density added to the parent, so the text's innermost container scores highest.
PARENT_SHARE = 0.5
# Density multiplier applied inside an article element, and again directly after a headline.
ARTICLE_BOOST = 8
# A headline belongs to a region in the same element, or one that starts within this many lines.
HEADLINE_WINDOW = 4
LINK_DENSITY_THRESHOLD = 0.5


def extract_main_text(html: Column | str, sigma: float = SIGMA) -> Column:
    """Extract article text, one block per line, with entities decoded and whitespace collapsed.

    ``sigma`` is the smoothing width in lines. A ``<br>`` ends a block. Null, empty and
    boilerplate-only pages return an empty string. Malformed HTML is parsed on a best-effort basis,
    and long pages are not truncated. Density ties resolve to the first region. This is a column
    function with no shuffle, so duplicate rows, empty tables and other columns pass through.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")
    return make_arrow_udf(partial(article_of, sigma=sigma), "string")(
        to_valid_utf8(html)
    )


def article_of(html: str, sigma: float = SIGMA) -> str:
    """Extract the article text from a single page. See ``extract_main_text``."""
    page = parse(html)
    boilerplate = np.array(flag_boilerplate_lines(page), bool)
    ratios = np.array(
        [(len(x.text) - x.link_chars) / max(x.tags, 1) for x in page.lines]
    )
    ratios[boilerplate] = 0
    if not ratios.any():
        return ""
    # Use a log scale so one very long paragraph does not make all the others look sparse.
    smoothed = gaussian_smooth(np.log1p(ratios), sigma)
    dense = (smoothed >= cluster_threshold(smoothed[ratios > 0])) & (ratios > 0)
    headlines = _find_headlines(page, boilerplate)
    region = _parts(
        page, _find_densest_element(page, ratios * dense, headlines), headlines
    )
    region = _expand_to_siblings(page, region, headlines, dense, boilerplate)
    content_lines = _content(page, region, headlines, dense)
    return "\n".join(
        page.lines[index].text for index in content_lines if not boilerplate[index]
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve ``values`` with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the threshold between two k-means clusters, with the lower centroid fixed at zero.

    Fixing the centroid avoids splitting a page that contains only content.
    """
    threshold = 0.0
    while (midpoint := values[values >= threshold].mean() / 2) > threshold:
        threshold = midpoint
    return threshold


def _find_headlines(page: Page, boilerplate: np.ndarray) -> list[int]:
    """Return the line indices of candidate headlines: every ``h1``, or else the first ``h2``."""
    eligible = [
        (line.tag, i) for i, line in enumerate(page.lines) if not boilerplate[i]
    ]
    return [i for tag, i in eligible if tag == "h1"] or [
        i for tag, i in eligible if tag == "h2"
    ][:1]


def _find_densest_element(page: Page, density: np.ndarray, headlines: list[int]) -> int:
    """Return the index of the container with the most dense text, or its enclosing ``article``."""
    scores = np.bincount(
        [line.container for line in page.lines], density, len(page.elements)
    )
    for index in reversed(range(1, len(scores))):
        scores[page.elements[index].parent] += PARENT_SHARE * scores[index]
    scores[
        page.inside([element.tag in ARTICLE_TAGS for element in page.elements])
    ] *= ARTICLE_BOOST
    scores[_has_content_after_headline(page, density, headlines)] *= ARTICLE_BOOST
    best = ancestor = int(scores.argmax())
    while ancestor and page.elements[ancestor].tag != "article":
        ancestor = page.elements[ancestor].parent
    return ancestor or best


def _has_content_after_headline(
    page: Page, density: np.ndarray, headlines: list[int]
) -> list[bool]:
    """Flag the container of the first dense body text after each headline.

    A container that excludes the headline may be only a summary, so its siblings are flagged too.
    """
    body_lines = np.flatnonzero(
        density * [line.tag not in HEADING_TAGS for line in page.lines]
    )
    leads, parents = set(), set()
    for headline, next_index in zip(headlines, np.searchsorted(body_lines, headlines)):
        if next_index < len(body_lines):
            leads.add(lead := page.lines[body_lines[next_index]].container)
            if headline not in page.elements[lead].lines:
                parents.add(page.elements[lead].parent)
    return [
        i in leads or element.parent in parents
        for i, element in enumerate(page.elements)
    ]


def _parts(page: Page, index: int, headlines: list[int]) -> list[int]:
    """Return the indices of an element and any related siblings with the same tag and classes."""

    def get_signature(element: Element) -> tuple:
        return element.parent, element.tag, element.classes

    target = page.elements[index]
    has_headline = any(line in target.lines for line in headlines)
    shares_headline = any(
        page.lines[line].container == target.parent for line in headlines
    )
    is_part = (
        target.classes
        or target.tag == "article"
        or shares_headline
        or len(target.lines) == 1
    )
    if target.tag != "section" and (has_headline or not is_part):
        return [index]
    return [
        i
        for i, other in enumerate(page.elements)
        if get_signature(other) == get_signature(target)
    ]


def _expand_to_siblings(
    page: Page,
    region: list[int],
    headlines: list[int],
    dense: np.ndarray,
    boilerplate: np.ndarray,
) -> list[int]:
    """Expand the region to dense siblings between its headline and the next one.

    An ``article`` has explicit boundaries and is not expanded. A single paragraph is a continuation
    only next to a region that shares its headline; otherwise it is treated as a notice. Multiple
    paragraphs in separate containers are treated as user comments.
    """
    first = page.elements[region[0]]
    last = page.elements[region[-1]]
    if first.tag in ARTICLE_TAGS or not region[0]:
        return region
    start = max((line for line in headlines if line < first.end), default=-1)
    stop = min(
        (line for line in headlines if line >= last.end), default=len(page.lines)
    )
    shares_headline = page.elements[first.parent].start <= start < first.start
    expanded = set(region)

    def count_dense_lines(element: Element) -> list[int]:
        """Count a sibling's dense non-heading lines per container, omitting zero counts."""
        lines = [page.lines[i] for i in element.lines if dense[i]]
        return list(
            Counter(x.container for x in lines if x.tag not in HEADING_TAGS).values()
        )

    siblings = {
        index: count_dense_lines(element)
        for index, element in enumerate(page.elements)
        if index and element.parent == first.parent and start < element.end <= stop
        if element.tag not in HEADING_TAGS
        and not boilerplate[element.start : element.end].all()
    }
    expanded.update(i for i, counts in siblings.items() if max(counts, default=0) > 1)

    def is_continuation(index: int) -> bool:
        counts = siblings[index]
        is_link_free_text = bool(counts) and not page.elements[index].link_chars
        return index in expanded or len(counts) == 1 or is_link_free_text

    if shares_headline:
        expanded.update(
            takewhile(is_continuation, [i for i in siblings if i > region[-1]])
        )
        expanded.update(
            takewhile(is_continuation, [i for i in reversed(siblings) if i < region[0]])
        )
    return sorted(expanded)


def _content(
    page: Page, region: list[int], headlines: list[int], dense: np.ndarray
) -> list[int]:
    """Return line indices for the region and headline, minus link lists and sparse child blocks."""
    first = page.elements[region[0]]
    roots = set(region)
    start, end = first.start, max(page.elements[index].end for index in region)
    if not any(start <= line < end for line in headlines):
        earliest = min(start - HEADLINE_WINDOW, page.elements[first.parent].start)
        start = max(
            (line for line in headlines if earliest <= line < start), default=start
        )

    def is_excluded(index: int, element: Element) -> bool:
        between_parts = (
            len(region) > 1 and element.parent == first.parent and element.tag == "div"
        )
        is_link_list = (
            len(element.lines) > 1
            and element.link_chars > LINK_DENSITY_THRESHOLD * element.chars
        )
        return (
            index > region[0] and index not in roots and (between_parts or is_link_list)
        )

    excluded = page.inside([is_excluded(*pair) for pair in enumerate(page.elements)])

    def is_content(index: int) -> bool:
        line = page.lines[index]
        if line.link_chars > LINK_DENSITY_THRESHOLD * len(line.text):
            return line.tag in HEADING_TAGS or (
                line.tag == "p" and line.container in roots
            )
        return (
            dense[index]
            or line.tag in (*PROSE_TAGS, "td", "th")
            or line.container in roots
        )

    return [
        i
        for i in range(start, end)
        if not excluded[page.lines[i].element] and is_content(i)
    ]
