"""Parse a page into lines of text using the standard library's HTML parser.

A line is the text of one block as a browser would render it, so this also works on minified pages.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Standard HTML tags, grouped by how they affect the text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header hgroup html main "
    "menu nav section table tbody td tfoot th thead tr".split()
)
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS
BREAK_TAGS = frozenset("br hr".split())
VOID_TAGS = BREAK_TAGS | frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea "
    "title video".split()
)
# Open blocks implicitly closed by each start tag. Every block also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Class, id or role keywords that exclude an element even if it is inline.
AD_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts promo sponsor sponsored".split()
)
# Keywords that mark a block as boilerplate.
BOILERPLATE_KEYWORDS = AD_KEYWORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer discussion foot footer gdpr header login masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup recommended related "
    "replies reply search share sharing side sidebar signup social subscribe toolbar topbar "
    "widget".split()
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names with embedded digits are treated as generated hashes, where keyword matches are accidental.
GENERATED_NAME_PATTERN = re.compile(r"\b[A-Za-z]*+[0-9]++[A-Za-z][A-Za-z0-9]*")
# Blogs add an article's topics as CSS classes, which do not indicate the element's role.
TOPIC_NAME_PATTERN = re.compile(r"(?<!\S)(?:category|tag|topic)-\S*")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Overlong numeric references are not valid characters and can exceed Python's int parsing limit.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,}")


@dataclass(slots=True)
class Element:
    """A block element with its class, id and role keywords (``words``) and totals over its lines."""

    tag: str
    classes: str | None
    words: frozenset[str]
    parent: int
    start: int
    end: int = 0
    chars: int = 0
    link_chars: int = 0
    h1_lines: int = 0

    @property
    def lines(self) -> range:
        return range(self.start, self.end)


@dataclass(slots=True)
class Line:
    """A line of visible text.

    ``tags`` counts tags within the line and since the previous line. ``tag`` is its element's tag.
    """

    text: str
    link_chars: int
    tags: int
    tag: str
    element: int
    container: int


@dataclass
class Page:
    """Visible lines and block elements. Parents precede children; the root is its own parent."""

    lines: list[Line]
    elements: list[Element]

    def inside(self, flags: list[bool]) -> list[bool]:
        """Return whether each element is flagged or has a flagged ancestor."""
        flags = list(flags)
        for index, element in enumerate(self.elements):
            flags[index] |= flags[element.parent]
        return flags

    def around(self, flags: list[bool]) -> list[bool]:
        """Return whether each element is flagged or has a flagged descendant."""
        flags = list(flags)
        for index in reversed(range(len(flags))):
            flags[self.elements[index].parent] |= flags[index]
        return flags


@dataclass(slots=True)
class _OpenTag:
    name: str
    element: int
    container: int
    unseen: bool
    in_link: bool


def parse(html: str) -> Page:
    """Parse HTML into a ``Page`` in a single pass."""
    parser = _LineParser()
    parser.feed(OVERLONG_CHAR_REF_PATTERN.sub("&#0", html))
    parser.close()
    return Page(parser.lines, parser.elements)


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("html", None, frozenset(), 0, 0)]
        self._open = [_OpenTag("", 0, 0, False, False)]
        self._open_names: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = _is_block(tag)
        if is_block or tag in BREAK_TAGS:
            self._end_line()
        self._tags += 1
        if tag in VOID_TAGS:
            return
        if is_block and not self._open[-1].unseen:
            tags_to_close = ("p", *IMPLIED_END_TAGS.get(tag, ()))
            while (
                innermost := self.elements[self._open[-1].element].tag
            ) in tags_to_close:
                self._close(innermost)
        parent, attributes = self._open[-1], dict(attrs)
        element = parent.element
        keywords = _extract_role_keywords(tag, attributes)
        hidden = "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        if is_block:
            element = len(self.elements)
            classes = attributes.get("class")
            self.elements.append(
                Element(tag, classes, keywords, parent.element, len(self.lines))
            )
        else:
            hidden = hidden or keywords & AD_KEYWORDS
        self._open_names[tag] += 1
        self._open.append(
            _OpenTag(
                tag,
                element,
                element if tag in CONTAINER_TAGS else parent.container,
                unseen=parent.unseen or tag in IGNORED_TAGS or bool(hidden),
                in_link=parent.in_link or (tag == "a" and "href" in attributes),
            )
        )

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if _is_block(tag) or tag in BREAK_TAGS:
            self._end_line()
        if self._open_names[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            if self._open[-1].in_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._flush()
        self._close("")
        for element in reversed(self.elements[1:]):
            parent = self.elements[element.parent]
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.h1_lines += element.h1_lines

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed tags nested in it."""
        while True:
            closed = self._open.pop()
            self._open_names[closed.name] -= 1
            if _is_block(closed.name) and not closed.unseen:
                self._flush(closed)
            self.elements[closed.element].end = len(self.lines)
            if closed.name == tag:
                return

    def _end_line(self) -> None:
        if not self._open[-1].unseen:
            self._flush()

    def _flush(self, context: _OpenTag | None = None) -> None:
        context = context or self._open[-1]
        if text := " ".join("".join(self._pieces).split()):
            block = self.elements[context.element]
            block.chars += len(text)
            block.link_chars += self._link_chars
            block.h1_lines += block.tag == "h1"
            self.lines.append(
                Line(
                    text,
                    self._link_chars,
                    self._tags,
                    block.tag,
                    context.element,
                    context.container,
                )
            )
            self._tags = 0
        self._pieces.clear()
        self._link_chars = 0


def _is_block(tag: str) -> bool:
    """Return whether the tag is a block tag or a custom element named with a boilerplate keyword."""
    return tag in BLOCK_TAGS or (
        "-" in tag and not BOILERPLATE_KEYWORDS.isdisjoint(tag.split("-"))
    )


def _extract_role_keywords(
    tag: str, attributes: dict[str, str | None]
) -> frozenset[str]:
    """Extract an element's role keywords. Skip heading ids, which are anchors repeating the text."""
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    raw_names = [tag if "-" in tag else None, *map(attributes.get, keys)]
    names = TOPIC_NAME_PATTERN.sub("", " ".join(filter(None, raw_names)))
    return frozenset(
        map(
            str.lower, NAME_TOKEN_PATTERN.findall(GENERATED_NAME_PATTERN.sub("", names))
        )
    )
