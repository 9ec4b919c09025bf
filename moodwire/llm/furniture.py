"""Detect boilerplate such as menus, ads and comments from a page's markup."""

from moodwire.llm.html_lines import BOILERPLATE_KEYWORDS, HEADING_TAGS, Element, Page

# Tag names, and keywords matched against class, id and role attributes.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
ARTICLE_TAGS = frozenset("article main".split())
ARTICLE_KEYWORDS = frozenset("article content entry post story".split())
HEADER = frozenset({"header"})
# Minimum length of a summary line in an article header. Shorter lines are treated as bylines.
SUMMARY_CHARS = 100


def flag_boilerplate_lines(page: Page) -> list[bool]:
    """Flag boilerplate lines, exempting the heading and summary in the article's header."""
    is_article = [element.tag in ARTICLE_TAGS for element in page.elements]
    markers = [
        _get_boilerplate_markers(page, *pair)
        for pair in zip(page.elements, page.around(is_article))
    ]
    paragraph_containers = {line.container for line in page.lines if line.tag == "p"}

    def is_article_header(element: Element, in_article: bool) -> bool:
        parent = page.elements[element.parent]
        has_sibling_text = (
            element.parent in paragraph_containers
            and parent.tag not in ("html", "body")
        )
        return in_article or has_sibling_text or bool(element.words & ARTICLE_KEYWORDS)

    header_flags = [
        matched == HEADER and is_article_header(element, in_article)
        for element, matched, in_article in zip(
            page.elements, markers, page.inside(is_article)
        )
    ]
    in_boilerplate = page.inside(
        [
            bool(matched) and not is_header
            for matched, is_header in zip(markers, header_flags)
        ]
    )
    in_comment = page.inside(_flag_comment_elements(page))
    in_article_header = page.inside(header_flags)
    byline_flags = [
        line.tag not in HEADING_TAGS and len(line.text) < SUMMARY_CHARS
        for line in page.lines
    ]
    return [
        in_boilerplate[line.element]
        or in_comment[line.element]
        or (in_article_header[line.element] and is_byline)
        for line, is_byline in zip(page.lines, byline_flags)
    ]


def _flag_comment_elements(page: Page) -> list[bool]:
    """Flag elements that follow the HTML standard's markup for user comments.

    A comment is an ``article`` without a headline, nested in one that has a headline and its own
    paragraphs.
    """
    nearest_article = [0] * len(page.elements)
    for index, element in enumerate(page.elements):
        nearest_article[index] = (
            index if element.tag == "article" else nearest_article[element.parent]
        )
    with_paragraphs = {
        nearest_article[line.element] for line in page.lines if line.tag == "p"
    }
    full_articles = {
        index for index in with_paragraphs if index and page.elements[index].h1_lines
    }
    return [
        element.tag == "article"
        and not element.h1_lines
        and nearest_article[element.parent] in full_articles
        for element in page.elements
    ]


def _get_boilerplate_markers(
    page: Page, element: Element, contains_article: bool
) -> frozenset[str]:
    markers = (element.words & BOILERPLATE_KEYWORDS) | (
        {element.tag} & BOILERPLATE_TAGS
    )
    return (
        frozenset()
        if markers and _is_wrapper(page, element, contains_article)
        else markers
    )


def _is_wrapper(page: Page, element: Element, contains_article: bool) -> bool:
    """Return whether the element wraps the main content despite its boilerplate markers.

    Some layouts give the article wrapper a class like ``has-sidebar``, or wrap the page in a form.
    """
    if element.tag in ("html", "body", "main") or (
        contains_article and element.h1_lines
    ):
        return True
    if element.tag in BOILERPLATE_TAGS - {"form"} or HEADER <= element.words:
        return False
    root = page.elements[0]
    text_fraction = element.chars / max(root.chars, 1)
    if element.h1_lines:
        return text_fraction > 0.5 or bool(element.words & ARTICLE_KEYWORDS)
    return text_fraction > 0.9 and not root.h1_lines and len(element.lines) > 2
