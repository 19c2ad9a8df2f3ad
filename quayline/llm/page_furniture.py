"""Detection of boilerplate (page furniture), regardless of text density.

Most boilerplate is identified by its tag or by names such as its class and id. These give both
false positives and false negatives: a whole page may be wrapped in a form or in a
``content-sidebar-wrap``, and reader comments may have no identifying name at all.
"""

import re
from collections import defaultdict
from collections.abc import Iterator

from quayline.llm.page_lines import (
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    Page,
    make_range_sum,
)

# Attribute keywords that identify an article, a content wrapper and a top bar.
ARTICLE_WORDS = set("article entry post story".split())
WRAPPER_WORDS = ARTICLE_WORDS | set(
    "container content layout main page wrap wrapper".split()
)
TOP_BAR_WORDS = set("banner header masthead topbar".split())
# Tags that mark up a commenter's name, and tags that contain a single comment.
AUTHOR_NAME_TAGS = set("a b cite strong".split())
COMMENT_TAGS = set("article div li section".split())
MAX_BYLINE_CHARS = 80
MIN_MENU_LINES = 3

# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(\d+ )?((reader )?comments?|kommentare?|commentaires?|comentarios?)( ?\(\d+\))?:?"
    r"|\d+ (responses?|repl(y|ies))|leave a (reply|comment)",
    re.IGNORECASE,
)


def find_boilerplate(page: Page) -> set[Element]:
    """Return boilerplate elements, such as menus, adverts and comments, and their descendants."""
    roots = {element for element in page.elements if element.declares}
    boilerplate = _expand_subtrees(page, roots)
    if wrappers := set(_find_content_wrappers(page, boilerplate)):
        roots -= wrappers
        boilerplate = _expand_subtrees(page, roots)
    detectors = (
        _find_comments_by_heading,
        _find_comments_by_byline,
        _find_secondary_articles,
    )
    inferred_roots = {
        element for detect in detectors for element in detect(page, boilerplate)
    }
    return (
        _expand_subtrees(page, roots | inferred_roots)
        if inferred_roots
        else boilerplate
    )


def _expand_subtrees(page: Page, roots: set[Element]) -> set[Element]:
    """Return ``roots`` and their descendants, except ``main`` and headings in an article header."""
    boilerplate, header_elements = set(), set()
    for element in page.elements[1:]:
        parent = element.parent
        if element in roots:
            belongs_to_article = parent.article or element.names & ARTICLE_WORDS
            if (
                element.declares == {"header"}
                and belongs_to_article
                and parent not in boilerplate
            ):
                header_elements.add(element)
        elif parent not in boilerplate:
            continue
        elif parent in header_elements:
            header_elements.add(element)
        if not element.is_main and not (
            element.tag in HEADING_TAGS and element in header_elements
        ):
            boilerplate.add(element)
    return boilerplate


def _is_headline(line: Line) -> bool:
    return line.element.tag == "h1" and line.chars > 0


def _find_content_wrappers(page: Page, furniture: set[Element]) -> Iterator[Element]:
    """Yield content wrappers that were misclassified as boilerplate.

    An element qualifies only if the remaining content has no headline and less text than it does.
    """
    content_lines = [line for line in page.lines if line.element not in furniture]
    if any(map(_is_headline, content_lines)):
        return
    content_chars = sum(line.chars for line in content_lines)
    count_chars = make_range_sum(line.chars for line in page.lines)
    count_link_lines = make_range_sum(not line.chars for line in page.lines)
    count_headlines = make_range_sum(map(_is_headline, page.lines))
    count_article_headlines = make_range_sum(
        _is_headline(line) and bool(line.element.article) for line in page.lines
    )
    for element in page.elements:
        if not element.declares or count_chars(element) <= content_chars:
            continue
        has_wrapper_name = (
            element.names & WRAPPER_WORDS and not element.declares & TOP_BAR_WORDS
        )
        is_form_wrapper = (
            element.tag == "form" and count_link_lines(element) >= MIN_MENU_LINES
        )
        if (
            count_article_headlines(element)
            or (count_headlines(element) and has_wrapper_name)
            or is_form_wrapper
        ):
            yield element


def _find_comments_by_heading(page: Page, furniture: set[Element]) -> Iterator[Element]:
    """Yield a heading such as "3 comments" and its later siblings, if it is last at its level."""
    last_heading_by_tag = {
        line.element.tag: line
        for line in page.lines[1:]
        if line.element.tag in HEADING_TAGS and line.element not in furniture
    }
    for tag, line in last_heading_by_tag.items():
        if tag != "h1" and _COMMENTS_HEADING.fullmatch(line.text):
            parent, first = line.element.parent, line.element.first
            yield from (
                e for e in page.elements if e.parent is parent and e.first >= first
            )


def _find_comments_by_byline(page: Page, furniture: set[Element]) -> Iterator[Element]:
    """Yield same-tag siblings after the first paragraph that look like reader comments.

    Each must have an author name and either a timestamp or a trailing link.
    """
    paragraphs = (e for e in page.elements if e.tag == "p" and e not in furniture)
    first_paragraph_end = next(
        (e.stop for e in paragraphs if e.stop > e.first), len(page.lines)
    )
    threads = defaultdict(list)
    for element in page.elements:
        if element.tag not in COMMENT_TAGS or element.stop - element.first < 2:
            continue
        byline = page.lines[element.first]
        last_line = page.lines[element.stop - 1]
        is_short = (
            byline.element.tag not in PROSE_TAGS
            and len(byline.text) <= MAX_BYLINE_CHARS
        )
        if (
            is_short
            and byline.marks & AUTHOR_NAME_TAGS
            and ("time" in byline.marks or not last_line.chars)
        ):
            threads[element.parent, element.tag].append(element)
    for thread in threads.values():
        if len(thread) > 1 and thread[0].first >= first_paragraph_end:
            yield from thread


def _find_secondary_articles(page: Page, furniture: set[Element]) -> Iterator[Element]:
    """Yield articles nested in one with its own paragraphs, and teasers with a linked title."""
    articles = [e for e in page.elements if e.tag == "article" and e.stop > e.first]
    content_mask = [line.element not in furniture for line in page.lines]
    count_headlines = make_range_sum(
        is_content and _is_headline(line)
        for line, is_content in zip(page.lines, content_mask)
    )
    if all(map(count_headlines, articles)):
        return
    count_chars = make_range_sum(
        is_content * line.chars for line, is_content in zip(page.lines, content_mask)
    )
    articles_with_paragraphs = {
        line.element.article for line in page.lines if line.element.tag == "p"
    }
    root = page.elements[0]
    for article in articles:
        outer = article.parent.article
        title = page.lines[article.first]
        is_nested = (
            outer is not None
            and outer.tag == "article"
            and outer in articles_with_paragraphs
        )
        has_linked_title = title.element.tag in HEADING_TAGS and not title.chars
        is_teaser = (
            has_linked_title
            and count_headlines(root)
            and 2 * count_chars(article) < count_chars(root)
        )
        if not count_headlines(article) and (is_nested or is_teaser):
            yield article
