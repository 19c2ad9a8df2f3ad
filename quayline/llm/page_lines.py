"""Parse a web page into lines, one per text block, using the standard library's HTML parser."""

import re
from collections import Counter
from collections.abc import Callable, Iterable
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

FEED_CHARS = 1 << 16

# Tags grouped by their role in HTML.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark "
    "nobr q s samp script select small span strike strong style sub sup svg time tt u "
    "var wbr".split()
)
NON_TEXT_TAGS = set(
    "audio canvas iframe noscript object script style svg template title video".split()
)
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select textarea".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
# Maps a start tag to the open tags that it implicitly closes.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "a": {"a"},
    "p": {"p"},
}
IMPLICITLY_CLOSED_BY |= {
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id, role or aria-label that identify boilerplate.
BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog "
    "disclaimer foot footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies reply respond share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Names such as "has-sidebar" that describe the page layout rather than the element itself.
_LAYOUT_NAME = re.compile(r"(?<![a-z])(?:has|with|no|category|tag)[-_]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Element:
    """An HTML element spanning lines ``first:stop``, with state inherited from its ancestors."""

    def __init__(
        self, tag: str, parent: "Element | None", attributes: dict, first: int
    ):
        self.tag, self.parent = tag, parent
        self.first = self.stop = first
        self.names = (
            _extract_attribute_words(attributes)
            if tag not in ("html", "body", "main")
            else set()
        )
        self.declares = (self.names & BOILERPLATE_WORDS) | ({tag} & BOILERPLATE_TAGS)
        self.is_main = tag == "main" or attributes.get("role") == "main"
        if parent is None:
            self.block, self.article = self, None
            self.is_link = self.is_unseen = self.is_muted = False
            return
        self.block = parent.block if tag in INLINE_TAGS else self
        self.article = self if tag == "article" or self.is_main else parent.article
        self.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self.is_unseen = (
            parent.is_unseen or tag in NON_TEXT_TAGS or _is_hidden(attributes)
        )
        # Inline boilerplate contributes no text to its line.
        self.is_muted = (
            parent.is_muted
            or self.is_unseen
            or bool(tag in INLINE_TAGS and self.declares)
        )


class Line(NamedTuple):
    """A block of text."""

    text: str
    chars: int
    """Number of characters outside links."""
    tags: int
    """Number of tags since the previous line."""
    marks: set[str]
    """Tag names of the elements that directly contain the text."""
    element: Element


class Page(NamedTuple):
    """Lines and elements in document order. The first element is the document root."""

    lines: list[Line]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse a page of any size or depth. Unclosed and unmatched tags are tolerated."""
    parser = _LineParser()
    for start in range(0, len(html), FEED_CHARS):
        parser.feed(html[start : start + FEED_CHARS])
    parser.close()
    return Page(parser.lines, parser.elements)


def make_range_sum(line_values: Iterable[int]) -> Callable[[Element], int]:
    """Return a function that sums the given per-line values over an element's lines."""
    prefix_sums = list(accumulate(line_values, initial=0))
    return lambda element: prefix_sums[element.stop] - prefix_sums[element.first]


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.elements = [Element("", None, {}, 0)]
        self._open = self.elements[:]
        self._open_tags: Counter = Counter()
        self._parts: list[str] = []
        self._marks: set[str] = set()
        self._chars = self._tags = 0

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE_TAGS:
            self._end_line()
            if (
                tag != "br"
                and self._open[-1].block.tag == "p"
                and not self._open[-1].is_unseen
            ):
                self._leave("p")
        while self._open[-1].tag in IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._leave(self._open[-1].tag)
        self._tags += 1
        if tag not in VOID_TAGS:
            self.elements.append(
                Element(tag, self._open[-1], dict(attrs), len(self.lines))
            )
            self._open.append(self.elements[-1])
            self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag not in INLINE_TAGS:
            self._end_line()
        self._tags += 1
        if self._open_tags[tag]:
            self._leave(tag)

    def handle_data(self, data):
        element = self._open[-1]
        if element.is_muted:
            return
        self._parts.append(data)
        self._marks.add(element.tag)
        if not element.is_link:
            self._chars += len(data.strip())

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do, rather than as possibly invalid SGML."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        self._leave("")

    def _leave(self, tag: str) -> None:
        while True:
            if self._open[-1].tag not in INLINE_TAGS:
                self._end_line()
            closed = self._open.pop()
            closed.stop = len(self.lines)
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return

    def _end_line(self) -> None:
        if not self._parts or self._open[-1].is_unseen:
            return
        if text := " ".join("".join(self._parts).split()):
            block = self._open[-1].block
            self.lines.append(
                Line(text, self._chars, max(self._tags, 1), self._marks, block)
            )
            self._tags = 0
        self._parts, self._marks, self._chars = [], set(), 0


def _extract_attribute_words(attributes: dict[str, str | None]) -> set[str]:
    """Return the words in class, id, role and a one-word aria-label, without trailing digits."""
    if not attributes:
        return set()
    names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    if (label := attributes.get("aria-label") or "").isalpha():
        names += f" {label}"
    names = re.sub("(?<=[a-z])(?=[A-Z])", "-", names).lower()
    element_names = " ".join(
        name for name in names.split() if not _LAYOUT_NAME.search(name)
    )
    return {
        word.rstrip("0123456789") for word in re.findall("[a-z0-9]+", element_names)
    }


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE.search(style))
