"""Main-text extraction by text-to-tag ratios.

The standard library's HTML parser streams each page into lines, one per block of text. The
text-to-tag ratios of the lines are smoothed with a Gaussian kernel and clustered into dense and
sparse (based on Weninger et al., "CETR: Content Extraction via Tag Ratios", 2010). The dense lines
locate the content region, which is extracted in full, including short paragraphs and headings.

Text in links and in boilerplate, such as adverts and reader comments, counts as markup rather
than text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayline.llm.batches import to_valid_text, make_text_udf
from quayline.llm.page_furniture import find_boilerplate
from quayline.llm.page_lines import (
    PROSE_TAGS,
    Element,
    Page,
    parse_page,
    make_range_sum,
)

SMOOTHING_SIGMA = 1.0
# Minimum fraction of the dense text that an element must contain to be the content region.
REGION_SHARE = 0.7

# Tags that represent the whole page, and tags that can be a content region.
ROOT_TAGS = {"", "html", "body"}
LAYOUT_TAGS = set(
    "article body center div form html main section table tbody td tr".split()
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace a ``text`` column with the article text extracted from ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined by newlines. Pages of any size or depth are parsed in full, and malformed markup is
    tolerated. Pages that are null, empty or have no article produce an empty string. No other
    column is read, duplicate rows get identical text, and empty input produces empty output.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(html) for html in html_batch.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text", make_text_udf(extract_batch, "string")(to_valid_text("html"))
    )


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = parse_page(html)
    lines = page.lines
    boilerplate = find_boilerplate(page)
    chars = [line.chars * (line.element not in boilerplate) for line in lines]
    # If the page marks up its article explicitly, ignore the text outside it.
    article_chars = [
        count * bool(line.element.article) for line, count in zip(lines, chars)
    ]
    chars = np.array(article_chars if any(article_chars) else chars)
    if not chars.any():
        return ""
    ratios = chars / np.array([line.tags for line in lines])
    smoothed = gaussian_smooth(np.log1p(ratios), SMOOTHING_SIGMA) * (ratios > 0)
    is_dense = smoothed >= two_means_threshold(smoothed)
    region = _ContentRegion(page, boilerplate, (chars * is_dense).tolist())
    return "\n".join(lines[index].text for index in region.content())


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return a Gaussian-weighted moving average, with zero padding at both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum in the optimal 2-means split of the values plus a zero."""
    sorted_values = np.sort(np.append(values, 0.0))
    lower_sizes = np.arange(1, len(sorted_values))
    deviation = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return sorted_values[
        1 + np.argmax(deviation**2 / (lower_sizes * lower_sizes[::-1]))
    ]


class _ContentRegion:
    """The main content region of a page, located from its dense lines."""

    def __init__(self, page: Page, boilerplate: set[Element], dense_chars: list[int]):
        self.page, self.furniture = page, boilerplate
        self.dense = [index for index, count in enumerate(dense_chars) if count]
        self.dense_chars = make_range_sum(dense_chars)
        self.element = self._descend()

    def content(self) -> list[int]:
        """Return the indices of the region's lines that belong to the article."""
        return list(filter(self._belongs, range(self.element.first, self.element.stop)))

    def _descend(self) -> Element:
        """Find the deepest element with most of the dense text, without splitting an article."""
        prose_containers = {
            self._holder(line.element)
            for line in self.page.lines
            if line.chars
            and line.element.tag in PROSE_TAGS
            and line.element not in self.furniture
        }
        region = self.page.elements[0]
        min_chars = REGION_SHARE * self.dense_chars(region)
        for element in self.page.elements:
            if element.parent is not region or self.dense_chars(element) < min_chars:
                continue
            is_fragment = (
                element.tag not in LAYOUT_TAGS or element.stop - element.first < 2
            )
            has_prose_sibling = (
                region in prose_containers and region.tag not in ROOT_TAGS
            )
            is_article = element.article is element
            if region.tag == "article" or (
                (is_fragment or has_prose_sibling) and not is_article
            ):
                break
            region = element
        return region

    def _holder(self, element: Element) -> Element:
        """Return a prose element's parent, or the grandparent for a title in an article header."""
        return (
            element.parent.parent
            if element.parent in self.furniture
            else element.parent
        )

    def _belongs(self, index: int) -> bool:
        line = self.page.lines[index]
        element = line.element
        is_prose = line.element.tag in PROSE_TAGS
        if element in self.furniture or (
            element.article and not self.dense_chars(element.article)
        ):
            return False
        if not is_prose and 3 * line.chars < len(line.text):
            return False
        # If the region is the whole page, keep only prose before and after the dense lines.
        if (
            self.element.tag in ROOT_TAGS
            and not self.dense[0] <= index <= self.dense[-1]
        ):
            return is_prose and 2 * line.chars > len(line.text)
        return True
