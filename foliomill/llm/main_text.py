"""Main content extraction from web pages, based on text density per line.

With markup stripped, the amount of text in a sliding window of lines rises sharply where the
article begins and drops to zero where it ends (Chen, "General web content extraction based on the
line-block distribution function", 2010). These dense regions are kept, with two refinements:

- A long teaser or sidebar is also dense. On a page with a headline or a marked-up article, only
  the regions in the article's container element are therefore kept.
- A caption or subheading between two block elements is too short to form a dense region. It is
  kept if it is inside the article and marked up as prose.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.llm.batches import map_values
from foliomill.llm.page_lines import MAX_LABEL_CHARS, Element, Line, extract_page_lines
from foliomill.operators.partitioning import repartition_if_small

# Matches decimal character references too long for any code point, or for Python's int conversion.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(frozen=True)
class LineBlockSettings:
    """Settings for line-block extraction.

    A block is ``window`` lines. It is dense if it has at least ``surge_chars`` non-link characters.
    """

    window: int = 3
    surge_chars: int = 120

    def main_text(self, html: str | None) -> str:
        lines = extract_page_lines(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", html or ""))
        headline_idx = next(
            (i for i, line in enumerate(lines) if line.is_headline), None
        )
        regions = self._surges(lines, headline_idx)
        if not regions:
            return ""
        if headline_idx is not None and all(
            region[-1] < headline_idx for region in regions
        ):
            headline_idx = None
        container = _find_article_container(lines, regions, headline_idx)
        start = 0 if headline_idx is None or container.article else headline_idx
        container_indices = {
            i for i in range(start, len(lines)) if container.holds(lines[i].element)
        }
        content_indices = {
            i
            for region in regions
            if not container_indices.isdisjoint(region)
            or _is_article_continuation(container, lines[region[0]])
            for i in region
        }
        if headline_idx is not None:
            content_indices.add(headline_idx)
        if container.parent is None:
            container_indices &= set(range(min(content_indices), max(content_indices)))
        content_boxes = {lines[i].element.box for i in content_indices}
        content_indices.update(
            i
            for i in container_indices
            if lines[i].is_prose or lines[i].element.box in content_boxes
        )
        return " ".join(lines[i].text for i in sorted(content_indices))

    def stretches(self, weights: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the half-open line range of each run of non-empty blocks that has a dense block.

        On a page with little text, the block with the most text counts as dense.
        """
        prefix_sums = list(accumulate([*weights, *[0] * self.window], initial=0))
        block_weights = [
            end - start for start, end in zip(prefix_sums, prefix_sums[self.window :])
        ]
        threshold = min(self.surge_chars, max(block_weights))
        region_start, is_dense = 0, False
        for i, block_weight in enumerate(block_weights):
            if block_weight:
                is_dense |= block_weight >= threshold
                continue
            if is_dense:
                yield region_start, i
            region_start, is_dense = i + self.window, False

    def _surges(self, lines: list[Line], headline_idx: int | None) -> list[list[int]]:
        """Return the indices of the non-empty lines in each dense region.

        The marked-up article containing the headline may be too short to count as dense relative to
        the rest of the page, so it is also scored on its own.
        """
        spans = set(self.stretches([line.weight for line in lines]))
        if headline_idx is not None and (
            article := lines[headline_idx].element.article
        ):
            weights = [line.weight * article.holds(line.element) for line in lines]
            if sum(weights) > weights[headline_idx]:
                spans.update(self.stretches(weights))
        return [[i for i in range(*span) if lines[i].text] for span in sorted(spans)]


def _find_article_container(
    lines: list[Line], regions: list[list[int]], headline_idx: int | None
) -> Element:
    """Find the lowest common ancestor of the headline and the next two paragraphs in dense regions.

    A marked-up article is its own container. With no headline or article markup, the container is
    the whole page.
    """
    if headline_idx is None:
        largest_region = max(
            regions, key=lambda region: sum(lines[i].weight for i in region)
        )
        first_element = lines[largest_region[0]].element
        return first_element.article or first_element.page
    body_indices = sorted({i for region in regions for i in region if i > headline_idx})
    if (article := lines[headline_idx].element.article) and body_indices:
        if article.holds(lines[body_indices[0]].element):
            return article
    paragraphs = [
        lines[i].element for i in body_indices if lines[i].weight > MAX_LABEL_CHARS
    ][:2]
    if paragraphs and paragraphs[0].article:
        return paragraphs[0].article
    container = lines[headline_idx].element.box
    while not all(
        map(
            container.holds, paragraphs or [lines[i].element for i in body_indices[-1:]]
        )
    ):
        container = container.parent
    return container


def _is_article_continuation(container: Element, line: Line) -> bool:
    """Check if ``line`` is non-heading text in another element of the container's class."""
    is_same_kind = bool(container.classes) and line.element.box.kind == container.kind
    return is_same_kind and not line.is_heading and not container.article


def extract_main_text(
    pages: DataFrame, settings: LineBlockSettings = LineBlockSettings()
) -> DataFrame:
    """Replace ``html`` with the page's main content as ``text``, and add its length as ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    removed. Character references are decoded, and whitespace and breaks between blocks collapse to
    single spaces. A null or empty page, or one without an article, produces an empty text.
    Malformed markup is parsed on a best-effort basis. Each input row produces one output row, with
    no deduplication. Other columns pass through unchanged, except that existing ``text`` and
    ``n_chars`` columns are overwritten.
    """
    extracted_df = repartition_if_small(pages).withColumn(
        "text", map_values(settings.main_text, "string", "html")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long")).drop(
        "html"
    )
