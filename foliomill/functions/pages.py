"""Select pages from a document and concatenate their text."""

import random
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PageSelection:
    """Options that control which pages of a document are read.

    For documents with more than ``leading_pages + sample_size`` pages, the leading pages and a
    random sample of the rest are selected. Otherwise, or if ``sample_size`` is 0, every page is.
    The selection is then truncated to its first ``max_pages`` pages; 0 means no limit.
    """

    max_pages: int = 0
    leading_pages: int = 0
    sample_size: int = 0
    seed: int = 42

    def __post_init__(self):
        if min(self.max_pages, self.leading_pages, self.sample_size) < 0:
            raise ValueError(f"page counts cannot be negative: {self}")

    def samples(self, n_pages: Column) -> Column:
        """Return true if a document with ``n_pages`` pages is sampled rather than read in full."""
        return F.lit(self.sample_size > 0) & (
            n_pages > self.leading_pages + self.sample_size
        )


def sample_page_numbers(
    num_pages: int, key: object, selection: PageSelection, legacy: bool = False
) -> list[int] | None:
    """Return the page numbers to read in ascending order, or None if the file is not sampled.

    Sampling is deterministic given the seed, ``key`` and ``num_pages``. Its cost scales with the
    sample size, so it is safe even for a file that reports a billion pages.

    With ``legacy``, each selected page number is shifted up by one, and the list ends with the
    first page at or beyond ``max_pages``.
    """
    leading_pages, sample_size, max_pages = (
        selection.leading_pages,
        selection.sample_size,
        selection.max_pages,
    )
    if not sample_size or num_pages <= leading_pages + sample_size:
        return None
    rng = random.Random(f"{selection.seed}:{key}")
    pages = [
        *range(1, leading_pages + 1),
        *sorted(rng.sample(range(leading_pages + 1, num_pages + 1), sample_size)),
    ]
    if legacy:
        pages = [page + 1 for page in pages if page < num_pages]
        max_pages = max_pages and sum(page < max_pages for page in pages) + 1
    return pages[: max_pages or None]


def format_page_text(page_text: Column) -> Column:
    """Replace line feeds with spaces and append a form feed as the page terminator."""
    return F.concat(F.replace(page_text, F.lit("\n"), F.lit(" ")), F.lit("\f"))


def concat_page_texts(pages: Column) -> Column:
    """Concatenate the text of an ordered array of pages; null if any page is unreadable."""
    full_text = F.array_join(
        F.transform(pages, lambda page: format_page_text(page["text"])), ""
    )
    return F.when(F.forall(pages, lambda page: page["text"].isNotNull()), full_text)
