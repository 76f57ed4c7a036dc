"""Decode a binary PDF column into page counts, page text and annotations.

Each file is opened once, in a Python UDF that samples and reads its pages. Annotation checks and
text concatenation use native column expressions.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from foliomill.deadline import DEFAULT_TIMEOUT_SECONDS, DeadlineExceeded, deadline
from foliomill.functions.pages import (
    PageSelection,
    sample_page_numbers,
    concat_page_texts,
)
from foliomill.records import ANNOTS_TYPE, FAILED, SUCCESS
from foliomill.sources.batches import iter_slices
from foliomill.sources.pdf import PDF_HEADER, PlainPdf

_DECODED_TYPE = f"""struct<
    reason: string, detail: string, num_pages: int, pages_found: int,
    pages: array<struct<page_no: int, text: string>>,
    annotated_pages: array<struct<page_no: int, annots_indirect: boolean, annots: {ANNOTS_TYPE}>>
>"""
_MAX_INT = 2**31 - 1


@dataclass(frozen=True)
class Decoder:
    """PDF decoder with a pluggable ``reader`` and a per-file timeout in ``seconds`` (0 = none)."""

    reader: Callable[[bytes], PlainPdf] = PlainPdf
    seconds: float = DEFAULT_TIMEOUT_SECONDS

    def inspect(self, files: DataFrame, annotations: bool = True) -> DataFrame:
        """Replace ``content`` with the file's structural metadata, without decoding page content.

        Adds ``num_pages`` (the declared page count), ``pages_found`` and ``annotated_pages`` (the
        pages that have annotations). All are null for an unreadable file.
        """
        decoded = self._decoded(F.lit(0), None, annotations)
        return _replace_content(files, decoded).drop("reason", "detail", "pages")

    def extract(
        self,
        files: DataFrame,
        key: str,
        selection: PageSelection = PageSelection(),
        annotations: bool = True,
        legacy: bool = False,
    ) -> DataFrame:
        """Replace ``content`` with the :meth:`inspect` columns and the text of the selected pages.

        Also adds ``pages``, ``scrape_status`` and the concatenated ``text``. A failed file has null
        ``text``, an error ``detail`` and a ``reason``: ``not_pdf``, ``broken``, ``encrypted``,
        ``bad_page``, ``timeout``, or ``no_count`` if it declares no page count to sample from.
        ``key`` seeds the page sampling. Annotations are read from the first ``max_pages`` pages,
        regardless of which pages are sampled.
        """
        decoded = self._decoded(F.xxhash64(key), selection, annotations, legacy)
        return (
            _replace_content(files, decoded)
            .withColumn(
                "scrape_status", F.when(F.isnull("reason"), SUCCESS).otherwise(FAILED)
            )
            .withColumn(
                "text", F.when(F.isnull("reason"), concat_page_texts(F.col("pages")))
            )
        )

    def _decoded(
        self,
        seed: Column,
        selection: PageSelection | None,
        annotations: bool,
        legacy: bool = False,
    ) -> Column:
        """Decode the ``content`` column, skipping text extraction if ``selection`` is None."""
        result_type = DataType.fromDDL(_DECODED_TYPE)
        arrow_type = to_arrow_type(result_type)

        @F.arrow_udf(result_type)
        def decode_pdf(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for batch in batches:
                for contents, seeds in iter_slices(*batch):
                    decoded = [
                        self._decode_file(content, seed, selection, annotations, legacy)
                        for content, seed in zip(contents, seeds)
                    ]
                    yield pa.array(decoded, arrow_type)

        # Timeouts make the UDF nondeterministic. Marking it so also stops the optimizer from
        # duplicating the call in a filter, which would decode each file twice.
        return decode_pdf.asNondeterministic()(F.col("content"), seed)

    def _decode_file(
        self,
        content: bytes | None,
        seed: int,
        selection: PageSelection | None,
        annotations: bool,
        legacy: bool,
    ) -> dict:
        if not content or not content.startswith(PDF_HEADER):
            return {"reason": "not_pdf"}
        structure, texts, errors = {}, {}, []
        try:
            with deadline(self.seconds):
                pdf = self.reader(content)
                if pdf.encrypted:
                    return {"reason": "encrypted"}
                page_range = range(1, pdf.page_count + 1)[
                    : selection and selection.max_pages or None
                ]
                structure = _extract_structure(pdf, page_range if annotations else ())
                selected_pages = page_range if selection else ()
                if selection and selection.sample_size:
                    if structure["num_pages"] is None:
                        return {**structure, "reason": "no_count", "pages": []}
                    sampled = sample_page_numbers(
                        structure["num_pages"], seed, selection, legacy
                    )
                    selected_pages = page_range if sampled is None else sampled
                texts = {
                    page_no: None
                    for page_no in selected_pages
                    if page_no <= pdf.page_count
                }
                for page_no in texts:
                    try:
                        texts[page_no] = pdf.text(page_no)
                    except Exception as error:
                        errors.append(("bad_page", f"page {page_no}: {error!r}"))
        except DeadlineExceeded:
            errors.append(("timeout", f"not done after {self.seconds:g} seconds"))
        except Exception as error:
            errors.append(("broken", repr(error)))
        reason, detail = errors[0] if errors else (None, None)
        return {
            **structure,
            "reason": reason,
            "detail": detail,
            "pages": list(texts.items()),
        }


# For jobs that have no status column to report a timeout in, so large files must run to completion.
NO_TIMEOUT_DECODER = Decoder(seconds=0)


def _extract_structure(pdf: PlainPdf, pages_to_check: Iterable[int]) -> dict:
    page_annotations = (
        (page_no, *pdf.annotations(page_no)) for page_no in pages_to_check
    )
    return {
        "num_pages": (
            pdf.declared_pages if abs(pdf.declared_pages or 0) <= _MAX_INT else None
        ),
        "pages_found": pdf.page_count,
        "annotated_pages": [page for page in page_annotations if page[-1]],
    }


def _replace_content(files: DataFrame, decoded: Column) -> DataFrame:
    other_cols = [name for name in files.columns if name != "content"]
    return files.select(*other_cols, decoded.alias("decoded")).select(
        *other_cols, "decoded.*"
    )
