"""Pure Python reference implementations of PDF scraping and result file loading."""

import re
from collections.abc import Iterator, Sequence
from functools import cache

from foliomill.records import CHECK_FAILED, FILLABLE, NOT_FILLABLE, RECORD_FIELDS
from tests.support.frames import read_table_rows
from tests.support.pdf_files import read_pdf

INPUT_TYPES = ("Tx", "Ch", "Btn")


@cache
def served_pdfs(data_dir: str) -> dict[str, dict]:
    files = read_table_rows(data_dir, "web_files")
    return {
        file["url"]: read_pdf(file["content"])
        for file in files
        if file["http_status"] == 200
    }


def find_form_pages(pages: Sequence[tuple]) -> list[int]:
    def is_input_field(is_indirect, subtype, field_type, parent_field_type) -> bool:
        return subtype == "Widget" and (field_type or parent_field_type) in INPUT_TYPES

    return [
        n
        for n, page in enumerate(pages, 1)
        if any(is_input_field(*annot) for annot in page[2])
    ]


def legacy_verdict(pages: Sequence[tuple]) -> str:
    for is_indirect, subtype, field_type, _ in (
        annots[0] for _, annots_indirect, annots in pages if annots_indirect and annots
    ):
        if not is_indirect or (subtype == "Widget" and field_type is None):
            return CHECK_FAILED
        if subtype == "Widget" and field_type in INPUT_TYPES:
            return FILLABLE
    return NOT_FILLABLE


def scrape_pdf(
    pdf: dict, cap: int | None = None, page_nos: Sequence[int] | None = None
) -> dict:
    pages = (pdf["pages"] or [])[:cap]
    page_nos = page_nos or list(range(1, len(pages) + 1))
    texts = [pdf["pages"][page_no - 1][0] for page_no in page_nos]
    reason = pdf["reason"] or ("bad_page" if None in texts else None)
    fillable_status = FILLABLE if find_form_pages(pages) else NOT_FILLABLE
    return {
        "reason": reason,
        "scrape_status": "Failed" if reason else "Success",
        "num_pages": pdf["count"],
        "num_pages_scraped": 0 if reason else len(texts),
        "page_nos": None if reason else page_nos,
        "is_fillable": CHECK_FAILED if pdf["reason"] else fillable_status,
        "legacy_verdict": CHECK_FAILED if pdf["reason"] else legacy_verdict(pages),
        "text": (
            None
            if reason
            else "".join(text.replace("\n", " ") + "\f" for text in texts)
        ),
    }


def get_linked_pdf(data_dir: str, url: str | None) -> dict | None:
    if url is None or ".pdf" not in url:
        return None
    return served_pdfs(data_dir).get(url.split("#")[0].replace(" ", "%20"))


def scrape_queue(data_dir: str, cap: int | None = None) -> list[dict]:
    null_result = dict.fromkeys(scrape_pdf(read_pdf(None)))
    records = []
    for link in sorted(
        read_table_rows(data_dir, "pdf_links"), key=lambda link: link["link_seq"]
    ):
        url = link["pdf_url"]
        pdf = get_linked_pdf(data_dir, link["pdf_url"])
        failure_status = (
            "Error" if url is None else "Failed" if ".pdf" in url else "Not a PDF"
        )
        status = {
            "pdf_id": len(records),
            "dl_status": "Success" if pdf else failure_status,
        }
        records.append(link | status | (scrape_pdf(pdf, cap) if pdf else null_result))
    return records


def split_records(content: str) -> Iterator[tuple[list[str], bool]]:
    """Yield each backtick-delimited record's fields and whether it is CRLF-terminated."""
    fields = [""]
    pos = 0
    record_start = 0
    in_quotes = False
    at_field_start = True
    while pos < len(content):
        lookahead = content[pos : pos + 2]
        was_field_start = at_field_start
        at_field_start = False
        if in_quotes and lookahead == '""':
            fields[-1] += '"'
            pos += 1
        elif lookahead[0] == '"' and (in_quotes or was_field_start):
            in_quotes = not in_quotes
        elif not in_quotes and lookahead == "\r\n":
            yield fields, True
            fields, at_field_start, pos, record_start = [""], True, pos + 1, pos + 2
        elif not in_quotes and lookahead[0] == "`":
            fields, at_field_start = [*fields, ""], True
        else:
            fields[-1] += lookahead[0]
        pos += 1
    if record_start < len(content):
        yield fields, False


def load_files(files: Sequence[dict]) -> list[dict]:
    rows = []
    for file in files:
        records = [
            record
            for record in split_records(file["content"])
            if record[0][0] != "pdf_id"
        ]
        for record_no, (fields, is_terminated) in enumerate(records, 1):
            rows.append(
                file
                | {"record_no": record_no}
                | _validate_record(fields, is_terminated)
            )
    return rows


def _validate_record(fields: list[str], is_terminated: bool) -> dict:
    null_record = dict.fromkeys((*RECORD_FIELDS, "error", "reject_reason"))
    columns = (
        (*RECORD_FIELDS[:4], "error") if fields[3:-1] == ["Error"] else RECORD_FIELDS
    )
    if not is_terminated or len(fields) != len(columns):
        return null_record | {
            "reject_reason": "field_count" if is_terminated else "cut_off"
        }
    record = null_record | {name: field or None for name, field in zip(columns, fields)}
    numeric_fields = {
        c: record[c] for c in ("pdf_id", "num_pages", "num_pages_scraped") if record[c]
    }
    has_valid_status = record["dl_status"] in (
        "Success",
        "Failed",
        "Not a PDF",
        "Error",
    )
    if (
        has_valid_status
        and record["pdf_id"]
        and all(re.fullmatch("[0-9]{1,9}", v) for v in numeric_fields.values())
    ):
        return record | {name: int(value) for name, value in numeric_fields.items()}
    return null_record | {"reject_reason": "bad_value"}
