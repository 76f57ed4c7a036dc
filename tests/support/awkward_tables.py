"""Small crawl tables covering many edge cases.

All URLs, names, texts and corrupt files are synthetic.
"""

import json
from datetime import UTC, datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow.parquet as pq

from foliomill.records import CHECK_FAILED, FILLABLE, NOT_FILLABLE, RECORD_FIELDS
from foliomill.sources.tables import SCHEMAS
from tests.support import pdf_files
from tests.support.frames import make_arrow_table
from tests.support.pdf_files import Page, make_pdf

START_TIME = datetime(2023, 9, 28, 9, 5, 7, 120, tzinfo=UTC)
TEXTS = [
    "Roof permit application form. Signature: _____ Date: ____ Applicant's address\f",
    "The tax-form, W2, isn't DUE... Property tax refund for Ada Quill--water meter\f",
    None,
    "",
    " \t\u00a0\f",
    'Résumés and ofﬁces; 𝑥𝑦 `ticks` "quoted" back\\slash\r\nnull \n geese, ponies, wolves\f',
    "a i",
    "Permit fee form: the applicant was signing forms, 1,000 fees at 10:30. Ada Quill Ltd\f",
    "Minutes of the water board. Generously running skies; cafe\u0301 ФОРМА 申请表 Elm & Oak\f",
    "Roof permit application form. Signature: _____ Date: ____ Applicant's address again\f",
    "form " * 300 + "z" * 400,
]


def write_tables(output_dir: Path) -> None:
    tables = {
        "pdf_links": _make_link_rows(),
        "web_files": [
            (url, "h.example", status, None, body) for url, status, body in _files()
        ],
        "pdf_pages": _pages(),
        "page_annotations": _make_annotation_rows(),
        "ner_responses": _make_response_rows(),
        "scrape_records": _make_record_rows(),
        "form_labels": _make_label_rows(),
        "result_files": _make_result_file_rows(),
        "stop_words": [
            (word,) for word in ("the", "the", "was", "a", "Form", "of ", "and", "for")
        ],
        "noun_lexicon": [
            (w,) for w in "form goose pony wolf fee fees minute sky tax roof".split()
        ],
        "lemma_exceptions": [
            ("geese", "goose"),
            ("geese", "gander"),
            ("minutes", "unlisted"),
        ],
        "entity_names": [
            ("Ada Quill", "PERSON"),
            ("Ada Quill Ltd", "ORGANIZATION"),
            ("Quill", "CITY"),
            ("Elm & Oak", "ORGANIZATION"),
            ("", "CITY"),
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )


def _files() -> list[tuple]:
    page_texts = [f"page number {n}" for n in range(1, 13)]
    fields = [pdf_files.TEXT_FIELD]
    bodies = {
        "plain.pdf": make_pdf(
            ['Ada Quill Ltd (and) Quills\nsecond `line` "café" €5', ""]
        ),
        "tax%20form.pdf": make_pdf([Page("tax form", fields)], flate=True),
        "long.pdf": make_pdf(
            [*page_texts, Page("late form", fields)], flate=True, nested=True
        ),
        "overcounted.pdf": make_pdf(page_texts[:4], count=2_000_000_000),
        "undercounted.pdf": make_pdf(page_texts[:8], count=2),
        "uncounted.pdf": make_pdf(["no count"], count=None),
        "pageless.pdf": make_pdf([]),
        "damaged.pdf": make_pdf([Page("fine", fields), Page(damaged=True)]),
        "damaged-late.pdf": make_pdf([*page_texts[:5], Page(damaged=True)], count=5),
        "second.pdf": make_pdf([Page("permit", [pdf_files.LINK, *fields])]),
        "inline.pdf": make_pdf([Page("permit fee", fields, direct_array=True)]),
        "direct.pdf": make_pdf(
            [Page("fee", fields, direct_members=True), Page("", fields)]
        ),
        "inherited.pdf": make_pdf([Page("the form", [pdf_files.INHERITING_FIELD])]),
        "signed.pdf": make_pdf(
            [Page("", [pdf_files.SIGNATURE_FIELD, pdf_files.UNTYPED_FIELD])]
        ),
        "locked.pdf": make_pdf(["hidden"], trailer="/Encrypt 3 0 R "),
        "cut.pdf": make_pdf(["lost"])[:150],
        "page.pdf": b"<html>%PDF-</html>",
        "empty.pdf": b"",
        "null.pdf": None,
        "other/plain.pdf": make_pdf(["namesake"]),
        "UPPER.PDF": make_pdf(["skipped"]),
        "get?f=a.pdf": make_pdf(["by query"]),
    }
    responses = [(name, 200, body) for name, body in bodies.items()]
    responses += [("gone.pdf", 404, b"gone"), ("mute.pdf", None, None)]
    return [
        (f"http://h.example/{name}", status, body) for name, status, body in responses
    ]


def _make_link_rows() -> list[tuple]:
    edge_cases = [
        None,
        "",
        "a.pdf;v=1",
        "http://h",
        "mailto:x@y.pdf",
        "http://www.pdf.example/",
        None,
    ]
    variants = ["http://h.example/tax form.pdf#p", "http://h.example/UPPER.PDF#.pdf"]
    urls = [
        *(url for url, _, _ in _files()),
        *edge_cases,
        *variants,
        *["http://h.example/plain.pdf"] * 16,
    ]
    pages = cycle([None, "", *(f"http://h.example/{n}" for n in range(17)), urls[0]])
    timestamps = cycle(
        [
            START_TIME,
            None,
            START_TIME + timedelta(minutes=55),
            START_TIME - timedelta(days=3),
        ]
    )
    links = [
        (7 * n - 20, *link)
        for n, link in enumerate(zip(pages, urls + urls[20:26], timestamps))
    ]
    return links[::-1]


def _pages() -> list[tuple]:
    long_document = [(1, 2 * n, f"{TEXTS[n % 2]} {'word' * n}") for n in range(1, 30)]
    return [
        *long_document,
        *[(2, 2, "Quill\nLtd 📄 Elm"), (2, 1, "By Ada"), (2, 3, "")] * 3,
        *[(3, 1, "readable"), (3, 2, None), (3, 3, " \u2009"), (4, 7, TEXTS[5])],
        *[(5, page_no, None) for page_no in range(1, 8)],
    ]


def _make_annotation_rows() -> list[tuple]:
    text_field = (True, "Widget", "Tx", None)
    link = (True, "Link", None, None)
    cases = [
        (None, None),
        (True, []),
        (True, [None, text_field, text_field]),
        (True, [link, (True, "Widget", None, "Ch")]),
        (False, [(True, "Widget", "Btn", "Sig")]),
        (True, [(True, "Widget", "Sig", "Tx")]),
        (True, [(None, "Link", None, None)]),
        (True, [(True, "Widget", None, "Tx")]),
        (True, [(True, None, "Tx", None)]),
        (None, [text_field]),
        (True, [None]),
    ]
    single_page_rows = [(10 + n, 1, *case) for n, case in enumerate(cases)]
    ascending_rows = [(1, 2 * n + 1, *case) for n, case in enumerate(cases)]
    descending_rows = [(2, 20 - n, *case) for n, case in enumerate(cases)]
    return single_page_rows + ascending_rows + descending_rows * 2


def _make_response_rows() -> list[tuple]:
    def make_mention(text: str, ner: str, begin: int) -> dict:
        offsets = {
            "characterOffsetBegin": begin,
            "characterOffsetEnd": begin + len(text),
        }
        return {"text": text, "ner": ner, "extra": [1], **offsets}

    def make_response(*sentences, **json_kwargs) -> str:
        entries = [
            {} if mentions is None else {"entitymentions": mentions}
            for mentions in sentences
        ]
        return json.dumps({"sentences": entries}, **json_kwargs)

    person = make_mention("Ada\fQuill", "PERSON", 3)
    company = make_mention("Quill Ltd", "ORGANIZATION", 7)
    misaligned = [
        make_mention("Ada", "PERSON", offset) for offset in (-1, 4, 23, 24, 5000)
    ]
    many_mentions = [
        make_mention(f"Name {n}", ner, n)
        for n in range(9)
        for ner in ("PERSON", "ORGANIZATION")
    ]
    valid = make_response(
        [person, company], None, [make_mention("📄 Elm", "CITY", 17), {"ner": "DATE"}]
    )
    return [
        *[
            (2, valid),
            (2, valid),
            (2, make_response(misaligned, indent=2)),
            (2, None),
            (2, None),
        ],
        *[
            (3, valid[:-3]),
            (3, valid + " trailing"),
            (3, f"[{valid}]"),
            (3, ""),
            (3, "timed out"),
        ],
        *[
            (4, '{"error": "none"}'),
            (4, make_response()),
            (4, make_response([])),
            (4, make_response(None, [person])),
        ],
        *[
            (
                1,
                make_response(
                    many_mentions, [make_mention("ADA", "PERSON", 900), company]
                ),
            ),
            (99, make_response([person])),
        ],
    ]


def _make_record_rows() -> list[tuple]:
    urls = cycle(
        ["http://h.example/plain.pdf"] * 3
        + [None, "HTTP://H.example:80/x.pdf", "http://h.example/gone.pdf", "x.pdf"]
        + ["http://h.example/long.pdf", "http://h.example/cut.pdf", ""]
    )
    outcomes = cycle(
        [
            ("Success", "Success", 2, 2, FILLABLE),
            ("Success", "Success", 2, 0, NOT_FILLABLE),
        ]
        * 2
        + [
            ("Success", "Success", None, 5, CHECK_FAILED),
            ("Failed", None, None, None, None),
        ]
        + [("Error", "no such file", None, None, None)]
    )
    hour_offsets = cycle([0, 30, 30, None, 100, -50, 64, 63])
    mentions = cycle([None, [], [("Roof", "CITY", 0, 4), (None, "O'\"`", None, 1)]])
    records = []
    for n, text in zip(range(60), cycle(TEXTS)):
        timestamp = (
            None
            if (offset := next(hour_offsets)) is None or n >= 57
            else START_TIME + timedelta(hours=offset)
        )
        url = next(urls) if n < 45 else f"http://h.example/unseen-{n // 2}.pdf"
        link = (n % 19 // 2 * 2, " page ", url)
        records.append(
            (5 * n, n // 19, timestamp, *link, *next(outcomes), text, next(mentions))
        )
    return records + [(1000 + n, *record[1:]) for n, record in enumerate(records[:3])]


def _make_label_rows() -> list[tuple]:
    labels_by_record = {
        0: [True, True],
        1: [False],
        2: [True],
        3: [False],
        5: [True, False],
        6: [None],
    }
    labels_by_record |= {
        7: [None, True],
        8: [False],
        14: [True],
        15: [False],
        16: [False],
        999: [True],
    }
    return [
        (5 * n, label, START_TIME)
        for n, labels in labels_by_record.items()
        for label in labels
    ]


def _make_result_file_rows() -> list[tuple]:
    header = "`".join(RECORD_FIELDS) + "\r\n"
    mentions = "\"[{'text': \"\"O'Neil \\xe9\"\", 'ner': 'PERSON', 'characterOffsetBegin': 0}, {}]\""
    valid = (
        f'0`p`u.pdf`Success`Success`2`2`{FILLABLE}`" a`b ""c""\r\nd\f"`{mentions}\r\n'
    )
    lines = [
        "1``v.pdf`Failed``````",
        "1``v.pdf`Error`no such file",
        "2``u.pdf`Error`crashed`````",
        '3```Success`Success`007``x`5" nail\rsplit\nline`[]',
        "4``u.pdf`Success`````text`[{'text': ",
        "5``u.pdf`Success`````text`[{'text': 'a'}, 1]",
        "6``w.pdf`Success`````text`[{'text': __import__('os').getcwd()}]",
        "7``u.pdf`Failed`five fields",
        "8``u.pdf`Success```````eleven",
        "",
        "``u.pdf`Success``````",
        "1234567890``u.pdf`Success``````",
        "9\n``u.pdf`Success``````",
        "9``u.pdf`success``````",
        "9``u.pdf`Success``٣````",
    ]
    edited = header + valid + "".join(line + "\r\n" for line in lines) + header + valid
    truncated = [header + valid[:-1], valid + valid[:52], valid + "pdf_id`fr"]
    contents = ["", header, edited, edited, *truncated]
    day_offsets = [0, 0, 2, 2, 5, 1, 0]
    return [
        (f"runs/{n}.csv", START_TIME + timedelta(days=offset), content)
        for n, (offset, content) in enumerate(zip(day_offsets, contents))
    ]
