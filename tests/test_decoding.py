"""Tests for PDF decoding. The corrupt files are synthetic test data."""

import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foliomill.functions.pages import PageSelection, sample_page_numbers
from foliomill.operators.decoding import Decoder
from foliomill.operators.scraping import scrape_files
from foliomill.sources.pdf import PlainPdf
from tests.support.frames import assert_rows_equal, make_df
from tests.support.pdf_files import LINK, TEXT_FIELD, Page, make_pdf


def extract_stream_text(*streams: bytes) -> str:
    return PlainPdf(make_pdf([Page(streams=streams)])).text(1)


@pytest.mark.parametrize(
    "streams, text",
    [
        ([rb"BT (a\(b\)\\ \351\0531\t\q) Tj ET"], "a(b)\\ é+1\tq"),
        ([b"BT (nested (pa(r)ens) stay) Tj ET"], "nested (pa(r)ens) stay"),
        ([b"BT (one \\\nline) Tj ET"], "one line"),
        ([b"BT <48 6\n9 802> Tj ET"], "Hi€ "),
        ([b"BT [(ker) -120.5 (ned) +3 <21>] TJ (?) Tj ET"], "kerned!?"),
        ([b"BT 1 2 Td (a) Tj T* T* (b) Tj ET BT ET BT (c) Tj T* ET"], "a\nb\nc"),
        ([b"BT (a) Tj (b) ' 1 2 (c) \" ET"], "a\nb\nc"),
        ([b"BT (same) Tj", b"( line)", b"Tj ET"], "same line"),
        (
            [b"% (comment) Tj\n/P <</Alt (hidden)>> BDC BT (100% Tj) Tj ET EMC"],
            "100% Tj",
        ),
        ([b"BI /W 1 ID \xff(\x00 EI BT (after) Tj ET"], "after"),
        ([b"q 0.5 g 0 0 9 9 re f Q"], ""),
        ([], ""),
    ],
)
def test_extracts_text_from_content_streams(streams, text):
    assert extract_stream_text(*streams) == text


@pytest.mark.parametrize(
    "stream", [b"BT (open Tj ET", b"BT [(a) TJ ET", b"BT <zz> Tj", b"a) Tj"]
)
def test_rejects_malformed_content_stream(stream):
    with pytest.raises(ValueError):
        extract_stream_text(stream)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab ()\\é€<>[]/%", min_size=1), max_size=5),
    st.booleans(),
    st.booleans(),
)
def test_text_round_trips_for_any_pdf_layout(lines, flate, nested):
    pdf = PlainPdf(make_pdf(["first", "\n".join(lines)], flate=flate, nested=nested))
    assert (pdf.declared_pages, pdf.page_count, pdf.text(2)) == (2, 2, "\n".join(lines))


def test_incremental_update_overrides_earlier_objects():
    base = make_pdf(["old"])
    stream = b"4 0 obj\n<< /Length 8 >>\nstream\r\n(new) Tj\nendstream\nendobj\n"
    prev_xref_offset = int(base.split()[-2])
    xref = f"xref\n4 1\n{len(base):010d} 00000 n \ntrailer\n<</Root 1 0 R/Prev {prev_xref_offset}>>\n"
    footer = f"{xref}startxref\n{len(base + stream)}\n%%EOF"
    assert PlainPdf(base + stream + footer.encode()).text(1) == "new"


def test_reports_failure_reason_for_each_unreadable_pdf():
    valid_pdf = make_pdf(["text"])
    composite_font_page = Page(
        "text", extra="/Resources << /Font << /F1 << /Subtype /Type0 >> >> >>"
    )
    cases = [
        (None, valid_pdf),
        ("not_pdf", b" " + valid_pdf),
        ("broken", b"%PDF-1.4\n"),
        ("broken", valid_pdf.replace(b"1 0 obj", b"junk 1 0 obj")),
        ("broken", valid_pdf.replace(b"/Kids [5 0 R]", b"/Kids [2 0 R]")),
        ("broken", valid_pdf.replace(b"/Kids [5 0 R]", b"/Kids [9 0 R]")),
        ("broken", valid_pdf.replace(b"/Root 1", b"/Encrypt 3")),
        ("encrypted", make_pdf(["text"], trailer="/Encrypt << /V 1 >>")),
        ("bad_page", valid_pdf.replace(b"/Length 15", b"/Length 11")),
        ("bad_page", make_pdf([composite_font_page])),
    ]
    files_df = make_df(
        [(n, content) for n, (_, content) in enumerate(cases)], "n int, content binary"
    )
    expected = [
        (n, reason, None if reason else "text\f") for n, (reason, _) in enumerate(cases)
    ]
    assert_rows_equal(
        Decoder().extract(files_df, "n").select("n", "reason", "text"), expected
    )


def test_timeout_fails_only_the_slow_file_and_preserves_page_count():
    class SlowPdf(PlainPdf):
        def text(self, page_no):
            text = PlainPdf.text(self, page_no)
            time.sleep(60 if text == "slow" else 0)
            return text

    contents = [make_pdf(["quick", "slow"]), make_pdf(["next"])]
    files_df = make_df(enumerate(contents), "n int, content binary").coalesce(1)
    assert_rows_equal(
        Decoder(SlowPdf, seconds=0.5)
        .extract(files_df, "n")
        .select("reason", "num_pages", "text"),
        [("timeout", 2, None), (None, 1, "next\f")],
    )


def test_parses_deeply_nested_strings():
    nested = "(" * 50 + "x" + ")" * 50
    stream = f"% (\nBT ({nested}) Tj [(\\)) ({nested})] TJ ET".encode()
    pdf = PlainPdf(make_pdf([Page(streams=[stream], extra=f"/Note ({nested})")]))
    assert pdf.text(1) == f"{nested}){nested}"


def test_decodes_very_large_stream():
    stream = b" " * (257 << 20) + b"(end) Tj"
    assert PlainPdf(make_pdf([Page(streams=[stream])], flate=True)).text(1) == "end"


def test_malformed_annotation_does_not_affect_text_or_page_count():
    pages = [
        Page("one", [f"{LINK} /Rect oops"]),
        Page("two", [f"{LINK} ]]", TEXT_FIELD]),
    ]
    files_df = make_df(
        [(1, make_pdf(pages[:1])), (2, make_pdf(pages))], "n int, content binary"
    )
    assert_rows_equal(
        scrape_files(files_df, "n").select("num_pages", "text", "is_fillable"),
        [(1, "one\f", "Not a fillable PDF."), (2, "one\ftwo\f", "Fillable PDF.")],
    )


@pytest.mark.parametrize(
    "resource",
    [
        "/Font <</F <</Encoding /MacRomanEncoding>>>>",
        "/XObject <</X <</Subtype/Form>>>>",
    ],
)
def test_rejects_unsupported_page_resources(resource):
    with pytest.raises(ValueError, match="supported"):
        PlainPdf(make_pdf([Page("café", extra=f"/Resources << {resource} >>")])).text(1)


@pytest.mark.parametrize("legacy, first_page", [(False, 1), (True, 2)])
def test_pages_outside_the_sample_are_never_decoded(legacy, first_page):
    selection = PageSelection(max_pages=40, leading_pages=1, sample_size=3)
    valid_df = make_df([("key", make_pdf([""] * 50))], "key string, content binary")
    decoded_pages = (
        Decoder().extract(valid_df, "key", selection, legacy=legacy).first()["pages"]
    )
    sampled_page_nos = [page["page_no"] for page in decoded_pages]
    assert len(sampled_page_nos) in (2, 3, 4)
    pages = [Page(str(n), damaged=n not in sampled_page_nos) for n in range(1, 51)]
    files_df = make_df([("key", make_pdf(pages))], "key string, content binary")
    text = Decoder().extract(files_df, "key", selection, legacy=legacy).first()["text"]
    assert sampled_page_nos[0] == first_page and text == "".join(
        f"{n}\f" for n in sampled_page_nos
    )


def test_page_sampling_is_uniform():
    selection = PageSelection(leading_pages=2, sample_size=3)
    samples = [sample_page_numbers(7, key, selection) for key in range(5000)]
    counts = Counter(map(tuple, samples))
    assert len(counts) == 10 and all(420 < count < 580 for count in counts.values())
    assert all(pages[:2] == (1, 2) and len(set(pages)) == 5 for pages in counts)


def test_page_cap_and_legacy_offset_apply_to_the_same_sample():
    def draw_samples(max_pages: int, legacy: bool, seed: int = 42) -> list:
        selection = PageSelection(max_pages, leading_pages=0, sample_size=4, seed=seed)
        return [sample_page_numbers(n, n, selection, legacy) for n in range(4, 40)]

    unsampled, *samples = draw_samples(0, False)
    shifted = [[p + 1 for p in pages if p < n] for n, pages in enumerate(samples, 5)]
    truncated = [
        [p for i, p in enumerate(pages) if not i or pages[i - 1] < 6]
        for pages in shifted
    ]
    assert unsampled is None
    assert draw_samples(3, False)[1:] == [pages[:3] for pages in samples]
    assert draw_samples(0, True)[1:] == shifted
    assert draw_samples(6, True)[1:] == truncated
    assert draw_samples(0, False, seed=1)[1:] != samples


def test_rejects_negative_max_pages():
    with pytest.raises(ValueError):
        PageSelection(max_pages=-1)
