"""Byte-exact round-trip tests for WARC archives. All pages, records and corruption are synthetic."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime
from email.parser import BytesHeaderParser

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from foliomill.llm import groups, queries, warc_archive
from foliomill.llm.warc_archive import ContentArchive, archive_pages, archive_records
from foliomill.llm.warc_files import read_warc_files, write_warc_files
from foliomill.llm.warc_records import RECORD_SCHEMA, list_records
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from tests.support.frames import (
    assert_rows_equal,
    collect_dicts,
    make_df,
    get_physical_plan,
    read_table_rows,
)

PAGES_SCHEMA = "page_id long, url string, html string"
RECORD_TERMINATOR = b"\r\n\r\n"


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_expected_listing(pages: dict, min_bytes: int = 0) -> list[tuple]:
    first_ids, rows = {}, []
    for page_id in sorted(pages):
        payload = (pages[page_id] or "").encode()
        first_id = (
            first_ids.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        rows.append((page_id, len(payload), sha1(payload), *type_and_ref))
    return rows


def raw_record(headers: bytes, block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\n%s\r\ncontent-length:  %d" % (headers, len(block))
        + RECORD_TERMINATOR
        + block
        + RECORD_TERMINATOR
    )


def test_sample_pages_round_trip(spark, sample_dir):
    pages = {
        page["page_id"]: page["html"] for page in read_table_rows(sample_dir, "pages")
    }
    assert_rows_equal(
        queries.archived_pages(spark, sample_dir), build_expected_listing(pages)
    )


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_edge_case_pages_produce_valid_records(
    spark, tmp_path, monkeypatch, tight_limits, min_bytes
):
    monkeypatch.setattr(groups, "HOT_ROWS", 5)
    htmls = [*EDGE_CASE_TEXTS * 2, *["hot"] * 12, *["hot too"] * 12]
    htmls += ["\r\n\r\nWARC/1.1\r\n", generate_text(0, 400_000)]
    pages = {2**63 - 1: "one"} | {40 - 3 * n: html for n, html in enumerate(htmls)}
    urls = [
        None,
        "",
        "http://a.test/é x",
        "http://a.test/\r\nWARC-Type: forged\r\n\r\n\x00",
    ]
    rows = [(page_id, urls[page_id % 4], html) for page_id, html in pages.items()]
    pages_df = make_df(
        [*rows, rows[0], (rows[0][0], None, ""), (None, "u", "lost")], PAGES_SCHEMA
    )
    pages_df = pages_df.withColumns(
        dict.fromkeys(["payload", "address", "file", "first"], F.lit(1))
    )

    date = datetime(2024, 5, 1, tzinfo=UTC)
    archive = archive_pages(pages_df, f"{tmp_path}/it's 100%", min_bytes, date)
    assert_rows_equal(
        archive.payloads.select("payload"), {(html.encode(),) for html in htmls if html}
    )
    write_warc_files(archive.records().coalesce(2), f"{tmp_path}/warc", file_bytes=2000)
    listing_df = list_records(
        read_warc_files(spark, f"{tmp_path}/warc"), "Page-ID"
    ).filter("digest_ok")
    columns = (
        "bigint(id)",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(refers_to)",
    )
    assert_rows_equal(
        listing_df.selectExpr(*columns), build_expected_listing(pages, min_bytes)
    )

    files = list((tmp_path / "warc").iterdir())
    records_by_id = {}
    buffer = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    while buffer:
        raw_headers, _, buffer = buffer.removeprefix(b"WARC/1.1\r\n").partition(
            RECORD_TERMINATOR
        )
        headers = BytesHeaderParser().parsebytes(raw_headers)
        length = int(headers["Content-Length"])
        assert (
            buffer[length : length + 4] == RECORD_TERMINATOR
            and headers["WARC-Date"] == "2024-05-01T00:00:00Z"
        )
        records_by_id[headers["WARC-Record-ID"]] = (
            headers,
            buffer[:length].partition(RECORD_TERMINATOR)[2],
        )
        buffer = buffer[length + 4 :]
    assert len(records_by_id) == len(pages) and len(files) > 4
    for record_id, (headers, _) in records_by_id.items():
        _, payload = records_by_id[headers["WARC-Refers-To"] or record_id]
        assert payload.decode() == (pages[int(headers["Page-ID"])] or "")


def test_third_party_warc_records_are_rebuilt_byte_for_byte(spark, tmp_path):
    image = bytes(range(256)) * 9
    content_type = b"Content-Type: application/http;msgtype=response"
    bad_digest_header = b"WARC-Payload-Digest: sha1:" + b"A" * 32
    records = [
        raw_record(
            b"WARC-Type: warcinfo\r\nX-Odd: \xff\r\n folded",
            b"software: none" + RECORD_TERMINATOR,
        ),
        raw_record(
            b"warc-type: response\r\nWARC-Record-ID: <a>\r\n" + content_type,
            b"200" + RECORD_TERMINATOR + image,
        ),
        raw_record(b"WARC-Type: resource\r\n" + bad_digest_header, image),
        raw_record(
            b"WARC-Type: revisit\r\nWARC-Refers-To: <a>\r\n" + content_type,
            b"304" + RECORD_TERMINATOR,
        ),
        raw_record(b"WARC-Type: revisit\r\nWARC-Refers-To: <elsewhere>", b""),
    ]
    (tmp_path / "in" / "deep").mkdir(parents=True)
    (tmp_path / "in" / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "in" / "deep" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )
    (tmp_path / "in" / "empty.warc").touch()
    archive_records(read_warc_files(spark, f"{tmp_path}/in"), f"{tmp_path}/archive")

    archive = ContentArchive(spark, f"{tmp_path}/archive")
    rebuilt_df = archive.records()
    assert get_physical_plan(rebuilt_df).count("Exchange hashpartitioning") == 1
    actual = {
        (r["file"], r["record_no"]): r["head"] + r["payload"] + RECORD_TERMINATOR
        for r in collect_dicts(rebuilt_df)
    }
    files = ("a.warc", "deep/b.warc.gz")
    assert actual == {
        (file, n): record for file in files for n, record in enumerate(records)
    }
    assert archive.payloads.count() == 2
    listing_df = list_records(rebuilt_df).select(
        "record_type", "payload_bytes", "digest_ok", "refers_to"
    )
    expected = [
        ("warcinfo", 18, None, None),
        ("response", len(image), None, None),
        ("resource", len(image), False, None),
        ("revisit", len(image), None, "<a>"),
        ("revisit", None, None, None),
    ]
    assert_rows_equal(listing_df, expected * 2)

    (tmp_path / "in" / "torn.warc").write_bytes(records[1][:-9])
    with pytest.raises(Exception, match="cannot read torn.warc"):
        read_warc_files(spark, f"{tmp_path}/in").count()


def test_detects_corruption_and_content_address_collisions(
    spark, tmp_path, monkeypatch
):
    pages_df = make_df([(1, "u", "one"), (2, "v", "two")], PAGES_SCHEMA)
    archive_pages(pages_df, f"{tmp_path}/archive")
    with pytest.raises(FileExistsError):
        archive_pages(pages_df, f"{tmp_path}/archive")
    file = next(tmp_path.glob("archive/payloads/part-*"))
    table = pq.read_table(file)
    pq.write_table(
        table.set_column(1, "payload", pa.repeat(b"swapped", len(table))), file
    )
    file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(Exception, match="damaged or lost"):
        collect_dicts(ContentArchive(spark, f"{tmp_path}/archive").records())

    monkeypatch.setattr(warc_archive, "_address", lambda: F.lit(b"same"))
    with pytest.raises(ValueError, match="share the address"):
        archive_pages(pages_df, f"{tmp_path}/other")


def test_reports_every_record_with_corrupt_or_missing_payload(
    spark, tmp_path, tight_limits
):
    payloads = [b"sound", None, b"", b"lost", *[b"damaged"] * 6]
    records_df = make_df(
        [("f", n, b"head", body) for n, body in enumerate(payloads)], RECORD_SCHEMA
    )
    assert_rows_equal(archive_records(records_df, f"{tmp_path}/archive").faults(), [])
    for file in tmp_path.glob("archive/payloads/part-*"):
        table = pq.read_table(file)
        rows = [
            r | {"payload": b"sound"}
            for r in table.to_pylist()
            if r["payload"] != b"lost"
        ]
        pq.write_table(pa.Table.from_pylist(rows, table.schema), file)
        file.with_name(f".{file.name}.crc").unlink()
    faulty = list(enumerate(payloads))[3:]
    expected = [
        ("f", n, hashlib.sha256(body).digest(), body.decode()) for n, body in faulty
    ]
    assert_rows_equal(ContentArchive(spark, f"{tmp_path}/archive").faults(), expected)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    make_df([], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert_rows_equal(queries.archived_pages(spark, str(tmp_path)), [])
