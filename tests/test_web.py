"""Test URL parsing and live downloads. HTTP is mocked, so no network requests are made."""

import http.client
import io
import time
import urllib.request
from datetime import UTC, datetime
from types import SimpleNamespace

from pyspark.sql import functions as F

from foliomill.functions import urls
from foliomill.operators.downloads import attach_responses, download
from foliomill.plans.scraping import scrape_live_web
from foliomill.sources.web import LiveWeb, web_opener
from tests.support.frames import apply, assert_rows_equal, make_df, read_table_rows
from tests.support.plain_scraping import scrape_queue

# Mock responses: (status, headers, body) keyed by URL path.
RESPONSES = {
    "/tax%20f%C3%B6rm.pdf": (200, "", b"%PDF-body"),
    "/moved.pdf": (302, "Location: /tax%20f%C3%B6rm.pdf", b""),
    "/loop.pdf": (302, "Location: /loop.pdf", b""),
    "/local.pdf": (302, "Location: file:///a.pdf", b""),
    "/huge.pdf": (200, "", b"x" * 101),
    "/chunked.pdf": (
        200,
        "Transfer-Encoding: chunked",
        b"2\r\n%P\r\n3\r\nDF-\r\n0\r\n\r\n",
    ),
    "/torn.pdf": (200, "Transfer-Encoding: chunked", b"2\r\n%P\r\n9\r\nDF-"),
    "/short.pdf": (200, "Content-Length: 50", b"%PDF-"),
}


def make_mock_web(responses: dict, **settings) -> LiveWeb:
    class MockHTTPHandler(urllib.request.BaseHandler):
        def default_open(self, request):
            if request.type != "http":
                return None
            time.sleep({"/slow.pdf": 60, "/brief.pdf": 0.3}.get(request.selector, 0))
            status, headers, body = responses.get(request.selector, (404, "", b""))
            head = "\r\n".join(filter(None, [f"HTTP/1.1 {status} Scripted", headers]))
            stream = io.BytesIO(f"{head}\r\n\r\n".encode() + body)
            response = http.client.HTTPResponse(
                SimpleNamespace(makefile=lambda mode: stream)
            )
            response.begin()
            response.msg = response.reason
            return response

    def make_opener():
        opener = web_opener()
        opener.add_handler(MockHTTPHandler())
        return opener

    return LiveWeb(make_opener=make_opener, **settings)


def test_live_downloads_follow_redirects_and_record_failures_as_rows(tmp_path):
    (tmp_path / "private.pdf").write_bytes(b"%PDF-private")
    expected = [
        ("http://h.example/tax förm.pdf#page=2", "Success", 200, b"%PDF-body"),
        ("http://h.example/moved.pdf", "Success", 200, b"%PDF-body"),
        ("http://h.example/loop.pdf", "Failed", 302, None),
        ("http://h.example/local.pdf", "Failed", 302, None),
        ("http://h.example/missing.pdf", "Failed", 404, None),
        ("http://h.example/huge.pdf", "Failed", 200, None),
        ("http://h.example/chunked.pdf", "Success", 200, b"%PDF-"),
        ("http://h.example/torn.pdf", "Failed", None, None),
        ("http://h.example/short.pdf", "Failed", 200, None),
        ("http://h.example/slow.pdf", "Failed", None, None),
        ("http://h.example/page.html", "Not a PDF", None, None),
        ((tmp_path / "private.pdf").as_uri(), "Failed", None, None),
        ("relative.pdf", "Failed", None, None),
        (None, "Error", None, None),
    ]
    links_df = make_df([row[:1] for row in expected], "pdf_url string")
    responses_df = download(
        links_df, make_mock_web(RESPONSES, seconds=1, max_bytes=100)
    )
    fetched_df = attach_responses(links_df, responses_df, ["pdf_url"])
    assert_rows_equal(
        fetched_df.select("pdf_url", "dl_status", "http_status", "content"), expected
    )


def test_modified_times_parses_last_modified_header():
    responses = {
        "/dated.pdf": (200, "Last-Modified: Wed, 01 May 2024 10:00:00 GMT", b""),
        "/garbled.pdf": (200, "Last-Modified: yesterday", b""),
        "/short.pdf": RESPONSES["/short.pdf"],
    }
    request_urls = [f"http://h.example{path}" for path in (*responses, "/missing.pdf")]
    times_df = make_mock_web(responses).modified_times(
        make_df(zip(request_urls), "request_url string")
    )
    assert_rows_equal(
        times_df, zip(request_urls, [datetime(2024, 5, 1, 10, tzinfo=UTC), None, None])
    )


def test_large_host_is_partitioned_within_connection_limit():
    links_df = make_df(
        [(f"http://h.example/{n}.pdf",) for n in range(60)], "pdf_url string"
    )
    responses_df = download(links_df, make_mock_web(RESPONSES, connections_per_host=4))
    partition_counts = responses_df.groupBy(F.spark_partition_id()).count().collect()
    assert (
        1 < len(partition_counts) <= 4
        and sum(row["count"] for row in partition_counts) == 60
    )


def test_task_downloads_concurrently_across_hosts_and_serially_per_host():
    def time_downloads(hosts: list[str]) -> float:
        requests = [
            {"request_url": f"http://{host}/brief.pdf", "host": host} for host in hosts
        ]
        start = time.monotonic()
        assert len(list(make_mock_web(RESPONSES).download_all(requests))) == len(hosts)
        return time.monotonic() - start

    assert (
        time_downloads([f"{n}.example" for n in range(8)])
        < 2.4
        <= time_downloads(["h.example"] * 8)
    )


def test_live_scrape_matches_stored_crawl(spark, awkward_dir):
    responses = {
        file["url"].removeprefix("http://h.example"): (200, "", file["content"] or b"")
        for file in read_table_rows(awkward_dir, "web_files")
        if file["http_status"] == 200
    }
    records_df = scrape_live_web(spark, awkward_dir, web=make_mock_web(responses))
    assert_rows_equal(records_df.drop("error"), scrape_queue(awkward_dir))


def test_extracts_file_name_from_url():
    names = {
        "http://h/x/tax form.pdf?v=1/2#p": "tax_form.pdf",
        "http://h/a[1].pdf": "a[1].pdf",
        "http://h/d;x/a.pdf;j=1": "a.pdf",
        "http://h/get?f=a.pdf": "get",
        "http://www.pdf.example": "",
        "//h/a%20b.pdf ": "a_b.pdf_",
        "../a.pdf": "a.pdf",
        "mailto:a@b.pdf": "a@b.pdf",
        None: None,
    }
    assert apply(urls.file_name, names) == list(names.values())


def test_extracts_host_from_url():
    hosts = {
        "HTTPS://A.example:8443/x": "a.example",
        "http://?x": "",
        "ftp://a/": None,
        None: None,
    }
    assert apply(urls.host, hosts) == list(hosts.values())
