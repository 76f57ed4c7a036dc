"""Tests for archive ingestion, downloads and exports, using synthetic file contents."""

import hashlib
import shutil

import pytest

from foliomill.operators.archiving import Archive
from foliomill.operators.downloads import download
from foliomill.plans import links
from foliomill.sources.web import StoredWeb
from tests.support.crawls import (
    BODY_BYTES,
    FILES_SCHEMA,
    body_of,
    bytes_read,
    make_links_df,
    url_of,
    write_crawl,
)
from tests.support.frames import (
    assert_rows_equal,
    collect_dicts,
    make_df,
    run_duckdb_query,
)
from tests.support.plain_scraping import get_linked_pdf, scrape_pdf


def make_stored_web(url_ids, body: bytes) -> StoredWeb:
    return StoredWeb(make_df([(url_of(n), 200, body) for n in url_ids], FILES_SCHEMA))


def download_from_archive(archive, url_ids):
    return download(make_links_df(url_ids), archive).select("request_url", "content")


@pytest.mark.parametrize("filters_are_full", [False, True])
def test_each_url_is_served_from_its_latest_visit(
    spark, tmp_path, request, filters_are_full
):
    if filters_are_full:
        request.getfixturevalue("tight_limits")
    archive = Archive(spark, str(tmp_path))
    assert_rows_equal(download_from_archive(archive, range(5)), [])
    archive.add(make_links_df(range(60)), make_stored_web(range(200), b"old"))
    archive.add(make_links_df(range(30, 90)), make_stored_web(range(200), b"new"))
    expected = [(url_of(n), b"old" if n < 30 else b"new") for n in range(90)]
    assert_rows_equal(download_from_archive(archive, range(200)), expected)
    expected_visits = [
        (url_of(n + 30 * visit), visit) for visit in (0, 1) for n in range(60)
    ]
    assert_rows_equal(archive.bodies.read().drop("content"), expected_visits)


def test_interrupted_visit_is_ignored_and_archive_is_relocatable(
    spark, tmp_path, monkeypatch
):
    archive = Archive(spark, f"{tmp_path}/first")
    archive.add(make_links_df([1, 2]), make_stored_web([1, 2], b"old"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(archive.index, "upsert", lambda entries: 1 / 0)
        archive.add(make_links_df([1, 2]), make_stored_web([1, 2], b"lost"))
    archive.add(make_links_df([2]), make_stored_web([2], b"new"))
    assert archive.obsolete_folders() == [archive.bodies.loads()[1]]
    shutil.copytree(tmp_path / "first", tmp_path / "copy")
    expected = [(url_of(1), b"old"), (url_of(2), b"new")]
    assert_rows_equal(
        download_from_archive(Archive(spark, f"{tmp_path}/copy"), [1, 2]), expected
    )


def test_add_missing_downloads_only_unarchived_urls(spark, tmp_path, tight_limits):
    archive = Archive(spark, str(tmp_path))
    archive.add_missing(make_links_df(range(6)), make_stored_web(range(4), b"old"))
    fragment_urls = [f"{url_of(1)}#page={n}" for n in range(5)]
    links_df = make_df(
        zip([*map(url_of, range(8)), *fragment_urls, *fragment_urls, None]),
        "pdf_url string",
    )
    archive.add_missing(links_df, make_stored_web(range(7), b"new"))
    expected = [(url_of(n), b"old" if n < 4 else b"new") for n in range(7)]
    assert_rows_equal(archive.bodies.read().drop("visit"), expected)
    assert_rows_equal(
        archive.read().drop("file_name"),
        expected + [(url, b"old") for url in fragment_urls],
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_compaction_retains_exactly_the_indexed_bodies(
    spark, tmp_path, request, is_large
):
    if is_large:
        request.getfixturevalue("tight_limits")
    archive, fragment_urls = Archive(spark, str(tmp_path)), [
        f"{url_of(5)}#{n}" for n in range(3)
    ]
    archive.compact()
    assert archive.obsolete_folders() == []
    initial_links_df = make_df(
        zip([*map(url_of, range(20)), *fragment_urls]), "pdf_url string"
    )
    archive.add(initial_links_df, make_stored_web(range(20), b"old"))
    archive.add(make_links_df(range(4, 20)), make_stored_web(range(20), b"new"))
    archive.compact(min_live_share=0.25)
    assert_rows_equal(archive.usage(), [(0, 20, 5), (1, 16, 16)])

    archive.compact(min_live_share=1)
    for folder in archive.obsolete_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    assert_rows_equal(archive.usage(), [(1, 16, 16), (2, 5, 5)])
    latest = [(url_of(n), b"old" if n < 4 else b"new") for n in range(20)]
    assert_rows_equal(download_from_archive(archive, range(20)), latest)
    assert_rows_equal(
        archive.read().drop("file_name"),
        latest + [(url, b"old") for url in fragment_urls],
    )


def test_interrupted_compaction_preserves_live_data(spark, tmp_path, monkeypatch):
    archive = Archive(spark, str(tmp_path))
    archive.add(make_links_df([1, 2, 3]), make_stored_web([1, 2, 3], b"old"))
    archive.add(make_links_df([2, 3]), make_stored_web([2, 3], b"new"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(archive.index, "upsert", lambda entries: 1 / 0)
        archive.compact()
    assert archive.obsolete_folders() == []
    archive.compact()
    obsolete = archive.obsolete_folders()
    assert [
        n for n, folder in archive.bodies.loads().items() if folder in obsolete
    ] == [0, 2]
    assert_rows_equal(
        download_from_archive(archive, [1, 2]),
        [(url_of(1), b"old"), (url_of(2), b"new")],
    )


def test_read_amplification_is_bounded(spark, tmp_path):
    archive = Archive(spark, f"{tmp_path}/archive")
    visit_bytes = 3000 * BODY_BYTES
    web = StoredWeb(write_crawl(tmp_path / "crawl", 3, 1000))
    for _ in range(2):
        archive.add(make_links_df(range(3000)), web)
    archive_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("archive/bodies/*/*/part-*")
    )
    with bytes_read(spark) as get_bytes_read:
        listing = collect_dicts(
            archive.export(make_links_df([5, 1234, 2999]), f"{tmp_path}/out")
        )
        assert get_bytes_read() < archive_bytes / 10
    written = {
        r["pdf_url"]: (tmp_path / "out" / r["file_path"]).read_bytes() for r in listing
    }
    assert written == {url_of(n): body_of(n) for n in (5, 1234, 2999)}
    with bytes_read(spark) as get_bytes_read:
        n_bytes = (
            download_from_archive(archive, range(3000))
            .selectExpr("sum(length(content))")
            .first()[0]
        )
        assert n_bytes == visit_bytes < get_bytes_read() < 1.2 * visit_bytes


def test_export_writes_one_file_per_url_inside_output_dir(
    spark, tmp_path, tight_limits
):
    names = [
        "a/x.pdf",
        "b/x.pdf",
        "b/X.pdf",
        "?f=.pdf",
        ".pdf/..",
        "..%2F..\\é\x00.pdf",
        "y.pdf",
    ]
    urls = [f"http://a.test/{name}" for name in (*names, "z" * 3000 + ".pdf")]
    bodies = {url: b"" if url.endswith("y.pdf") else url.encode() for url in urls}
    web = StoredWeb(
        make_df(
            [(url, 200, body or None) for url, body in bodies.items()], FILES_SCHEMA
        )
    )
    bodies |= {f"{urls[0]}#page={n}": bodies[urls[0]] for n in range(5)}
    archive = Archive(spark, f"{tmp_path}/archive")
    archive.add(make_df(zip(bodies), "pdf_url string"), web)

    del bodies[urls[1]]
    missing_urls = [None, f"{urls[0]}#never-linked", "http://a.test/other.pdf"]
    requested_df = make_df(zip([*bodies, *bodies, *missing_urls]), "pdf_url string")
    output_dir = tmp_path / "a b/c"
    assert_rows_equal(archive.export(requested_df.limit(0), str(output_dir)), [])
    assert output_dir.is_dir()
    for _ in range(2):
        paths = dict(
            archive.export(requested_df, str(output_dir))
            .select("pdf_url", "file_path")
            .collect()
        )
        assert [paths.pop(url) for url in missing_urls] == [None] * 3
        assert {
            url: (output_dir / path).read_bytes() for url, path in paths.items()
        } == bodies
        assert sum(path.is_file() for path in output_dir.rglob("*")) == len(bodies)


def test_exports_cataloged_forms(spark, data_dir, tmp_path):
    archived_by_url = {
        row["pdf_url"]: row
        for row in run_duckdb_query(data_dir, links.ARCHIVE_LISTING_SQL)
    }
    form_urls = [
        row["pdf_url"] for row in run_duckdb_query(data_dir, links.FORM_CATALOG_SQL)
    ]
    listing = collect_dicts(links.export_form_files(spark, data_dir, str(tmp_path)))
    assert sorted(row["pdf_url"] for row in listing) == sorted(form_urls)
    assert (
        len(list(tmp_path.glob("*/*"))) == len(archived_by_url.keys() & form_urls) > 0
    )
    for row in listing:
        if entry := archived_by_url.get(row["pdf_url"]):
            digest = hashlib.sha256(
                (tmp_path / row["file_path"]).read_bytes()
            ).hexdigest()
            fillable_status = scrape_pdf(get_linked_pdf(data_dir, row["pdf_url"]))[
                "is_fillable"
            ]
            assert all(
                row[name] == entry[name] for name in ("file_name", "n_bytes", "sha256")
            )
            assert (row["exported"], row["sha256"], row["is_fillable"]) == (
                True,
                digest,
                fillable_status,
            )
        else:
            assert list(row.values())[2:] == [False, None, None, None, None]
