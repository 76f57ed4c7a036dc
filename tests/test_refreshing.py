"""Test refreshing result files and backfilling missing entities in stored records."""

import threading
import uuid
from collections import Counter
from datetime import UTC, datetime

import pytest

from foliomill.operators.refreshing import AnnotatedRecords, refresh_records
from foliomill.plans import entities, scraping
from foliomill.records import RECORD_FIELDS
from foliomill.sources.generations import GenerationStore
from foliomill.sources.result_files import read_result_files
from foliomill.sources.tables import read_table
from foliomill.sources.web import StoredWeb
from tests.support import plain_text
from tests.support.frames import assert_rows_equal, make_df, read_table_rows
from tests.support.pdf_files import make_pdf
from tests.support.plain_scraping import scrape_queue

APRIL, MAY, JUNE = (datetime(2024, month, 1, tzinfo=UTC) for month in (4, 5, 6))


def as_read_back(record: dict) -> dict:
    return {
        name: None if record.get(name) == "" else record.get(name)
        for name in RECORD_FIELDS
    }


def test_refresh_replaces_previous_records(spark, data_dir, tmp_path):
    records = read_table_rows(data_dir, "scrape_records")
    records.sort(
        key=lambda r: (
            r["scraped_at"] or datetime.min.replace(tzinfo=UTC),
            r["record_id"],
        )
    )
    previous_by_url = {r["pdf_url"]: r for r in records if r["dl_status"] != "Error"}
    previous_by_url.pop(None, None)
    files = read_table_rows(data_dir, "web_files")
    modified_by_url = {
        file["url"]: file["modified_at"] for file in files if file["http_status"] == 200
    }
    expected = {}
    for current in scrape_queue(data_dir):
        url = current["pdf_url"] or ""
        if ".pdf" in url and url not in expected:
            previous = previous_by_url.get(url, {})
            modified_at = modified_by_url.get(url.split("#")[0].replace(" ", "%20"))
            is_comparable = (
                previous.get("scrape_status") == "Success"
                and modified_at
                and previous["scraped_at"]
            )
            record = (
                previous
                if is_comparable and modified_at <= previous["scraped_at"]
                else current
            )
            expected[url] = record | {
                "pdf_id": len(expected),
                "from_page": current["from_page"],
            }

    refreshed = scraping.refresh_result_files(spark, data_dir, str(tmp_path))
    assert refreshed.columns == list(RECORD_FIELDS)
    assert_rows_equal(refreshed, map(as_read_back, expected.values()))
    (obsolete_folder,) = GenerationStore(spark, str(tmp_path)).obsolete_folders()
    assert_rows_equal(
        read_result_files(spark, obsolete_folder),
        map(as_read_back, previous_by_url.values()),
    )


def test_refresh_downloads_only_linked_files_that_may_have_changed(tight_limits):
    # URL -> (current HTTP status, modified time, previous scrape status, previous scrape time).
    cases = {
        "same time.pdf": (200, MAY, "Success", MAY),
        "older.pdf": (200, APRIL, "Success", MAY),
        "newer.pdf": (200, JUNE, "Success", MAY),
        "undated.pdf": (200, None, "Success", MAY),
        "untimed.pdf": (200, APRIL, "Success", None),
        "failed.pdf": (200, APRIL, "Failed", MAY),
        "gone.pdf": (404, APRIL, "Success", MAY),
        "unlinked.pdf": (200, JUNE, "Success", MAY),
    }
    files, records, requested_urls = [], [], set()
    for url, (http_status, modified_at, scrape_status, scraped_at) in cases.items():
        files.append(
            (url.replace(" ", "%20"), "h", http_status, modified_at, make_pdf(["new"]))
        )
        scrape_result = "Success", scrape_status, 1, 1, "", "old", []
        records.append((0, 0, scraped_at, 0, "old page", url, *scrape_result))

    class SpyWeb(StoredWeb):
        def fetch(self, requests):
            requested_urls.update(row.request_url for row in requests.collect())
            return super().fetch(requests)

    linked_urls = [*list(cases)[:-1], "older.pdf", "page.html", None]
    queue = [(n, str(n) if n else None, url, None) for n, url in enumerate(linked_urls)]
    links = make_df(queue, "pdf_links")
    web = SpyWeb(make_df(files, "web_files"))
    refreshed = refresh_records(make_df(records, "scrape_records"), links, web)
    assert_rows_equal(
        refreshed.select("pdf_id", "from_page", "dl_status", "text", "nlp"),
        [
            (0, None, "Success", "old", []),
            (1, "1", "Success", "old", []),
            *((n, str(n), "Success", "new\f", None) for n in range(2, 6)),
            (6, "6", "Failed", None, None),
        ],
    )
    assert requested_urls == set(list(cases)[2:-1])


def test_backfills_missing_entities(spark, data_dir):
    entity_types = {
        row["entity_name"]: row["ner"]
        for row in read_table_rows(data_dir, "entity_names")
    }
    expected = read_table_rows(data_dir, "scrape_records")
    for record in expected:
        record["backfilled"] = record["nlp"] is None and record["text"] is not None
        if record["backfilled"]:
            record["nlp"] = plain_text.find_entities(record["text"], entity_types)
    assert_rows_equal(entities.fill_missing_entities(spark, data_dir), expected)


@pytest.mark.parametrize("n_loads", [1, 2])
def test_backfill_annotates_only_pending_texts(spark, awkward_dir, tmp_path, n_loads):
    def run_backfill(run_name: str, should_fail) -> tuple[int, Counter]:
        class UnpicklableAnnotator:
            def __init__(self):
                self.connection = threading.Lock()

            def annotate(self, text, properties):
                (tmp_path / f"{run_name}-{uuid.uuid4()}").write_bytes(text.encode())
                if should_fail(text):
                    raise ConnectionError
                return {"sentences": []}

        store = AnnotatedRecords(spark, f"{tmp_path}/table")
        store.add(read_table(spark, awkward_dir, "scrape_records"))
        n_failed = store.backfill(UnpicklableAnnotator, n_loads)
        return n_failed, Counter(
            path.read_bytes().decode() for path in tmp_path.glob(f"{run_name}-*")
        )

    records = read_table_rows(awkward_dir, "scrape_records")
    for record in records:
        record["backfilled"] = record["nlp"] is None and record["text"] is not None
    pending = [record["text"] for record in records if record["backfilled"]]
    failing = [text for text in pending if "form" in text]
    assert run_backfill("first", lambda text: "form" in text) == (
        len(failing),
        Counter(pending),
    )
    assert (
        run_backfill("second", lambda text: False) == (0, Counter(failing))
        and failing
        and "" in pending
    )
    assert run_backfill("third", lambda text: False) == (0, Counter())
    expected = [
        record | {"nlp": []} if record["backfilled"] else record for record in records
    ]
    assert_rows_equal(
        AnnotatedRecords(spark, f"{tmp_path}/table").table.read(), expected
    )
