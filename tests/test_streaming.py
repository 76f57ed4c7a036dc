"""Test that streaming jobs match their batch results across restarts and micro-batch replays."""

from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest

from foliomill.models.naive_bayes import NaiveBayes
from foliomill.operators.documents import assemble_documents
from foliomill.operators.vectors import Vocabulary
from foliomill.plans.forms import save_form_detector
from foliomill.plans.inputs import load_record_corpus, stored_web
from foliomill.sources.tables import read_stream, read_table
from foliomill.streaming.documents import (
    DocumentAssembler,
    ResultFileLoader,
    VocabularyTracker,
)
from foliomill.streaming.links import FirstSeenUrls, HourlyLinkCounts
from foliomill.streaming.scraping import LinkFileScraper, LinkScorer, LinkScraper
from tests.support import plain_text
from tests.support.frames import assert_rows_equal, collect_dicts, read_table_rows
from tests.support.plain_scraping import load_files, scrape_queue


class FileStreamSource:
    """Split a table into three Parquet files and feed them to a file stream."""

    def __init__(self, spark, data_dir, folder, table):
        self.spark = spark
        self.table = table
        self.folder = folder
        self.job_folder = folder / "_job"
        rows = pq.read_table(f"{data_dir}/{table}.parquet")
        if table == "pdf_links":
            size = len(rows) // 3 + 1
            self.parts = [
                rows.sort_by("link_seq").slice(n * size, size) for n in range(3)
            ]
        else:
            self.parts = [rows.take(list(range(n, len(rows), 3))) for n in range(3)]

    def deliver(self, *part_nos):
        for part_no in part_nos:
            pq.write_table(self.parts[part_no], self.folder / f"{part_no}.parquet")
        return read_stream(self.spark, f"{self.folder}/*.parquet", self.table)

    def run_with_crash(self, make_job):
        """Run the job once per file, crashing the second run between its write and checkpoint commit."""
        for part_no in range(3):
            job = make_job(self.spark, str(self.job_folder))
            if part_no == 1:
                job.store = partial(self._store_and_die, job.store)
                with pytest.raises(Exception, match="power cut"):
                    job.drain(self.deliver(part_no))
            else:
                job.drain(self.deliver(part_no))
        return job

    @staticmethod
    def _store_and_die(write_batch, batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise RuntimeError("power cut")


@pytest.fixture
def inbox(spark, awkward_dir, tmp_path):
    return partial(FileStreamSource, spark, awkward_dir, tmp_path)


@pytest.fixture
def web(spark, awkward_dir):
    return stored_web(spark, awkward_dir)


def test_result_files_contain_each_link_once_with_empty_fields_as_null(
    awkward_dir, inbox, web
):
    job = inbox("pdf_links").run_with_crash(partial(LinkFileScraper, web=web))
    records = scrape_queue(awkward_dir)
    expected = [
        {name: None if v == "" else v for name, v in r.items()} for r in records
    ]
    assert_rows_equal(job.result().drop("nlp"), expected)


def test_links_are_scraped_and_assigned_ids_once(awkward_dir, inbox, web):
    job = inbox("pdf_links").run_with_crash(partial(LinkScraper, web=web))
    assert_rows_equal(job.result().drop("nlp", "error"), scrape_queue(awkward_dir))


@pytest.mark.parametrize("budget", [0, 22])
def test_budget_limits_requests_across_runs(spark, awkward_dir, inbox, web, budget):
    class SpyWeb:
        requested = set()

        def fetch(self, requests):
            self.requested.update(row.request_url for row in requests.collect())
            return web.fetch(requests)

    source = inbox("pdf_links")
    for part_no in range(3):
        job = LinkScraper(spark, str(source.job_folder), SpyWeb(), budget=budget)
        job.drain(source.deliver(part_no))
    expected = scrape_queue(awkward_dir)[:budget]
    assert_rows_equal(job.result().drop("nlp", "error"), expected)
    assert SpyWeb.requested == {
        r["pdf_url"] for r in expected if ".pdf" in r["pdf_url"]
    }


@pytest.mark.parametrize("budget, crawl_is_over", [(None, True), (5, False)])
def test_follow_stops_when_crawl_ends_or_budget_is_exhausted(
    spark, awkward_dir, inbox, web, budget, crawl_is_over
):
    source = inbox("pdf_links")
    job = LinkScraper(spark, str(source.job_folder), web, budget=budget)
    job.follow(source.deliver(0, 1, 2), lambda: crawl_is_over, poll_seconds=0.2)
    assert_rows_equal(
        job.result().drop("nlp", "error"), scrape_queue(awkward_dir)[:budget]
    )


def test_links_are_scored_by_saved_model(spark, awkward_dir, inbox, web, tmp_path):
    save_form_detector(spark, awkward_dir, f"{tmp_path}/model")
    model = NaiveBayes.load(spark, f"{tmp_path}/model")
    weights = {row["term"]: row["weight"] for row in collect_dicts(model.weights)}
    expected = scrape_queue(awkward_dir)
    for record in expected:
        weight_sum = sum(
            weights.get(word, 0) for word in plain_text.words(record["text"] or "")
        )
        record["log_odds"] = (
            None if record["text"] is None else model.prior + weight_sum
        )
    make_scorer = partial(LinkScorer, web=web, model_folder=f"{tmp_path}/model")
    assert_rows_equal(inbox("pdf_links").run_with_crash(make_scorer).result(), expected)


def test_late_links_are_counted_by_event_time(awkward_dir, inbox):
    counts = Counter(
        (link["found_at"].replace(minute=0, second=0, microsecond=0), link["dl_status"])
        for link in scrape_queue(awkward_dir)
        if link["found_at"]
    )
    status_groups = [("Success", "Failed"), ("Not a PDF",), ("Error",)]
    hourly_counts = {
        hour: [sum(counts[hour, s] for s in group) for group in status_groups]
        for hour, _ in counts
    }
    job = inbox("pdf_links").run_with_crash(HourlyLinkCounts)
    assert_rows_equal(
        job.result(),
        [(hour, sum(totals), *totals) for hour, totals in hourly_counts.items()],
    )


def test_urls_are_deduplicated_across_batches(awkward_dir, inbox):
    first_links = {
        link["pdf_url"].split("#")[0].replace(" ", "%20"): link
        for link in reversed(scrape_queue(awkward_dir))
        if ".pdf" in (link["pdf_url"] or "")
    }
    job = inbox("pdf_links").run_with_crash(FirstSeenUrls)
    assert_rows_equal(
        job.result(), [link | {"request_url": url} for url, link in first_links.items()]
    )


def test_documents_are_assembled_incrementally(spark, awkward_dir, inbox):
    documents = inbox("pdf_pages").run_with_crash(DocumentAssembler).result()
    assert_rows_equal(
        documents,
        collect_dicts(assemble_documents(read_table(spark, awkward_dir, "pdf_pages"))),
    )
    assert_rows_equal(documents.filter("has_gaps").select("pdf_id"), [(1,), (4,)])


def test_loader_keeps_latest_record_per_url_by_write_time(awkward_dir, inbox):
    records = load_files(read_table_rows(awkward_dir, "result_files"))
    records.sort(key=lambda r: (r["written_at"], r["file_path"], r["record_no"]))
    latest = {
        r["pdf_url"]: r for r in records if r["pdf_url"] and r["dl_status"] != "Error"
    }
    job = inbox("result_files").run_with_crash(ResultFileLoader)
    assert_rows_equal(job.result(), latest.values())
    rejected = [record for record in records if record["reject_reason"]]
    assert_rows_equal(job.quarantine.read().drop("raw_record"), rejected)


def test_streaming_vocabulary_matches_batch_result(spark, awkward_dir, inbox):
    job = inbox("scrape_records").run_with_crash(VocabularyTracker)
    assert_rows_equal(
        job.result(),
        collect_dicts(Vocabulary.fit(load_record_corpus(spark, awkward_dir)).table),
    )
