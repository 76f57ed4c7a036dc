"""Test query plans for column pruning, predicate pushdown, shuffles and task failure recovery."""

import os
import re

import pytest
from pyspark import TaskContext

from foliomill.functions.pages import PageSelection
from foliomill.operators import partitioning
from foliomill.operators.decoding import Decoder
from foliomill.operators.downloads import download
from foliomill.operators.scraping import (
    ScrapeOptions,
    scrape_responses,
    scrape_to_result_files,
)
from foliomill.plans import documents, features, files, text
from foliomill.plans.inputs import stored_web
from foliomill.sources.pdf import PlainPdf
from foliomill.sources.result_files import read_result_files
from foliomill.sources.tables import read_table
from tests.support.frames import assert_rows_equal, get_physical_plan
from tests.support.plain_scraping import scrape_queue


@pytest.fixture(autouse=True)
def inputs_count_as_large(monkeypatch):
    monkeypatch.setattr(partitioning, "SMALL_INPUT_BYTES_PER_CORE", 0)


def get_shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"- Exchange hashpartitioning\((\w+)", plan)


@pytest.mark.parametrize(
    "job, keys",
    [
        (text.tokenize, []),
        (text.remove_stopwords, []),
        (text.substring_counts, []),
        (features.term_matrix, []),
        (text.preprocess, ["record_id"]),
        (text.ngrams, ["ngram"]),
        (features.vectorize_counts, ["record_id"]),
        (features.vectorize_hashed, ["record_id"]),
        (features.vectorize_normalized, ["record_id"]),
        (features.top_terms, ["record_id"]),
    ],
)
def test_text_jobs_avoid_python_udfs_and_shuffle_at_most_once(
    spark, awkward_dir, job, keys
):
    plan = get_physical_plan(job(spark, awkward_dir))
    assert get_shuffle_keys(plan) == keys and "Python" not in plan
    assert re.search("ReadSchema: struct<(record_id:bigint,)?text:string>", plan)


def test_split_vocabulary_shuffles_only_rare_terms(spark, awkward_dir, tight_limits):
    plan = get_physical_plan(features.vectorize_tfidf(spark, awkward_dir))
    above_union, below_union = plan.split("Union")
    assert get_shuffle_keys(above_union) == [] and "LeftAnti" in below_union


def test_page_text_pushes_down_filter_and_decodes_once(spark, awkward_dir):
    plan = get_physical_plan(files.page_text(spark, awkward_dir))
    assert "EqualTo(http_status,200)" in plan
    assert plan.count("ArrowEvalPython") == 1 and get_shuffle_keys(plan) == []


def test_sampled_scrape_decodes_once_without_shuffling_files(
    spark, awkward_dir, tight_limits
):
    queue = read_table(spark, awkward_dir, "pdf_links")
    options = ScrapeOptions(PageSelection(leading_pages=1, sample_size=2))
    plan = get_physical_plan(
        scrape_responses(download(queue, stored_web(spark, awkward_dir)), options)
    )
    assert plan.count("ArrowEvalPython") == 1
    assert get_shuffle_keys(plan.partition("FileScan parquet [url")[0]) == []


def test_link_check_prunes_content_column(spark, awkward_dir):
    responses = download(
        read_table(spark, awkward_dir, "pdf_links"), stored_web(spark, awkward_dir)
    )
    assert "content" not in get_physical_plan(responses.drop("content"))


def test_page_cap_applies_before_shuffle_by_document(spark, awkward_dir):
    plan = get_physical_plan(documents.page_cap(spark, awkward_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_scrape_recovers_from_worker_crashes(spark, awkward_dir, tmp_path):
    def crash_on_first_attempt(content):
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return PlainPdf(content)

    queue = read_table(spark, awkward_dir, "pdf_links")
    web = stored_web(spark, awkward_dir)
    scrape_to_result_files(
        queue,
        web,
        str(tmp_path),
        ScrapeOptions(decoder=Decoder(crash_on_first_attempt)),
    )
    written = read_result_files(spark, str(tmp_path)).select(
        "pdf_id", "scrape_status", "num_pages"
    )
    assert_rows_equal(written, scrape_queue(awkward_dir))
