"""Test small cases with hand-computed results, covering ties, nulls, duplicates and reruns."""

import json
from datetime import UTC, datetime
from math import hypot, log

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DataType

from foliomill.functions.mentions import all_mentions, first_sentence_mentions
from foliomill.models.tagger import EntityTagger
from foliomill.models.topics import model_topics
from foliomill.operators.corpus import Corpus
from foliomill.operators.loading import write_by_run_label
from foliomill.operators.raw_text import concatenate_in_parts
from foliomill.operators.scraping import assign_pdf_ids
from foliomill.operators.vectors import tfidf_matrix, vectorize
from foliomill.plans import (
    documents,
    entities,
    features,
    files,
    forms,
    links,
    results,
    text,
)
from foliomill.records import FILLABLE, MENTIONS_TYPE, NOT_FILLABLE
from foliomill.sources.tables import SCHEMAS, read_table
from tests.support import plain_text
from tests.support.frames import (
    make_arrow_table,
    assert_rows_equal,
    collect_dicts,
    make_df,
    parse_annotator_responses,
    read_table_rows,
)
from tests.support.plain_scraping import load_files

MARCH = datetime(2023, 3, 4, 9, 5, 7, 120, UTC)
MAY = datetime(2024, 5, 1, tzinfo=UTC)
RECORD_COLUMNS = "record_id run_id scraped_at pdf_id pdf_url dl_status scrape_status is_fillable text"
RECORDS = [
    (1, 1, MARCH, 0, "a.pdf", "Success", "Success", FILLABLE, "Tax tax fee"),
    (2, 1, MARCH, 2, "b.pdf", "Success", "Success", NOT_FILLABLE, "fee"),
    (3, 1, None, 2, "b.pdf", "Error", None, None, None),
    (4, 2, MAY, 0, "a.pdf", "Success", "Success", FILLABLE, "tax"),
    (5, 2, MAY, 0, "a.pdf", "Success", "Success", FILLABLE, "tax"),
    (6, 3, None, 0, "c.pdf", "Success", "Success", None, "water fee"),
]
# Smoothed IDF weights: "tax" and "fee" each appear in three of the six records, "water" in one.
COMMON, RARE = log(7 / 4) + 1, log(7 / 2) + 1
# Naive Bayes log-likelihood ratios from records 1 (form) and 2 (non-form), two-term vocabulary.
TAX = log((3 / 5) / (1 / 3))
FEE = log((2 / 5) / (2 / 3))


def answer(*mentions) -> str:
    entity_mentions = [
        dict(zip(("text", "ner", "characterOffsetBegin"), mention))
        for mention in mentions
    ]
    return json.dumps({"sentences": [{"entitymentions": entity_mentions}]})


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("worked")
    columns = DataType.fromDDL(SCHEMAS["scrape_records"]).names
    response = answer(("Al", "PERSON", 0), ("Co", "ORGANIZATION", 4))
    queued_links = [
        ("p", "a.pdf"),
        ("p", "a.pdf"),
        (None, "a.pdf"),
        ("p", "b.pdf"),
        ("p", "C.PDF"),
    ]
    rows_by_table = {
        "scrape_records": [
            tuple(map(dict(zip(RECORD_COLUMNS.split(), r)).get, columns))
            for r in RECORDS
        ],
        "form_labels": [
            (1, True, MAY),
            (1, True, MAY),
            (2, False, MAY),
            (2, None, MAY),
        ],
        "pdf_links": [
            (link_seq, *link, None) for link_seq, link in enumerate(queued_links)
        ],
        "web_files": [
            ("a.pdf", "h", 404, None, None),
            ("b.pdf", "h", 200, None, b"<html>"),
            ("C.PDF", "h", 200, None, b"%PDF-"),
        ],
        "pdf_pages": [
            (1, 1, "Al"),
            *((1, n, t) for n, t in enumerate(["Al", "Co", " "], 1)),
        ]
        + [(1, 4, None), (1, 5, "al"), (1, 9, "zed")],
        "page_annotations": [(1, 1, True, [(True, "Widget", None, "Tx")] * 2)] * 2,
        "ner_responses": [
            (1, response),
            (1, response),
            (2, answer(("AL", "PERSON", 0))),
            (2, None),
        ],
        "stop_words": [("fee",)],
    }
    for name, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


EXPECTED_ROWS_BY_JOB = {
    links.form_catalog: [("a.pdf", 5, MAY, None, 3, 1)],
    links.broken_links: [("p", "a.pdf", 2, 404, MAY), (None, "a.pdf", 1, 404, MAY)],
    links.url_gate_audit: [
        ("b.pdf", "h", "not_pdf_content", 1),
        ("C.PDF", "h", "skipped_pdf", 1),
    ],
    results.document_versions: [
        ("a.pdf", 1, 1, MARCH, MAY, None, FILLABLE, 1),
        ("a.pdf", 2, 4, MAY, None, None, FILLABLE, 2),
        ("b.pdf", 1, 2, MARCH, None, None, NOT_FILLABLE, 1),
    ],
    results.run_audit: [
        (1, 3, 2, 1, 0, 1, 0, False),
        (2, 2, 1, 0, 1, 0, 0, False),
        (3, 1, 1, 0, 0, 0, 0, True),
    ],
    results.run_label: [
        (1, "3_4_9_5", "3_4_9_5_7_120", 3),
        (2, "5_1_0_0", "5_1_0_0_0_0", 2),
        (3, None, None, 1),
    ],
    documents.page_cap_tradeoff: [(cap, 1, 1, 0, 1.0) for cap in (0, 1, 2, 3, 5, 10)],
    documents.page_cap_term_coverage: [(1, 6, 3, 2, 2 / 3)],
    documents.document_profile: [(1, 6, 4, 10, 2, 0, 0, 0)],
    entities.entity_index: [("PERSON", "al", 2, 2, 1), ("ORGANIZATION", "co", 1, 1, 1)],
    entities.entity_cooccurrence: [("al", "co", 1, 0.5)],
    entities.entity_pages: [
        (1, 0, "Al", "PERSON", 1, 0, True),
        (1, 4, "Co", "ORGANIZATION", 2, 1, False),
        (2, 0, "AL", "PERSON", None, None, False),
    ],
    text.ngrams: [
        *((2, bigram, 1, 1) for bigram in ("tax tax", "tax fee", "water fee")),
        (3, "tax tax fee", 1, 1),
    ],
    text.corpus_parts: [
        (1, 0, 2, "Tax tax feefee"),
        (2, 0, 2, "taxtax"),
        (3, 0, 1, "water fee"),
    ],
    features.vocabulary: [("fee", 0, 3, 3), ("tax", 1, 3, 4), ("water", 2, 1, 1)],
    features.vectorize_counts: [
        *((record_id, "fee", 0, 1) for record_id in (1, 2, 6)),
        *((record_id, "tax", 1, n) for record_id, n in ((1, 2), (4, 1), (5, 1))),
        (6, "water", 2, 1),
    ],
    features.vectorize_sparse: [
        *[(1, [0, 1], [1, 2]), (2, [0], [1]), (3, [], [])],
        *[(4, [1], [1]), (5, [1], [1]), (6, [0, 2], [1, 1])],
    ],
    features.vectorize_new_records: [
        (4, "tax", 1, 1.0),
        (5, "tax", 1, 1.0),
        (6, "fee", 0, 1.0),
    ],
    features.top_terms: [
        *((record_id, 1, "tax", 1.0) for record_id in (1, 4, 5)),
        (6, 1, "water", 1.0),
    ],
    features.keyword_search: [
        ("Property TAX refund", 1, "a.pdf", 4, 1.0),
        ("water meter", 1, "c.pdf", 6, RARE / hypot(RARE, COMMON)),
    ],
    features.form_terms: [("tax", 3, 0, 4.0, True), ("fee", 1, 1, 4 / 3, False)],
    forms.form_naive_bayes: [
        *[(1, True, 2 * TAX + FEE), (2, False, FEE)],
        *[(4, None, TAX), (5, None, TAX), (6, None, FEE)],
    ],
    forms.form_review_queue: [(1, 6, "c.pdf", FEE)],
    forms.identify_forms: [
        ("a.pdf", 5, True, "fields", TAX),
        ("b.pdf", 2, False, "reviewer", FEE),
        ("c.pdf", 6, False, "text", FEE),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_ROWS_BY_JOB, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, tables, job):
    assert_rows_equal(job(spark, tables), EXPECTED_ROWS_BY_JOB[job])


def test_page_cap_tradeoff_returns_every_cap_for_empty_input(spark, tmp_path):
    make_df([], "page_annotations").write.parquet(
        f"{tmp_path}/page_annotations.parquet"
    )
    expected = [(cap, 0, 0, 0, None) for cap in (0, 1, 2, 3, 5, 10)]
    assert_rows_equal(documents.page_cap_tradeoff(spark, str(tmp_path)), expected)


def test_overlapping_writes_preserve_all_runs_without_duplicates(
    spark, tables, tmp_path
):
    records_df = read_table(spark, tables, "scrape_records")
    write_by_run_label(records_df.filter("run_id < 3"), str(tmp_path))
    written_df = write_by_run_label(records_df.filter("run_id > 1"), str(tmp_path))
    assert_rows_equal(
        written_df.select("record_id"), [record[:1] for record in RECORDS]
    )


def test_late_arriving_record_with_earlier_timestamp_relabels_run(
    spark, tables, tmp_path, tight_limits
):
    records_df = read_table(spark, tables, "scrape_records")
    write_by_run_label(records_df, str(tmp_path))
    timestamps = {1: MARCH.replace(hour=8, minute=0), 2: MAY.replace(day=9), 3: MAY}
    failure_fields = 0, None, "d.pdf", "Failed", *[None] * 6
    late_records = [
        (10 + run_id, run_id, ts, *failure_fields) for run_id, ts in timestamps.items()
    ]
    for batch_df in (make_df(late_records, "scrape_records"), records_df):
        written_df = write_by_run_label(batch_df, str(tmp_path))
        expected = [(1, "3_4_8_0", 4), (2, "5_1_0_0", 3), (3, "5_1_0_0", 2)]
        assert_rows_equal(written_df.groupBy("run_id", "label").count(), expected)


@pytest.mark.parametrize("job", [files.extract_guard, features.vectorize_new_records])
def test_job_rerun_is_idempotent(spark, tables, tmp_path, job):
    first_result = collect_dicts(job(spark, tables, f"{tmp_path}/out"))
    stored_rows = collect_dicts(spark.read.parquet(f"{tmp_path}/out"))
    assert_rows_equal(job(spark, tables, f"{tmp_path}/out"), first_result)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), stored_rows)


@pytest.mark.parametrize("read", [all_mentions, first_sentence_mentions])
def test_response_is_parsed_iff_entire_payload_is_valid_json(read):
    valid = answer(("Al", "PERSON", 0))
    extras = ['"x": 1, "x": 2', f'"x": "{"y" * 21_000_000}"', '"x": NaN']
    responses = [f"{{{extra}, {valid[1:]}" for extra in extras] + [
        f"{valid},1]",
        valid + ",{}] junk",
    ]
    mentions = [{"text": "Al", "ner": "PERSON", "char_begin": 0, "char_end": None}]
    assert parse_annotator_responses(responses, read) == [
        mentions,
        mentions,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("step", [1, 10**9])
def test_parts_respect_byte_limit_regardless_of_id_spacing(step):
    texts = [f"{n:08}é" for n in range(10_000)]
    df = make_df(
        [(None, n * step, t) for n, t in enumerate(texts)], "g int, n long, text string"
    )
    parts = (
        concatenate_in_parts(df, ["g"], "n", part_bytes=1000)
        .orderBy("part_no")
        .collect()
    )
    assert [part.n_texts for part in parts] == [100] * 100
    assert "".join(part.corpus for part in parts) == "".join(texts)


def test_small_budget_limits_materialized_queue_rows(spark):
    queue_df = spark.range(20_000).selectExpr(
        "-id AS link_seq", "'p' AS from_page", "'u' AS pdf_url"
    )
    numbered_df = assign_pdf_ids(queue_df, budget=10)
    assert_rows_equal(
        numbered_df.select("link_seq", "pdf_id"), [(n - 19_999, n) for n in range(10)]
    )
    assert spark.read.parquet(*numbered_df.inputFiles()).count() < 20


@pytest.mark.parametrize("key", [None, ["pdf_id"]])
def test_rows_with_duplicate_keys_remain_separate_documents(key):
    df = make_df([(0, "tax tax"), (0, "TAX"), (0, None)], "pdf_id int, text string")
    assert_rows_equal(
        vectorize(df, key).drop("row_id"), [(0, "tax", 0, 2), (0, "tax", 0, 1)]
    )
    expected = [(0, [0], [1.0], 1.0, 0.0)] * 2 + [(0, [], [], 0.0, 0.0)]
    assert_rows_equal(tfidf_matrix(df, ["tax", "zzz"], key), expected)


@pytest.mark.parametrize("name, key", [("row_id", None), ("ROW_ID", ["ROW_ID"])])
def test_existing_row_id_column_is_preserved(name, key):
    df = make_df([(77, "tax tax"), (88, "fee")], f"{name} int, text string")
    vectors_df = vectorize(df, key).select(name, "term", "value")
    assert_rows_equal(vectors_df, [(77, "tax", 2), (88, "fee", 1)])
    assert_rows_equal(
        tfidf_matrix(df, ["tax"], key).select(name, "tax"), [(77, 1.0), (88, 0.0)]
    )


def test_result_files_to_matrix_matches_reference(spark, data_dir):
    loaded = load_files(read_table_rows(data_dir, "result_files"))
    records = [record for record in loaded if not record["reject_reason"]]
    words = {
        (r["file_path"], r["record_no"]): plain_text.words(r["text"]) for r in records
    }
    vectors = plain_text.tfidf(
        {key: plain_text.count_terms(tokens) for key, tokens in words.items()}
    )
    terms = sorted(set().union(*vectors.values()))
    matrix = features.result_files_to_matrix(spark, data_dir).collect()
    assert sorted(row[:2] for row in matrix) == sorted(words)
    for row in matrix:
        vector = dict(sorted(vectors.get(row[:2], {}).items()))
        assert [terms[term_id] for term_id in row.term_ids] == list(vector)
        assert [*row.weights, row.form] == pytest.approx(
            [*vector.values(), vector.get("form", 0)]
        )


def test_topic_shares_sum_to_one_for_document_with_only_rare_terms():
    df = make_df(enumerate(["tax fee tax fee"] * 9 + ["zebra"]), "id int, text string")
    shares_df = model_topics(Corpus(df, "id"), k=2, n_features=2, iterations=2).filter(
        "id = 9"
    )
    assert sum(row["share"] for row in collect_dicts(shares_df)) == pytest.approx(1)


def test_tagger_recognizes_six_word_entity():
    name = "Greater North Quill Valley Water Board"
    rows = [
        (n, f"Ask the {name} now.", [(name, "ORGANIZATION", 8, 46)]) for n in range(5)
    ]
    records_df = make_df(rows, f"id int, text string, nlp {MENTIONS_TYPE}")
    mentions_df = EntityTagger.fit(records_df, "id").tag(
        records_df.filter("id = 0"), "id"
    )
    assert_rows_equal(mentions_df.select("text", "ner"), [(name, "ORGANIZATION")])
