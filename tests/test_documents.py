"""Tests for page sampling and entity mention extraction."""

import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from foliomill.functions.mentions import all_mentions, first_sentence_mentions
from foliomill.functions.pages import PageSelection
from foliomill.operators.annotating import annotate_texts
from foliomill.operators.documents import (
    PAGE_KEY,
    cap_pages,
    classify_fillable_documents,
    sample_pages,
)
from foliomill.operators.entities import unpack_mentions
from foliomill.plans import documents, entities
from foliomill.records import FILLABLE, NOT_FILLABLE
from tests.support import plain_text
from tests.support.frames import (
    assert_rows_equal,
    collect_dicts,
    make_df,
    parse_annotator_responses,
    read_table_rows,
)


def mention(text: str) -> dict:
    return {"text": text, "ner": None, "char_begin": None, "char_end": None}


def test_sample_contains_leading_pages_and_three_others(spark, data_dir):
    pages_by_pdf = defaultdict(set)
    for page in read_table_rows(data_dir, "pdf_pages"):
        pages_by_pdf[page["pdf_id"]].add(page["page_no"])
    samples = collect_dicts(documents.page_sample(spark, data_dir))
    assert sorted(sample["pdf_id"] for sample in samples) == sorted(pages_by_pdf)
    for sample in samples:
        pages, selected = sorted(pages_by_pdf[sample["pdf_id"]]), sample["page_nos"]
        assert (sample["n_pages"], sample["sampled"]) == (len(pages), len(pages) > 5)
        assert (
            selected == [page for page in pages if page in selected]
            and selected[:2] == pages[:2]
        )
        assert sample["n_selected"] == len(selected) == min(len(pages), 5)


def test_sampling_is_uniform_and_ignores_row_order_and_duplicates(spark):
    pages_df = (
        spark.range(3000)
        .select("id", F.explode(F.lit([1, 4, 5, 8, 9])))
        .toDF(*PAGE_KEY)
    )
    selection = PageSelection(leading_pages=1, sample_size=2)
    samples = collect_dicts(sample_pages(pages_df, selection))
    counts = Counter(tuple(sample["page_nos"]) for sample in samples)
    assert len(counts) == 6 and all(420 < count < 580 for count in counts.values())
    assert_rows_equal(
        sample_pages(pages_df.union(pages_df).repartition(5), selection), samples
    )


def test_page_cap_counts_distinct_existing_pages():
    pages_df = make_df([(1, page_no, "") for page_no in (9, 3, 3, 7)], "pdf_pages")
    assert_rows_equal(cap_pages(pages_df, 0).select("page_no"), [(3,), (7,), (9,)])
    assert_rows_equal(
        sample_pages(pages_df, PageSelection(max_pages=2)), [(1, 3, False, [3, 7])]
    )
    form_fields = [(True, "Widget", "Tx", None)]
    annotations_df = make_df(
        [(1, 3, None, None), (1, 7, True, form_fields)], "page_annotations"
    )
    assert_rows_equal(
        classify_fillable_documents(annotations_df, 1),
        [(1, 1, NOT_FILLABLE, NOT_FILLABLE)],
    )
    assert_rows_equal(
        classify_fillable_documents(annotations_df, 2), [(1, 2, FILLABLE, FILLABLE)]
    )


def test_entity_annotation_matches_reference_implementation(spark, data_dir):
    entity_types = {
        row["entity_name"]: row["ner"]
        for row in read_table_rows(data_dir, "entity_names")
    }
    expected = [
        {"record_id": record["record_id"]} | entity
        for record in read_table_rows(data_dir, "scrape_records")
        for entity in plain_text.find_entities(record["text"] or "", entity_types)
    ]
    assert_rows_equal(entities.entity_annotate(spark, data_dir), expected)


def test_annotator_error_skips_only_the_failing_text():
    class FailingAnnotator:
        def annotate(self, text, properties):
            assert (
                properties == {"annotators": "ner", "outputFormat": "json"}
                and text != "bad"
            )
            return json.dumps({"sentences": [{"entitymentions": [{"text": text}]}]})

    texts_df = make_df(
        enumerate(["one", "bad", None, "two"]), "id int, text string"
    ).coalesce(1)
    assert_rows_equal(
        annotate_texts(texts_df, "id", FailingAnnotator()).select("id", "text"),
        [(0, "one"), (3, "two")],
    )


def test_parses_mentions_from_all_sentences_or_first_only():
    response = json.dumps(
        {"sentences": [{"entitymentions": [{"text": name}]} for name in "ab"]}
    )
    cases = {
        response: ([mention("a"), mention("b")], [mention("a")]),
        '{"sentences": [{"entitymentions": []}]}': ([], []),
        '{"sentences": []}': ([], None),
        '{"sentences": {}}': (None, None),
        response + "]": (None, None),
        f"{response},{response}": (None, None),
        response.replace('"', "'"): (None, None),
    }
    actual = zip(
        parse_annotator_responses(cases, all_mentions),
        parse_annotator_responses(cases, first_sentence_mentions),
    )
    assert list(actual) == list(cases.values())


def test_malformed_elements_do_not_shift_sentence_or_mention_indexes():
    sentences = [
        3,
        {"entitymentions": "x"},
        {"entitymentions": [None, 1, {"text": "a"}]},
    ]
    response = json.dumps({"sentences": sentences})
    mentions_df = unpack_mentions(make_df([(1, response)], "ner_responses"))
    assert_rows_equal(
        mentions_df.select("sentence_no", "mention_no", "text"), [(2, 2, "a")]
    )
