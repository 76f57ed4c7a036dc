from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foliomill.llm import queries
from foliomill.llm.tables import read_table
from foliomill.llm.toxicity import find_maximal_segments, train_toxicity
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_dirty_corpus_df,
    make_edge_case_corpus,
    generate_text,
)
from tests.support.frames import collect_dicts, make_df

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic phrase that stands in for toxic content.
INSULT = "Grubwit snarfle GRUBWIT"


@given(st.lists(st.sampled_from([0, 0, 0, 1, 2, 3, 5]), max_size=25))
def test_maximal_segments_match_greedy_reference(weights):
    def find_segments_greedily(start, end):
        spans = [(lo, hi) for lo in range(start, end) for hi in range(lo + 1, end + 1)]
        scored_spans = [
            (sum(weights[lo:hi]) - (hi - lo), lo - hi, lo, hi) for lo, hi in spans
        ]
        score, _, lo, hi = max(scored_spans, default=(0, 0, 0, 0))
        return (
            [
                *find_segments_greedily(start, lo),
                (lo, hi - 1, score),
                *find_segments_greedily(hi, end),
            ]
            if score > 0
            else []
        )

    hits = [(position, weight) for position, weight in enumerate(weights) if weight]
    assert find_maximal_segments(hits, cost=1) == find_segments_greedily(
        0, len(weights)
    )


def test_held_out_recall_is_high_and_false_positive_rate_is_low(spark, large_dir):
    scores = queries.toxicity_scores(spark, large_dir).filter("held_out")
    labeled_scores = scores.join(read_table(spark, large_dir, "labels"), "doc_id")
    confusion = Counter(
        map(tuple, labeled_scores.select("toxic", "predicted").collect())
    )
    assert (
        confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) > 0.9
        and confusion[0, 1] / (confusion[0, 1] + confusion[0, 0]) < 0.01
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels = read_table(spark, sample_dir, "labels").withColumn("toxic", flipped_label)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, sample_dir, "documents")
    assert queries.fit_toxicity_model(docs, sample_dir) == queries.fit_toxicity_model(
        docs, str(tmp_path)
    )


def test_detects_toxic_passage_at_end_of_long_text():
    corpus = {
        100
        + n: f"{generate_text(n, 40)} {INSULT * (n % 4 == 0)} {generate_text(-n, 9)}"
        for n in range(160)
    }
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in corpus] + [
        (doc_id, 0) for doc_id in make_edge_case_corpus()
    ]
    labels += [(100, 0), (100, 1), (101, None), (102, 7), (None, 1), (9999, 1)]
    model = train_toxicity(
        make_dirty_corpus_df(make_edge_case_corpus() | corpus, "toxic"),
        make_df(labels, LABELS_SCHEMA),
    )

    clean_text = f"İ😀 {generate_text('clean', 30_000)}"
    texts = [f"{clean_text} {INSULT}.", clean_text, *EDGE_CASE_TEXTS]
    docs = make_df(
        [(None, text, "x", "x") for text in texts],
        f"{DOCS_SCHEMA}, score string, verdict string",
    )
    toxic_row, *clean_rows = collect_dicts(model.score(docs))
    (passage,) = toxic_row["passages"]
    assert (
        toxic_row["score"] > 0.5
        and toxic_row["text"][passage["begin"] : passage["end"]] == INSULT
    )
    assert len(clean_rows) == len(texts) - 1 and toxic_row["verdict"] == "x"
    assert all(0 <= row["score"] < 0.1 and not row["passages"] for row in clean_rows)


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_score_is_zero_when_training_data_lacks_a_class(labels):
    docs = make_df([(1, INSULT)], DOCS_SCHEMA)
    model = train_toxicity(docs, make_df(labels, LABELS_SCHEMA))
    assert (
        model.score(docs).first().score == 0
        and collect_dicts(model.score(make_df([], DOCS_SCHEMA))) == []
    )
