"""Test that per-document jobs use more tasks, rather than larger ones, as text volume grows."""

import re

import pytest
from pyspark.sql import functions as F

from foliomill.models import clusters
from foliomill.operators import corpus, joins
from foliomill.operators.corpus import Corpus
from foliomill.operators.normalizing import Normalizer
from foliomill.operators.term_reports import get_top_terms
from foliomill.operators.vectors import tfidf_vectors, vectorize
from foliomill.workspace import materialize
from tests.support.frames import assert_rows_equal, collect_dicts, get_physical_plan

TEXT = "tax forms and fees " * 50 + "roof permits"
N_DOCUMENTS = 600
DOCUMENTS_PER_TASK = 15


@pytest.fixture
def documents(spark):
    """Return highly compressible documents, each ending in a unique word."""
    unique_word = F.translate(
        (F.col("id") + 100).cast("string"), "0123456789", "bcdfghjklm"
    )
    text = F.concat_ws(" ", F.lit(TEXT), unique_word)
    return materialize(spark.range(N_DOCUMENTS).withColumn("text", text))


def use_small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(corpus, "TEXT_BYTES_PER_TASK", DOCUMENTS_PER_TASK * len(TEXT))


def assert_small_tasks(job, monkeypatch) -> None:
    expected = collect_dicts(job())
    use_small_tasks(monkeypatch)
    result_df = materialize(job().withColumn("task", F.spark_partition_id()))
    task_sizes = result_df.groupBy("task").agg(F.count_distinct("id")).collect()
    assert max(n_documents for _, n_documents in task_sizes) <= 2 * DOCUMENTS_PER_TASK
    assert_rows_equal(result_df.drop("task"), expected)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 600])
def test_vectorization_bounds_task_size(documents, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    assert_small_tasks(lambda: vectorize(documents, "id", method="tfidf"), monkeypatch)


def test_term_ranking_bounds_task_size(documents, monkeypatch):
    normalizer = Normalizer(stop_words=["and"])
    assert_small_tasks(
        lambda: get_top_terms(Corpus(documents, "id", normalizer=normalizer)),
        monkeypatch,
    )


def test_centroid_aggregation_bounds_task_size_and_avoids_sort(documents, monkeypatch):
    plans = []

    def spy_materialize(df):
        if "mean" in df.columns:
            plans.append(get_physical_plan(df))
        return materialize(df)

    use_small_tasks(monkeypatch)
    monkeypatch.setattr(clusters, "materialize", spy_materialize)
    assert (
        clusters.cluster_documents(Corpus(documents, "id"), k=2).count() == N_DOCUMENTS
    )
    partition_counts = re.findall(r"hashpartitioning\(id#\w+, (\d+)\)", plans[0])
    assert (
        min(map(int, partition_counts)) >= N_DOCUMENTS / DOCUMENTS_PER_TASK
        and "Sort" not in plans[0]
    )


@pytest.mark.parametrize("job", [tfidf_vectors, Corpus.tokens])
def test_normalization_bounds_task_size(documents, monkeypatch, job):
    normalizer = Normalizer(stemmer="porter", stop_words=["and"])
    assert_small_tasks(
        lambda: job(Corpus(documents, "id", normalizer=normalizer)), monkeypatch
    )
