"""Multinomial naive Bayes using joins and aggregations.

The weights are stored as a DataFrame, so the vocabulary is never truncated.
"""

import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions.columns import deterministic_sum, sum_or_zero
from foliomill.functions.text import terms
from foliomill.models.labels import get_consensus_labels
from foliomill.operators.joins import SkewedRows, TermLookup
from foliomill.operators.ordering import (
    top_k_per_group,
    latest_per_key,
    add_row_numbers,
)
from foliomill.operators.partitioning import repartition_if_small
from foliomill.records import FILLABLE, SUCCESS
from foliomill.workspace import materialize


class NaiveBayes:
    """Binary classifier on term counts with Laplace smoothing. Training is deterministic."""

    def __init__(self, weights: DataFrame, prior: float):
        self.weights = weights
        self.prior = prior

    @classmethod
    def fit(cls, documents: DataFrame, key: str) -> "NaiveBayes":
        """Train on the ``text`` of the documents whose boolean ``label`` is not null."""
        labelled_df = documents.filter(F.isnotnull("label"))
        class_count_aggs = [
            F.count_if("label").alias("yes"),
            F.count_if(~F.col("label")).alias("no"),
        ]
        n_pos, n_neg = labelled_df.agg(*class_count_aggs).first()
        terms_df = repartition_if_small(labelled_df, key).select(
            "label", F.explode(terms("text")).alias("term")
        )
        term_counts_df = materialize(terms_df.groupBy("term").agg(*class_count_aggs))
        pos_count, neg_count = F.col("yes"), F.col("no")
        pos_total, neg_total = term_counts_df.agg(
            sum_or_zero(pos_count + 1), sum_or_zero(neg_count + 1)
        ).first()
        weight = F.log((pos_count + 1) / pos_total) - F.log((neg_count + 1) / neg_total)
        weights = term_counts_df.select(
            "term", (pos_count + neg_count).alias("frequency"), weight.alias("weight")
        )
        return cls(weights, math.log((n_pos + 1) / (n_neg + 1)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NaiveBayes":
        prior = spark.read.parquet(f"{path}/prior").first()["prior"]
        return cls(spark.read.parquet(f"{path}/weights"), prior)

    def save(self, path: str) -> None:
        self.weights.write.parquet(f"{path}/weights")
        single_row_df = self.weights.sparkSession.range(1, numPartitions=1)
        single_row_df.select(F.lit(self.prior).alias("prior")).write.parquet(
            f"{path}/prior"
        )

    def score(self, documents: DataFrame, key: str) -> DataFrame:
        """Add ``log_odds``, which is null where ``text`` is null. ``key`` must be unique."""
        terms_df = repartition_if_small(documents, key).select(
            key, F.explode(terms("text")).alias("term")
        )
        evidence_df = (
            self._lookup.attach(terms_df)
            .groupBy(key)
            .agg(deterministic_sum(F.col("weight")).alias("log_odds"))
        )
        log_odds = F.when(
            F.col("_has_text"), self.prior + F.coalesce("log_odds", F.lit(0.0))
        )
        return (
            documents.withColumn("_has_text", F.isnotnull("text"))
            .join(evidence_df, key, "left")
            .withColumn("log_odds", log_odds)
            .drop("_has_text")
        )

    @cached_property
    def _lookup(self) -> TermLookup:
        return TermLookup(self.weights, "term", "frequency")


def classify_forms(
    model: NaiveBayes, records: DataFrame, form_labels: DataFrame
) -> DataFrame:
    """Classify whether each URL's latest download is a form, with the source in ``decided_by``.

    A manual label on that exact record takes precedence, then its fillable fields, then its text.
    """
    downloads_df = records.filter(
        F.isnotnull("pdf_url") & (F.col("dl_status") == SUCCESS)
    )
    versions_df = downloads_df.select("pdf_url", "scraped_at", "record_id")
    latest_ids_df = latest_per_key(
        versions_df, "pdf_url", ["scraped_at", "record_id"]
    ).select("record_id")
    latest_df = materialize(
        downloads_df.join(latest_ids_df, "record_id", "left_semi")
        .select("record_id", "pdf_url", "is_fillable", "text")
        .withColumn("has_terms", F.size(terms("text")) > 0)
    )
    decisions_by_source = {
        "reviewer": F.col("label"),
        "fields": F.when(F.col("is_fillable") == FILLABLE, True),
        "text": F.when(F.col("has_terms"), F.round("log_odds", 6) >= 0),
    }
    sources = [
        F.when(decision.isNotNull(), source)
        for source, decision in decisions_by_source.items()
    ]
    scored_df = model.score(latest_df, "record_id").join(
        get_consensus_labels(form_labels), "record_id", "left"
    )
    return scored_df.select(
        "pdf_url",
        "record_id",
        F.coalesce(*decisions_by_source.values()).alias("is_form"),
        F.coalesce(*sources, F.lit("none")).alias("decided_by"),
        "log_odds",
    )


def select_most_uncertain(
    model: NaiveBayes, records: DataFrame, form_labels: DataFrame, k: int = 100
) -> DataFrame:
    """Return the ``k`` unlabelled URLs with the least confident predictions."""
    labelled_urls_df = (
        records.join(form_labels, "record_id", "left_semi").select("pdf_url").distinct()
    )
    texts_df = records.select("record_id", "pdf_url", "text").dropna()
    unlabelled_df = SkewedRows(texts_df, "pdf_url", ["record_id"]).join(
        labelled_urls_df, "left_anti"
    )
    with_term_count_df = materialize(
        unlabelled_df.withColumn("n_terms", F.size(terms("text")))
    )
    candidates_df = with_term_count_df.filter(F.col("n_terms") > 0)
    scored_df = model.score(candidates_df, "record_id").select(
        "pdf_url", "record_id", "log_odds"
    )
    certainty = F.round(F.abs("log_odds"), 6)
    queue_df = (
        top_k_per_group(
            scored_df, ["pdf_url"], [certainty, "record_id"], 1, "rank_in_url"
        )
        .withColumn("certainty", certainty)
        .orderBy("certainty", "record_id")
        .limit(k)
    )
    ranked_df = add_row_numbers(
        queue_df, ["certainty", "record_id"], "queue_rank", start=1
    )
    return ranked_df.select(
        F.col("queue_rank").cast("int"), "record_id", "pdf_url", "log_odds"
    )
