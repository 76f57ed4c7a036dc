"""Jobs for form classification, document clustering and topic modelling."""

import logging
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.models.classifier import FormClassifier
from foliomill.models.clusters import cluster_documents
from foliomill.models.cross_validation import VECTORIZER_METHODS, CrossValidation
from foliomill.models.labels import area_under_roc, label_texts, assign_fold_by_url
from foliomill.models.naive_bayes import (
    NaiveBayes,
    classify_forms,
    select_most_uncertain,
)
from foliomill.models.similarity import find_nearest_known
from foliomill.models.topics import model_topics
from foliomill.plans.features import TERM_COUNTS_SQL
from foliomill.plans.inputs import load_record_corpus, read_stop_words
from foliomill.records import FILLABLE, NOT_FILLABLE
from foliomill.sources.tables import read_table
from foliomill.workspace import (
    materialize,
    next_versioned_folder,
    resolve_output_folder,
)

log = logging.getLogger(__name__)


def form_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a reproducible baseline form detector on term counts, and score every text."""
    texts = _load_labelled_texts(spark, data_dir)
    scored = NaiveBayes.fit(texts, "record_id").score(texts, "record_id")
    return scored.select("record_id", "label", "log_odds")


FORM_LOG_ODDS_SQL = f"""
WITH texts AS (
    SELECT record_id, CASE WHEN count(DISTINCT is_form) = 1 THEN max(is_form) END AS label
    FROM scrape_records LEFT JOIN form_labels USING (record_id) WHERE text IS NOT NULL GROUP BY 1),
cells AS (SELECT * FROM texts LEFT JOIN ({TERM_COUNTS_SQL}) USING (record_id)),
smoothed AS (
    SELECT term, 1 + sum(if(label, occurrences, 0)) AS c1, 1 + sum(if(label, 0, occurrences)) AS c0
    FROM cells WHERE label IS NOT NULL AND term IS NOT NULL GROUP BY term),
weights AS (
    SELECT term, ln(c1 / sum(c1) OVER ()) - ln(c0 / sum(c0) OVER ()) AS weight FROM smoothed)
SELECT record_id, label, coalesce(sum(occurrences * weight), 0)
       + (SELECT ln((1 + count(*) FILTER (label)) / (1 + count(*) FILTER (NOT label))) FROM texts)
       AS log_odds
FROM cells LEFT JOIN weights USING (term) GROUP BY record_id, label
"""


def save_form_detector(spark: SparkSession, data_dir: str, output: str) -> None:
    """Train and save the baseline detector, for scoring links as they are queued."""
    NaiveBayes.fit(_load_labelled_texts(spark, data_dir), "record_id").save(output)


def identify_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each downloaded URL as a form or non-form, whether or not it is fillable."""
    model = NaiveBayes.fit(_load_labelled_texts(spark, data_dir), "record_id")
    records = read_table(spark, data_dir, "scrape_records")
    return classify_forms(model, records, read_table(spark, data_dir, "form_labels"))


FORM_DECISIONS_SQL = f"""
WITH newest AS (
    FROM scrape_records WHERE pdf_url IS NOT NULL AND dl_status = 'Success'
    QUALIFY row_number() OVER (
        PARTITION BY pdf_url ORDER BY scraped_at DESC NULLS LAST, record_id DESC) = 1),
agreed AS (SELECT record_id, max(is_form) AS verdict FROM form_labels
           GROUP BY record_id HAVING count(DISTINCT is_form) = 1),
sourced AS (
    SELECT *, CASE WHEN verdict IS NOT NULL THEN 'reviewer'
                   WHEN is_fillable = 'Fillable PDF.' THEN 'fields'
                   WHEN record_id IN (SELECT record_id FROM ({TERM_COUNTS_SQL})) THEN 'text'
                   ELSE 'none' END AS decided_by
    FROM newest LEFT JOIN agreed USING (record_id)
    LEFT JOIN ({FORM_LOG_ODDS_SQL}) USING (record_id))
SELECT pdf_url, record_id,
       CASE decided_by WHEN 'reviewer' THEN verdict WHEN 'fields' THEN true
                       WHEN 'text' THEN round(log_odds, 6) >= 0 END AS is_form,
       decided_by, log_odds
FROM sourced
"""


def form_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 100 unlabelled documents with the most uncertain predictions, to label next."""
    model = NaiveBayes.fit(_load_labelled_texts(spark, data_dir), "record_id")
    records = read_table(spark, data_dir, "scrape_records")
    return select_most_uncertain(
        model, records, read_table(spark, data_dir, "form_labels"), k=100
    )


LABELLING_QUEUE_SQL = f"""
WITH candidates AS (
    SELECT record_id, pdf_url, log_odds, round(abs(log_odds), 6) AS certainty
    FROM ({FORM_LOG_ODDS_SQL}) JOIN scrape_records USING (record_id)
    SEMI JOIN ({TERM_COUNTS_SQL}) USING (record_id)
    ANTI JOIN (FROM scrape_records JOIN form_labels USING (record_id)) USING (pdf_url)
    WHERE pdf_url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pdf_url ORDER BY certainty, record_id) = 1)
SELECT row_number() OVER (ORDER BY certainty, record_id)::INT AS queue_rank,
       record_id, pdf_url, log_odds
FROM candidates QUALIFY queue_rank <= 100
"""


def form_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on 80% of the labelled URLs, save it, and score every text."""
    is_held_out = F.isnotnull("label") & (assign_fold_by_url("pdf_url") == 0)
    texts = _load_labelled_texts(spark, data_dir).withColumn("held_out", is_held_out)
    folder = next_versioned_folder(
        spark, resolve_output_folder(spark, output, "form-classifier")
    )
    FormClassifier.fit(texts.filter(~F.col("held_out"))).save(folder)
    predicted = (F.col("score") >= 0.5).alias("predicted")
    scored = FormClassifier.load(folder).score(texts)
    return scored.select("record_id", "label", "held_out", "score", predicted)


def form_classifier_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare count, TF-IDF and hashed features by five-fold cross-validation grouped by URL.

    Returns the out-of-fold scores. Each method's area under the ROC curve is logged, and written
    to ``output`` as JSON.
    """
    labelled_df = _load_labelled_texts(spark, data_dir).filter(F.isnotnull("label"))
    validation = CrossValidation(
        labelled_df.withColumn("fold", assign_fold_by_url("pdf_url")), "record_id"
    )
    scores = {
        method: materialize(validation.scores(method)) for method in VECTORIZER_METHODS
    }
    auc_by_method = {
        method: area_under_roc(scored) for method, scored in scores.items()
    }
    log.info("area under the ROC curve by method: %s", auc_by_method)
    report = spark.createDataFrame(
        pa.table({"method": list(auc_by_method), "auc": list(auc_by_method.values())})
    )
    report.write.json(
        next_versioned_folder(spark, resolve_output_folder(spark, output, "validation"))
    )
    score_dfs = (
        scored.select(F.lit(method).alias("method"), "*")
        for method, scored in scores.items()
    )
    return reduce(DataFrame.union, score_dfs)


def find_flat_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find print-only forms by scoring how much non-fillable documents resemble fillable ones.

    Scores are out-of-fold by URL, so the model cannot simply memorize a document as non-fillable.
    The manual ``label`` is joined afterwards, only for evaluating the scores.
    """
    records = read_table(spark, data_dir, "scrape_records").filter(F.isnotnull("text"))
    training_df = records.filter(
        F.col("is_fillable").isin(FILLABLE, NOT_FILLABLE)
    ).select(
        "record_id",
        (F.col("is_fillable") == FILLABLE).alias("label"),
        assign_fold_by_url("pdf_url").alias("fold"),
        "text",
    )
    scores = (
        CrossValidation(training_df, "record_id")
        .scores()
        .filter(~F.col("label"))
        .drop("label")
    )
    manual_labels = _load_labelled_texts(spark, data_dir).select("record_id", "label")
    return scores.join(manual_labels, "record_id", "left").select(
        "record_id", "label", "score"
    )


def nearest_known_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unlabelled documents to the nearest confirmed form by text similarity."""
    known_flags = _load_labelled_texts(spark, data_dir).select(
        "record_id",
        F.when(F.col("label"), True).when(F.isnull("label"), False).alias("known"),
    )
    documents = read_table(spark, data_dir, "scrape_records").join(
        known_flags, "record_id", "left"
    )
    return find_nearest_known(documents, "record_id").withColumnRenamed(
        "known_key", "form_record_id"
    )


def document_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents into ten clusters, so that similar ones can be labelled together."""
    corpus = load_record_corpus(
        spark, data_dir, stop_words=read_stop_words(spark, data_dir)
    )
    return cluster_documents(corpus, k=10)


def document_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics, and return their top terms and each document's topic distribution."""
    return model_topics(
        load_record_corpus(
            spark, data_dir, stop_words=read_stop_words(spark, data_dir)
        ),
        k=10,
    )


def _load_labelled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "scrape_records").select(
        "record_id", "pdf_url", "text"
    )
    return label_texts(records, read_table(spark, data_dir, "form_labels"))
