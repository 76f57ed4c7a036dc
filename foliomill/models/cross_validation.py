"""Cross-validation that scores each labelled document with a classifier trained on the other folds.

The classifier is multinomial naive Bayes on L2-normalized vectors, so that long texts neither
dominate training nor saturate the scores. Fitting requires only sums, so the models for all
held-out folds are fitted together, in the same number of passes as a single model.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions.columns import sum_or_zero
from foliomill.functions.text import terms
from foliomill.models.labels import N_FOLDS
from foliomill.operators.joins import TermLookup
from foliomill.operators.partitioning import partition_by
from foliomill.operators.vectors import hash_counts, idf, l2_normalize
from foliomill.workspace import materialize

VECTORIZER_METHODS = ("counter", "tfid", "hash")

# Maps the index of the held-out fold to a column expression for that split.
FoldColumnFn = Callable[[int], Column]


class CrossValidation:
    """Cross-validator for ``documents`` with ``key``, ``text``, boolean ``label`` and ``fold``."""

    def __init__(self, documents: DataFrame, key: str):
        self._key = key
        self._documents = documents.select(key, "label", "fold")
        self._counts = materialize(
            partition_by(documents, key)
            .select(key, "label", "fold", F.explode(terms("text")).alias("term"))
            .groupBy(key, "label", "fold", "term")
            .agg(F.count("*").alias("occurrences"))
        )
        class_sizes = _per_fold_array(
            lambda fold: F.array(
                F.count_if(_is_training_row(fold, True)),
                F.count_if(_is_training_row(fold, False)),
            )
        )
        self._class_sizes = documents.agg(class_sizes).first()[0]

    def scores(self, method: str = "counter") -> DataFrame:
        """Return ``key``, ``label``, ``fold`` and a ``score`` in [0, 1], vectorizing by ``method``."""
        features_df, value_fn = self._features(method)
        fold_value = _per_fold_array(value_fn)[F.col("fold")]
        fold_weight = F.col("weights")[F.col("fold")]
        l2_norm = F.sqrt(F.sum(fold_value * fold_value))
        evidence_df = (
            TermLookup(self._weights(features_df, value_fn), "feature", "frequency")
            .attach(features_df)
            .groupBy(self._key)
            .agg(
                F.try_divide(F.sum(fold_value * fold_weight), l2_norm).alias("evidence")
            )
        )
        prior_odds = F.lit(
            [(n_pos + 1) / (n_neg + 1) for n_pos, n_neg in self._class_sizes]
        )
        log_odds = F.log(prior_odds[F.col("fold")]) + F.coalesce("evidence", F.lit(0.0))
        scored_df = self._documents.join(evidence_df, self._key, "left")
        return scored_df.withColumn("score", 1 / (1 + F.exp(-log_odds))).drop(
            "evidence"
        )

    def _features(self, method: str) -> tuple[DataFrame, FoldColumnFn]:
        if method not in VECTORIZER_METHODS:
            raise ValueError(
                f"unknown method {method!r}; choose from {VECTORIZER_METHODS}"
            )
        if method == "hash":
            hashed_df = hash_counts(self._counts).withColumnRenamed("bucket", "feature")
            return materialize(hashed_df), lambda fold: F.abs("total")
        features_df = self._counts.withColumnRenamed("term", "feature")
        if method == "counter":
            return features_df, lambda fold: F.col("occurrences").cast("double")

        def training_idf(fold: int) -> Column:
            doc_freq = F.count_if(F.col("fold") != fold)
            return F.when(
                doc_freq > 0, idf(F.lit(sum(self._class_sizes[fold])), doc_freq)
            )

        idf_df = features_df.groupBy("feature").agg(
            F.count("*").alias("doc_freq"), _per_fold_array(training_idf).alias("idf")
        )
        weighted_df = TermLookup(materialize(idf_df), "feature", "doc_freq").attach(
            features_df
        )
        return weighted_df, lambda fold: F.col("occurrences") * F.col("idf")[fold]

    def _weights(self, features_df: DataFrame, value_fn: FoldColumnFn) -> DataFrame:
        """Compute each feature's log-likelihood ratio per held-out fold.

        Uses additive smoothing, with the mean normalized feature value as the pseudocount.
        """

        def class_sums(label: bool) -> Column:
            return _per_fold_array(
                lambda fold: sum_or_zero(
                    F.when(_is_training_row(fold, label), F.col("scaled")[fold])
                )
            )

        feature_stats_df = materialize(
            features_df.withColumn(
                "scaled",
                _per_fold_array(lambda fold: l2_normalize(value_fn(fold), self._key)),
            )
            .groupBy("feature")
            .agg(
                F.count("*").alias("frequency"),
                _per_fold_array(lambda fold: F.count_if(F.col("fold") != fold)).alias(
                    "seen"
                ),
                class_sums(True).alias("yes"),
                class_sums(False).alias("no"),
            )
        )
        pos_sums = F.col("yes")
        neg_sums = F.col("no")
        doc_freqs = F.col("seen")

        def training_totals(fold: int) -> Column:
            return F.struct(
                F.sum(pos_sums[fold]),
                F.sum(neg_sums[fold]),
                F.sum(doc_freqs[fold]),
                F.count_if(doc_freqs[fold] > 0),
            )

        fold_totals = feature_stats_df.agg(_per_fold_array(training_totals)).first()[0]

        def log_likelihood_ratio(fold: int) -> Column:
            pos_total, neg_total, n_entries, n_features = fold_totals[fold]
            if not n_entries:
                return F.lit(0.0)
            smoothing = (pos_total + neg_total) / n_entries
            pos_likelihood = (pos_sums[fold] + smoothing) / (
                pos_total + smoothing * n_features
            )
            neg_likelihood = (neg_sums[fold] + smoothing) / (
                neg_total + smoothing * n_features
            )
            return F.when(doc_freqs[fold] > 0, F.log(pos_likelihood / neg_likelihood))

        return feature_stats_df.select(
            "feature",
            "frequency",
            _per_fold_array(log_likelihood_ratio).alias("weights"),
        )


def _per_fold_array(column_fn: FoldColumnFn) -> Column:
    return F.array(*map(column_fn, range(N_FOLDS)))


def _is_training_row(held_out_fold: int, label: bool) -> Column:
    return (F.col("fold") != held_out_fold) & (F.col("label") == label)
