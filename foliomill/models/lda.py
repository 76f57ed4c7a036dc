"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

Each iteration is one Spark job: tasks compute expected word counts per topic for their documents,
and an aggregation sums them by feature. Initialization, priors, learning rates and tolerance match
Spark ML's online optimizer, but tasks process vectorized blocks instead of one document at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.operators.partitioning import estimate_task_count
from foliomill.workspace import materialize, scratch_scope

LEARNING_OFFSET = 1
LEARNING_DECAY = 0.51
# A document has converged once the mean absolute change in its topic parameters is at most this.
TOLERANCE = 1e-3
# Maximum number of weights a task gathers per block, unless a single document needs more.
MAX_BLOCK_VALUES = 1 << 20
# Several files per task let every iteration balance the documents evenly across tasks.
_FILES_PER_TASK = 8
_ROWS_PER_BATCH = 1 << 14
# Sentinel feature index for the row that holds the documents' summed log topic proportions.
_LOG_PROPORTIONS_KEY = -1
# In float32, the rounding error in a document's topic parameters is below this tolerance per word,
# and the product of two factors clipped to the minimum log value does not underflow.
_FLOAT32_TOLERANCE = 1e-5
_MIN_LOG_VALUE = -43


@dataclass(frozen=True)
class TopicModel:
    """Dirichlet parameters: one ``topics`` row per feature, and the document-topic ``prior``.

    A document is a bag of words: a sorted, non-empty array with one feature ID per word.
    """

    features: np.ndarray
    topics: np.ndarray
    prior: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        features: np.ndarray,
        k: int,
        iterations: int,
        seed: int,
    ) -> "TopicModel":
        """Fit ``k`` topics to the ``bag`` column. Every iteration counts each document once."""
        if iterations < 0:
            raise ValueError("iterations must not be negative")
        spark = documents.sparkSession
        n_documents = documents.count()
        model = cls(
            features,
            _init_random_topics(spark, len(features), k, seed),
            np.full(k, 1 / k),
        )
        with scratch_scope(spark):
            # Deduplicate so that identical bags are processed once and weighted by their count.
            bags_df = documents.groupBy("bag").count()
            bags_df = materialize(
                bags_df.repartition(
                    _FILES_PER_TASK * estimate_task_count(bags_df), "bag"
                )
            )
            for iteration in range(1, iterations + 1):
                learning_rate = (LEARNING_OFFSET + iteration) ** -LEARNING_DECAY
                expected_counts, log_proportions = model._totals(bags_df)
                model = cls(
                    features,
                    (1 - learning_rate) * model.topics
                    + learning_rate * (expected_counts + 1 / k),
                    _update_prior(
                        model.prior, log_proportions / n_documents, learning_rate
                    ),
                )
        return model

    def leading_features(self, n: int) -> list[list[int]]:
        """Return the top ``n`` features of each topic, in descending order of weight."""
        return self.features[np.argsort(-self.topics.T, kind="stable")[:, :n]].tolist()

    def shares(self, bag: Column | str) -> Column:
        """Return a document's topic distribution as an array that sums to 1."""
        features = self.features
        weights = self._weights()
        prior = self.prior

        @F.arrow_udf("array<double>")
        def topic_shares(bags: pa.Array) -> pa.Array:
            doc_topics = np.empty((len(bags), len(prior)))
            for rows, feature_indices, counts in _blocks(bags, features, len(prior)):
                doc_topics[rows] = _infer_document_topics(
                    *_gather_block_weights(weights, feature_indices, counts), prior
                )
            doc_topics /= doc_topics.sum(axis=1, keepdims=True)
            return pa.ListArray.from_arrays(
                np.arange(len(doc_topics) + 1) * len(prior), doc_topics.ravel()
            )

        # Mark the UDF as nondeterministic so the optimizer does not duplicate the call in a filter.
        return topic_shares.asNondeterministic()(bag)

    def _weights(self) -> np.ndarray:
        """Return each feature's weight in each topic, relative to its maximum across topics."""
        log_weights = _digamma(self.topics) - _digamma(self.topics.sum(axis=0))
        return _clipped_exp(log_weights - log_weights.max(axis=1, keepdims=True))

    def _totals(self, bags_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Sum the expected feature-topic counts and log topic proportions over all documents."""
        broadcast_model = bags_df.sparkSession.sparkContext.broadcast(
            (self.features, self._weights())
        )
        prior = self.prior
        topic_cols = [f"topic_{topic}" for topic in range(len(self.prior))]

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            features, weights = broadcast_model.value
            expected_counts = np.zeros(weights.shape[::-1])
            log_proportions = np.zeros(len(prior))
            for batch in batches:
                bag_counts = batch["count"].to_numpy()[:, None]
                for rows, feature_indices, counts in _blocks(
                    batch["bag"], features, len(prior)
                ):
                    block = _gather_block_weights(weights, feature_indices, counts)
                    log_theta = _dirichlet_expectation(
                        _infer_document_topics(*block, prior)
                    )
                    log_proportions += (log_theta * bag_counts[rows]).sum(axis=0)
                    exp_log_theta = _clipped_exp(log_theta)
                    normalized_counts = (
                        _normalize_counts(*block, exp_log_theta) * bag_counts[rows]
                    )
                    for topic_counts, doc_weights in zip(
                        expected_counts, exp_log_theta.T
                    ):
                        np.add.at(
                            topic_counts,
                            feature_indices.ravel(),
                            (normalized_counts * doc_weights[:, None]).ravel(),
                        )
            expected_counts *= weights.T
            nonzero_indices = np.flatnonzero(expected_counts.any(axis=0))
            for chunk in np.array_split(
                nonzero_indices, 1 + len(nonzero_indices) // _ROWS_PER_BATCH
            ):
                yield pa.record_batch(
                    [chunk, *expected_counts[:, chunk]], ["place", *topic_cols]
                )
            yield pa.record_batch(
                [[_LOG_PROPORTIONS_KEY], *log_proportions[:, None]],
                ["place", *topic_cols],
            )

        schema = ", ".join(["place long", *(f"{name} double" for name in topic_cols)])
        try:
            totals_table = (
                bags_df.mapInArrow(aggregate_partition, schema)
                .groupBy("place")
                .sum(*topic_cols)
                .toArrow()
            )
        finally:
            broadcast_model.destroy()
        totals = np.zeros((len(self.features) + 1, len(prior)))
        totals[totals_table["place"].to_numpy()] = np.column_stack(
            totals_table.columns[1:]
        )
        return totals[:_LOG_PROPORTIONS_KEY], totals[_LOG_PROPORTIONS_KEY]


def _init_random_topics(
    spark: SparkSession, n_features: int, k: int, seed: int
) -> np.ndarray:
    """Return Spark ML's initial topics, so that a given seed yields the same initialization."""
    dummy_df = spark.range(1, numPartitions=1).select(
        array_to_vector(F.array_repeat(F.lit(0.0), n_features)).alias("features")
    )
    return np.ascontiguousarray(
        LDA(k=k, maxIter=0, seed=seed).fit(dummy_df).topicsMatrix().toArray()
    )


def _blocks(
    bags: pa.Array, features: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield blocks of similar-length bags as (row indices, feature indices, zero-padded counts)."""
    feature_to_index = np.zeros(features.max() + 1, np.intp)
    feature_to_index[features] = np.arange(len(features))
    words = bags.flatten().to_numpy()
    doc_indices = np.repeat(np.arange(len(bags)), bags.value_lengths())
    run_starts = np.flatnonzero(
        np.diff(words, prepend=-1) | np.diff(doc_indices, prepend=-1)
    )
    feature_indices = feature_to_index[words[run_starts]]
    counts = np.diff(run_starts, append=len(words))
    lengths = np.bincount(doc_indices[run_starts])
    offsets = np.cumsum(lengths) - lengths
    pending_rows = np.argsort(-lengths, kind="stable")
    while len(pending_rows):
        width = lengths[pending_rows[0]]
        rows = pending_rows[: max(1, MAX_BLOCK_VALUES // (width * k))]
        rows = rows[2 * lengths[rows] > width]
        pending_rows = pending_rows[len(rows) :]
        valid_mask = np.arange(width) < lengths[rows, None]
        entry_indices = offsets[rows, None] + np.arange(width) * valid_mask
        yield rows, feature_indices[entry_indices], counts[entry_indices] * valid_mask


def _gather_block_weights(
    weights: np.ndarray, feature_indices: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a block's (document, topic, feature) weights and counts, in float32 if it suffices."""
    use_float32 = (
        counts.sum(axis=1).max() * _FLOAT32_TOLERANCE <= TOLERANCE * weights.shape[1]
    )
    dtype = np.float32 if use_float32 else np.float64
    return weights.take(feature_indices, axis=0).swapaxes(1, 2).astype(
        dtype, order="C"
    ), counts.astype(dtype)


def _infer_document_topics(
    weights: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Infer each document's Dirichlet parameters (gamma), checking convergence per document."""
    prior = prior.astype(counts.dtype)
    final_gamma = np.empty(weights.shape[:2], counts.dtype)
    gamma, rows, is_active = (
        np.ones_like(final_gamma),
        np.arange(len(counts)),
        np.ones(len(counts), bool),
    )
    while len(rows):
        exp_log_theta = _clipped_exp(_digamma(gamma))
        new_gamma = (
            prior
            + exp_log_theta
            * (weights @ _normalize_counts(weights, counts, exp_log_theta)[..., None])[
                ..., 0
            ]
        )
        exceeds_tolerance = np.einsum(
            "dk->d", np.abs(new_gamma - gamma)
        ) > TOLERANCE * len(prior)
        converged = np.flatnonzero(is_active & ~exceeds_tolerance)
        final_gamma[rows[converged]], is_active[converged], gamma = (
            new_gamma[converged],
            False,
            new_gamma,
        )
        # Dropping converged documents copies the block, so defer it until enough have converged.
        if np.count_nonzero(is_active) <= 0.7 * len(rows):
            block_arrays = weights, counts, gamma, rows, is_active
            weights, counts, gamma, rows, is_active = [
                values[is_active] for values in block_arrays
            ]
    return final_gamma


def _normalize_counts(
    weights: np.ndarray, counts: np.ndarray, exp_log_theta: np.ndarray
) -> np.ndarray:
    """Divide each count by the feature's total weight under the document's topic mixture."""
    return counts / (exp_log_theta[:, None] @ weights)[:, 0]


def _update_prior(
    prior: np.ndarray, mean_log_proportions: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Take a damped Newton step towards the maximum-likelihood prior, if it stays positive."""
    gradient = mean_log_proportions - _dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    new_prior = prior - learning_rate * (gradient - correction) / hessian_diag
    return new_prior if (new_prior > 0).all() else prior


def _clipped_exp(log_values: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(log_values, _MIN_LOG_VALUE))


def _dirichlet_expectation(parameters: np.ndarray) -> np.ndarray:
    return _digamma(parameters) - _digamma(parameters.sum(axis=-1, keepdims=True))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma to seven decimals by the asymptotic series at ``x + 4`` and recurrence."""
    shifted, quadratic = x + 4, x * (x + 3)
    inverse = 1 / shifted
    inverse_sq = inverse * inverse
    series = (
        np.log(shifted)
        - inverse / 2
        - inverse_sq * (1 / 12 - inverse_sq * (1 / 120 - inverse_sq / 252))
    )
    return series - (4 * x + 6) * (quadratic + 1) / (quadratic * (quadratic + 2))


def _trigamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 8
    series = (
        1 / shifted
        + 1 / (2 * shifted**2)
        + 1 / (6 * shifted**3)
        - 1 / (30 * shifted**5)
        + 1 / (42 * shifted**7)
    )
    return series + sum(1 / (x + shift) ** 2 for shift in range(8))
