"""Document clustering with k-means."""

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.functions.columns import sum_or_zero
from foliomill.operators.corpus import Corpus
from foliomill.operators.joins import TermLookup
from foliomill.operators.vectors import tfidf_vectors
from foliomill.workspace import materialize, scratch_scope

# Dimension of the hashed feature vectors used for the initial coarse clustering.
COARSE_NUM_FEATURES = 2**15
COARSE_MAX_ITERATIONS = 12
# Floating-point tolerance for treating two distances as equal.
_EPSILON = 1e-12


def cluster_documents(
    corpus: Corpus, k: int = 10, tolerance: float = 0.03, seed: int = 42
) -> DataFrame:
    """Run k-means on TF-IDF vectors and return key, ``cluster``, ``cluster_size`` and ``distance``.

    Most iterations run on hashed vectors, whose centroids have a fixed size. The assignments are
    then refined over the full vocabulary, with the centroids stored as a DataFrame, until at most a
    ``tolerance`` fraction of the documents are closer to another centroid than to their own.
    ``distance`` is the exact squared distance to the assigned centroid. Documents without terms
    are excluded.
    """
    vectors = materialize(tfidf_vectors(corpus).select(corpus.key, "term", "value"))
    assignments = materialize(_fit_coarse_clusters(corpus, k, seed))
    previous_cost = math.inf
    while True:
        with scratch_scope(vectors.sparkSession) as keep:
            distances = keep(
                _compute_centroid_distances(vectors, assignments, corpus.stored)
            )
        totals = distances.agg(F.count("nearer"), F.count("*"), F.sum("distance"))
        n_misassigned, n_documents, cost = totals.first()
        if n_misassigned <= tolerance * n_documents:
            return distances.drop("nearer")
        # Reassignment must reduce the sum of squared distances, which guarantees termination.
        if cost >= previous_cost:
            raise RuntimeError(
                f"the clusters stopped improving with {n_misassigned} documents astray"
            )
        previous_cost = cost
        assignments = distances.select(
            corpus.key, F.coalesce("nearer", "cluster").alias("cluster")
        )


def _fit_coarse_clusters(corpus: Corpus, k: int, seed: int) -> DataFrame:
    documents = corpus.stored.term_lists()
    single_cluster = documents.select(corpus.key, F.lit(0).alias("cluster"))
    if documents.isEmpty():
        return single_cluster
    stages = [
        HashingTF(
            inputCol="terms", outputCol="counts", numFeatures=COARSE_NUM_FEATURES
        ),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
    ]
    hashed = Pipeline(stages=stages).fit(documents).transform(documents)
    # Collapse duplicate vectors into one weighted point so the initial centroids are distinct.
    points = materialize(hashed.groupBy("features").count())
    k = points.limit(k).count()
    if k == 1:
        return single_cluster
    kmeans = KMeans(
        k=k,
        seed=seed,
        initMode="random",
        maxIter=COARSE_MAX_ITERATIONS,
        weightCol="count",
    )
    predictions = kmeans.fit(points).transform(hashed)
    return predictions.select(corpus.key, F.col("prediction").alias("cluster"))


def _compute_centroid_distances(
    vectors: DataFrame, assignments: DataFrame, corpus: Corpus
) -> DataFrame:
    """Compute each document's squared distance to its assigned centroid.

    ``nearer`` is the nearest cluster if it is closer than the assigned one, and null otherwise.
    """
    sizes = dict(sorted(assignments.groupBy("cluster").count().collect())) or {0: 0}
    key, indices = corpus.key, range(len(sizes))
    joined = corpus.by_document(vectors).join(
        corpus.by_document(assignments).hint("shuffle_hash"), key
    )
    value = F.col("value")
    mean_cols = [
        sum_or_zero(F.when(F.col("cluster") == c, value)) / n for c, n in sizes.items()
    ]
    centroids = materialize(
        joined.groupBy("term").agg(
            F.count("*").alias("doc_freq"), F.array(*mean_cols).alias("mean")
        )
    )
    squared_norms = centroids.agg(
        *(F.sum(F.col("mean")[i] ** 2) for i in indices)
    ).first()
    distances = [
        1 - 2 * F.sum(value * F.col("mean")[i]) + squared_norms[i] for i in indices
    ]
    document_distances = (
        TermLookup(centroids, "term", "doc_freq")
        .attach(vectors)
        .groupBy(key)
        .agg(F.array(*distances).alias("distances"))
    )
    cluster_ids = F.lit(list(sizes))
    cluster_idx = (F.array_position(cluster_ids, F.col("cluster")) - 1).cast("int")
    assigned_distance = F.col("distances")[cluster_idx]
    min_distance = F.array_min("distances")
    nearest_cluster = cluster_ids[
        (F.array_position("distances", min_distance) - 1).cast("int")
    ]
    return assignments.join(document_distances, key).select(
        key,
        "cluster",
        F.lit(list(sizes.values()))[cluster_idx].cast("long").alias("cluster_size"),
        F.greatest(assigned_distance, F.lit(0.0)).alias("distance"),
        F.when(min_distance < assigned_distance - _EPSILON, nearest_cluster).alias(
            "nearer"
        ),
    )
