"""Topic modelling for a corpus with latent Dirichlet allocation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.models.lda import TopicModel
from foliomill.operators.corpus import Corpus
from foliomill.workspace import materialize

_TOPIC_SHARES_TYPE = "array<struct<topic:int,share:double,leading_terms:array<string>>>"


def model_topics(
    corpus: Corpus,
    k: int = 10,
    n_features: int = 2**18,
    iterations: int = 20,
    terms_shown: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Fit an LDA model and return the document key, ``topic``, ``share`` and ``leading_terms``.

    Each document with at least one term gets one row per topic, and its shares sum to 1. Every
    iteration reads all documents. Terms are hashed into ``n_features`` buckets, so none are dropped
    and the model has a fixed size. Each feature is displayed as its most frequent term.
    """
    documents = corpus.stored.term_lists()
    if documents.isEmpty():
        return documents.select(
            corpus.key, F.inline(F.lit(None).cast(_TOPIC_SHARES_TYPE))
        )

    def hash_term(term: Column) -> Column:
        return F.pmod(F.xxhash64(term), F.lit(n_features)).cast("int")

    bag = F.sort_array(F.transform("terms", hash_term)).alias("bag")
    documents = materialize(documents.select(corpus.key, bag))
    vocabulary_df = materialize(
        corpus.stored.frequencies()
        .groupBy(hash_term(F.col("term")).alias("feature"))
        .agg(
            F.max_by("term", F.struct("corpus_freq", "term")).alias("term"),
            F.sum("corpus_freq").alias("total"),
        )
    )
    ranked_df = vocabulary_df.orderBy(F.desc("total"), F.col("feature").cast("string"))
    features = ranked_df.select("feature").toArrow()["feature"].to_numpy()
    model = TopicModel.fit(documents, features, k, iterations, seed)

    top_features = model.leading_features(terms_shown)
    feature_to_term = dict(
        vocabulary_df.filter(F.col("feature").isin(sum(top_features, [])))
        .drop("total")
        .collect()
    )
    top_terms = F.lit(
        [[feature_to_term[feature] for feature in topic] for topic in top_features]
    )
    shares_df = documents.select(
        corpus.key, F.posexplode(model.shares("bag")).alias("topic", "share")
    )
    return shares_df.withColumn("leading_terms", top_terms[F.col("topic")])
