"""Document vectors in long format: one row per document and feature, with no vocabulary limit."""

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foliomill.functions.columns import unique_column_name
from foliomill.functions.text import alphanumeric_runs, is_term
from foliomill.operators.corpus import Corpus
from foliomill.operators.joins import TermLookup
from foliomill.operators.normalizing import Normalizer
from foliomill.operators.ordering import add_row_numbers
from foliomill.workspace import materialize

HASH_BUCKETS = 2**20
ROW_ID = "row_id"


def idf(n_documents: Column, doc_freq: Column) -> Column:
    """Compute the smoothed inverse document frequency. A term in every document has weight 1."""
    return F.log((1 + n_documents) / (1 + doc_freq)) + 1


def l2_normalize(weight: Column, key: str) -> Column:
    """Scale ``weight`` so that its squares sum to 1 over the rows of each document."""
    return F.try_divide(
        weight, F.sqrt(F.sum(weight * weight).over(Window.partitionBy(key)))
    )


class Vocabulary:
    """A fitted feature space: ``term``, ``term_id``, ``doc_freq``, ``corpus_freq`` and ``idf``."""

    SCHEMA = (
        "term string, term_id bigint, doc_freq bigint, corpus_freq bigint, idf double"
    )

    def __init__(self, table: DataFrame):
        self.table = table

    @classmethod
    def fit(cls, corpus: Corpus) -> "Vocabulary":
        """Build a vocabulary of all terms in the corpus, indexed from 0 in code point order."""
        return cls(add_row_numbers(_get_terms_with_idf(corpus), ["term"], "term_id"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Vocabulary":
        return cls(spark.read.schema(cls.SCHEMA).parquet(folder))

    def save(self, folder: str) -> None:
        self.table.write.parquet(folder)

    def counts(self, corpus: Corpus) -> DataFrame:
        """Return the key, ``term``, ``term_id`` and count ``value`` of in-vocabulary terms."""
        term_counts = self._cells(corpus)
        return term_counts.select(
            corpus.key, "term", "term_id", F.col("occurrences").alias("value")
        )

    def tfidf(self, corpus: Corpus) -> DataFrame:
        """Return the key, ``term``, ``term_id`` and L2-normalized TF-IDF ``value``.

        Out-of-vocabulary terms are dropped.
        """
        return self._cells(corpus).select(
            corpus.key, "term", "term_id", _tfidf(corpus.key)
        )

    def _cells(self, corpus: Corpus) -> DataFrame:
        return corpus.look_up(
            corpus.counts(), TermLookup(self.table, "term", "doc_freq")
        )


def count_vectors(corpus: Corpus) -> DataFrame:
    """Return the key, ``term``, ``term_id`` and the term count as ``value``."""
    return Vocabulary.fit(corpus.stored).counts(corpus.stored)


def tfidf_vectors(corpus: Corpus, weighed_by: Corpus | None = None) -> DataFrame:
    """Return the key, ``term``, ``occurrences``, ``doc_freq`` and L2-normalized TF-IDF ``value``.

    IDF weights are fitted on ``weighed_by`` if given, otherwise on ``corpus``.
    """
    if weighed_by is None:
        corpus = weighed_by = corpus.stored
    idf_weights = materialize(_get_terms_with_idf(weighed_by).drop("corpus_freq"))
    term_counts = corpus.look_up(
        corpus.counts(), TermLookup(idf_weights, "term", "doc_freq")
    )
    return term_counts.select(
        corpus.key, "term", "occurrences", "doc_freq", _tfidf(corpus.key)
    )


def hashed_vectors(corpus: Corpus) -> DataFrame:
    """Return the key, ``bucket`` and L2-normalized ``value``, independently for each document."""
    bucket_totals = hash_counts(
        corpus.occurrences().withColumn("occurrences", F.lit(1))
    )
    value = l2_normalize(F.col("total"), corpus.key).alias("value")
    return bucket_totals.select(corpus.key, "bucket", value)


def hash_counts(counts: DataFrame, n_buckets: int = HASH_BUCKETS) -> DataFrame:
    """Hash each ``term`` to a ``bucket`` and sum ``occurrences`` into a signed, non-zero ``total``.

    Both the bucket and the sign come from the first 32 bits of the term's MD5.
    """
    key_columns = counts.drop("term", "occurrences").columns
    term_hash = F.conv(F.substring(F.md5("term"), 1, 8), 16, 10).cast("long")
    signed_count = F.when(F.col("code") < 2**31, F.col("occurrences")).otherwise(
        -F.col("occurrences")
    )
    return (
        counts.withColumn("code", term_hash)
        .groupBy(*key_columns, (F.col("code") % n_buckets).cast("int").alias("bucket"))
        .agg(F.sum(signed_count).cast("double").alias("total"))
        .filter(F.col("total") != 0)
    )


def legacy_vectors(corpus: Corpus) -> DataFrame:
    """Return the key, ``term``, ``occurrences`` and TF-IDF ``value`` that legacy models expect.

    The vocabulary is fitted on the normalized words, treating each occurrence as a document. The
    counts come from the raw text, where ``tax-form`` is tokenized as ``tax`` and ``form``.
    """
    word_table = materialize(corpus.normalizer.word_table(corpus.word_frequencies()))
    token_counts = (
        word_table.dropna()
        .groupBy("token")
        .agg(F.sum("word_freq").alias("corpus_freq"))
    )
    n_tokens = token_counts.agg(F.sum("corpus_freq")).scalar()
    idf_weights = token_counts.filter(is_term("token")).withColumn(
        "idf", idf(n_tokens, F.col("corpus_freq"))
    )
    vocabulary = materialize(idf_weights.withColumnRenamed("token", "term"))
    lookup = TermLookup(vocabulary, "term", "corpus_freq")
    raw_corpus = Corpus(corpus.texts, corpus.key, split=alphanumeric_runs)
    term_counts = raw_corpus.look_up(raw_corpus.counts(), lookup)
    return term_counts.select(corpus.key, "term", "occurrences", _tfidf(corpus.key))


VECTORIZERS = {
    "counter": count_vectors,
    "tfid": tfidf_vectors,
    "tfidf": tfidf_vectors,
    "hash": hashed_vectors,
}


def vectorize(
    documents: DataFrame,
    key: str | Sequence[str] | None = None,
    text: str = "text",
    method: str = "counter",
    stop_words: DataFrame | Iterable[str] | None = None,
    stemmer: Any = None,
    lemmatizer: Any = None,
) -> DataFrame:
    """Apply a :class:`Normalizer` to a text column and vectorize it with one of ``VECTORIZERS``.

    If ``key`` is a single column name, its values must be unique. If it is a list of names, or
    None for all columns except the text, each row is treated as a separate document, and the
    output includes those columns and a generated ``row_id``. If one of them is already named
    ``row_id``, it is preserved and the generated column is named ``row_id_``.
    """
    if method not in VECTORIZERS:
        raise ValueError(f"unknown method {method!r}; choose from {list(VECTORIZERS)}")
    normalizer = Normalizer(stemmer, lemmatizer, stop_words)
    if isinstance(key, str):
        return VECTORIZERS[method](Corpus(documents, key, text, normalizer))
    indexed_df, row_id = _with_row_ids(documents, key, text)
    features = VECTORIZERS[method](Corpus(indexed_df, row_id, text, normalizer))
    return indexed_df.drop(text).hint("merge").join(features, row_id)


def tfidf_matrix(
    documents: DataFrame,
    terms: Sequence[str] = (),
    key: Sequence[str] | None = None,
    text: str = "text",
    normalizer: Normalizer = Normalizer(),
) -> DataFrame:
    """Return one row of TF-IDF features for each row of ``documents``, including duplicates.

    The output has the ``key`` columns (by default, all except the text), the sparse vector as
    ascending ``term_ids`` and their ``weights``, and a zero-filled column for each of ``terms``.
    """
    indexed_df, row_id = _with_row_ids(documents, key, text)
    keys_df = indexed_df.drop(text)
    terms = list(dict.fromkeys(terms))
    if collisions := {
        name.lower() for name in (*keys_df.columns, "weights")
    }.intersection(terms):
        raise ValueError(f"the terms {sorted(collisions)} would hide other columns")
    corpus = Corpus(indexed_df, row_id, text, normalizer).stored
    vector = F.sort_array(F.collect_list(F.struct("term_id", "value")))
    selected_entries = F.collect_list(
        F.when(F.col("term").isin(terms), F.struct("term", "value"))
    )
    vectors_df = (
        Vocabulary.fit(corpus)
        .tfidf(corpus)
        .groupBy(row_id)
        .agg(
            vector.alias("_vector"),
            F.map_from_entries(selected_entries).alias("_chosen"),
        )
    )
    return keys_df.join(vectors_df.hint("merge"), row_id, "left").select(
        *keys_df.drop(row_id).columns,
        F.coalesce("_vector.term_id", F.array()).alias("term_ids"),
        F.coalesce("_vector.value", F.array()).alias("weights"),
        *(F.coalesce(F.col("_chosen")[term], F.lit(0.0)).alias(term) for term in terms),
    )


def to_sparse_rows(
    corpus: Corpus, features: DataFrame, index: str = "term_id"
) -> DataFrame:
    """Collect long-format ``features`` into ascending ``indices`` and ``values`` per document.

    Documents with no features get empty arrays, so that the matrix has a row for every document.
    """
    sorted_entries = F.sort_array(F.collect_list(F.struct(index, "value")))
    vectors_df = features.groupBy(corpus.key).agg(sorted_entries.alias("cells"))
    joined_df = corpus.texts.select(corpus.key).join(
        vectors_df.hint("merge"), corpus.key, "left"
    )
    return joined_df.select(
        corpus.key,
        F.coalesce(F.col("cells")[index], F.array()).alias("indices"),
        F.coalesce("cells.value", F.array()).alias("values"),
    )


def to_dense_counts(corpus: Corpus, terms: Sequence[str]) -> DataFrame:
    """Return one row per document, with a zero-filled count column for each of ``terms``."""
    terms = list(dict.fromkeys(terms))
    if corpus.key.lower() in terms:
        raise ValueError(f"the term {corpus.key!r} would hide the key column")
    matching_tokens = F.filter(
        "tokens", lambda token: token.isin(terms) & is_term(token)
    )
    matches_df = corpus.tokens().select(
        corpus.key, F.coalesce(matching_tokens, F.array()).alias("_found")
    )
    counts = [
        F.size("_found") - F.size(F.array_remove("_found", term)) for term in terms
    ]
    return matches_df.select(
        corpus.key, *(n.cast("long").alias(t) for n, t in zip(counts, terms))
    )


def _with_row_ids(
    documents: DataFrame, key: Sequence[str] | None, text: str
) -> tuple[DataFrame, str]:
    """Add a unique row ID column, and return the DataFrame and the column's name.

    The result is materialized because recomputing it could assign different IDs.
    """
    selected_df = documents if key is None else documents.select(*key, text)
    row_id = unique_column_name(selected_df, ROW_ID)
    return (
        materialize(selected_df.withColumn(row_id, F.monotonically_increasing_id())),
        row_id,
    )


def _get_terms_with_idf(corpus: Corpus) -> DataFrame:
    return corpus.frequencies().withColumn("idf", idf(corpus.size(), F.col("doc_freq")))


def _tfidf(key: str) -> Column:
    return l2_normalize(F.col("occurrences") * F.col("idf"), key).alias("value")
