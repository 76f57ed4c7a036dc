"""Term-level corpus reports: top terms, search, feature selection and matrix sizes."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from foliomill.functions.columns import deterministic_sum, sum_or_zero
from foliomill.functions.text import is_term, terms, words
from foliomill.operators.corpus import Corpus
from foliomill.operators.joins import TermLookup
from foliomill.operators.normalizing import Normalizer
from foliomill.operators.ordering import top_k_per_group
from foliomill.operators.partitioning import repartition_if_small
from foliomill.operators.vectors import tfidf_vectors
from foliomill.workspace import materialize

# Weights are rounded to this precision for ranking, so that floating-point error never breaks ties.
RANKING_DECIMALS = 9

# The frequent-terms sketches are merged in this many groups before their estimates are summed.
SKETCH_GROUPS = 256


def get_top_terms(corpus: Corpus, k: int = 5) -> DataFrame:
    """Return key, ``term_rank``, ``term`` and TF-IDF ``value`` of each document's top ``k`` terms."""
    order_by = [F.round("value", RANKING_DECIMALS).desc(), "term"]
    ranked = top_k_per_group(
        tfidf_vectors(corpus), [corpus.key], order_by, k, "term_rank"
    )
    return ranked.select(corpus.key, "term_rank", "term", "value")


def search(records: DataFrame, queries: Sequence[str], k: int = 20) -> DataFrame:
    """Return the top ``k`` URLs for each query, each represented by its highest-scoring record.

    A record's ``score`` is the sum of its TF-IDF values for the query terms. Only records that
    contain a query term are vectorized, but the IDF weights are computed over all records.
    """
    query_terms = (
        records.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.array_distinct(F.lit(list(queries)))).alias("search"))
        .select("search", F.explode(F.array_distinct(words("search"))).alias("term"))
    )
    corpus = Corpus(records, "record_id").stored
    matching = corpus.containing([row.term for row in query_terms.collect()])
    scores = (
        tfidf_vectors(matching, weighed_by=corpus)
        .join(F.broadcast(query_terms), "term")
        .groupBy("search", "record_id")
        .agg(deterministic_sum(F.col("value")).alias("score"))
    )
    sort_key = F.struct(-F.round("score", RANKING_DECIMALS), "record_id")
    best_per_url = (
        scores.join(records.select("record_id", "pdf_url").dropna(), "record_id")
        .groupBy("search", "pdf_url")
        .agg(F.min_by(F.struct("record_id", "score"), sort_key).alias("best"))
        .select("search", "pdf_url", "best.*")
    )
    hits = top_k_per_group(best_per_url, ["search"], [sort_key], k, "hit_rank")
    return hits.select("search", "hit_rank", "pdf_url", "record_id", "score")


def score_terms_chi_square(documents: DataFrame, key: str, label_col: str) -> DataFrame:
    """Compute the chi-square statistic of each term against the boolean ``label_col``.

    Returns ``term``, ``true_docs``, ``false_docs``, ``chi_square`` and ``favors_true``.
    """
    labelled = documents.filter(F.isnotnull(label_col) & F.isnotnull("text"))
    class_counts = [
        F.count_if(label_col).alias("true_docs"),
        F.count_if(~F.col(label_col)).alias("false_docs"),
    ]
    n_true, n_false = labelled.agg(*class_counts).first()
    doc_freq = F.col("true_docs") + F.col("false_docs")
    # The determinant of the term's 2x2 contingency table, in exact arithmetic.
    determinant = (
        F.col("true_docs").cast("decimal(38,0)") * n_false
        - F.col("false_docs").cast("decimal(38,0)") * n_true
    )
    marginal_product = (
        float(n_true * n_false) * doc_freq * (n_true + n_false - doc_freq)
    )
    return (
        repartition_if_small(labelled, key)
        .select(label_col, F.explode(F.array_distinct(terms("text"))).alias("term"))
        .groupBy("term")
        .agg(*class_counts)
        .withColumn(
            "chi_square",
            F.try_divide((n_true + n_false) * F.pow(determinant, 2), marginal_product),
        )
        .withColumn("favors_true", determinant > 0)
    )


def estimate_frequent_terms(corpus: Corpus, min_share: float = 0.0015) -> DataFrame:
    """Return the terms estimated to make up at least ``min_share`` of all occurrences.

    Tasks keep fixed-size sketches, so the vocabulary is never shuffled. The error of each
    ``approx_count`` is less than ``total_terms * min_share / 4``, and ``total_terms`` is exact.
    """
    n_top_terms = round(6 / min_share)
    top_terms = F.call_function(
        "approx_top_k", F.col("term"), F.lit(n_top_terms), F.lit(8 * n_top_terms)
    )
    sketches = materialize(
        corpus.tokens()
        .select(F.explode(F.filter("tokens", is_term)).alias("term"))
        .groupBy((F.spark_partition_id() % SKETCH_GROUPS).alias("sketch"))
        .agg(top_terms.alias("top"), F.count("*").alias("n_terms"))
    )
    total_terms = sketches.agg(sum_or_zero("n_terms")).first()[0]
    return (
        sketches.select(F.inline("top"))
        .groupBy(F.col("item").alias("term"))
        .agg(F.sum("count").alias("approx_count"))
        .filter(F.col("approx_count") >= min_share * total_terms)
        .withColumn("total_terms", F.lit(total_terms).cast("long"))
    )


def compute_matrix_sizes(
    corpus: Corpus, normalizers: Mapping[str, Normalizer], stop_words: DataFrame
) -> DataFrame:
    """Compute the document-term matrix size for each normalizer, with and without stop words.

    Returns ``normalizer``, ``stop_words_removed``, ``n_tokens``, ``n_terms`` and ``n_cells``. One
    lookup table maps each word to its term in every variant, so the texts are scanned only twice.
    """
    variants = {
        f"term_{i}": variant
        for i, variant in enumerate(product(normalizers, (False, True)))
    }
    stop_word_filter = Normalizer(stop_words=stop_words)
    word_table = corpus.stored.word_frequencies()
    for column, (name, remove_stop_words) in variants.items():
        if remove_stop_words:
            word_table = stop_word_filter.blank_stop_words(word_table, "token")
        else:
            word_table = normalizers[name].word_table(word_table)
        word_table = word_table.withColumn(
            column, F.when(is_term("token"), F.col("token"))
        )
    word_table = materialize(word_table.drop("token"))

    n_cells = _count_nonzero_cells(corpus.stored, word_table, list(variants))
    variant_stats = [
        F.struct(
            F.lit(name).alias("normalizer"),
            F.lit(remove_stop_words).alias("stop_words_removed"),
            sum_or_zero(F.when(F.isnotnull(column), F.col("word_freq"))).alias(
                "n_tokens"
            ),
            F.count_distinct(column).alias("n_terms"),
            F.lit(n_cells[column]).cast("long").alias("n_cells"),
        )
        for column, (name, remove_stop_words) in variants.items()
    ]
    return word_table.agg(F.array(*variant_stats).alias("rows")).select(
        F.inline("rows")
    )


def _count_nonzero_cells(
    corpus: Corpus, word_table: DataFrame, columns: Sequence[str]
) -> Row:
    """Count the distinct (document, term) pairs for each term column of ``word_table``."""
    # Within one document, 64-bit hash collisions are negligible, so hashes can replace the terms.
    term_hashes = [
        F.when(F.isnotnull(column), F.xxhash64(column)).alias(column)
        for column in columns
    ]
    lookup = TermLookup(
        word_table.select("word", "word_freq", *term_hashes), "word", "word_freq"
    )
    distinct_words = corpus.by_document(corpus.texts).select(
        corpus.key, F.explode(F.array_distinct(corpus.words())).alias("word")
    )
    return (
        corpus.look_up(distinct_words, lookup)
        .groupBy(corpus.key)
        .agg(*(F.size(F.collect_set(column)).alias(column) for column in columns))
        .agg(*(sum_or_zero(column).alias(column) for column in columns))
        .first()
    )
