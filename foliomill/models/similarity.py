"""Nearest-neighbour search over known documents by TF-IDF cosine similarity, without a cross join.

1. Identical texts are deduplicated, and a text identical to a known one skips the search.
2. Weighted MinHash LSH generates candidate pairs. Two revisions of a text share a band about
   95% of the time at cosine 0.7, and almost always at 0.8.
3. Near-duplicates of one template create hot bands, where a query is compared with only a few
   representatives. If a better match could matter, the members are split by composite bands of
   twice, four times and so on the length. Candidates that share far fewer bands with the query
   than others do are pruned.

This search is approximate, and the cost per query does not grow with the size of a hot band. The
exact search also compares every known document that prefix filtering cannot rule out as a better
match. It has full recall, but in a cluster of equally good matches it compares all of them.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomill.operators.corpus import Corpus
from foliomill.operators.joins import SkewedRows
from foliomill.operators.ordering import top_k_per_group, latest_per_key
from foliomill.operators.partitioning import partition_by
from foliomill.operators.vectors import tfidf_vectors
from foliomill.workspace import materialize

NUM_BANDS = 64
HASHES_PER_BAND = 5
# A band shared by more known documents than this is hot, and only its representatives are indexed.
CROWD = 32
HOT_BAND_REPRESENTATIVES = 2
# Bounds are relaxed by this much so that floating-point error cannot prune a valid match.
_FLOAT_EPSILON = 1e-9


def find_nearest_known(
    documents: DataFrame,
    key: str,
    threshold: float = 0.7,
    tolerance: float = 0.05,
    exact: bool = False,
) -> DataFrame:
    """Match query documents to a known document with a similarity of at least ``threshold``.

    ``documents`` has ``key``, ``text`` and ``known``: true for a known document, false for a query,
    and null for one that only contributes to the term weights. Returns ``key``, ``known_key`` and
    their exact ``similarity``. A match within ``tolerance`` of 1 stops the search early.
    With ``exact``, every query that has a match gets its best one.
    """
    digests_df = materialize(
        documents.dropna(subset=["known", "text"]).select(
            F.col(key).alias("id"),
            "known",
            F.unhex(F.sha2("text", 256)).alias("digest"),
        )
    )
    min_known_id = F.min(F.when(F.col("known"), F.col("id")))
    deduplicated_df = materialize(
        digests_df.groupBy("digest").agg(
            F.coalesce(min_known_id, F.min("id")).alias("id"),
            F.bool_or("known").alias("known"),
        )
    )
    vectors = materialize(_build_vectors(documents, key, deduplicated_df))
    matches = _find_approx_matches(vectors, threshold, tolerance)
    if exact:
        matches = _refine_to_exact_matches(materialize(matches), vectors, threshold)
    self_matches = vectors.filter("known").select(
        "id", F.col("id").alias("known_key"), F.lit(1.0)
    )
    digest_matches = (
        matches.union(self_matches)
        .join(deduplicated_df, "id")
        .select("digest", "known_key", "similarity")
    )
    query_digests_df = digests_df.filter(~F.col("known")).select(
        F.col("id").alias(key), "digest"
    )
    return (
        SkewedRows(query_digests_df, "digest", [key])
        .join(digest_matches)
        .drop("digest")
    )


def _build_vectors(
    documents: DataFrame, key: str, deduplicated_df: DataFrame
) -> DataFrame:
    """Build one sparse vector per distinct text, with ``codes`` and ``values`` rarest term first.

    ``typicality`` is high for a text that consists mostly of terms with a high document frequency.
    """
    unique_texts_df = documents.select(F.col(key).alias("id"), "text").join(
        deduplicated_df, "id", "left_semi"
    )
    tfidf_df = tfidf_vectors(
        Corpus(unique_texts_df, "id"), weighed_by=Corpus(documents, key)
    )
    sorted_terms = F.sort_array(
        F.collect_list(F.struct("doc_freq", F.xxhash64("term").alias("code"), "value"))
    )
    vectors = tfidf_df.groupBy("id").agg(
        sorted_terms["code"].alias("codes"),
        sorted_terms["value"].alias("values"),
        F.sum(F.col("value") ** 2 * F.log("doc_freq")).alias("typicality"),
    )
    with_bands_df = vectors.withColumn("bands", _lsh_bands("codes", "values"))
    return with_bands_df.join(deduplicated_df.select("id", "known"), "id", "left")


def _find_approx_matches(
    vectors: DataFrame, threshold: float, tolerance: float
) -> DataFrame:
    queries = vectors.filter(~F.col("known"))
    known = vectors.filter("known").withColumnRenamed("id", "known_key")
    band_members = _explode_band_members(known, F.col("bands"))
    index = materialize(_build_band_index(band_members))
    first_pass_pairs = materialize(
        _compare(_find_candidate_pairs(queries, F.col("bands"), index), queries, known)
    )
    unresolved_queries = (
        first_pass_pairs.groupBy("id")
        .agg(F.bool_or("crowded").alias("crowded"), F.max("similarity").alias("best"))
        .filter(F.col("crowded") & (F.col("best") + tolerance < 1))
    )
    hot_band_members = SkewedRows(band_members, "band", ["known_key"]).join(
        index.filter("crowded"), "left_semi"
    )
    hot_band_vectors = known.join(
        hot_band_members.select("known_key").distinct(), "known_key", "left_semi"
    )
    second_pass_pairs = _find_candidate_pairs(
        materialize(
            queries.select("id", "bands").join(unresolved_queries, "id", "left_semi")
        ),
        _composite_bands(),
        _build_band_index(_explode_band_members(hot_band_vectors, _composite_bands())),
    ).join(first_pass_pairs, ["id", "known_key"], "left_anti")
    scored_pairs = first_pass_pairs.unionByName(
        _compare(second_pass_pairs, queries, known)
    )
    similar_pairs = scored_pairs.filter(F.col("similarity") >= threshold).drop(
        "crowded"
    )
    return latest_per_key(similar_pairs, "id", ["similarity", "known_key"])


def _refine_to_exact_matches(
    matches: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Refine ``matches`` to the exact best match per query, including queries not yet matched.

    Prefix filtering uses the bound that cosine similarity is at most the product of the two
    vectors' suffix norms, starting at their rarest shared term.
    """
    queries = vectors.filter(~F.col("known"))
    known = vectors.filter("known").withColumnRenamed("id", "known_key")
    min_similarity = F.coalesce("similarity", F.lit(threshold)) - _FLOAT_EPSILON
    queries_with_best = queries.join(matches.select("id", "similarity"), "id", "left")
    query_prefixes = _terms_with_suffix_norms(
        queries_with_best, "id", min_similarity.alias("to_beat")
    ).filter("rest >= to_beat")
    known_prefixes = _terms_with_suffix_norms(known, "known_key").filter(
        F.col("rest") >= threshold - _FLOAT_EPSILON
    )
    candidate_pairs = (
        SkewedRows(materialize(query_prefixes), "code", ["id"])
        .join(known_prefixes.withColumnRenamed("rest", "known_rest").hint("merge"))
        .filter("rest * known_rest >= to_beat")
        .select("id", "known_key")
        .distinct()
    )
    similar_pairs = _compare(candidate_pairs, queries, known).filter(
        F.col("similarity") >= threshold
    )
    return latest_per_key(
        matches.unionByName(similar_pairs), "id", ["similarity", "known_key"]
    )


def _terms_with_suffix_norms(
    vectors: DataFrame, key: str, *extra_cols: Column
) -> DataFrame:
    """Explode vectors into each term's ``code`` and ``rest``, the L2 norm from that term onward."""
    terms_df = vectors.select(
        key, *extra_cols, F.posexplode(F.arrays_zip("codes", "values"))
    )
    suffix_window = Window.partitionBy(key).orderBy(F.desc("pos"))
    suffix_norm = F.sqrt(F.sum(F.col("col.values") ** 2).over(suffix_window))
    return terms_df.withColumns({"code": F.col("col.codes"), "rest": suffix_norm}).drop(
        "pos", "col"
    )


def _explode_band_members(known: DataFrame, bands: Column) -> DataFrame:
    return known.select("known_key", "typicality", F.explode(bands).alias("band"))


def _build_band_index(band_members: DataFrame) -> DataFrame:
    """Index the known documents by band, keeping only the representatives of hot bands."""
    typicality_order = [F.desc("typicality"), "known_key"]
    return (
        top_k_per_group(band_members, ["band"], typicality_order, CROWD + 1, "rank")
        .withColumn("crowded", F.max("rank").over(Window.partitionBy("band")) > CROWD)
        .filter(~F.col("crowded") | (F.col("rank") <= HOT_BAND_REPRESENTATIVES))
        .select("band", "known_key", "crowded")
    )


def _find_candidate_pairs(
    queries: DataFrame, bands: Column, index: DataFrame
) -> DataFrame:
    """Return the pairs that share a band, flagged ``crowded`` if any shared band is hot.

    Many near-duplicates share a rare band by chance, and their number grows with the cluster. So
    if a query hits a hot band, each candidate must be a representative or share at least half as
    many rare bands as the candidate that shares the most.
    """
    is_hot = F.col("crowded")
    n_rare = F.col("n_rare")
    query_window = Window.partitionBy("id")
    has_enough_overlap = ~F.max(is_hot).over(query_window) | (
        2 * n_rare >= F.max(n_rare).over(query_window)
    )
    return (
        SkewedRows(queries.select("id", F.explode(bands).alias("band")), "band", ["id"])
        .join(index.hint("merge"))
        .groupBy("id", "known_key")
        .agg(F.count_if(~is_hot).alias("n_rare"), F.bool_or(is_hot).alias("crowded"))
        .withColumn("worth_comparing", is_hot | has_enough_overlap)
        .filter("worth_comparing")
        .select("id", "known_key", "crowded")
    )


def _composite_bands() -> Column:
    """Hash consecutive bands in groups of two, four and so on, up to one group of all bands."""

    def hash_band_groups(group_size: int) -> Column:
        starts = F.sequence(F.lit(1), F.lit(NUM_BANDS), F.lit(group_size))
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice("bands", start, group_size))
        )

    return F.concat(
        *(hash_band_groups(1 << level) for level in range(1, NUM_BANDS.bit_length()))
    )


def _compare(pairs: DataFrame, queries: DataFrame, known: DataFrame) -> DataFrame:
    """Add the exact cosine ``similarity`` to pairs of ``id`` and ``known_key``."""

    @F.arrow_udf("double")
    def dot_products(
        codes: pa.Array, values: pa.Array, known_vectors: pa.Array
    ) -> pa.Array:
        rows, term_keys = _hash_row_terms(codes)
        match_indices = pc.index_in(
            term_keys, _hash_row_terms(known_vectors.field("codes"))[1]
        )
        known_values = (
            known_vectors.field("values").flatten().take(match_indices).fill_null(0.0)
        )
        return pa.array(
            np.bincount(rows, pc.multiply(values.flatten(), known_values), len(codes))
        )

    known_vector = F.struct("codes", "values").alias("other")
    cosine = dot_products.asNondeterministic()("codes", "values", "other")
    return (
        SkewedRows(materialize(pairs), "known_key", ["id"])
        .join(known.select("known_key", known_vector))
        .transform(partition_by, "id")
        .join(queries.select("id", "codes", "values"), "id")
        .select(*pairs.columns, cosine.alias("similarity"))
    )


def _hash_row_terms(codes: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the row index and a (row, term) hash for each term in a batch of vectors."""
    rows = np.repeat(np.arange(len(codes)), codes.value_lengths())
    return rows, pa.array(codes.flatten().to_numpy() + rows)


def _lsh_bands(codes_col: str, values_col: str) -> Column:
    @F.arrow_udf("array<bigint>")
    def minhash_bands(codes: pa.Array, values: pa.Array) -> pa.Array:
        salts = np.random.default_rng(0).integers(
            2**64, size=NUM_BANDS * HASHES_PER_BAND, dtype="u8"
        )
        bands = [
            _compute_band_hashes(salts | 1, *vector) for vector in zip(codes, values)
        ]
        return pa.array(bands, pa.list_(pa.int64()))

    return minhash_bands.asNondeterministic()(codes_col, values_col)


def _compute_band_hashes(
    salts: np.ndarray, codes: pa.ListScalar, values: pa.ListScalar
) -> np.ndarray:
    """Sample terms with probability proportional to their squared values, and hash them per band.

    For a given salt, a term gets the same random value in every document (Moulton and Jiang,
    "Maximally consistent sampling and the Jaccard index of probability distributions", 2018).
    """
    codes = codes.values.to_numpy().view("u8")
    uniform_hashes = (
        (np.outer(salts, codes) >> np.uint64(40)).astype("f4") + 0.5
    ) / 2**24
    sampled_codes = codes[
        (np.log(uniform_hashes) / values.values.to_numpy().astype("f4") ** 2).argmax(
            axis=1
        )
    ]
    return (
        (sampled_codes * salts)
        .reshape(NUM_BANDS, HASHES_PER_BAND)
        .sum(axis=1)
        .view("i8")
    )
