"""Near-duplicate clustering with MinHash LSH, verified against the full shingle sets.

Documents whose signatures match on a band share a bucket. Any two similar members of a bucket end
up in the same connected component, without expanding the bucket into all of its pairs:

1. Documents with identical shingle sets are deduplicated to the one with the minimum id.
2. Each member is compared with the minimum-id member of its bucket. This resolves a bucket of
   near-duplicates in linear time, regardless of its size.
3. Only buckets that still span several components remain unresolved. While it keeps reducing the
   work, their members are compared with a pivot sampled from the bucket's largest component. This
   resolves templated documents, where each is similar to only a few of the others.
4. In small unresolved buckets, members of different components are compared pairwise. Members of
   oversized buckets, typically pages that share boilerplate, are re-bucketed by prefix filtering:
   two similar sets must share one of their rarest shingles (Xiao et al., "Efficient similarity
   joins for near duplicate detection", 2008).

Texts are fetched only for candidate pairs that a small bit sketch cannot rule out. Each shingle
flips one bit of the sketch, so the Hamming distance between two sketches is a lower bound on the
number of differing shingles. Joins carry sort-merge hints because near-duplicates compress so well
that Spark would otherwise broadcast them.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import count

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from foliomill.functions.columns import array_sum
from foliomill.llm.batches import map_slices, stack_keyed_tables
from foliomill.llm.groups import select_hot_groups, skew_join_groups
from foliomill.llm.shingles import mix64, hash_shingles, shingle_set
from foliomill.llm.tables import select_unique_texts
from foliomill.operators.components import add_edges, connected_components
from foliomill.operators.joins import SkewedRows, prefilter_by_keys
from foliomill.workspace import materialize, scratch_scope

CROWD = 24
# Pivot passes continue only while unresolved buckets have more pairs per member than this.
MAX_PAIRS_PER_MEMBER = 4
PAIRS_PER_SLICE = 100
SKETCH_BITS = 512

_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest binary, buckets array<long>, sketch array<long>"


@dataclass(frozen=True)
class JaccardSimilarity:
    """Texts are similar if their shingle sets have a Jaccard index of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive and percent between 1 and 100"
            )

    def holds(self, a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(a) + len(b) - overlap
        )

    def within_reach(
        self, max_overlap: Column, size_a: Column, size_b: Column
    ) -> Column:
        """Check if sets of these sizes can be similar sharing at most ``max_overlap`` shingles."""
        return (100 + self.percent) * max_overlap >= self.percent * (size_a + size_b)


def group_by_similarity(
    docs: DataFrame,
    signature: Callable[[np.ndarray], np.ndarray],
    band_rows: int,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Cluster similar documents, returning ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the minimum document id in the connected component. ``signature`` maps a
    document's shingle hashes to its signature, which is split into bands of ``band_rows``
    coordinates.
    """
    texts = select_unique_texts(docs)
    compute_signatures = partial(
        _compute_signatures, signature, band_rows, similarity.shingle_words
    )
    with scratch_scope(docs.sparkSession) as persist_result:
        signatures = materialize(
            map_slices(texts, compute_signatures, _SIGNATURE_SCHEMA)
        )
        non_empty_docs = signatures.filter(F.col("n_shingles") > 0)
        distinct_sets = materialize(
            _min_doc_id_by_key(non_empty_docs, "digest", "node")
        )
        canonical_ids = distinct_sets.select(F.col("node").alias("doc_id"))
        canonical_docs = non_empty_docs.join(
            canonical_ids.hint("merge"), "doc_id", "left_semi"
        )
        components = _link_components(
            _find_shared_buckets(canonical_docs), texts, signatures, similarity
        )

        labelled_sets = materialize(
            _with_component(
                distinct_sets.withColumnRenamed("node", "doc_id"), components
            )
        )
        component_ids = materialize(
            _min_doc_id_by_key(labelled_sets, "component", "component_id")
        )
        digest_components = skew_join_groups(
            labelled_sets.withColumnRenamed("n_rows", "n_copies"),
            component_ids,
            "component",
        )
        digest_components = materialize(
            digest_components.select(
                "digest", "component_id", F.col("n_copies").alias("n_rows")
            )
        )
        empty_docs = signatures.filter(F.col("n_shingles") == 0).withColumn(
            "component_id", F.col("doc_id")
        )
        columns = ("doc_id", "n_shingles", "component_id")
        clustered_docs = skew_join_groups(
            non_empty_docs, digest_components, "digest"
        ).select(*columns)
        return persist_result(clustered_docs.union(empty_docs.select(*columns)))


def _compute_signatures(
    signature: Callable, band_rows: int, width: int, doc_ids: list, texts: list
) -> tuple:
    shingle_sets = [hash_shingles(text, width) for text in texts]
    signatures = np.array([signature(hashes) for hashes in shingle_sets], np.uint64)
    position_salts = np.arange(signatures.shape[1], dtype=np.uint64) << 32
    buckets = (
        mix64(signatures + position_salts)
        .reshape(len(shingle_sets), -1, band_rows)
        .sum(axis=2)
    )
    digests = [xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets]
    return (
        doc_ids,
        [*map(len, shingle_sets)],
        digests,
        [*buckets.view(np.int64)],
        [*map(_compute_sketch, shingle_sets)],
    )


def _compute_sketch(hashes: np.ndarray) -> np.ndarray:
    flip_counts = np.bincount(
        (hashes % SKETCH_BITS).view(np.int64), minlength=SKETCH_BITS
    )
    return np.packbits(flip_counts & 1).view(np.int64)


def _min_doc_id_by_key(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.min("doc_id").alias(name), F.count("*").alias("n_rows")
    )


def _find_shared_buckets(signed: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with the bucket's minimum id as ``first``."""
    members = signed.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        _min_doc_id_by_key(members, "bucket", "first").filter(F.col("n_rows") > 1)
    )
    members = prefilter_by_keys(members, shared_buckets, "bucket")
    return materialize(
        skew_join_groups(members, shared_buckets, "bucket").drop("n_rows")
    )


def _link_components(
    members: DataFrame,
    texts: DataFrame,
    signed: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Return ``node`` and ``component`` for each document with at least one verified edge."""
    texts = materialize(prefilter_by_keys(texts, members, "doc_id"))
    verify_pairs = partial(_verify_candidate_pairs, texts, signed, similarity)
    initial_pairs = members.filter(F.col("doc_id") != F.col("first")).select(
        "first", "doc_id"
    )
    components = connected_components(verify_pairs(initial_pairs))

    bucket_members = members.select(
        "bucket", "doc_id", "n_shingles", F.col("n_shingles").alias("n_left")
    )
    components, unresolved = _merge_components_by_pivot(
        bucket_members, components, verify_pairs
    )
    if unresolved.isEmpty():
        return components
    oversized = unresolved.filter(F.col("n_rows") > CROWD)
    unresolved = unresolved.filter(F.col("n_rows") <= CROWD)
    if not oversized.isEmpty():
        rebucket_ids = oversized.select("doc_id").distinct().hint("merge")
        rebucket_texts = materialize(texts.join(rebucket_ids, "doc_id", "left_semi"))
        prefix_buckets = _find_unresolved_buckets(
            _build_prefix_filter_buckets(rebucket_texts, similarity), components
        )
        unresolved = unresolved.unionByName(prefix_buckets)
    new_edges = verify_pairs(_cross_component_pairs(unresolved, similarity))
    return components if new_edges.isEmpty() else add_edges(components, new_edges)


def _merge_components_by_pivot(
    members: DataFrame,
    components: DataFrame,
    verify_pairs: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Merge components by comparing each bucket's pivot with members outside the pivot's component.

    Each pass is linear, and another runs only if the remaining pair count fell by at least 25%.
    Returns the components and the members of the buckets that are still unresolved.
    """
    is_outside_largest = F.col("component") != F.col("largest")
    n_members = members.count()
    prev_n_pairs = math.inf
    for iteration in count():
        unresolved = _find_unresolved_buckets(members, components, iteration)
        n_pairs = (
            unresolved.filter(is_outside_largest).agg(F.sum("n_rows")).first()[0] or 0
        )
        if n_pairs <= MAX_PAIRS_PER_MEMBER * n_members or n_pairs > 0.75 * prev_n_pairs:
            return components, unresolved
        new_edges = verify_pairs(
            unresolved.filter(is_outside_largest).select("pivot", "doc_id")
        )
        if new_edges.isEmpty():
            return components, unresolved
        components = add_edges(components, new_edges)
        members = unresolved.select(members.columns)
        prev_n_pairs = n_pairs


def _verify_candidate_pairs(
    texts: DataFrame,
    signed: DataFrame,
    similarity: JaccardSimilarity,
    candidates: DataFrame,
) -> DataFrame:
    """Return the candidate pairs that are similar, comparing actual shingles rather than hashes."""
    pairs = pairs_with_text = materialize(
        _plausible(candidates.toDF("a", "b").distinct(), signed, similarity)
    )
    if pairs.isEmpty():
        return pairs
    for join_key, other_key in (("b", "a"), ("a", "b")):
        skewed_pairs = SkewedRows(
            pairs_with_text, join_key, [other_key], PAIRS_PER_SLICE, like=pairs
        )
        pairs_with_text = skewed_pairs.join(
            prefilter_by_keys(
                texts.toDF(join_key, f"{join_key}_text"), pairs, join_key
            ).hint("merge")
        )

    def compare_batch(a: list, b: list, a_texts: list, b_texts: list) -> tuple:
        get_shingles = lru_cache(2)(
            partial(shingle_set, width=similarity.shingle_words)
        )
        return (
            a,
            b,
            [
                similarity.holds(get_shingles(x), get_shingles(y))
                for x, y in zip(a_texts, b_texts)
            ],
        )

    pairs_with_text = pairs_with_text.select("a", "b", "a_text", "b_text")
    compared_pairs = map_slices(
        pairs_with_text, compare_batch, "a long, b long, similar boolean"
    )
    return materialize(compared_pairs.filter("similar").select("a", "b"))


def _plausible(
    pairs: DataFrame, signed: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Filter out pairs whose sketches show they cannot meet the similarity threshold.

    These rows are narrow, so splitting hot join keys is left to Spark.
    """
    sketches = signed.select("doc_id", F.struct("n_shingles", "sketch")).hint("merge")
    x, y = F.col("x"), F.col("y")
    hamming_distance = array_sum(
        F.zip_with(x.sketch, y.sketch, lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    )
    max_overlap = (x.n_shingles + y.n_shingles - hamming_distance) / 2
    pairs_with_sketches = pairs.join(sketches.toDF("b", "y"), "b").join(
        sketches.toDF("a", "x"), "a"
    )
    can_match = similarity.within_reach(max_overlap, x.n_shingles, y.n_shingles)
    return pairs_with_sketches.filter(can_match).select("a", "b")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = df.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return joined_df.withColumn("component", F.coalesce("component", "doc_id"))


def _find_unresolved_buckets(
    members: DataFrame, components: DataFrame, seed: int = 0
) -> DataFrame:
    """Return the members of buckets that span more than one component.

    Each row gets the bucket's ``largest`` component and a ``pivot`` sampled from it using ``seed``.
    """
    random_score = (
        F.pmod(F.xxhash64("bucket", "doc_id", F.lit(seed)), F.lit(2**40)) / 2**40
    )
    size_with_tiebreak = F.col("count") + F.col("lot")
    members = materialize(_with_component(members, components))
    buckets = (
        members.groupBy("bucket", "component")
        .agg(F.count("*"), F.max(random_score), F.max_by("doc_id", random_score))
        .toDF("bucket", "component", "count", "lot", "pivot")
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("n_rows"),
            F.max_by("component", size_with_tiebreak).alias("largest"),
            F.max_by("pivot", size_with_tiebreak).alias("pivot"),
            F.count("*").alias("n_components"),
        )
    )
    unresolved_buckets = materialize(
        buckets.filter(F.col("n_components") > 1).drop("n_components")
    )
    return materialize(skew_join_groups(members, unresolved_buckets, "bucket"))


def _cross_component_pairs(
    members: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return cross-component pairs in each bucket with enough remaining shingles to be similar.

    The ``side`` join key prevents members of the largest component from joining to each other.
    """
    is_in_largest = F.col("component") == F.col("largest")
    size = F.col("n_shingles")
    member = F.struct("doc_id", "component", "n_shingles", "n_left")
    smaller_docs = members.filter(
        similarity.within_reach(F.col("n_left"), size, size)
    ).select("bucket", is_in_largest.alias("side"), member.alias("x"))
    sides = F.when(is_in_largest, F.lit([False])).otherwise(F.lit([False, True]))
    larger_docs = members.select(
        "bucket", F.explode(sides).alias("side"), member.alias("y")
    )
    x, y = F.col("x"), F.col("y")
    return (
        SkewedRows(larger_docs, ["bucket", "side"], ["y"], PAIRS_PER_SLICE)
        .join(smaller_docs)
        .filter((x.component != y.component) & (x.n_shingles <= y.n_shingles))
        .filter(
            similarity.within_reach(
                F.least(x.n_left, y.n_left), x.n_shingles, y.n_shingles
            )
        )
        .select(F.least(x.doc_id, y.doc_id), F.greatest(x.doc_id, y.doc_id))
    )


def _build_prefix_filter_buckets(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Bucket each document by those of its rarest shingles that also occur in another document.

    ``n_left`` is the number of the document's shingles from the current one onward, rarest first.
    Hot shingles sort last and are ranked using broadcast counts, so their rows are never shuffled
    into a single task.
    """
    partial_counts = map_slices(
        texts.select("text"),
        partial(_count_shingles, similarity),
        "bucket long, n long",
    )
    shingle_counts = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n_rows"))
    hot_counts = texts.sparkSession.sparkContext.broadcast(
        dict(select_hot_groups(shingle_counts, ["bucket"]).collect())
    )
    shingles = map_slices(
        texts,
        partial(_select_rarest_shingles, similarity, hot_counts),
        "doc_id long, bucket long, heat long, n_shingles long",
    )
    is_hot = F.col("heat") > 0
    doc_frequency = F.count("*").over(
        Window.partitionBy("bucket", F.when(is_hot, F.col("doc_id")))
    )
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("heat", "holders", "bucket")
    )
    return (
        shingles.withColumn("holders", doc_frequency)
        .withColumn("n_left", F.col("n_shingles") - rank + 1)
        .filter(100 * F.col("n_left") >= similarity.percent * F.col("n_shingles"))
        .filter(is_hot | (F.col("holders") > 1))
        .select("bucket", "doc_id", "n_shingles", "n_left")
    )


def _count_shingles(similarity: JaccardSimilarity, texts: list) -> tuple:
    shingle_sets = [hash_shingles(text, similarity.shingle_words) for text in texts]
    return np.unique(np.concatenate(shingle_sets).view(np.int64), return_counts=True)


def _select_rarest_shingles(
    similarity: JaccardSimilarity, hot: Broadcast, doc_ids: list, texts: list
) -> list:
    """Return each text's shingles, excluding hot shingles that fall outside its filter prefix."""
    tables = []
    for text in texts:
        hashes = hash_shingles(text, similarity.shingle_words).view(np.int64)
        hot_counts = np.array(
            [hot.value.get(shingle, 0) for shingle in hashes.tolist()], np.int64
        )
        prefix_length = len(hashes) * (100 - similarity.percent) // 100 + 1
        indices = np.lexsort((hashes, hot_counts))[
            : max(prefix_length, np.count_nonzero(hot_counts == 0))
        ]
        tables.append(
            (hashes[indices], hot_counts[indices], np.full(len(indices), len(hashes)))
        )
    return stack_keyed_tables(doc_ids, tables)
