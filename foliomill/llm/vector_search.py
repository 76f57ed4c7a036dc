"""Exact top-k inner product search, pruned with upper bounds from segment statistics.

Split two vectors into segments of ``w`` components, with means ``m`` and standard deviations ``s``.
Their squared distance is at least ``w * sum((m - m')^2 + (s - s')^2)`` (Hwang, Han and Ahn, "A fast
nearest neighbor search algorithm by nonlinear embedding", 2012). The statistics preserve norms, so
equivalently the inner product is at most ``w * sum(m * m' + s * s')``. Shorter segments cost more
but give tighter bounds. Only pairs that pass every level are scored exactly.

Queries and candidates are both hash-partitioned into blocks, and each task compares a query block
with a candidate block. Neither side has to fit on one machine.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.llm.tables import deduplicate_by_key
from foliomill.operators.ordering import top_k_per_group
from foliomill.workspace import materialize

COMPONENTS_PER_BLOCK = 1 << 20

_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 2048
# Below this fraction of unpruned pairs, per-pair products are faster than a dense matrix product.
_SPARSE_DENSITY_THRESHOLD = 1 / 32
# Tolerance for rounding error in a bound, relative to the product of the norms.
_ROUNDING_TOLERANCE = 1e-9
# If the product of the norms is below this, the inner product cannot overflow int64.
_MAX_SAFE_PRODUCT = 2.0**62
# If the product of the norms is below this, every partial sum is exact as a double.
_MAX_EXACT_DOUBLE = 2.0**52
# Scores are clamped to this magnitude, deferring overflow errors until the top k are known.
_OVERFLOW_SENTINEL = 2**63 - 2


def quantize(vector: Column | str, steps: int = 256) -> Column:
    """Map each component ``x`` to ``floor(steps * x)`` as a double, or to null if not finite."""
    max_double = sys.float_info.max

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * steps
        # A double too large for int64 arithmetic is already an integer, so it needs no floor.
        clamped = F.signum(scaled) * F.least(F.abs(scaled), F.lit(max_double))
        floored = F.when(
            F.abs(scaled) < _MAX_SAFE_PRODUCT, F.floor(scaled).cast("double")
        )
        return floored.when(F.abs(component.cast("double")) <= max_double, clamped)

    return F.transform(vector, quantize_component)


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` top-scoring candidates for each query, excluding the query itself.

    Both inputs need ``vec_id`` and an integer-valued ``vector`` of any magnitude. The result has
    ``query_id``, ``rank`` (1-based), ``vec_id`` and the exact ``score``. A 64-bit overflow raises
    an error only if that score is returned. Ties are broken by the smaller id, and shorter vectors
    are zero-padded. Rows with a null id, vector or component are dropped. Duplicate ids are
    deduplicated by keeping the greatest vector. Other columns are ignored, and an empty input
    produces an empty result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, candidates = materialize(_select_valid_vectors(queries)), materialize(
        _select_valid_vectors(candidates)
    )
    shapes = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (queries, candidates)
    ]
    n_dims = max(1, *(width or 0 for _, width in shapes))
    n_rows, n_columns = (
        max(1, math.ceil(n * n_dims / COMPONENTS_PER_BLOCK)) for n, _ in shapes
    )
    min_tiles = 2 * queries.sparkSession.sparkContext.defaultParallelism
    n_columns = max(n_columns, math.ceil(min_tiles / n_rows))

    def group_by_tile(
        df: DataFrame, axis: str, n_blocks: int, other_axis: str, n_copies: int
    ):
        blocks = df.withColumn(
            axis, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
        )
        copies = blocks.withColumn(
            other_axis, F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1)))
        )
        return copies.groupBy("row", "column")

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        # Bounds may overflow for very large vectors, in which case they simply prune nothing.
        with np.errstate(over="ignore", invalid="ignore"):
            return _search_block(
                _VectorBlock(query_table, n_dims),
                _VectorBlock(candidate_table, n_dims),
                k,
            )

    tile_top_k = (
        group_by_tile(queries, "row", n_rows, "column", n_columns)
        .cogroup(group_by_tile(candidates, "column", n_columns, "row", n_rows))
        .applyInArrow(search_tile, "query_id long, vec_id long, score long")
    )
    top_k = top_k_per_group(
        tile_top_k, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    error_msg = F.format_string(
        "the score of %d and %d overflows 64 bits", "query_id", "vec_id"
    )
    score = F.when(F.abs("score") < _OVERFLOW_SENTINEL, F.col("score")).otherwise(
        F.raise_error(error_msg)
    )
    return top_k.select("query_id", "rank", "vec_id", score.alias("score"))


def compute_segment_statistics(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Yield embeddings, coarse to fine, whose inner products upper-bound those of ``vectors``."""
    n_vectors, n_dims = vectors.shape
    widths = [2]
    while 8 * widths[-1] <= n_dims:
        widths.append(4 * widths[-1])
    for width in reversed(widths):
        padded = np.pad(vectors, ((0, 0), (0, -n_dims % width)))
        segments = padded.reshape(n_vectors, padded.shape[1] // width, width)
        yield math.sqrt(width) * np.hstack(
            [segments.mean(axis=2), segments.std(axis=2)]
        )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), "vector")
    return deduplicate_by_key(df, "vec_id", "vector").filter(
        F.forall("vector", F.isnotnull)
    )


class _VectorBlock:
    """A block of vectors sorted by ascending id, with their segment statistics at every level."""

    def __init__(self, table: pa.Table, n_dims: int):
        table = table.sort_by("vec_id")
        self.ids = table["vec_id"].to_numpy()
        sizes = pc.list_value_length(table["vector"]).to_numpy()
        components = pc.list_flatten(table["vector"]).to_numpy()
        self.vectors = np.zeros(
            (len(table), n_dims), np.result_type(components, np.int64)
        )
        self.vectors[np.arange(n_dims) < sizes[:, None]] = components
        self.integers = self.vectors.astype(np.int64, copy=False)
        self.doubles = self.vectors.astype(np.float64, copy=False)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        margin = math.sqrt(_ROUNDING_TOLERANCE) * self.norms[:, None]
        self.levels = [
            np.hstack([level, margin])
            for level in compute_segment_statistics(self.vectors)
        ]


def _search_block(queries: _VectorBlock, candidates: _VectorBlock, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
        batch_idx = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries.ids)))
        results.append(_search_query_batch(queries, batch_idx, candidates, k))
    query_idx, cand_idx, scores = np.hstack(results)
    return pa.table(
        {
            "query_id": queries.ids[query_idx],
            "vec_id": candidates.ids[cand_idx],
            "score": scores,
        }
    )


def _search_query_batch(
    queries: _VectorBlock, batch_idx: np.ndarray, candidates: _VectorBlock, k: int
) -> np.ndarray:
    """Return the top-k matches as three rows: query index, candidate index and score.

    Later candidates have greater ids and lose ties, so they need a strictly higher score.
    """
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    offset = 0
    while offset < len(candidates.ids):
        # Start with small batches, since nothing can be pruned until some scores are known.
        batch_size = min(
            max(offset, 4 * k), _CANDIDATE_BATCH_SIZE, len(candidates.ids) - offset
        )
        query_idx, cand_idx = _prune_candidate_pairs(
            queries, batch_idx, candidates, offset + np.arange(batch_size), thresholds
        )
        scores = _compute_exact_scores(queries, query_idx, candidates, cand_idx)
        top_k = np.hstack(
            [
                top_k,
                np.stack([query_idx, cand_idx, scores])[
                    :, scores >= thresholds[query_idx]
                ],
            ]
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1] + 1
        top_k = top_k[:, rank < k]
        offset = offset + batch_size
    return top_k


def _prune_candidate_pairs(
    queries: _VectorBlock,
    rows: np.ndarray,
    candidates: _VectorBlock,
    columns: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose upper bound meets the query's threshold at every level."""
    mask = queries.ids[rows, None] != candidates.ids[columns]
    levels = zip(queries.levels, candidates.levels)
    for query_stats, cand_stats in levels:
        mask &= ~(query_stats[rows] @ cand_stats[columns].T < thresholds[rows, None])
        if np.count_nonzero(mask) < _SPARSE_DENSITY_THRESHOLD * mask.size:
            break
    row, column = mask.nonzero()
    query_idx, cand_idx = rows[row], columns[column]
    for query_stats, cand_stats in levels:
        mask = ~(
            _paired_inner_products(query_stats, query_idx, cand_stats, cand_idx)
            < thresholds[query_idx]
        )
        query_idx = query_idx[mask]
        cand_idx = cand_idx[mask]
    return query_idx, cand_idx


def _compute_exact_scores(
    a: _VectorBlock, a_idx: np.ndarray, b: _VectorBlock, b_idx: np.ndarray
) -> np.ndarray:
    """Score pairs with one matrix product if dense and exact in doubles, otherwise pair by pair."""
    if len(a_idx):
        rows, columns = (slice(idx.min(), idx.max() + 1) for idx in (a_idx, b_idx))
        left, right = a.doubles[rows], b.doubles[columns]
        is_dense = len(a_idx) >= _SPARSE_DENSITY_THRESHOLD * len(left) * len(right)
        if (
            is_dense
            and a.norms[rows].max() * b.norms[columns].max() < _MAX_EXACT_DOUBLE
        ):
            return (left @ right.T)[a_idx - rows.start, b_idx - columns.start].astype(
                np.int64
            )
    scores = _paired_inner_products(a.integers, a_idx, b.integers, b_idx)
    for i in np.flatnonzero(~(a.norms[a_idx] * b.norms[b_idx] < _MAX_SAFE_PRODUCT)):
        score = sum(
            int(x) * int(y) for x, y in zip(a.vectors[a_idx[i]], b.vectors[b_idx[i]])
        )
        scores[i] = max(-_OVERFLOW_SENTINEL, min(score, _OVERFLOW_SENTINEL))
    return scores


def _paired_inner_products(
    a: np.ndarray, a_idx: np.ndarray, b: np.ndarray, b_idx: np.ndarray
) -> np.ndarray:
    products = np.empty(len(a_idx), a.dtype)
    chunk_size = max(1, 2**15 // a.shape[1])
    for start in range(0, len(products), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum("ij,ij->i", a[a_idx[chunk]], b[b_idx[chunk]])
    return products
