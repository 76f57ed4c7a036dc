import math

import numpy as np
import pytest

from foliomill.llm import queries, vector_search
from foliomill.llm.vector_search import (
    quantize,
    compute_segment_statistics,
    top_inner_products,
)
from tests.llm.corpora import query_table
from tests.support.frames import apply, assert_rows_equal, make_df

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def test_sample_neighbours_match_sql(spark, large_dir):
    expected = query_table(large_dir, "embeddings", queries.NEAREST_VECTORS_SQL)
    assert_rows_equal(queries.nearest_vectors(spark, large_dir), expected)


@pytest.mark.parametrize("n_dims, reach", [(1, 2), (3, 2), (37, 10**7), (37, 10**8)])
def test_multi_block_search_with_ties_and_duplicates_matches_brute_force(
    monkeypatch, n_dims, reach
):
    monkeypatch.setattr(vector_search, "COMPONENTS_PER_BLOCK", 150 * n_dims)
    vectors = np.random.default_rng(n_dims).integers(-reach, reach + 1, (900, n_dims))
    vectors[::3] = vectors[0]
    expected = []
    for query_id, scores in list(enumerate((vectors @ vectors.T).tolist()))[::4]:
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(ranked[:3], 1)
        ]
    df = make_df(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    assert_rows_equal(top_inner_products(df.filter("vec_id % 4 = 0"), df, 3), expected)


def test_upper_bounds_tighten_and_never_fall_below_inner_product():
    vectors = np.random.default_rng(0).integers(-100, 100, (50, 64))
    bounds = [
        level @ level.T for level in [*compute_segment_statistics(vectors), vectors]
    ]
    assert len(bounds) == 4 and (np.diff(bounds, axis=0) < 1e-6).all()


def test_ignores_invalid_rows_and_handles_empty_inputs():
    valid_rows = [(1, [1, 2]), (1, [1, 2]), (1, [0, 9]), (2, [3]), (3, [])]
    invalid_rows = [(4, None), (5, [1, None]), (None, [9, 9])]
    df = make_df(
        [(*row, "x") for row in valid_rows + invalid_rows],
        f"{VECTORS_SCHEMA}, score string",
    )
    query_df = df.filter("vec_id in (1, 4, 5)")
    assert_rows_equal(top_inner_products(query_df, df, 5), [(1, 1, 2, 3), (1, 2, 3, 0)])
    assert_rows_equal(top_inner_products(df, make_df([], VECTORS_SCHEMA), 5), [])
    assert_rows_equal(
        top_inner_products(make_df([], VECTORS_SCHEMA), make_df([], VECTORS_SCHEMA), 5),
        [],
    )


def test_large_magnitude_vectors_raise_only_when_returned_score_overflows():
    embeddings = [[1, 0], [1e7, 0], [2, 1e308], [-1e30, 0], [0, 0]]
    df = make_df(enumerate(embeddings), "vec_id long, embedding array<double>")
    df = df.select("vec_id", quantize("embedding").alias("vector"))
    expected = [(0, 1, 1, 65_536 * 10**7), (0, 2, 2, 65_536 * 2), (0, 3, 4, 0)]
    assert_rows_equal(top_inner_products(df.filter("vec_id = 0"), df, 3), expected)
    with pytest.raises(Exception, match="the score of 0 and 3 overflows"):
        top_inner_products(df.filter("vec_id = 0"), df, 4).collect()


def test_quantize_rounds_down_and_maps_non_finite_values_to_null():
    vectors = [[0.5, -0.001, 0.999], [math.nan, math.inf, -math.inf, None], None]
    assert apply(quantize, vectors, "array<float>") == [
        [128, -1, 255],
        [None] * 4,
        None,
    ]
