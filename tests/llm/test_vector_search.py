"""Tests for random-projection vector search against a brute-force baseline."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from rackpulse.llm.kd_tree import KdTree
from rackpulse.llm.projections import StableProjection, chi_square_quantile
from rackpulse.llm.vector_search import IncrementalSearch, VectorIndex
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import make_df_with_colliding_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(*case)
        for case in [(0.95, 1), (0.95, 6), (0.99, 8), (0.5, 30)]
    ]
    assert quantiles == pytest.approx([3.841, 12.592, 20.090, 29.336], abs=1e-3)


def test_kd_tree_range_query_covers_all_neighbours_and_sorts_leaves_by_distance():
    points, query_points = np.split(
        np.random.default_rng(1).normal(size=(520, 3)), [500]
    )
    tree = KdTree.fit(points[:20], depth=6)
    rows, leaves, distances = tree.leaves_within(query_points, np.full(20, 0.5))
    for row, query_point in enumerate(query_points):
        neighbours = points[((points - query_point) ** 2).sum(axis=1) <= 0.5]
        assert set(tree.leaf_of(neighbours)) <= set(leaves[rows == row])
        assert list(distances[rows == row]) == sorted(distances[rows == row])
    assert len(rows) < 20 * 64 / 2


def test_early_termination_skips_most_candidates_on_clustered_data():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(100, 32)), 40, axis=0)
    vectors += rng.normal(scale=0.1, size=vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    projection = StableProjection(max_norm=1.0, dimensions=8, confidence=0.97, seed=0)
    points = pd.DataFrame({"id": range(4000), "vector": list(vectors)})
    points["projected"] = list(projection.of_points(vectors))
    search = IncrementalSearch(
        projection, 10, points[::40].assign(norm=1, to_beat=-np.inf), points
    )
    results = search.run()
    assert (
        len(results) == 1000 and (results.query_id // 40 == results.vec_id // 40).all()
    )
    assert search.verified < 0.1 * 100 * 4000


@pytest.mark.parametrize("norm_spread", [0.0, 0.6])
def test_recall_meets_target_on_random_vectors_with_duplicates(spark, norm_spread):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 24)) * rng.lognormal(
        0, norm_spread, size=(1500, 1)
    )
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = VectorIndex.build(df, tile_rows=200, sample_rows=300)
    results = index.search(df.where("vec_id % 10 = 0"), k=10).toPandas()

    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    assert (
        index.points.count()
        == len(results.drop_duplicates(["query_id", "vec_id"]))
        == 1500
    )
    assert np.allclose(
        results.score, dot_products[results.query_id, results.vec_id], rtol=1e-12
    )
    assert (
        np.mean(results.score >= np.sort(dot_products)[results.query_id, -10] - 1e-9)
        >= 0.93
    )
    ordered = results.sort_values(
        ["query_id", "score", "vec_id"], ascending=[True, False, True]
    )
    assert list(ordered["rank"]) == list(range(1, 11)) * 150


def test_search_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, 5]),
        (4, [-1]),
        (5, [0, 1]),
        (5, [1, 1, 1]),
    ]
    rows += [(6, None), (7, []), (8, [0, 0]), (9, [1, None]), (10, [math.nan, 1])]
    rows += [(11, [math.inf, 1]), (None, [9, 9])]
    df = make_df_with_colliding_columns(
        spark, rows, VECTORS_SCHEMA, "id", "vector", "cell", "rank"
    )
    result_df = VectorIndex.build(df).search(
        df.where("vec_id NOT BETWEEN 1 AND 5"), k=20
    )
    assert collect_sorted(result_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 5, 1.0),
        (0, 4, 4, -1.0),
    ]
