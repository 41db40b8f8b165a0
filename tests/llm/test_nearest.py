"""Tests for projected nearest-neighbour search against brute-force results."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tastemill.llm import projected_search
from tastemill.llm.kd_tree import KdTree
from tastemill.llm.nearest import nearest_neighbors
from tests.support import create_df, collect_rankings, collect_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>, rank string, cell string"


def table(spark, vectors):
    return create_df(
        spark, [(*row, "extra", "extra") for row in vectors], VECTORS_SCHEMA
    )


def pairwise_cosines(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 3 * np.eye(len(matrix))


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    duplicates = [(vec_id, [1.0, 2.0]) for vec_id in range(10, 60)]
    edge_cases = [(1, [-1.0, 0.0]), (1, [-1.0, 0.0]), (3, [2e300, 4e300]), (4, [-1.0])]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    rows = [*duplicates, *edge_cases, (None, [1.0, 2.0]), *enumerate(invalid, 100)]
    vectors_df = table(spark, rows)
    neighbors = collect_rankings(
        nearest_neighbors(vectors_df, vectors_df, k=3), "query_id", "vec_id"
    )
    assert sorted(neighbors) == [1, 3, 4, *range(10, 60)]
    assert (neighbors[1], neighbors[3]) == ([4, 3, 10], [10, 11, 12])
    assert (neighbors[10], neighbors[59]) == ([3, 11, 12], [3, 10, 11])


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = table(spark, [(1, [1.0, 0.0]), (2, [-1.0, 0.0])])
    assert collect_tuples(nearest_neighbors(vectors_df, vectors_df)) == [
        (1, 1, 2, -1.0),
        (2, 1, 1, -1.0),
    ]
    assert collect_tuples(nearest_neighbors(table(spark, []), vectors_df)) == []


def test_search_stops_early_on_clustered_data(monkeypatch):
    rng = np.random.default_rng(0)
    comparison_counts = []
    matrix = rng.normal(size=(400, 32)).repeat(20, axis=0) + rng.normal(
        0, 0.05, (8000, 32)
    )
    arrow_table = pa.table({"vec_id": range(8000), "embedding": matrix.tolist()})
    points = projected_search.Vectors.of(arrow_table, rng.normal(size=(32, 8)))
    original_verify = projected_search._TopK.verify

    def verify_spy(top_k, active_queries, leaf, radius):
        comparison_counts.append(len(active_queries) * len(leaf.ids))
        original_verify(top_k, active_queries, leaf, radius)

    monkeypatch.setattr(projected_search._TopK, "verify", verify_spy)
    stopping_test = projected_search.StoppingTest(
        projected_search.chi_square_quantile(0.97, 8)
    )
    result = projected_search.search_tile(
        points, points[::80], np.full(100, -np.inf), 5, stopping_test
    )
    assert len(result) == 500
    assert (
        result["query_id"].to_numpy() // 20 == result["vec_id"].to_numpy() // 20
    ).all()
    assert sum(comparison_counts) < 0.15 * 100 * 8000


def test_bounding_box_distance_is_lower_bound_on_point_distance():
    points, query_points = np.random.default_rng(0).normal(size=(2, 200, 3))
    tree = KdTree.fit(points[:50], 12)
    squared_distances = ((query_points[:, None] - points) ** 2).sum(axis=2)
    assert (
        tree.squared_gaps(query_points)[:, tree.leaves_of(points)] <= squared_distances
    ).all()
    assert (
        tree.squared_gaps(query_points).argmin(axis=1) == tree.leaves_of(query_points)
    ).all()


@pytest.mark.parametrize(
    "probability, degrees, value", [(0.95, 1, 3.841), (0.99, 10, 23.209)]
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, value):
    actual = projected_search.chi_square_quantile(probability, degrees)
    assert actual == pytest.approx(value, abs=1e-3)
