from collections import defaultdict

import numpy as np
import pytest

from tastemill.operators.vector_search import DEFAULT_PROBES, find_candidate_matches
from tests.support import create_df, collect_dict


def search(spark, queries, targets, k_per_query, probes=None):
    """Run the vector search and return each query's top-k scores in descending order."""
    query_rows = zip(range(len(queries)), queries.tolist(), k_per_query)
    matches_df = find_candidate_matches(
        create_df(
            spark, query_rows, "query_id long, features array<double>, wanted long"
        ),
        create_df(
            spark, enumerate(targets.tolist()), "target_id long, features array<double>"
        ),
        probes,
    )
    scores = defaultdict(list)
    for (query, target), score in collect_dict(
        matches_df, "score", "query_id", "target_id"
    ).items():
        assert score == pytest.approx(queries[query] @ targets[target])
        scores[query].append(score)
    return [
        sorted(scores[query], reverse=True)[:k] for query, k in enumerate(k_per_query)
    ]


@pytest.mark.parametrize("offset", [0, 3])
def test_exact_search_matches_brute_force(spark, either_route, offset):
    rng = np.random.default_rng(0)
    targets = rng.normal(offset, size=(600, 4)) * rng.lognormal(size=(600, 1))
    targets[:20], targets[20:60] = 0, targets[60]
    queries = np.vstack([rng.normal(size=(98, 4)), np.zeros(4), -np.ones(4)])
    k_per_query = [700, *rng.integers(1, 30, size=99).tolist()]
    results = search(spark, queries, targets, k_per_query)
    for actual, scores, k in zip(results, queries @ targets.T, k_per_query):
        assert actual == pytest.approx(sorted(scores, reverse=True)[:k])


@pytest.mark.parametrize("value", [0.0, 1.0])
def test_identical_target_vectors_are_each_returned_once(spark, as_if_huge, value):
    actual = search(spark, np.ones((1, 2)), np.full((50, 2), value), [60])
    assert actual == [[2 * value] * 50]


def test_approximate_search_has_high_recall(spark):
    rng = np.random.default_rng(1)
    queries = rng.normal(size=(100, 10))
    targets = rng.normal(size=(20_000, 10))
    tenth_best = np.sort(queries @ targets.T)[:, [-10]]
    scores = np.array(search(spark, queries, targets, [10] * 100, DEFAULT_PROBES))
    assert np.mean(scores >= tenth_best - 1e-9) > 0.9


def test_approximate_search_returns_top_k_with_few_extra_candidates(spark):
    rng = np.random.default_rng(2)
    queries = rng.normal(size=(50, 4))
    targets = rng.normal(size=(20_000, 4))
    targets /= np.linalg.norm(targets, axis=1, keepdims=True)
    query_rows = [
        (query_id, vector, 10) for query_id, vector in enumerate(queries.tolist())
    ]
    matches_df = find_candidate_matches(
        create_df(
            spark, query_rows, "query_id long, features array<double>, wanted long"
        ),
        create_df(
            spark, enumerate(targets.tolist()), "target_id long, features array<double>"
        ),
        DEFAULT_PROBES,
    )
    scores = collect_dict(matches_df, "score", "query_id", "target_id")
    exact_top_k = np.argsort(queries @ targets.T)[:, -10:].tolist()
    assert all(
        (query, target) in scores
        for query, target_ids in enumerate(exact_top_k)
        for target in target_ids
    )
    assert len(scores) < 3 * 10 * len(queries)
