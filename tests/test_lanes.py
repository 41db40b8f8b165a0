"""Tests for per-partition scoring, with and without pruning for hub (high-degree) items."""

import numpy as np
import pyarrow as pa
import pytest

from tastemill.operators import city_block, lanes, scoring
from tastemill.operators.terms import weighted_mean_formula
from tests.support import collect_tuples

N_USERS, N_ITEMS = 40, 2_000

FORMULAS = {
    "mean": weighted_mean_formula(),
    "clamped mean of two": weighted_mean_formula(2, (1, 4)),
    "city block": city_block.formula,
}


def random_lane(seed):
    """Generate sparse ratings and weights with many ties for one scoring partition.

    Three hub items are rated by most users and have weights to most items.
    """
    rng = np.random.default_rng(seed)
    item_density = np.append([0.9, 0.6, 0.8], np.full(N_ITEMS - 3, 0.003))
    user_ids, item_ids = np.nonzero(rng.random((N_USERS, N_ITEMS)) < item_density)
    source_ids, target_ids = np.nonzero(
        rng.random((N_ITEMS, N_ITEMS)) < item_density[:, None]
    )
    rater_counts = rng.integers(1, 5, N_ITEMS)
    ratings = {
        "user_id": user_ids,
        "item_id": item_ids,
        "rating": np.where(user_ids < 5, 3.0, rng.integers(1, 6, len(user_ids))),
        "n_raters": rater_counts[item_ids],
        "flag": rater_counts[item_ids] // 2,
        "wanted": np.where(user_ids == 7, 1_000, 1 + user_ids % 12),
    }
    weights = {
        "item_id": source_ids,
        "target_id": target_ids,
        "weight": rng.integers(1, 4, len(source_ids)) / 4,
        "target_raters": rater_counts[target_ids],
        "target_flag": rater_counts[target_ids] // 2,
    }
    return pa.table(ratings), pa.table(weights).take(rng.permutation(len(source_ids)))


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("name", FORMULAS)
def test_hub_pruning_evaluates_fewer_terms_with_same_results(name, seed, monkeypatch):
    def run_scoring():
        term_counts = []

        def count_and_score(terms):
            term_counts.append(len(terms.cell_of_term))
            return FORMULAS[name](terms)

        batches = lanes.score_partition(
            *random_lane(seed), count_and_score, exclude_rated=True
        )
        scored_rows = sorted(
            tuple(row.values()) for batch in batches for row in batch.to_pylist()
        )
        return scored_rows, sum(term_counts)

    expected, n_terms_without_pruning = run_scoring()
    monkeypatch.setattr(lanes, "HUB_TARGETS", 100)
    actual, n_terms_with_pruning = run_scoring()
    assert expected and actual == expected
    assert n_terms_with_pruning < n_terms_without_pruning / 2


def test_weight_replication_per_rating_is_stable_as_partition_count_grows(spark):
    def measure_replication(n_partitions):
        """Return weight lists shuffled per rating for assigned and ID-based partitioning.

        The data has 20 clusters per partition, each with 10 users rating about half of 30 items.
        """
        sampled_df = spark.range(n_partitions * 6_000).filter("xxhash64(id, 0) % 2 = 0")
        ratings_df = sampled_df.selectExpr(
            "id div 30 AS user_id", "id div 300 * 30 + id % 30 AS item_id"
        )
        n_ratings = ratings_df.count()
        assigned_df = scoring.assign_partitions(
            ratings_df,
            scoring.summarize_user_histories(ratings_df),
            n_ratings,
            n_partitions,
        )
        rows = collect_tuples(assigned_df, "task", "user_id", "item_id")
        assigned_replicas = {(task, item) for task, _, item in rows}
        baseline_replicas = {(user * 7 % n_partitions, item) for _, user, item in rows}
        return len(assigned_replicas) / n_ratings, len(baseline_replicas) / n_ratings

    (small_ratio, _), (large_ratio, baseline_ratio) = measure_replication(
        5
    ), measure_replication(50)
    assert large_ratio < 1.3 * small_ratio and large_ratio < 0.6 * baseline_ratio


def test_oversized_partition_is_split_without_dropping_weights(spark):
    ratings_df = spark.range(30).selectExpr("0 AS task", "id AS item_id", "5 AS wanted")
    weights_df = spark.range(3_000_000).selectExpr(
        "id % 30 AS item_id", "id DIV 30 AS target_id"
    )
    _, routed_df = scoring._route(ratings_df, weights_df, 1, 3_000_000)
    task_sizes = [size for _, size in collect_tuples(routed_df.groupBy("task").count())]
    assert sum(task_sizes) == 3_000_000 and max(task_sizes) < 1_100_000
