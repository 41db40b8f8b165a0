from itertools import combinations

import numpy as np
import pytest

from tastemill.operators import approximate
from tastemill.operators.approximate import overlapping_users, sampled_cosine_similarity
from tastemill.operators.similarity import (
    PAIR_KEY,
    adjusted_cosine_similarity,
    co_rated_pairs,
    pair_statistics,
)
from tastemill.plans.scratch import materialize
from tastemill.plans.sizing import choose_shuffle_partitions
from tests.support import create_df, collect_dict, make_low_rank_ratings, random_baskets


def test_sampling_reduces_work_and_computes_low_overlap_pairs_exactly(
    spark, monkeypatch
):
    popularity = np.array([0.95] * 4 + [0.02] * 4)
    # Items 1 and 2 are popular too, but only twelve users rated both.
    low_overlap_rows = [(2**40 + user, 1, 1.0 + user % 4) for user in range(3_012)]
    low_overlap_rows += [
        (2**40 + user, 2, 1.0 + user % 3) for user in range(3_000, 6_000)
    ]
    ratings_df = materialize(
        create_df(
            spark, make_low_rank_ratings(6_000, 8, popularity, 0.5) + low_overlap_rows
        )
    )

    exact = collect_dict(
        adjusted_cosine_similarity(ratings_df).filter("n_common >= 10"),
        "similarity",
        *PAIR_KEY,
    )
    term_counts = []

    def pair_statistics_spy(terms_df):
        term_counts.append(terms_df.count())
        return pair_statistics(terms_df)

    monkeypatch.setattr(approximate, "pair_statistics", pair_statistics_spy)
    estimates = collect_dict(
        sampled_cosine_similarity(ratings_df), "similarity", *PAIR_KEY
    )
    assert estimates == pytest.approx(exact, abs=0.1)
    assert estimates[1, 2] == exact[1, 2]
    assert sum(term_counts) < 0.6 * co_rated_pairs(ratings_df).count()


@pytest.mark.parametrize("threshold", [0.2, 2 / 3, 1.0])
def test_overlapping_users_match_brute_force(spark, threshold):
    user_items = [
        {int(item[1:]) for item in basket}
        for basket in random_baskets(120, 25)
        if basket
    ]
    ratings_df = create_df(
        spark,
        [(user, item, 1.0) for user, items in enumerate(user_items) for item in items],
    )
    jaccard_by_pair = {
        (a, b): len(user_items[a] & user_items[b]) / len(user_items[a] | user_items[b])
        for a, b in combinations(range(len(user_items)), 2)
    }
    expected = {
        pair: jaccard
        for pair, jaccard in jaccard_by_pair.items()
        if jaccard >= threshold
    }
    assert (
        collect_dict(overlapping_users(ratings_df, threshold), "overlap", *PAIR_KEY)
        == expected
    )


def test_history_join_preserves_parallelism(spark, as_if_huge):
    pairs_df = spark.range(400).selectExpr("id DIV 4 AS id_a", "id % 4 AS id_b")
    histories_df = spark.range(100).selectExpr(
        "id AS user_id", "map(id, 1.0D) AS history"
    )
    joined_df = approximate._with_histories(pairs_df, histories_df)
    rows = joined_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert len(rows) == 400 and len(
        {row.task for row in rows}
    ) >= choose_shuffle_partitions(pairs_df)
    assert all((*row.history_a, *row.history_b) == (row.id_a, row.id_b) for row in rows)


def test_prunes_candidate_pairs_before_joining_histories(spark, monkeypatch):
    rows = make_low_rank_ratings(120, 40, density=0.5)
    pair_counts = []
    original_join = approximate._with_histories

    def with_histories_spy(pairs_df, histories_df):
        pair_counts.append(pairs_df.count())
        return original_join(pairs_df, histories_df)

    monkeypatch.setattr(approximate, "_with_histories", with_histories_spy)
    user_items = {}
    for user, item, _ in rows:
        user_items.setdefault(user, set()).add(item)
    expected = {
        (a, b): len(user_items[a] & user_items[b])
        for a, b in combinations(sorted(user_items), 2)
        if 2 * len(user_items[a] & user_items[b]) >= len(user_items[a] | user_items[b])
    }
    assert (
        collect_dict(overlapping_users(create_df(spark, rows)), "n_common", *PAIR_KEY)
        == expected
    )
    assert pair_counts[0] < 6 * len(expected)
