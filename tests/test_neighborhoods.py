"""Tests for similarities and neighbourhood scores on a matrix small enough to verify by hand."""

import random
import re
from itertools import combinations
from math import nan

import pytest
from pyspark.sql import functions as F

from tastemill.operators import edges, item_knn, similarity
from tastemill.operators.city_block import CityBlockModel
from tastemill.operators.item_based import recommend_item_based, score_city_block
from tastemill.operators.matrix import predictions_for_users, build_user_item_grid
from tastemill.operators.neighbors import item_neighbors
from tastemill.operators.pooled import (
    pooled_item_scores,
    predict_pooled,
    recommend_pooled,
)
from tastemill.operators.ratings import (
    CELL_KEY,
    center_ratings,
    item_rating_segments,
    item_rating_vectors,
)
from tastemill.operators.similarity import PAIR_KEY
from tastemill.operators.user_based import recommend_user_based
from tastemill.operators.user_neighbors import nearest_users, cluster_users
from tests import textbook
from tests.support import (
    create_df,
    collect_dict,
    get_physical_plan,
    make_low_rank_ratings,
    collect_rankings,
    collect_tuples,
)

MATRIX = {
    1: {10: 5, 20: 4, 30: 1},
    2: {10: 4, 20: 5, 30: 2, 40: 5, 50: 1},
    3: {10: 5, 20: 4, 30: 2, 40: 4, 50: 2},
    4: {10: 1, 20: 2, 30: 5, 40: 2, 50: 4},
    5: {20: 3, 30: 4, 50: 5},
    6: {10: 3, 60: 3},
}
PERSONAL_SCORES = {
    (1, 40): 4.417759,
    (1, 50): 1,
    (5, 10): 3,
    (5, 40): 3,
    (6, 20): 3,
    (6, 40): 3,
}


@pytest.fixture(scope="module")
def ratings(spark):
    cells = [(user, *cell) for user, row in MATRIX.items() for cell in row.items()]
    return create_df(spark, cells)


@pytest.fixture(scope="module")
def neighbors(ratings):
    return item_knn.fit_item_knn(ratings)


def users(spark, *ids):
    return create_df(spark, [(id_,) for id_ in ids], "user_id long")


def make_three_id_ratings(other_ids):
    """Generate low-cardinality ratings pairing each of IDs 1 to 3 with most of ``other_ids``."""
    rng = random.Random(0)
    pairs = [
        (id_, other_id)
        for id_ in (1, 2, 3)
        for other_id in other_ids
        if rng.random() < 0.85
    ]
    return [(*pair, rng.choice([1.0, 2.0, 5.0])) for pair in pairs]


def test_adjusted_cosine_computes_norms_over_common_raters_only(ratings):
    values = collect_dict(
        similarity.adjusted_cosine_similarity(ratings), "similarity", *PAIR_KEY
    )
    assert len(values) == 11
    assert [values[10, item] for item in (20, 30, 40, 60)] == [
        0.747359,
        -0.969949,
        0.717503,
        None,
    ]


def test_dense_matrices_include_pairs_without_common_raters(ratings):
    dense_cosine = collect_dict(
        similarity.dense_cosine_similarity(ratings), "similarity", *PAIR_KEY
    )
    city_block = collect_dict(
        similarity.city_block_similarity(ratings), "similarity", *PAIR_KEY
    )
    assert (
        set(dense_cosine) == set(city_block) == set(combinations(range(10, 70, 10), 2))
    )
    assert (dense_cosine[20, 40], dense_cosine[20, 60]) == (2.0, None)
    assert (city_block[20, 30], city_block[20, 60]) == (1.0, 1 / 7)


def test_pearson_is_invariant_to_large_per_user_offsets(ratings):
    shifted = ratings.withColumn(
        "rating", F.col("rating") + F.col("user_id") * 1e6 + 0.1
    )
    before, after = (
        collect_dict(similarity.user_pearson_similarity(df, 6), "similarity", *PAIR_KEY)
        for df in (ratings, shifted)
    )
    assert before == after
    assert (before[1, 3], before[1, 6]) == (0.995871, None)


def test_similarity_threshold_is_exclusive_and_drops_nan_and_null(spark):
    df = create_df(spark, [(0.3,), (0.300001,), (nan,), (None,)], "similarity double")
    assert collect_tuples(similarity.filter_similarity(df, 0.3)) == [(0.300001,)]


@pytest.mark.parametrize("many", [100, 4, 1])
def test_nearest_users_include_negative_correlations_and_break_ties_by_id(
    spark, ratings, monkeypatch, many
):
    monkeypatch.setattr(edges, "BLOCKBUSTER_RATINGS", many)
    expected = {1: [3, 2, 4], 2: [3, 1, 4], 3: [1, 2, 5], 4: [5, 2, 3], 5: [4, 3, 2]}
    assert collect_rankings(nearest_users(ratings), "id", "neighbor_id") == expected
    subset_neighbors = nearest_users(ratings, users=users(spark, 5, 6, 404))
    assert collect_rankings(subset_neighbors, "id", "neighbor_id") == {5: expected[5]}


def test_nearest_users_match_reference_with_identical_users_and_hot_items(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(edges, "BLOCKBUSTER_RATINGS", 150)
    rows = make_low_rank_ratings(60, 30, density=0.1)
    user_ids = sorted({user for user, _, _ in rows})
    rows += [
        (user, item, rating) for item, user, rating in make_three_id_ratings(user_ids)
    ]
    rows += [
        (clone_id, *row[1:])
        for clone_id in range(120)
        for row in rows
        if row[0] == user_ids[0]
    ]
    expected = textbook.find_nearest_neighbors(
        textbook.pearson(textbook.by_user(rows)), 3
    )
    assert (
        collect_rankings(nearest_users(create_df(spark, rows)), "id", "neighbor_id")
        == expected
    )


@pytest.fixture
def with_prolific_users(monkeypatch):
    monkeypatch.setattr("tastemill.operators.ratings.PROLIFIC_RATINGS", 50)
    return make_low_rank_ratings(30, 60, density=0.1) + make_three_id_ratings(
        range(-(2**35), -(2**35) + 100)
    )


def test_item_neighbors_match_reference_with_prolific_users(spark, with_prolific_users):
    cosines = textbook.adjusted_cosine(textbook.by_user(with_prolific_users))
    actual = item_neighbors(create_df(spark, with_prolific_users), k=7)
    assert collect_rankings(
        actual, "id", "neighbor_id"
    ) == textbook.find_nearest_neighbors(cosines, 7, above=0.3)


def test_pearson_edges_match_reference_with_prolific_users(
    spark, with_prolific_users, monkeypatch
):
    monkeypatch.setattr(edges, "BLOCKBUSTER_RATINGS", 50)
    actual = edges.pearson_edges(
        create_df(spark, with_prolific_users), similarity.ITEMS
    )
    expected = textbook.pearson(
        textbook.transpose(textbook.by_user(with_prolific_users))
    )
    assert collect_dict(actual, "similarity", "id", "neighbor_id") == pytest.approx(
        expected, abs=2e-6
    )


def test_city_block_rankings_match_reference_with_prolific_users(
    spark, with_prolific_users, as_if_huge
):
    expected = textbook.recommend_by_city_block(
        textbook.by_user(with_prolific_users), 10
    )
    actual = recommend_item_based(create_df(spark, with_prolific_users))
    assert collect_rankings(actual, "user_id", "item_id") == expected


def test_city_block_weights_cover_only_items_rated_by_requested_user(spark, ratings):
    weights = CityBlockModel(ratings, users(spark, 6)).weights
    assert {item for (item,) in collect_tuples(weights, "item_id")} == set(MATRIX[6])


def test_item_knn_scores_use_only_the_users_own_ratings(ratings, neighbors):
    scores = item_knn.predict_item_knn(ratings, neighbors)
    assert collect_dict(scores, "score", *CELL_KEY) == PERSONAL_SCORES


@pytest.mark.parametrize("small_side", ["rating", "similarity"])
def test_cell_scores_match_for_either_broadcast_side(
    spark, ratings, neighbors, monkeypatch, small_side
):
    monkeypatch.setattr(item_knn, "fits_broadcast", lambda df: small_side in df.columns)
    cells = create_df(
        spark, [*PERSONAL_SCORES, (1, 60), (404, 10)], "user_id long, item_id long"
    )
    assert (
        collect_dict(
            item_knn.score_cells(ratings, neighbors, cells), "score", *CELL_KEY
        )
        == PERSONAL_SCORES
    )


def test_recommendations_are_limited_to_catalog_and_requested_users(
    spark, ratings, neighbors
):
    catalog = create_df(spark, [(10,), (10,), (50,)], "item_id long")
    recommendations = item_knn.recommend_item_knn(
        ratings, neighbors, catalog, users(spark, 1, 5), n=1
    )
    assert collect_rankings(recommendations, "user_id", "item_id") == {1: [50], 5: [10]}


def test_pooled_scores_are_identical_across_users(spark, ratings, neighbors):
    item_scores = pooled_item_scores(ratings, neighbors)
    scores = collect_dict(
        predict_pooled(ratings, item_scores, users(spark, 1, 5)), "score", *CELL_KEY
    )
    assert scores == {(1, 40): 3.6, (1, 50): 2.8, (5, 10): 3.624366, (5, 40): 3.6}
    recommendations = recommend_pooled(
        ratings, item_scores, users(spark, 1, 2, 404), n=2
    )
    assert collect_rankings(recommendations, "user_id", "item_id") == {
        1: [40, 50],
        404: [20, 10],
    }


@pytest.mark.parametrize("many", [100, 4])
def test_city_block_scores_include_pairs_without_common_raters(
    spark, ratings, monkeypatch, many
):
    monkeypatch.setattr("tastemill.operators.ratings.PROLIFIC_RATINGS", many)
    scores = collect_dict(
        recommend_item_based(ratings, users(spark, 1, 5)), "score", *CELL_KEY
    )
    assert scores == {
        (1, 40): 3.333333,
        (1, 50): 3.0,
        (1, 60): 3.529412,
        (5, 10): 3.909091,
        (5, 40): 4.142857,
    }
    cells = create_df(spark, scores, "user_id long, item_id long")
    assert collect_dict(
        score_city_block(ratings, cells), "score", *CELL_KEY
    ) == pytest.approx(scores)


def test_user_based_scores_are_clamped_to_the_rating_range(ratings):
    scores = collect_dict(recommend_user_based(ratings), "score", *CELL_KEY)
    assert scores == {(1, 40): 5.0, (1, 50): 1.0, (5, 10): 5.0, (5, 40): 5.0}


def test_grid_flags_cells_to_predict(spark, ratings):
    grid = build_user_item_grid(
        ratings, create_df(spark, [(10,), (70,)], "item_id long"), users(spark, 5, 6)
    )
    assert collect_tuples(grid) == [
        (5, 10, 0, 1),
        (5, 70, 0, 1),
        (6, 10, 3, 0),
        (6, 70, 0, 1),
    ]
    assert collect_tuples(predictions_for_users(grid, users(spark, 6))) == [(6, 70, 0)]


def test_grid_includes_titles_when_requested(spark, ratings):
    catalog = create_df(
        spark, [(10, "B"), (10, "A"), (70, None)], "item_id long, title string"
    )
    grid = build_user_item_grid(ratings, catalog, users(spark, 6), titled=True)
    assert collect_tuples(grid, "item_id", "title", "is_predicted") == [
        (10, "A", 0),
        (70, None, 1),
    ]


def test_segments_contain_same_entries_as_full_vectors(ratings):
    centered = center_ratings(ratings)
    segments = item_rating_segments(centered, segment_size=2)
    entries = F.inline(F.arrays_zip("user_ids", "centered", "user_means"))
    vectors = item_rating_vectors(centered)
    assert segments.count() > vectors.count()
    assert collect_tuples(segments, "item_id", entries) == collect_tuples(
        vectors, "item_id", entries
    )


def test_colocated_terms_aggregate_without_pair_shuffle(spark, either_route):
    df = create_df(spark, make_low_rank_ratings(40, 20, density=0.5))
    agg_exprs = F.count("*"), F.round(
        F.sum(F.col("value_a") * F.col("value_b") ** 2), 6
    )
    terms = similarity.join_colocated_pair_terms(
        df, df, similarity.ITEMS, value="rating"
    )
    colocated = similarity.sum_per_pair(terms, *agg_exprs)
    assert not has_pair_shuffle(colocated)
    baseline = (
        similarity.co_rated_pairs(df, value="rating").groupBy(*PAIR_KEY).agg(*agg_exprs)
    )
    assert has_pair_shuffle(baseline) and collect_tuples(colocated) == collect_tuples(
        baseline
    )


def has_pair_shuffle(df):
    return bool(
        re.search(r"Exchange hashpartitioning\(id_a[^)]*id_b", get_physical_plan(df))
    )


def test_user_edges_avoid_pair_shuffle(spark):
    df = create_df(spark, make_low_rank_ratings(40, 20, density=0.5))
    for sources in (None, df.filter("user_id % 2 = 0")):
        assert not has_pair_shuffle(
            edges.pearson_edges(df, similarity.USERS, 3, sources)
        )


def test_user_pearson_similarity_avoids_pair_shuffle(spark, as_if_huge):
    df = create_df(spark, make_low_rank_ratings(20, 30, density=0.5))
    actual = similarity.user_pearson_similarity(df)
    terms = similarity.co_rated_pairs(df, similarity.USERS, value="rating")
    assert not has_pair_shuffle(actual) and collect_tuples(actual) == collect_tuples(
        similarity.pearson_from_pairs(terms, 9)
    )


def test_cluster_users_uses_colocated_terms(spark, monkeypatch):
    monkeypatch.delattr(edges, "co_rated_pairs")
    rows = [
        (user, user // 2 * 2 + item, 1.0 + item)
        for user in range(5)
        for item in range(2)
    ]
    clusters = collect_tuples(cluster_users(create_df(spark, rows)))
    assert clusters == [(0, 0, 2), (1, 0, 2), (2, 2, 2), (3, 2, 2), (4, 4, 1)]


def test_single_overlap_user_pairs_are_pruned_early_when_hot_item_exists(
    spark, monkeypatch
):
    completed_pairs = []
    original_complete = edges._complete

    def spy_complete(summaries, *args):
        completed_pairs.extend(collect_tuples(summaries, *PAIR_KEY))
        return original_complete(summaries, *args)

    monkeypatch.setattr(edges, "_complete", spy_complete)
    monkeypatch.setattr(edges, "BLOCKBUSTER_RATINGS", 30)
    first_item_rows = [(user, 1, 1.0) for user in range(30)]
    second_item_rows = [(user, 2, 4.0) for user in (0, 1)]
    hot_item_rows = [(user, 3, 5.0) for user in range(28, 60)]
    clusters = cluster_users(
        create_df(spark, first_item_rows + second_item_rows + hot_item_rows)
    ).filter("group_size > 1")
    assert collect_tuples(clusters) == [(0, 0, 2), (1, 0, 2), (28, 28, 2), (29, 28, 2)]
    assert completed_pairs == [(0, 1), (28, 29)]
