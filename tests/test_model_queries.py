"""Check model accuracy and approximation error bounds for queries with no SQL equivalent."""

import numpy as np
import pandas as pd
import pytest

from tastemill.operators import approximate
from tastemill.operators.similarity import pair_statistics
from tastemill.queries import (
    common_sql,
    evaluation,
    factors,
    loading_sql,
    ratings,
    ratings_sql,
    recommendations,
    similarity,
    similarity_sql,
    streams,
)
from tests import textbook
from tests.comparison import assert_same_table, run_sql


def result(query, spark, data_dir):
    return query(spark, data_dir).toArrow().to_pandas()


def table(statement, data_dir):
    return run_sql(statement, data_dir).to_pandas()


def rowwise_dot(left, right):
    return (np.stack(left).astype(float) * np.stack(right)).sum(axis=1)


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


def get_vectors_by_id(df, id_col, features_col):
    """Return feature vectors indexed by ID, asserting that each ID has one distinct vector."""
    assert (df[features_col].map(tuple).groupby(df[id_col]).nunique() == 1).all()
    return df.drop_duplicates(id_col).set_index(id_col)[features_col]


@pytest.mark.parametrize(
    ("query", "source", "owner", "member", "n"),
    [
        (
            factors.als_named_users_job,
            loading_sql.ENCODED_RATINGS,
            "user_name",
            "movie_id",
            3,
        ),
        (
            factors.als_audience_job,
            loading_sql.ENCODED_RATINGS,
            "movie_id",
            "user_name",
            3,
        ),
        (factors.als_wr_job, loading_sql.CURRENT_PREFERENCES, "user_id", "item_id", 10),
    ],
    ids=["movies", "fans", "unrated items"],
)
def test_als_jobs_return_top_n_with_low_training_error(
    spark, awkward_data, query, source, owner, member, n
):
    recs_df = result(query, spark, awkward_data)
    ratings_df = table(source, awkward_data)
    query_factors, candidate_factors = (
        get_vectors_by_id(recs_df, id_col, f"{id_col.split('_')[0]}_features")
        for id_col in (owner, member)
    )
    assert set(query_factors.index) == set(ratings_df[owner])
    assert not recs_df.duplicated([owner, member]).any()
    for _, group_df in recs_df.sort_values("rank").groupby(owner):
        assert list(group_df["rank"]) == list(range(1, n + 1))
        assert group_df.score.is_monotonic_decreasing
    assert np.allclose(
        recs_df.score,
        rowwise_dot(query_factors[recs_df[owner]], candidate_factors[recs_df[member]]),
    )

    excluded_pairs = set(zip(recs_df[owner], recs_df[member]))
    if query is factors.als_wr_job:
        assert excluded_pairs.isdisjoint(zip(ratings_df[owner], ratings_df[member]))
        excluded_pairs |= set(zip(ratings_df[owner], ratings_df[member]))
    cutoff_scores = recs_df.groupby(owner).score.min()
    for query_id, vector in query_factors.items():
        ids_above_cutoff = candidate_factors.index[
            np.stack(candidate_factors) @ vector > cutoff_scores[query_id] + 1e-3
        ]
        assert all(
            (query_id, candidate_id) in excluded_pairs
            for candidate_id in ids_above_cutoff
        )

    scorable_df = ratings_df[ratings_df[member].isin(candidate_factors.index)]
    errors = (
        rowwise_dot(
            query_factors[scorable_df[owner]], candidate_factors[scorable_df[member]]
        )
        - scorable_df.rating
    )
    assert root_mean_square(errors) <= ratings_df.rating.std(ddof=0) / 2


@pytest.mark.parametrize("query", [factors.als_factors, streams.stream_als_updates])
def test_published_factors_cover_all_ids_and_fit_ratings(spark, awkward_data, query):
    ratings_df = table(ratings_sql.AVERAGED_RATINGS, awkward_data)
    factors_by_side = dict(list(result(query, spark, awkward_data).groupby("side")))
    user_factors, movie_factors = (
        factors_by_side[side].set_index("id").features for side in ("user", "movie")
    )
    assert sorted(user_factors.index) == sorted(set(ratings_df.user_id))
    assert sorted(movie_factors.index) == sorted(set(ratings_df.movie_id))
    errors = (
        rowwise_dot(
            user_factors[ratings_df.user_id], movie_factors[ratings_df.movie_id]
        )
        - ratings_df.rating
    )
    assert root_mean_square(errors) <= ratings_df.rating.std(ddof=0) / 2


def test_similar_movies_are_nearest_neighbors_by_cosine(spark, small_data):
    neighbors_df = result(factors.als_similar_movies, spark, small_data).sort_values(
        ["movie_id", "rank"]
    )
    factor_matrix = np.stack(
        get_vectors_by_id(neighbors_df, "movie_id", "features")
    ).astype(float)
    unit_vectors = factor_matrix / np.linalg.norm(factor_matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    assert np.allclose(neighbors_df.similarity, -np.sort(-cosines)[:, :10].ravel())
    assert (neighbors_df.movie_id != neighbors_df.neighbor_id).all()

    ratings_df = table(ratings_sql.AVERAGED_RATINGS, small_data)
    errors = []
    movie_factors = get_vectors_by_id(neighbors_df, "movie_id", "features")
    for _, user_df in ratings_df.groupby("user_id"):
        fixed_factors = np.stack(movie_factors[user_df.movie_id]).astype(float)
        normal_matrix = fixed_factors.T @ fixed_factors + 0.01 * len(user_df) * np.eye(
            10
        )
        errors.extend(
            fixed_factors
            @ np.linalg.solve(normal_matrix, fixed_factors.T @ user_df.rating)
            - user_df.rating
        )
    assert root_mean_square(errors) <= ratings_df.rating.std(ddof=0) / 2


def test_saved_model_returns_top_movies_and_users_per_request(spark, awkward_data):
    recs_df = result(factors.als_saved_model_job, spark, awkward_data).sort_values(
        "rank"
    )
    ratings_df = table(ratings_sql.AVERAGED_RATINGS, awkward_data)
    sides = ("user", "movie")
    vectors = {
        f"{side}_id": get_vectors_by_id(recs_df, f"{side}_id", f"{side}_features")
        for side in sides
    }
    recs_by_request = dict(list(recs_df.groupby(["request_id", "kind"])))
    select_clause = (
        "SELECT DISTINCT request_id, user_id, movie_id, coalesce(how_many, 3) AS n"
    )
    for request in run_sql(
        f"{select_clause} FROM rec_requests", awkward_data
    ).to_pylist():
        for kind, query_col, candidate_col in [
            ("movies", *vectors),
            ("users", *reversed(vectors)),
        ]:
            if request["n"] > 0 and request[query_col] in set(ratings_df[query_col]):
                response_df = recs_by_request.pop((request["request_id"], kind))
                n = min(request["n"], ratings_df[candidate_col].nunique())
                scores = (
                    np.stack(vectors[candidate_col])
                    @ vectors[query_col][request[query_col]]
                )
                assert (
                    list(response_df["rank"]) == list(range(1, n + 1))
                    and response_df[candidate_col].is_unique
                )
                assert np.allclose(response_df.score, -np.sort(-scores)[:n], atol=1e-3)
    assert not recs_by_request
    assert np.allclose(
        recs_df.score, rowwise_dot(recs_df.user_features, recs_df.movie_features)
    )

    user_factors, movie_factors = vectors.values()
    scorable_df = ratings_df[
        ratings_df.user_id.isin(user_factors.index)
        & ratings_df.movie_id.isin(movie_factors.index)
    ]
    errors = (
        rowwise_dot(
            user_factors[scorable_df.user_id], movie_factors[scorable_df.movie_id]
        )
        - scorable_df.rating
    )
    assert root_mean_square(errors) <= ratings_df.rating.std(ddof=0) / 2


def test_implicit_als_has_more_held_out_hits_than_popularity_baseline(
    spark, medium_data
):
    recs_df = result(factors.als_implicit_job, spark, medium_data)
    ratings_df = table(ratings_sql.AVERAGED_RATINGS, medium_data)
    rated_pairs = list(zip(ratings_df.user_id, ratings_df.movie_id))
    test_pairs = {
        pair for pair in rated_pairs if textbook.draw("42:r:{}:{}".format(*pair)) >= 0.7
    }
    train_df = ratings_df[[pair not in test_pairs for pair in rated_pairs]]
    assert recs_df.groupby("user_id").movie_id.nunique().to_dict() == dict.fromkeys(
        train_df.user_id, 10
    )
    assert recs_df.merge(train_df, on=["user_id", "movie_id"]).empty
    assert list(recs_df.is_hit) == [
        pair in test_pairs for pair in zip(recs_df.user_id, recs_df.movie_id)
    ]
    assert np.allclose(
        recs_df.score, rowwise_dot(recs_df.user_features, recs_df.movie_features)
    )

    popularity_ranking = textbook.top_n_keys(
        train_df.movie_id.value_counts().to_dict(), len(train_df)
    )
    baseline_hits = sum(
        (user, movie) in test_pairs
        for user, rated_movies in train_df.groupby("user_id").movie_id.agg(set).items()
        for movie in [
            movie
            for movie in popularity_ranking[: len(rated_movies) + 10]
            if movie not in rated_movies
        ][:10]
    )
    assert recs_df.is_hit.sum() >= 1.25 * baseline_hits


def test_weak_regularization_overfits(spark, small_data):
    metrics = evaluation.evaluate_als(spark, small_data).first()
    assert 0 < metrics.n_scored <= metrics.n_test
    assert metrics.train_rmse < 0.2 < metrics.rmse


def test_strong_regularization_outperforms_mean_baseline_on_held_out_ratings(
    spark, medium_data
):
    scored_df = result(factors.als_holdout_predictions, spark, medium_data)
    assert (
        root_mean_square(scored_df.score - scored_df.rating)
        <= 0.85 * scored_df.rating.std()
    )

    trials_df = result(factors.als_penalty_search, spark, medium_data)
    assert list(trials_df.penalty[trials_df.is_best]) == [0.1]
    assert (trials_df.n_scored == len(scored_df)).all() and (
        trials_df.train_rmse < trials_df.rmse
    ).all()
    assert trials_df.rmse.min() <= 0.9 * scored_df.rating.std()


def test_training_objective_decreases_monotonically(spark, small_data):
    history_df = result(factors.als_resumable_training, spark, small_data).sort_values(
        "iteration"
    )
    preferences_df = table("FROM preferences", small_data)
    assert (
        list(history_df.iteration) == list(range(1, 11))
        and (history_df.n_ratings == len(preferences_df)).all()
    )
    assert history_df.objective.is_monotonic_decreasing
    assert (
        history_df.objective > history_df.n_ratings * history_df.train_rmse**2
    ).all()
    assert history_df.train_rmse.iloc[-1] <= preferences_df.rating.std() / 2


def test_fold_in_returns_model_items_and_only_new_users(spark, awkward_data):
    factors_df = result(factors.als_fold_in_new_users, spark, awkward_data)
    ids_by_side = factors_df.groupby("side").id.agg(sorted)
    existing_df = table("FROM preferences WHERE isfinite(rating)", awkward_data)
    incoming_df = table(loading_sql.CURRENT_PREFERENCES, awkward_data)
    matched_df = incoming_df[incoming_df.item_id.isin(existing_df.item_id)]
    assert ids_by_side["item"] == sorted(set(existing_df.item_id))
    assert ids_by_side["user"] == sorted(
        set(matched_df.user_id) - set(existing_df.user_id)
    )


@pytest.mark.parametrize(
    ("query", "source", "item"),
    [
        (factors.approx_als_top_n, "FROM preferences", "item_id"),
        (
            recommendations.hybrid_recommendations,
            ratings_sql.AVERAGED_RATINGS,
            "movie_id",
        ),
    ],
    ids=["probed", "hybrid"],
)
def test_every_user_gets_ten_distinct_unrated_items(
    spark, small_data, query, source, item
):
    recs_df = result(query, spark, small_data)
    ratings_df = table(source, small_data)
    assert recs_df.groupby("user_id")[item].nunique().to_dict() == dict.fromkeys(
        ratings_df.user_id, 10
    )
    assert recs_df.merge(ratings_df, on=["user_id", item]).empty
    assert (
        recs_df.sort_values("rank")
        .groupby("user_id")
        .score.is_monotonic_decreasing.all()
    )


def test_approx_monthly_rater_counts_are_within_tolerance(spark, medium_data):
    exact_sql = common_sql.statement(
        common_sql.LOG,
        """SELECT movie_id, date_trunc('month', rated_at AT TIME ZONE 'UTC')::DATE AS month_start,
            count(*) AS n_ratings, count(DISTINCT user_id) AS exact
        FROM log WHERE rated_at IS NOT NULL GROUP BY ALL""",
    )
    approx_df = result(ratings.approx_monthly_raters, spark, medium_data)
    joined_df = pd.merge(approx_df, table(exact_sql, medium_data), how="outer")
    assert (
        abs(joined_df.n_raters - joined_df.exact) <= np.maximum(2, joined_df.exact / 20)
    ).all()


def test_short_vectors_fit_in_single_segment(spark, awkward_data):
    segments_df = ratings.item_rating_segments(spark, awkward_data).drop("segment")
    assert_same_table(
        segments_df.toArrow(), run_sql(ratings_sql.ITEM_VECTORS, awkward_data)
    )


def test_approx_item_similarity_meets_error_bounds_with_fewer_terms(
    spark, medium_data, monkeypatch
):
    term_counts = []

    def count_and_aggregate(terms_df):
        term_counts.append(terms_df.count())
        return pair_statistics(terms_df)

    monkeypatch.setattr(approximate, "pair_statistics", count_and_aggregate)
    approx_df = result(similarity.approx_item_similarity, spark, medium_data)
    exact_df = table(similarity_sql.ADJUSTED_COSINE, medium_data)
    joined_df = approx_df.merge(exact_df, "left", ["id_a", "id_b"], validate="1:1")
    assert joined_df.similarity_y.notna().all() and (joined_df.n_common >= 5).all()
    assert (joined_df.n_common >= 10).sum() >= 0.95 * (
        exact_df.dropna().n_common >= 10
    ).sum()
    assert (abs(joined_df.similarity_x - joined_df.similarity_y) <= 0.1).mean() >= 0.95
    assert sum(term_counts) < 0.9 * exact_df.n_common.sum()


def test_approx_nearest_users_have_exact_similarities_and_are_mostly_near_optimal(
    spark, awkward_data, either_route
):
    exact_sql = common_sql.statement(
        common_sql.FROM_LOG,
        common_sql.pearson("u", "i"),
        common_sql.top_k_neighbors(1_000_000),
        "SELECT id_a AS user_id, rank, id_b AS neighbor_id, similarity AS exact FROM neighbors",
    )
    approx_df = result(similarity.approx_nearest_users, spark, awkward_data)
    exact_df = table(exact_sql, awkward_data)
    same_pair_df = approx_df.merge(
        exact_df, "left", ["user_id", "neighbor_id"], validate="1:1"
    )
    assert np.allclose(same_pair_df.similarity, same_pair_df.exact, rtol=0, atol=1e-9)
    same_rank_df = approx_df.merge(
        exact_df[exact_df["rank"] <= 3], "outer", ["user_id", "rank"], validate="1:1"
    )
    assert (same_rank_df.similarity >= same_rank_df.exact - 0.05).mean() >= 0.97
