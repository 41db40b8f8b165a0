import re
from collections import defaultdict
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemill.jobs import factor_models
from tastemill.operators import als, als_lists
from tastemill.operators.als import AlsSettings, train_als
from tastemill.operators.evaluation import (
    ALL_USERS,
    Split,
    evaluate_factors,
    split_at_random,
)
from tastemill.operators.hybrid import Blend, fit_blend, fit_hybrid
from tastemill.operators.item_knn import predict_item_knn
from tastemill.operators.least_squares import init_item_factors
from tastemill.operators.ratings import CELL_KEY
from tastemill.plans.scratch import materialize
from tastemill.session import setting
from tests.support import (
    create_df,
    collect_dict,
    get_physical_plan,
    make_low_rank_ratings,
    collect_rankings,
    collect_tuples,
    collect_vectors,
)

ROWS = make_low_rank_ratings(80, 50, density=0.5)
LOW_RANK_SETTINGS = AlsSettings(rank=3)
SETTINGS = replace(LOW_RANK_SETTINGS, iterations=4)


@pytest.fixture(scope="module")
def ratings(spark):
    return create_df(spark, ROWS)


@pytest.fixture(scope="module")
def split(ratings):
    return split_at_random(ratings, ALL_USERS)


@pytest.fixture(scope="module")
def model(split):
    return train_als(split.train, LOW_RANK_SETTINGS)


def solve_ridge(fixed_factors, ratings, penalty):
    fixed_factors = np.array(fixed_factors)
    normal_matrix = fixed_factors.T @ fixed_factors + penalty * len(
        fixed_factors
    ) * np.eye(fixed_factors.shape[1])
    return np.linalg.solve(normal_matrix, fixed_factors.T @ ratings)


def top_n_keys(scores, n):
    return sorted(scores, key=scores.get, reverse=True)[:n]


def test_als_recovers_low_rank_matrix_and_preserves_64_bit_ids(split, model):
    assert set(collect_vectors(model.users, "user_id")) == {user for user, _, _ in ROWS}
    assert evaluate_factors(split, model).first().rmse < 0.25


def test_hot_keys_are_split_across_blocks_and_merged(spark, monkeypatch):
    monkeypatch.setattr(als, "MAX_BLOCK_RATINGS", 1_200)
    skewed_df = create_df(
        spark, make_low_rank_ratings(1_500, 8, np.array([1.0] * 3 + [0.4] * 5))
    )
    trained_model = train_als(skewed_df, LOW_RANK_SETTINGS)
    assert (
        sorted(collect_dict(trained_model.items, "n_ratings", "item_id").values())[-3:]
        == [1_500] * 3
    )
    assert (
        evaluate_factors(Split(skewed_df, skewed_df), trained_model).first().rmse < 0.15
    )


def test_implicit_half_step_solves_weighted_regression(ratings, model):
    user_factors = collect_vectors(model.users, "user_id")
    rated_pairs = {row[:2] for row in ROWS}
    item_step = LOW_RANK_SETTINGS.half_step(
        ratings.withColumn("rating", F.lit(1.0)), "item_id"
    )
    fixed_factors = np.array(list(user_factors.values()))
    for item, item_vector in collect_vectors(
        item_step.fit_implicit(model.users, 7), "item_id"
    ).items():
        is_rated = np.array([(user, item) in rated_pairs for user in user_factors])
        normal_matrix = fixed_factors.T * (
            1 + 7 * is_rated
        ) @ fixed_factors + LOW_RANK_SETTINGS.penalty * is_rated.sum() * np.eye(3)
        assert item_vector == pytest.approx(
            np.linalg.solve(normal_matrix, fixed_factors.T @ (8 * is_rated)), abs=1e-5
        )


def test_train_by_aggregation_matches_reference_als(ratings, as_if_huge):
    def update_factors(fixed_factors, rows):
        terms_by_id = defaultdict(list)
        for target_id, fixed_id, rating in rows:
            terms_by_id[target_id].append((fixed_factors[fixed_id], rating))
        return {
            target_id: solve_ridge(*zip(*terms), SETTINGS.penalty)
            for target_id, terms in terms_by_id.items()
        }

    item_factors = collect_vectors(
        init_item_factors(ratings, SETTINGS.rank, SETTINGS.seed), "item_id"
    )
    for _ in range(2):
        item_factors = update_factors(
            update_factors(item_factors, ROWS),
            [(item, user, rating) for user, item, rating in ROWS],
        )
    trained_model = als.train_by_aggregation(ratings, replace(SETTINGS, iterations=2))
    for item, item_vector in collect_vectors(trained_model.items, "item_id").items():
        assert item_vector == pytest.approx(item_factors[item], abs=1e-4)


@pytest.mark.parametrize("change", [{"rank": 0}, {"iterations": 0}, {"penalty": 0.0}])
def test_settings_must_be_positive(change):
    with pytest.raises(ValueError):
        AlsSettings(**change)


def test_top_n_rankings_match_brute_force(split, model, either_route):
    user_factors = collect_vectors(model.users, "user_id")
    item_factors = collect_vectors(model.items, "item_id")
    rated_pairs = set(collect_tuples(split.train, *CELL_KEY))
    recs_df = als_lists.recommend_items(model, 5, exclude=split.train)
    assert collect_rankings(recs_df, "user_id", "item_id") == {
        user: top_n_keys(
            {
                item: user_vector @ item_factors[item]
                for item in item_factors
                if (user, item) not in rated_pairs
            },
            5,
        )
        for user, user_vector in user_factors.items()
    }
    assert collect_rankings(als_lists.recommend_users(model), "item_id", "user_id") == {
        item: top_n_keys(
            {user: user_factors[user] @ item_vector for user in user_factors}, 3
        )
        for item, item_vector in item_factors.items()
    }
    unit_vectors = {
        item: item_vector / np.linalg.norm(item_vector)
        for item, item_vector in item_factors.items()
    }
    assert collect_rankings(als_lists.similar_items(model, 4), "id", "neighbor_id") == {
        item: top_n_keys(
            {
                other: unit_vectors[item] @ unit_vectors[other]
                for other in unit_vectors
                if other != item
            },
            4,
        )
        for item in unit_vectors
    }


def test_save_and_load_preserves_model_scores(spark, ratings, model, tmp_path):
    with pytest.raises(FileNotFoundError):
        factor_models.load_model(spark, str(tmp_path))
    factor_models.save_model(model, str(tmp_path))
    loaded_model = factor_models.load_model(spark, str(tmp_path))
    assert collect_tuples(loaded_model.score(ratings)) == collect_tuples(
        model.score(ratings)
    )


def test_add_new_users_matches_ridge_solution_and_preserves_existing_users(
    spark, model, tmp_path
):
    path = str(tmp_path)
    item_factors = collect_vectors(model.items, "item_id")
    item_a, item_b = list(item_factors)[:2]
    new_ratings_df = create_df(
        spark,
        [
            (1, item_a, 5.0),
            (1, item_b, 2.0),
            (1, 404, 1.0),
            (2, 404, 3.0),
            (ROWS[0][0], item_a, 1.0),
        ],
    )
    factor_models.save_model(model, path)
    assert factor_models.add_new_users(path, new_ratings_df, penalty=0.1).count() == 1
    assert factor_models.add_new_users(path, new_ratings_df).count() == 0

    user_factors = collect_dict(
        factor_models.load_model(spark, path).users, "features", "user_id"
    )
    expected = solve_ridge([item_factors[item_a], item_factors[item_b]], [5, 2], 0.1)
    assert user_factors.pop(1) == pytest.approx(expected, abs=1e-6)
    assert user_factors == collect_dict(model.users, "features", "user_id")


def test_tune_penalty_saves_best_model(spark, split, tmp_path):
    trials = factor_models.tune_penalty(
        split, str(tmp_path), [2.0, 0.02], SETTINGS
    ).collect()
    assert [(trial.trial, trial.is_best) for trial in trials] == [(1, False), (2, True)]
    best_model = factor_models.load_model(spark, str(tmp_path))
    assert evaluate_factors(split, best_model).first().rmse == pytest.approx(
        trials[1].rmse
    )


def test_resumed_training_matches_uninterrupted_run(ratings, tmp_path, monkeypatch):
    baseline_job = factor_models.ResumableTraining(
        ratings, f"{tmp_path}/whole", SETTINGS
    )
    expected = baseline_job.run()

    interrupted_job = factor_models.ResumableTraining(
        ratings, f"{tmp_path}/stopped", SETTINGS
    )
    original_replace = interrupted_job.items.replace

    def fail_after_two_iterations(df, iteration):
        if iteration > 2:
            raise InterruptedError
        return original_replace(df, iteration)

    monkeypatch.setattr(interrupted_job.items, "replace", fail_after_two_iterations)
    with pytest.raises(InterruptedError):
        interrupted_job.run()
    resumed_model = factor_models.ResumableTraining(
        ratings, f"{tmp_path}/stopped", SETTINGS
    ).run()
    assert len(list(tmp_path.glob("stopped/**/_SUCCESS"))) == 2 * SETTINGS.iterations

    user_factors = collect_vectors(expected.users, "user_id")
    item_factors = collect_vectors(expected.items, "item_id")
    for item, item_vector in collect_vectors(resumed_model.items, "item_id").items():
        assert item_vector == pytest.approx(item_factors[item], abs=1e-5)

    squared_errors = [
        (user_factors[user] @ item_factors[item] - rating) ** 2
        for user, item, rating in ROWS
    ]
    l2_term = sum(
        user_factors[user] @ user_factors[user]
        + item_factors[item] @ item_factors[item]
        for user, item, _ in ROWS
    )
    assert collect_tuples(baseline_job.convergence())[-1] == pytest.approx(
        (
            4,
            len(ROWS),
            np.sqrt(np.mean(squared_errors)),
            sum(squared_errors) + SETTINGS.penalty * l2_term,
        ),
        rel=1e-5,
    )


def test_fit_blend_shrinks_least_squares_fit_toward_average(spark):
    base_scores = np.random.default_rng(0).normal(3, size=(100, 2)).tolist()
    rows = [
        (als_score, knn_score, 0.5 + 0.6 * als_score + 0.2 * knn_score)
        for als_score, knn_score in base_scores
    ]
    scored_df = create_df(
        spark, rows, "factor_score double, neighbor_score double, rating double"
    )
    assert list(vars(fit_blend(scored_df, 1e-9)).values()) == pytest.approx(
        [0.5, 0.6, 0.2]
    )
    assert (
        0.2
        < fit_blend(scored_df).neighbor_weight
        < fit_blend(scored_df.limit(9)).neighbor_weight
    )
    assert fit_blend(scored_df.limit(0)) == Blend()


@pytest.fixture(scope="module")
def noisy_split(spark):
    rows = make_low_rank_ratings(400, 60, density=0.3, noise=0.5)
    rows += [(2**40 + user, user, 5.0 - user % 2) for user in range(60)]
    rows += [(1, 1, 4.0), (2, 99, 5.0)]
    return split_at_random(
        create_df(spark, rows), replace(ALL_USERS, train_share=0.8, seed=7)
    )


@pytest.fixture(scope="module")
def hybrid(noisy_split):
    return fit_hybrid(noisy_split.train)


def test_blend_outperforms_both_base_models_on_held_out_ratings(noisy_split, hybrid):
    score_cols = ("score", "factor_score", "neighbor_score")
    mse_exprs = (F.avg(F.pow(F.col(name) - F.col("rating"), 2)) for name in score_cols)
    blend_mse, *base_mses = hybrid.score(noisy_split.test).agg(*mse_exprs).first()
    assert blend_mse < min(base_mses)


def test_hybrid_recommends_highest_scoring_unrated_items(spark, noisy_split, hybrid):
    rated_pairs = set(collect_tuples(noisy_split.train, *CELL_KEY))
    users, items = map(set, zip(*rated_pairs))
    assert sum(
        collect_dict(hybrid.factors.items, "n_ratings", "item_id").values()
    ) == len(rated_pairs)
    unrated_df = create_df(
        spark, set(product(users, items)) - rated_pairs, "user_id long, item_id long"
    )
    scores_by_user = defaultdict(list)
    for user, score in collect_tuples(hybrid.score(unrated_df), "user_id", "score"):
        scores_by_user[user].insert(0, score)
    actual = collect_rankings(hybrid.recommend(), "user_id", "score")
    assert actual == {
        user: pytest.approx(scores[:10], abs=2e-6)
        for user, scores in scores_by_user.items()
    }


def test_hybrid_recommend_materializes_only_relevant_candidates(hybrid, monkeypatch):
    expected = collect_tuples(hybrid.recommend().filter("rank = 1"))
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        if "score" in materialized_df.columns:
            row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("tastemill.operators.hybrid.materialize", materialize_and_count)
    assert collect_tuples(hybrid.recommend(n=1)) == expected
    assert (
        max(row_counts) < predict_item_knn(hybrid.ratings, hybrid.neighbors).count() / 4
    )

    # Lower the limit so the longest user histories no longer fit in one scoring partition.
    monkeypatch.setattr("tastemill.operators.scoring.RATINGS_PER_LANE", 20)
    assert collect_tuples(hybrid.recommend(n=1)) == expected


def test_layout_colocates_users_and_items_in_balanced_blocks_despite_hot_item(
    spark, monkeypatch
):
    monkeypatch.setattr("tastemill.operators.circles.MIN_RATINGS", 0)
    monkeypatch.setattr(als, "MAX_BLOCK_RATINGS", 2_000)
    skewed_ratings = [
        (user, user // 8 * 8 + offset, 1.0 + offset / 2)
        for user in range(800)
        for offset in range(8)
    ]
    skewed_ratings = create_df(
        spark, skewed_ratings + [(user, -1, 3.0) for user in range(1_600)]
    )
    layout = als.build_layout(skewed_ratings)
    index_pairs = np.array(collect_tuples(layout.rows, "user", "item"))
    block_ids = index_pairs % layout.n_blocks
    assert layout.n_blocks == 4 and len(set(map(tuple, index_pairs))) == 8_000
    assert len(set(zip(index_pairs[:, 1], block_ids[:, 0]))) < 1.1 * 801
    assert np.bincount(block_ids[:, 0]).max() < 1.5 * 2_000
    trained_model = train_als(skewed_ratings, SETTINGS, layout)
    assert (
        evaluate_factors(Split(skewed_ratings, skewed_ratings), trained_model)
        .first()
        .rmse
        < 0.15
    )


@pytest.fixture
def as_if_few_items(monkeypatch):
    """Force the small-catalog path and disable Spark ALS, which shuffles user factors."""
    monkeypatch.setattr("tastemill.operators.small_catalog.MIN_RATINGS_PER_ITEM", 10)
    monkeypatch.setattr("tastemill.operators.small_catalog.RATINGS_PER_CHUNK", 60)
    monkeypatch.delattr(als, "ALS")


def assert_same_vectors(actual, expected):
    actual, expected = (collect_tuples(model.factors()) for model in (actual, expected))
    assert [(*row[:2], row[3]) for row in actual] == [
        (*row[:2], row[3]) for row in expected
    ]
    assert np.allclose(
        [row[2] for row in actual], [row[2] for row in expected], atol=1e-4
    )


def test_small_catalog_training_matches_aggregation_without_spark_als(
    ratings, as_if_few_items
):
    settings = replace(LOW_RANK_SETTINGS, iterations=2)
    assert_same_vectors(
        train_als(ratings, settings), als.train_by_aggregation(ratings, settings)
    )


def test_small_catalog_model_fits_ratings_after_reload(
    spark, ratings, as_if_few_items, tmp_path
):
    factor_models.save_model(train_als(ratings, SETTINGS), str(tmp_path))
    loaded_model = factor_models.load_model(spark, str(tmp_path))
    user_factors = collect_vectors(loaded_model.users, "user_id")
    item_factors = collect_vectors(loaded_model.items, "item_id")
    errors = [
        user_factors[user] @ item_factors[item] - rating for user, item, rating in ROWS
    ]
    assert np.sqrt(np.mean(np.square(errors))) < np.std([row[2] for row in ROWS]) / 2


def test_small_catalog_implicit_training_matches_aggregation_without_spark_als(
    ratings, as_if_few_items
):
    interactions_df = ratings.select(*CELL_KEY)
    settings = replace(als.IMPLICIT_SETTINGS, rank=3, iterations=2)
    assert_same_vectors(
        train_als(interactions_df, settings),
        als.train_by_aggregation(interactions_df, settings),
    )


def test_repeated_half_steps_shuffle_each_vector_once_per_block(
    ratings, model, as_if_huge, monkeypatch
):
    monkeypatch.setattr("tastemill.operators.circles.MIN_RATINGS", 1)
    for step, fixed_df in zip(
        LOW_RANK_SETTINGS.half_steps(ratings), (model.items, model.users)
    ):
        assert step.bundles.count() <= fixed_df.count() * step.n_blocks < len(ROWS) / 3
        expected = collect_vectors(
            LOW_RANK_SETTINGS.half_step(ratings, step.side).fit(fixed_df), step.side
        )
        assert collect_dict(step.fit(fixed_df), "features", step.side) == {
            id_: pytest.approx(vector.tolist(), abs=1e-5)
            for id_, vector in expected.items()
        }


def test_fold_in_users_supports_model_trained_with_clustered_layout(
    spark, ratings, monkeypatch
):
    monkeypatch.setattr("tastemill.operators.circles.MIN_RATINGS", 1)
    trained_model = train_als(ratings, replace(LOW_RANK_SETTINGS, iterations=1))
    item = ROWS[0][1]
    new_ratings_df = create_df(spark, [(1, item, 4.0), *ROWS])
    expected = solve_ridge(
        [collect_vectors(trained_model.items, "item_id")[item]],
        [4],
        LOW_RANK_SETTINGS.penalty,
    )
    actual = collect_dict(
        als.fold_in_users(trained_model, new_ratings_df), "features", "user_id"
    )
    assert actual == {1: pytest.approx(expected.tolist(), abs=1e-5)}


def test_small_catalog_items_with_identical_ratings_are_nearest_neighbors(
    spark, as_if_few_items
):
    original_item = ROWS[0][1]
    copied_ratings = [
        (user, 7, rating) for user, item, rating in ROWS if item == original_item
    ]
    trained_model = train_als(
        create_df(spark, ROWS + copied_ratings),
        replace(LOW_RANK_SETTINGS, iterations=2),
    )
    neighbors = collect_rankings(
        als_lists.similar_items(trained_model, 1), "id", "neighbor_id"
    )
    assert (neighbors[7], neighbors[original_item]) == ([original_item], [7])


def test_implicit_recommendations_join_hits_and_user_factors_without_reshuffling(
    spark, ratings
):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        recs_df = factor_models.recommend_from_implicit_feedback(
            ratings, replace(als.IMPLICIT_SETTINGS, iterations=1), n=3
        )
        assert not re.search(
            r"Exchange hashpartitioning\(user_id#\w+, \D", get_physical_plan(recs_df)
        )
        hits = collect_dict(recs_df, "is_hit", *CELL_KEY)
    test_pairs = set(
        collect_tuples(split_at_random(ratings, ALL_USERS).test, *CELL_KEY)
    )
    assert hits == {pair: pair in test_pairs for pair in hits}
    assert set(hits.values()) == {True, False}
