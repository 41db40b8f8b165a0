"""Queries for ALS model training, tuning and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.jobs import factor_models
from tastemill.jobs.named_als import train_named_model
from tastemill.jobs.preference_lists import recommend_with_factor_model
from tastemill.operators.als import (
    CLOSE_FIT_SETTINGS,
    REGULARIZED_SETTINGS,
    FactorModel,
    train_als,
)
from tastemill.operators.als_lists import recommend_items, similar_items
from tastemill.operators.evaluation import ALL_USERS, split_at_random
from tastemill.operators.serving import serve_from_factors
from tastemill.operators.vector_search import DEFAULT_PROBES
from tastemill.plans.joins import lookup
from tastemill.plans.scratch import scratch_path
from tastemill.queries import inputs
from tastemill.sources.readers import read_preferences
from tastemill.sources.tables import rename_item_to_movie

SCORE_AND_VECTORS = ("score", "user_features", "movie_features")


def als_named_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ALS on ratings keyed by user name and recommend the top three movies per user."""
    model = train_named_model(spark, inputs.path(data_dir, "named_rating_lines"))
    return rename_item_to_movie(
        model.movies_for_users(), "user_name", "rank", "movie_id", *SCORE_AND_VECTORS
    )


def als_audience_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ALS on ratings keyed by user name and recommend the top three users per movie."""
    model = train_named_model(spark, inputs.path(data_dir, "named_rating_lines"))
    return rename_item_to_movie(
        model.users_for_movies(), "movie_id", "rank", "user_name", *SCORE_AND_VECTORS
    )


def als_wr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorise the preference file and recommend ten unrated items to every user."""
    recommendations = recommend_with_factor_model(
        spark, inputs.path(data_dir, "preference_lines")
    )
    return recommendations.select(
        "user_id", "rank", "item_id", "score", "user_features", "item_features"
    )


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ALS on the rating log, save the model and return the reloaded factor vectors."""
    path = scratch_path(spark, "factor-model")
    factor_models.save_model(
        train_als(inputs.movie_ratings(spark, data_dir), CLOSE_FIT_SETTINGS), path
    )
    return movie_factors(factor_models.load_model(spark, path))


def als_saved_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ALS on the rating log, then serve movie and audience requests from the saved model."""
    path = scratch_path(spark, "factor-model")
    factor_models.save_model(
        train_als(inputs.movie_ratings(spark, data_dir), CLOSE_FIT_SETTINGS), path
    )
    model = factor_models.load_model(spark, path)
    responses = model.with_vectors(
        serve_from_factors(inputs.load_requests(spark, data_dir), model)
    )
    output_cols = ("request_id", "kind", "rank", "user_id", "movie_id")
    return rename_item_to_movie(
        responses.replace("items", "movies", "kind"), *output_cols, *SCORE_AND_VECTORS
    )


def als_implicit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten movies per user from implicit feedback and flag hits in the holdout set."""
    recommendations = factor_models.recommend_from_implicit_feedback(
        inputs.rating_log(spark, data_dir)
    )
    output_cols = ("user_id", "rank", "movie_id", "score", "is_hit")
    return rename_item_to_movie(
        recommendations, *output_cols, "user_features", "movie_features"
    )


def als_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out preferences with predictions from a regularized ALS model."""
    train, test = split_at_random(inputs.preferences(spark, data_dir), ALL_USERS)
    return train_als(train, REGULARIZED_SETTINGS).score(test)


def als_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three regularization values on held-out preferences and save the best model."""
    split = split_at_random(inputs.preferences(spark, data_dir), ALL_USERS)
    return factor_models.tune_penalty(split, scratch_path(spark, "factor-model"))


def als_resumable_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ALS on the preferences, checkpoint each iteration and report convergence."""
    checkpoint_dir = scratch_path(spark, "training")
    training = factor_models.ResumableTraining(
        inputs.preferences(spark, data_dir), checkpoint_dir
    )
    training.run()
    return training.convergence()


def als_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's factor vector and its ten nearest neighbors in factor space."""
    model = train_als(inputs.movie_ratings(spark, data_dir))
    neighbors = similar_items(model).withColumnRenamed("id", "item_id")
    neighbors = lookup(neighbors, model.items, "item_id")
    return rename_item_to_movie(
        neighbors, "movie_id", "rank", "neighbor_id", "similarity", "features"
    )


def als_fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in the preference file's new users; return their factors and the fixed item factors."""
    path = scratch_path(spark, "factor-model")
    factor_models.save_model(train_als(inputs.preferences(spark, data_dir)), path)
    incoming_ratings = read_preferences(
        spark, inputs.path(data_dir, "preference_lines")
    )
    new_user_factors = factor_models.add_new_users(path, incoming_ratings)
    item_factors = factor_models.load_model(spark, path).items
    return FactorModel(new_user_factors, item_factors).factors().drop("n_ratings")


def approx_als_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unrated items per user, found by probing a few clusters of item vectors."""
    ratings = inputs.preferences(spark, data_dir)
    return recommend_items(
        train_als(ratings, REGULARIZED_SETTINGS), exclude=ratings, probes=DEFAULT_PROBES
    )


def movie_factors(model: FactorModel) -> DataFrame:
    """Return all factor vectors as ``side`` ("user" or "movie"), ``id`` and ``features``."""
    side = F.when(F.col("side") == "item", "movie").otherwise(F.col("side"))
    return model.factors().select(side.alias("side"), "id", "features")
