"""Queries for predictions and recommendations from neighborhood models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.jobs import item_cf, preference_lists
from tastemill.operators import item_knn, matrix
from tastemill.operators.catalog import catalog_coverage, catalog_titles
from tastemill.operators.hybrid import fit_hybrid
from tastemill.operators.item_based import recommend_item_based
from tastemill.operators.neighbors import item_neighbors
from tastemill.operators.pooled import pooled_item_scores
from tastemill.operators.serving import requested_cells, serve_item_based, serve_lists
from tastemill.plans.joins import lookup
from tastemill.plans.scratch import scratch_path
from tastemill.queries import inputs
from tastemill.sources.tables import rename_item_to_movie


def recommend_item_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated catalog movies per user using item k-NN."""
    ratings = inputs.movie_ratings(spark, data_dir)
    movies = inputs.load_movies(spark, data_dir)
    recommendations = item_knn.recommend_item_knn(
        ratings, item_knn.fit_item_knn(ratings), movies
    )
    return _join_titles(recommendations, movies)


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recommendations and raters of each catalog movie."""
    ratings = inputs.movie_ratings(spark, data_dir)
    movies = inputs.load_movies(spark, data_dir)
    recommendations = item_knn.recommend_item_knn(
        ratings, item_knn.fit_item_knn(ratings), movies
    )
    return rename_item_to_movie(catalog_coverage(recommendations, ratings, movies))


def predict_item_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for all unrated user-item pairs that item k-NN can score."""
    ratings = inputs.preferences(spark, data_dir)
    return item_knn.predict_item_knn(ratings, item_knn.fit_item_knn(ratings))


def pooled_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one score per movie from all users' ratings of its neighbors."""
    ratings = inputs.movie_ratings(spark, data_dir)
    return rename_item_to_movie(pooled_item_scores(ratings, item_neighbors(ratings)))


def predictions_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted entries of the rating matrix for requesting users only."""
    ratings = inputs.movie_ratings(spark, data_dir)
    movies = inputs.load_movies(spark, data_dir)
    requests = inputs.load_requests(spark, data_dir)
    scores = item_knn.predict_item_knn(
        ratings, item_knn.fit_item_knn(ratings), movies, requests
    )
    completed_matrix = matrix.complete_rating_matrix(ratings, scores, movies)
    return rename_item_to_movie(
        matrix.predictions_for_users(completed_matrix, requests)
    )


def candidate_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate movie neighbors for each requested user-movie pair."""
    neighbors = item_knn.fit_item_knn(inputs.movie_ratings(spark, data_dir))
    requested_pairs = requested_cells(inputs.load_requests(spark, data_dir))
    candidates = item_knn.join_candidate_neighbors(requested_pairs, neighbors)
    return rename_item_to_movie(
        candidates, "user_id", "movie_id", "neighbor_id", "similarity"
    )


def running_weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested prediction's running weighted score as neighbors are added."""
    ratings = inputs.movie_ratings(spark, data_dir)
    requested_pairs = requested_cells(inputs.load_requests(spark, data_dir))
    running_scores = item_knn.running_weighted_score(
        ratings, item_knn.fit_item_knn(ratings), requested_pairs
    )
    return rename_item_to_movie(running_scores)


def serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve item k-NN recommendations for each request, falling back to popular movies."""
    ratings = inputs.movie_ratings(spark, data_dir)
    requests = inputs.load_requests(spark, data_dir)
    popular_movies = inputs.chart(spark, data_dir)
    return rename_item_to_movie(
        serve_lists(requests, ratings, item_knn.fit_item_knn(ratings), popular_movies)
    )


def recommend_item_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items per user in the preference store using Pearson item similarity."""
    return recommend_item_based(
        inputs.preferences(spark, data_dir), similarity="pearson"
    )


def hybrid_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated catalog movies per user using a learned blend of k-NN and ALS."""
    movies = inputs.load_movies(spark, data_dir)
    return _join_titles(
        fit_hybrid(inputs.movie_ratings(spark, data_dir)).recommend(movies), movies
    )


def item_cf_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish similarities and the pooled rating matrix, and return each user's top ten movies."""
    output_path = scratch_path(spark, "pooled-matrix")
    result = item_cf.publish_pooled_matrix(
        spark, *inputs.get_rating_file_paths(data_dir), output_path
    )
    return rename_item_to_movie(result.recommendations())


def item_cf_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the rating and movie files as SQL views and score movies using five neighbors."""
    return rename_item_to_movie(
        item_cf.fit_with_sql_views(
            spark, *inputs.get_rating_file_paths(data_dir)
        ).scores()
    )


def complete_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the observed ratings together with each user's personalized predictions."""
    output_path = scratch_path(spark, "personal-matrix")
    result = item_cf.publish_personal_matrix(
        spark, *inputs.get_rating_file_paths(data_dir), output_path
    )
    return rename_item_to_movie(result.matrix)


def item_based_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items per user in the preference file using city-block item similarity."""
    return preference_lists.item_based_lists(
        spark, inputs.path(data_dir, "preference_lines")
    )


def item_based_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests using city-block similarity to only the movies the requesting users rated."""
    requests = inputs.load_requests(spark, data_dir)
    return rename_item_to_movie(
        serve_item_based(requests, inputs.movie_ratings(spark, data_dir))
    )


def user_based_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items per user in the preference file using the three most similar users."""
    return preference_lists.user_based_lists(
        spark, inputs.path(data_dir, "preference_lines")
    )


def _join_titles(recommendations: DataFrame, movies: DataFrame) -> DataFrame:
    with_titles = lookup(recommendations, catalog_titles(movies), "item_id")
    return rename_item_to_movie(
        with_titles, "user_id", "rank", "movie_id", "title", "score"
    )
