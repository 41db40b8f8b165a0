"""Queries that aggregate and reshape ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.numeric import rounded
from tastemill.jobs.item_cf import read_ratings_and_catalog
from tastemill.operators import preview, ratings
from tastemill.operators.catalog import catalog_activity
from tastemill.operators.matrix import build_user_item_grid
from tastemill.queries import inputs
from tastemill.sources.readers import read_ratings
from tastemill.sources.tables import rename_item_to_movie

DECIMALS = 9


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the rating log by averaging the ratings per user and movie."""
    return rename_item_to_movie(
        ratings.dedupe_ratings(inputs.rating_log(spark, data_dir))
    )


def user_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count, distinct movie count and mean rating."""
    means = ratings.user_mean_ratings(inputs.rating_log(spark, data_dir))
    return means.withColumnRenamed("n_items", "n_movies")


def movie_rater_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and raters per movie, including movies unrated or missing from the catalog."""
    rating_log = inputs.rating_log(spark, data_dir)
    movies = inputs.load_movies(spark, data_dir)
    return rename_item_to_movie(catalog_activity(rating_log, movies))


def approx_monthly_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and approximate distinct rater count per movie and month."""
    return rename_item_to_movie(
        ratings.monthly_raters(inputs.rating_log(spark, data_dir))
    )


def center_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the user's mean from each rating in the log and add the movie's rating count."""
    rating_log = inputs.rating_log(spark, data_dir)
    centered = ratings.attach_rater_counts(
        ratings.center_ratings(rating_log), ratings.item_popularity(rating_log)
    )
    return rename_item_to_movie(centered).select(
        "user_id",
        "movie_id",
        "rating",
        "user_mean",
        rounded(F.col("centered"), DECIMALS).alias("centered"),
        F.col("n_raters").alias("n_ratings"),
    )


def item_rating_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse vector of user-mean-centered ratings for each item in the preference store."""
    return ratings.item_rating_vectors(_centered_preferences(spark, data_dir))


def item_rating_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build item rating vectors in segments whose length is bounded regardless of popularity."""
    return ratings.item_rating_segments(_centered_preferences(spark, data_dir))


def sql_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the rating files as the view ``movie_ratings``, and select its first ten rows."""
    parsed_ratings = read_ratings(spark, inputs.path(data_dir, "rating_lines"))
    return rename_item_to_movie(
        preview.sql_preview(ratings.prepare_ratings(parsed_ratings), "movie_ratings")
    )


def user_movie_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join the users in the rating files with the catalog movies and flag unrated pairs."""
    observed_ratings, catalog = read_ratings_and_catalog(
        spark, *inputs.get_rating_file_paths(data_dir)
    )
    return rename_item_to_movie(build_user_item_grid(observed_ratings, catalog))


def _centered_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    centered = ratings.center_ratings(inputs.preferences(spark, data_dir))
    rounded_cols = {
        name: rounded(F.col(name), DECIMALS) for name in ("centered", "user_mean")
    }
    return centered.withColumns(rounded_cols)
