"""Loaders for the input tables, each stored as ``NAME.parquet`` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators.ratings import prepare_ratings, filter_valid_ratings
from tastemill.sources import tables
from tastemill.sources.readers import read_baskets


def path(data_dir: str, table: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{table}.parquet"


def get_rating_file_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the ``rating_lines`` and ``movie_lines`` tables."""
    return path(data_dir, "rating_lines"), path(data_dir, "movie_lines")


def rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of the rating log without deduplicating them."""
    return filter_valid_ratings(
        tables.read_table(spark, path(data_dir, "ratings"), tables.RATING_LOG_SCHEMA)
    )


def movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating log and materialize the mean rating per user and movie."""
    return prepare_ratings(rating_log(spark, data_dir))


def preference_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unfiltered preference store."""
    return tables.read_table(
        spark, path(data_dir, "preferences"), tables.PREFERENCES_SCHEMA
    )


def preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the preference store, keeping only finite ratings."""
    return filter_valid_ratings(preference_store(spark, data_dir))


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movie catalog for the rating log. It may contain duplicate IDs."""
    return tables.read_table(spark, path(data_dir, "movies"), tables.MOVIES_SCHEMA)


def chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movie popularity chart."""
    return tables.read_table(spark, path(data_dir, "hot_movies"), tables.CHART_SCHEMA)


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recommendation requests, including redelivered duplicates."""
    return tables.read_table(
        spark, path(data_dir, "rec_requests"), tables.REQUESTS_SCHEMA
    )


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shopping baskets."""
    return read_baskets(spark, path(data_dir, "basket_lines"))
