"""Queries that load files and merge them into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.jobs import stores
from tastemill.jobs.named_als import encode_named_file
from tastemill.plans.scratch import scratch_path
from tastemill.queries import inputs
from tastemill.sources import readers
from tastemill.sources.tables import rename_item_to_movie


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse rating lines into typed rows, dropping malformed lines."""
    ratings = readers.read_ratings(spark, inputs.path(data_dir, "rating_lines"))
    return rename_item_to_movie(ratings, "line_no", "user_id", "movie_id", "rating")


def load_ratings_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only rating files with no malformed lines and return each file's validation result."""
    path = inputs.path(data_dir, "rating_lines")
    return stores.load_files_strict(
        spark, path, scratch_path(spark, "strict-load")
    ).files


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the movie file into IDs and full titles."""
    return rename_item_to_movie(
        readers.read_catalog(spark, inputs.path(data_dir, "movie_lines"))
    )


def read_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current ratings after applying the preference file's updates and deletes."""
    return readers.read_preferences(spark, inputs.path(data_dir, "preference_lines"))


def encode_named_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a dense integer user index to ratings keyed by user name."""
    ratings = encode_named_file(
        spark, inputs.path(data_dir, "named_rating_lines")
    ).ratings
    return rename_item_to_movie(
        ratings, "line_no", "user_name", "user_index", "movie_id", "rating"
    )


def extend_user_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense indices to the store's users, then to new users in the preference file."""
    dictionary = stores.UserDictionary(spark, scratch_path(spark, "user-dictionary"))
    dictionary.seed(inputs.preference_store(spark, data_dir))
    return dictionary.apply_file(inputs.path(data_dir, "preference_lines"))


def apply_preference_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the preference file to the store and return its rows with their change status."""
    store = stores.PreferenceStore(spark, scratch_path(spark, "preferences"))
    store.seed(inputs.preference_store(spark, data_dir))
    return store.apply_file(inputs.path(data_dir, "preference_lines"))


def merge_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the rating files with the log, keeping the latest rating per user and movie."""
    store = stores.CurrentRatings(spark, scratch_path(spark, "current-ratings"))
    store.seed(inputs.rating_log(spark, data_dir))
    return rename_item_to_movie(
        store.merge_files(inputs.path(data_dir, "rating_lines"))
    )
