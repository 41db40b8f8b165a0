"""Similarity and nearest-neighbour queries for movies, items and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.numeric import rounded
from tastemill.jobs.stores import SimilarityStore
from tastemill.operators import approximate, neighbors, similarity, user_neighbors
from tastemill.operators.catalog import catalog_titles
from tastemill.operators.ratings import center_ratings
from tastemill.plans.joins import lookup
from tastemill.plans.scratch import scratch_path
from tastemill.queries import inputs
from tastemill.sources.readers import read_similarity
from tastemill.sources.writers import write_similarity


def movie_pair_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dot product and squared norms of centred ratings for each movie pair."""
    centered_df = center_ratings(inputs.movie_ratings(spark, data_dir))
    rounded_cols = {
        name: rounded(F.col(name), 9) for name in ("dot", "norm_sq_a", "norm_sq_b")
    }
    return similarity.centered_pair_statistics(centered_df).withColumns(rounded_cols)


def adjusted_cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted cosine similarity for each co-rated movie pair."""
    return similarity.adjusted_cosine_similarity(inputs.movie_ratings(spark, data_dir))


def dense_cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted cosine similarity, scaled by 2, for all pairs of rated movies."""
    return similarity.dense_cosine_similarity(inputs.movie_ratings(spark, data_dir))


def city_block_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the city-block similarity between the rater sets of all pairs of rated movies."""
    return similarity.city_block_similarity(inputs.movie_ratings(spark, data_dir))


def item_pearson_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of ratings for each co-rated movie pair."""
    return similarity.item_pearson_similarity(inputs.movie_ratings(spark, data_dir))


def user_pearson_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of preferences for each user pair with a common item."""
    return similarity.user_pearson_similarity(inputs.preferences(spark, data_dir))


def symmetrize_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges in both directions for movie pairs above the similarity threshold."""
    pairs_df = similarity.adjusted_cosine_similarity(
        inputs.movie_ratings(spark, data_dir)
    )
    filtered_df = similarity.filter_similarity(pairs_df, neighbors.MIN_ITEM_SIMILARITY)
    return similarity.symmetrize_similarity(filtered_df).withColumnRenamed(
        "id", "movie_id"
    )


def top_k_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 nearest neighbours of each movie."""
    neighbors_df = neighbors.item_neighbors(inputs.movie_ratings(spark, data_dir))
    return _format_neighbors(neighbors_df, "movie_id")


def nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest neighbours of each user in the preference store."""
    neighbors_df = user_neighbors.nearest_users(inputs.preferences(spark, data_dir))
    return _format_neighbors(neighbors_df, "user_id", "n_common")


def similar_movies_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest neighbours of each catalogue movie, with their titles."""
    movies_df = inputs.load_movies(spark, data_dir)
    neighbors_df = neighbors.similar_catalog_items(
        inputs.movie_ratings(spark, data_dir), movies_df
    )
    titles_df = catalog_titles(movies_df).toDF("neighbor_id", "neighbor_title")
    return _format_neighbors(
        lookup(neighbors_df, titles_df, "neighbor_id"),
        "movie_id",
        "neighbor_title",
        "n_common",
    )


def export_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write globally sorted item similarities and read them back with their row positions."""
    pairs_df = similarity.adjusted_cosine_similarity(
        inputs.preferences(spark, data_dir)
    )
    sorted_df = similarity.sort_similarity(pairs_df.drop("n_common"))
    return read_similarity(
        spark, write_similarity(sorted_df, scratch_path(spark, "similarity"))
    )


def refresh_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the preference file to the similarity store and return the updated similarities."""
    store = SimilarityStore(spark, scratch_path(spark, "similarity-store"))
    store.seed(inputs.preferences(spark, data_dir))
    return store.apply_file(inputs.path(data_dir, "preference_lines"))


def user_taste_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into the connected components of their nearest-neighbour graph."""
    return user_neighbors.cluster_users(inputs.preferences(spark, data_dir))


def approx_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the adjusted cosine of frequently co-rated movies, downsampling by popularity."""
    return approximate.sampled_cosine_similarity(inputs.movie_ratings(spark, data_dir))


def approx_nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three approximate nearest neighbours for each user in the rating log."""
    return _format_neighbors(
        approximate.approximate_user_neighbors(inputs.movie_ratings(spark, data_dir)),
        "user_id",
    )


def approx_overlapping_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs whose rated item sets have a Jaccard similarity of at least 0.5."""
    return approximate.overlapping_users(inputs.preferences(spark, data_dir))


def _format_neighbors(
    neighbors_df: DataFrame, id_col: str, *extra_cols: str
) -> DataFrame:
    renamed_df = neighbors_df.withColumnRenamed("id", id_col)
    return renamed_df.select(id_col, "rank", "neighbor_id", *extra_cols, "similarity")
