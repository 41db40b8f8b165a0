"""The rating matrix: ``user_id``, ``item_id``, ``rating`` and ``is_predicted`` (0 or 1)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.catalog import catalog_titles, filter_to_catalog
from tastemill.operators.ratings import (
    CELL_KEY,
    distinct_items,
    distinct_users,
    filter_by_users,
)
from tastemill.plans.grid import find_missing_cells
from tastemill.plans.joins import lookup


def complete_rating_matrix(
    ratings: DataFrame, scores: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Union the observed ratings of catalogue items with the ``scores`` of unrated cells."""
    observed = filter_to_catalog(ratings, catalog).select(
        *CELL_KEY, "rating", F.lit(0).alias("is_predicted")
    )
    predicted = scores.select(
        *CELL_KEY, F.col("score").alias("rating"), F.lit(1).alias("is_predicted")
    )
    return observed.unionByName(predicted)


def build_user_item_grid(
    ratings: DataFrame,
    catalog: DataFrame,
    users: DataFrame | None = None,
    titled: bool = False,
) -> DataFrame:
    """Build one row per user and catalogue item, including the ``title`` if ``titled``.

    Unrated cells get rating 0 and are flagged with ``is_predicted``.
    """
    user_ratings = filter_by_users(ratings, users)
    unrated = find_missing_cells(
        distinct_users(user_ratings), distinct_items(catalog), user_ratings
    )
    grid = complete_rating_matrix(
        user_ratings, unrated.withColumn("score", F.lit(0.0)), catalog
    )
    return lookup(grid, catalog_titles(catalog), "item_id") if titled else grid


def flag_unrated(cells: DataFrame, ratings: DataFrame) -> DataFrame:
    """Left join ``cells`` to ratings, giving unrated cells rating 0 and ``is_predicted`` 1."""
    joined = cells.select(*CELL_KEY).join(
        ratings.select(*CELL_KEY, "rating"), CELL_KEY, "left"
    )
    return joined.withColumn("is_predicted", F.isnull("rating").cast("int")).fillna(
        {"rating": 0.0}
    )


def predictions_for_users(matrix: DataFrame, users: DataFrame) -> DataFrame:
    """Return the predicted cells of the given users, with ``rating`` renamed to ``score``."""
    predicted = filter_by_users(matrix, users).filter(F.col("is_predicted") == 1)
    return predicted.select(*CELL_KEY, F.col("rating").alias("score"))
