"""User-based collaborative filtering (Resnick et al., 1994).

An item's score is the mean of its ratings from the user's nearest neighbours, weighted by their
signed similarity. It requires at least two such ratings and is clamped to the global rating range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numeric import rounded, to_integer_weight
from tastemill.operators.ratings import CELL_KEY, rating_range
from tastemill.operators.scoring import aggregate_weighted_mean, top_n_recommendations
from tastemill.operators.user_neighbors import USER_NEIGHBORS, nearest_users
from tastemill.plans.joins import lookup, tiled_join
from tastemill.plans.scratch import materialize

MIN_RATINGS = 2


def recommend_user_based(
    ratings: DataFrame,
    users: DataFrame | None = None,
    k: int = USER_NEIGHBORS,
    n: int = 10,
) -> DataFrame:
    """The ``n`` best unrated items of each of ``users``, from their ``k`` nearest users."""
    neighbors = _materialize_neighbors(ratings, k, users)
    terms = tiled_join(
        neighbors, _as_neighbor_ratings(ratings), "neighbor_id", CELL_KEY
    )
    scores = aggregate_weighted_mean(terms, MIN_RATINGS, rating_range(ratings))
    unrated = scores.join(ratings, CELL_KEY, "left_anti")
    return top_n_recommendations(
        unrated.withColumn("score", rounded(F.col("score"))), n
    )


def score_user_based(
    ratings: DataFrame, cells: DataFrame, k: int = USER_NEIGHBORS
) -> DataFrame:
    """Compute the unrounded ``score`` for the distinct ``cells``, omitting unscorable ones."""
    return score_by_neighborhood_size(ratings, cells, [k]).drop("k")


def score_by_neighborhood_size(
    ratings: DataFrame, cells: DataFrame, k_values: Sequence[int]
) -> DataFrame:
    """Compute ``score_user_based`` for each ``k`` in ``k_values`` with a single neighbour search."""
    cell_neighbors = lookup(
        cells.select(*CELL_KEY),
        _materialize_neighbors(ratings, max(k_values)),
        "user_id",
    )
    terms = (
        cell_neighbors.join(_as_neighbor_ratings(ratings), ["neighbor_id", "item_id"])
        .withColumn("k", F.explode(F.lit(sorted(set(k_values)))))
        .filter(F.col("rank") <= F.col("k"))
    )
    return aggregate_weighted_mean(
        terms, MIN_RATINGS, rating_range(ratings), per=("k",)
    )


def _materialize_neighbors(
    ratings: DataFrame, k: int, users: DataFrame | None = None
) -> DataFrame:
    weight = to_integer_weight(F.col("similarity")).alias("weight")
    neighbors = nearest_users(ratings, k, users).withColumnRenamed("id", "user_id")
    return materialize(neighbors.select("user_id", "neighbor_id", "rank", weight))


def _as_neighbor_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.select(F.col("user_id").alias("neighbor_id"), "item_id", "rating")
