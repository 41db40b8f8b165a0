"""Item k-nearest-neighbour (k-NN) prediction and recommendation.

Neighbours are computed once for all users. A user's score for an item is the similarity-weighted
mean of their uncentred ratings of its neighbours; if they rated none, there is no score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.numeric import rounded, weighted_mean, to_integer_weight
from tastemill.operators.catalog import filter_to_catalog
from tastemill.operators.neighbors import (
    ITEM_NEIGHBORS,
    MIN_ITEM_SIMILARITY,
    item_neighbors,
)
from tastemill.operators.ratings import CELL_KEY, filter_by_users
from tastemill.operators.scoring import (
    attach_list_lengths,
    top_n_recommendations,
    weighted_mean_scores,
)
from tastemill.plans.joins import lookup, tiled_join
from tastemill.plans.scratch import materialize
from tastemill.plans.sizing import fits_broadcast


def fit_item_knn(
    ratings: DataFrame,
    k: int = ITEM_NEIGHBORS,
    min_similarity: float = MIN_ITEM_SIMILARITY,
) -> DataFrame:
    """Compute the item neighbourhoods and materialize them for scoring."""
    return materialize(item_neighbors(ratings, k, min_similarity).drop("n_common"))


def predict_item_knn(
    ratings: DataFrame,
    neighbors: DataFrame,
    catalog: DataFrame | None = None,
    users: DataFrame | None = None,
    exclude_rated: bool = True,
) -> DataFrame:
    """Score ``catalog`` items for ``users``; ``n_neighbors`` counts the contributing neighbours."""
    user_ratings = filter_by_users(ratings, users).select(*CELL_KEY, "rating")
    weights = neighbor_weights(neighbors, catalog)
    scores = weighted_mean_scores(user_ratings, weights, exclude_rated=exclude_rated)
    return scores.select(
        *CELL_KEY, "score", F.col("n_terms").cast("int").alias("n_neighbors")
    )


def recommend_item_knn(
    ratings: DataFrame,
    neighbors: DataFrame,
    catalog: DataFrame | None = None,
    users: DataFrame | None = None,
    n: int = 10,
) -> DataFrame:
    """Return the top ``n`` unrated ``catalog`` items for each user in ``users``."""
    user_ratings = attach_list_lengths(ratings.select(*CELL_KEY, "rating"), n, users)
    weights = neighbor_weights(neighbors, catalog)
    return top_n_recommendations(weighted_mean_scores(user_ratings, weights), n)


def neighbor_weights(
    neighbors: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Return the ``weight`` of each ``item_id`` in the score of each ``target_id`` in ``catalog``."""
    return filter_to_catalog(neighbors, catalog, "id").select(
        F.col("neighbor_id").alias("item_id"),
        F.col("id").alias("target_id"),
        _similarity_weight().alias("weight"),
    )


def join_candidate_neighbors(cells: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Join each cell (``user_id``, ``item_id``) to the neighbours of its item."""
    neighbors_by_item = neighbors.select(
        F.col("id").alias("item_id"), "neighbor_id", "similarity"
    )
    return lookup(cells.select(*CELL_KEY), neighbors_by_item, "item_id")


def score_cells(
    ratings: DataFrame, neighbors: DataFrame, cells: DataFrame
) -> DataFrame:
    """Score distinct ``cells``, rated or not, omitting those with no rated neighbour."""
    score = rounded(weighted_mean(F.col("rating"), _similarity_weight()))
    return (
        _join_rated_neighbors(ratings, neighbors, cells)
        .groupBy(*CELL_KEY)
        .agg(score.alias("score"))
    )


def running_weighted_score(
    ratings: DataFrame, neighbors: DataFrame, cells: DataFrame
) -> DataFrame:
    """Explain the scores of distinct ``cells`` with one ``step`` per rated neighbour.

    Steps are ordered by ascending similarity. ``score`` is the running weighted mean, so the last
    step gives the prediction. Each window partition holds at most one neighbourhood.
    """
    step_window = Window.partitionBy(*CELL_KEY).orderBy(
        "similarity", F.desc("neighbor_id")
    )
    running_window = step_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    weighted_sum, total_weight = (
        F.sum(term).over(running_window)
        for term in (_similarity_weight() * F.col("rating"), _similarity_weight())
    )
    return _join_rated_neighbors(ratings, neighbors, cells).select(
        *CELL_KEY,
        F.row_number().over(step_window).alias("step"),
        "neighbor_id",
        "similarity",
        "rating",
        F.try_divide(weighted_sum, total_weight).alias("score"),
    )


def _similarity_weight() -> Column:
    return to_integer_weight(F.col("similarity"))


def _join_rated_neighbors(
    ratings: DataFrame, neighbors: DataFrame, cells: DataFrame
) -> DataFrame:
    """Join each cell to the neighbours that its user rated.

    The first join fans out the cells and the second filters them, so the joins are ordered to
    broadcast in the second where possible and avoid shuffling the large intermediate result.
    """
    user_ratings = ratings.select(
        "user_id", F.col("item_id").alias("neighbor_id"), "rating"
    )
    if fits_broadcast(user_ratings) or not fits_broadcast(neighbors):
        return join_candidate_neighbors(cells, neighbors).join(
            user_ratings, ["user_id", "neighbor_id"]
        )
    pair_key = ["item_id", "neighbor_id"]
    with_history = tiled_join(
        cells.select(*CELL_KEY), user_ratings, "user_id", pair_key
    )
    return lookup(with_history, neighbors.withColumnRenamed("id", "item_id"), pair_key)
