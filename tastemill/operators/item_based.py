"""Item-based collaborative filtering over all of a user's ratings, with no neighbourhood limit.

A score is the similarity-weighted mean of the user's ratings, and requires at least two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numeric import to_integer_weight
from tastemill.operators.city_block import MIN_RATINGS, CityBlockModel
from tastemill.operators.edges import pearson_edges
from tastemill.operators.ratings import CELL_KEY, find_heavy_users, rating_range
from tastemill.operators.scoring import (
    attach_list_lengths,
    join_cell_terms,
    aggregate_weighted_mean,
    top_n_recommendations,
    weighted_mean_scores,
)
from tastemill.operators.similarity import ITEMS
from tastemill.plans.scratch import materialize


def recommend_item_based(
    ratings: DataFrame,
    users: DataFrame | None = None,
    n: int = 10,
    similarity: str = "city_block",
) -> DataFrame:
    """The ``n`` best unrated items of each of ``users``, by ``city_block`` or ``pearson``.

    Only the items that ``users`` rated are paired with others. Pearson weights are signed and can
    push a mean anywhere, so those scores are clamped to the range of the ratings.
    """
    if similarity == "city_block":
        return CityBlockModel(ratings, users).recommend(n)
    if similarity != "pearson":
        raise ValueError(
            f"similarity must be 'city_block' or 'pearson', not {similarity!r}"
        )
    user_ratings = attach_list_lengths(ratings.select(*CELL_KEY, "rating"), n, users)
    weights = _pearson_weights(ratings, None if users is None else user_ratings)
    scores = weighted_mean_scores(
        user_ratings, weights, MIN_RATINGS, rating_range(ratings)
    )
    return top_n_recommendations(scores, n)


def score_city_block(ratings: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the unrounded ``score`` of distinct unrated ``cells`` by city-block item similarity."""
    return CityBlockModel(ratings).score(cells)


def score_item_pearson(ratings: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the clamped, unrounded ``score`` of distinct ``cells`` by Pearson item similarity."""
    terms = join_cell_terms(
        cells, ratings, _pearson_weights(ratings), find_heavy_users(ratings)
    )
    return aggregate_weighted_mean(terms, MIN_RATINGS, rating_range(ratings))


def _pearson_weights(
    ratings: DataFrame, source_ratings: DataFrame | None = None
) -> DataFrame:
    weight = to_integer_weight(F.col("similarity"))
    edges = pearson_edges(ratings, ITEMS, sources=source_ratings).select(
        "id", "neighbor_id", weight
    )
    return materialize(edges.toDF("item_id", "target_id", "weight"))
