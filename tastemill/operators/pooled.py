"""Recommend from a global item ranking, such as pooled neighbour scores or a top-items chart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numeric import rounded, to_integer_weight
from tastemill.operators.ratings import (
    ranking_order,
    distinct_users,
    resolve_list_lengths,
    filter_by_users,
)
from tastemill.plans.grid import find_missing_cells
from tastemill.plans.joins import lookup
from tastemill.plans.ranking import number_rows, top_k
from tastemill.plans.scratch import materialize


def pooled_item_scores(ratings: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Score each item by the similarity-weighted mean of all ratings of its neighbours.

    Returns ``item_id``, ``score``, ``n_neighbors`` and ``n_ratings``. Ratings are pre-aggregated
    to a sum and a count per item before the join with ``neighbors``.
    """
    totals = ratings.groupBy(F.col("item_id").alias("neighbor_id")).agg(
        F.sum("rating").alias("total"), F.count("*").alias("n_raters")
    )
    weight = to_integer_weight(F.col("similarity"))
    score = F.try_divide(
        F.sum(weight * F.col("total")), F.sum(weight * F.col("n_raters"))
    )
    return (
        lookup(neighbors, materialize(totals), "neighbor_id", demand="n_raters")
        .groupBy(F.col("id").alias("item_id"))
        .agg(
            rounded(score).alias("score"),
            F.count("*").cast("int").alias("n_neighbors"),
            F.sum("n_raters").alias("n_ratings"),
        )
    )


def predict_pooled(
    ratings: DataFrame, item_scores: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Assign each user's unrated items their ``score`` from the materialised ``item_scores``."""
    user_ratings = filter_by_users(ratings, users)
    unrated = find_missing_cells(
        distinct_users(user_ratings), item_scores.select("item_id"), user_ratings
    )
    return lookup(unrated, item_scores.select("item_id", "score"), "item_id")


def recommend_pooled(
    ratings: DataFrame,
    item_scores: DataFrame,
    users: DataFrame | None = None,
    n: int = 10,
) -> DataFrame:
    """Return each user's top ``n`` unrated items from ``item_scores``, with a 1-based ``rank``.

    ``users`` may include users without ratings and a null id. For a user who rated ``m`` ranked
    items, only the first ``n + m`` positions are candidates, which avoids a full cross join.
    """
    ranking = number_rows(
        item_scores.select("item_id", "score"), ranking_order(), "place"
    )
    rated = lookup(filter_by_users(ratings, users), ranking, "item_id").select(
        "user_id", "place"
    )
    list_lengths = resolve_list_lengths(ratings if users is None else users, n)
    n_candidates = F.least(F.count("place") + F.max("wanted"), F.lit(ranking.count()))
    candidates = (
        list_lengths.unionByName(rated, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(n_candidates.alias("depth"))
        .filter(F.col("depth") > 0)
        .select("user_id", F.explode(F.sequence(F.lit(1), "depth")).alias("place"))
    )
    top_positions = top_k(
        candidates.join(rated, ["user_id", "place"], "left_anti"),
        "user_id",
        ["place"],
        n,
    )
    return lookup(top_positions, ranking, "place").select(
        "user_id", "rank", "item_id", "score"
    )
