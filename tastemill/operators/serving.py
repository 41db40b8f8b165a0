"""Serve batches of recommendation and rating requests from ratings and stored models."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numeric import is_finite
from tastemill.operators.als import FactorModel
from tastemill.operators.als_lists import recommend_items, recommend_users
from tastemill.operators.item_based import recommend_item_based
from tastemill.operators.item_knn import recommend_item_knn, score_cells
from tastemill.operators.matrix import flag_unrated
from tastemill.operators.pooled import recommend_pooled
from tastemill.operators.ratings import CELL_KEY
from tastemill.plans.joins import lookup
from tastemill.plans.ranking import top_k
from tastemill.plans.scratch import materialize

DEFAULT_LIST_LENGTH = 10
FACTOR_LIST_LENGTH = 3


def requested_cells(requests: DataFrame) -> DataFrame:
    """Return the distinct non-null user-item pairs in ``requests``."""
    return requests.select(*CELL_KEY).dropna().distinct()


def serve_lists(
    requests: DataFrame, ratings: DataFrame, neighbors: DataFrame, chart: DataFrame
) -> DataFrame:
    """Give each request (``request_id``, ``user_id``, ``how_many``) a ranked list of unrated items.

    The model's items come first, with ``source`` "model". The ``chart`` (``item_id``, ``score``)
    fills short lists and serves unknown and anonymous users, with source "chart" and no score.
    A list is built once per user, however often they ask.
    """
    requests, users, max_length = _summarize_requests(
        requests, "user_id", DEFAULT_LIST_LENGTH
    )
    model_recs = recommend_item_knn(ratings, neighbors, users=users, n=max_length)
    chart_recs = recommend_pooled(
        ratings, chart.filter(is_finite(F.col("score"))), users, max_length
    )
    candidates = (
        model_recs.withColumnRenamed("rank", "model_rank")
        .unionByName(
            chart_recs.select(*CELL_KEY, F.col("rank").alias("chart_rank")),
            allowMissingColumns=True,
        )
        .groupBy(*CELL_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ("score", "model_rank", "chart_rank"))
        )
    )
    recs = top_k(
        candidates,
        "user_id",
        [F.asc_nulls_last("model_rank"), "chart_rank"],
        max_length,
    )

    # Wrap the join key in a struct to make it null-safe, since anonymous users have a null id.
    def with_join_key(df: DataFrame) -> DataFrame:
        return df.withColumn("asker", F.struct("user_id")).drop("user_id")

    recs = lookup(with_join_key(recs), with_join_key(users), "asker").filter(
        F.col("rank") <= F.col("wanted")
    )
    responses = lookup(
        with_join_key(requests.distinct()),
        materialize(recs),
        "asker",
        demand="n_requests",
    )
    source = F.when(F.isnull("model_rank"), "chart").otherwise("model")
    return responses.filter(F.col("rank") <= F.col("how_many")).select(
        "request_id", "rank", "item_id", "score", source.alias("source")
    )


def serve_item_based(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Give each request its user's ``how_many`` best unrated items by city-block similarity.

    Nothing is built beforehand: only the items of the users who ask are compared with others.
    """

    def recommend(users: DataFrame, n: int) -> DataFrame:
        return recommend_item_based(ratings, users, n)

    return _serve_requests(requests, "user_id", DEFAULT_LIST_LENGTH, recommend).drop(
        "user_id"
    )


def serve_from_factors(requests: DataFrame, model: FactorModel) -> DataFrame:
    """Return two lists of ``how_many`` scored user-item pairs per request, including rated pairs.

    ``kind`` "items" holds the top items for the request's user, and kind "users" the top users for
    its item. No list is returned for an id that is null or unknown to the model.
    """
    item_recs, user_recs = (
        _serve_requests(requests, key, FACTOR_LIST_LENGTH, recommend).withColumn(
            "kind", F.lit(kind)
        )
        for kind, key, recommend in [
            ("items", "user_id", lambda users, n: recommend_items(model, n, users)),
            ("users", "item_id", lambda items, n: recommend_users(model, n, items)),
        ]
    )
    return item_recs.unionByName(user_recs)


def serve_ratings(
    requests: DataFrame, ratings: DataFrame, neighbors: DataFrame
) -> DataFrame:
    """Return a ``rating`` for each distinct request (``request_id``, ``user_id``, ``item_id``).

    ``source`` is "rated" for the user's own rating, "model" for a prediction, else "none".
    """
    cells = flag_unrated(requested_cells(requests), ratings)
    scores = score_cells(ratings, neighbors, cells.filter("is_predicted = 1"))
    observed = cells.filter("is_predicted = 0").select(
        *CELL_KEY, "rating", F.lit("rated").alias("source")
    )
    predicted = scores.withColumnRenamed("score", "rating").withColumn(
        "source", F.lit("model")
    )
    responses = lookup(
        requests, materialize(observed.unionByName(predicted)), CELL_KEY, "left"
    )
    return responses.select("request_id", "rating", "source").fillna({"source": "none"})


def _summarize_requests(
    requests: DataFrame, key: str, default_length: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the requests with positive ``how_many``, per-key stats, and the maximum list length."""
    how_many = F.coalesce("how_many", F.lit(default_length)).alias("how_many")
    requests = requests.select("request_id", key, how_many).filter(
        F.col("how_many") > 0
    )
    max_requested = F.max("how_many").alias("wanted")
    key_stats = materialize(
        requests.groupBy(key).agg(max_requested, F.count("*").alias("n_requests"))
    )
    return requests, key_stats, key_stats.agg(F.max("wanted")).first()[0] or 0


def _serve_requests(
    requests: DataFrame,
    key: str,
    default_length: int,
    recommend: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Compute recommendations once per ``key`` and truncate them to each request's ``how_many``."""
    requests, key_stats, max_length = _summarize_requests(requests, key, default_length)
    recs = materialize(
        lookup(recommend(key_stats, max_length), key_stats, key).filter(
            "rank <= wanted"
        )
    )
    responses = lookup(requests.distinct(), recs, key, demand="n_requests").filter(
        "rank <= how_many"
    )
    return responses.select("request_id", "rank", *CELL_KEY, "score")
