"""Top-N recommendations from a factor model: items per user, users per item, and similar items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import length
from tastemill.operators.als import FactorModel
from tastemill.operators.neighbors import top_k_neighbors
from tastemill.operators.ratings import CELL_KEY, ranking_order, resolve_list_lengths
from tastemill.operators.scoring import top_n_recommendations
from tastemill.operators.vector_search import find_candidate_matches
from tastemill.plans.joins import lookup
from tastemill.plans.ranking import top_k


def recommend_items(
    model: FactorModel,
    n: int = 10,
    users: DataFrame | None = None,
    exclude: DataFrame | None = None,
    probes: int | None = None,
) -> DataFrame:
    """Return the top ``n`` items for each of ``users``, omitting user-item pairs in ``exclude``.

    The search is exact unless ``probes`` limits it; see ``vector_search``. Individual users can
    request fewer results; see ``resolve_list_lengths``.
    """
    queries = _build_queries(model.users, "user_id", n, users)
    excluded = (
        None
        if exclude is None
        else exclude.select(*CELL_KEY).toDF("query_id", "target_id")
    )
    scores = _search(queries, "user_id", model.items, "item_id", probes, excluded)
    return top_n_recommendations(scores, n)


def recommend_users(
    model: FactorModel, n: int = 3, items: DataFrame | None = None
) -> DataFrame:
    """Return the top ``n`` users for each of ``items``, including users who already rated it."""
    queries = _build_queries(model.items, "item_id", n, items)
    scores = _search(queries, "item_id", model.users, "user_id")
    ranked = top_k(scores, "item_id", ranking_order(tie="user_id"), n)
    return ranked.select("item_id", "rank", "user_id", "score")


def similar_items(model: FactorModel, n: int = 10) -> DataFrame:
    """Return each item's ``n`` nearest neighbors by cosine similarity (0 for a zero vector)."""
    divisor = F.when(F.col("length") > 0, F.col("length")).otherwise(1.0)
    normalized = model.items.withColumn("length", length(F.col("features"))).select(
        "item_id",
        F.transform("features", lambda value: value / divisor).alias("features"),
    )
    queries = normalized.withColumnRenamed("item_id", "id").withColumn(
        "wanted", F.lit(n + 1)
    )
    edges = _search(
        queries,
        "id",
        normalized.withColumnRenamed("item_id", "neighbor_id"),
        "neighbor_id",
    )
    non_self_edges = edges.filter(F.col("id") != F.col("neighbor_id"))
    return top_k_neighbors(non_self_edges.withColumnRenamed("score", "similarity"), n)


def _build_queries(
    vectors: DataFrame, key: str, n: int, requested_ids: DataFrame | None
) -> DataFrame:
    if requested_ids is None:
        return vectors.withColumn("wanted", F.lit(n))
    return lookup(vectors, resolve_list_lengths(requested_ids, n, key), key)


def _search(
    queries: DataFrame,
    query_id_col: str,
    targets: DataFrame,
    target_id_col: str,
    probes: int | None = None,
    exclude: DataFrame | None = None,
) -> DataFrame:
    matches = find_candidate_matches(
        queries.select(F.col(query_id_col).alias("query_id"), "features", "wanted"),
        targets.select(F.col(target_id_col).alias("target_id"), "features"),
        probes,
        exclude,
    )
    return matches.toDF(query_id_col, target_id_col, "score")
