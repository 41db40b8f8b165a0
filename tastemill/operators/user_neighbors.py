"""Find each user's nearest neighbours by Pearson correlation over shared items."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastemill.operators.edges import pearson_edges, profiles
from tastemill.operators.neighbors import top_k_neighbors
from tastemill.operators.ratings import distinct_users
from tastemill.operators.similarity import USERS, filter_similarity
from tastemill.plans.components import connected_components
from tastemill.plans.joins import find_hot_keys
from tastemill.plans.ranking import top_k
from tastemill.plans.scratch import materialize

USER_NEIGHBORS = 3

# Pruning candidates is worthwhile when more than this many users have identical ratings.
DUPLICATE_USERS_THRESHOLD = 100


def nearest_users(
    ratings: DataFrame, n: int = USER_NEIGHBORS, users: DataFrame | None = None
) -> DataFrame:
    """Return the top ``n`` neighbours of each of ``users``, including negative correlations.

    Each pair of ratings is joined once and aggregated within its task. Neither very popular items
    nor large groups of identical users make the cost quadratic.
    """
    user_profiles = profiles(ratings, USERS, "rating")
    candidates = None
    if find_hot_keys(user_profiles, "profile", DUPLICATE_USERS_THRESHOLD):
        # Identical users tie and the lower id wins, so only the first n + 1 per profile are needed.
        candidates = materialize(top_k(user_profiles, "profile", ["user_id"], n + 1))
    return top_k_neighbors(pearson_edges(ratings, USERS, n, users, candidates), n)


def cluster_users(ratings: DataFrame, n: int = USER_NEIGHBORS) -> DataFrame:
    """Cluster users into connected components of positively correlated nearest neighbours.

    Returns ``user_id``, ``group_id`` (the group's lowest user id) and ``group_size``.
    """
    edges = filter_similarity(nearest_users(ratings, n), 0.0).select(
        "id", "neighbor_id"
    )
    components = connected_components(
        distinct_users(ratings).toDF("id"), edges.toDF("id_a", "id_b")
    )
    return components.toDF("user_id", "group_id", "group_size")
