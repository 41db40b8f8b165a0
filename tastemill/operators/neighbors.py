"""Nearest neighbours: ``id``, ``neighbor_id``, ``n_common``, ``similarity`` and ``rank``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.catalog import filter_to_catalog
from tastemill.operators.edges import similarity_edges
from tastemill.operators.ratings import (
    CELL_KEY,
    ranking_order,
    center_ratings,
    filter_by_min_raters,
    find_heavy_users,
)
from tastemill.operators.similarity import (
    COSINE,
    ITEMS,
    centered_pair_statistics,
    cosine_of,
    filter_similarity,
    symmetrize_similarity,
)
from tastemill.plans.concurrency import run_concurrently
from tastemill.plans.ranking import top_k

ITEM_NEIGHBORS = 50
MIN_ITEM_SIMILARITY = 0.3


def top_k_neighbors(edges: DataFrame, k: int = ITEM_NEIGHBORS) -> DataFrame:
    """Return the top ``k`` edges per ``id`` by similarity, breaking ties by lowest neighbour id."""
    return top_k(edges, "id", ranking_order("similarity", "neighbor_id"), k)


def top_k_neighbors_above_threshold(
    similarity: DataFrame,
    k: int = ITEM_NEIGHBORS,
    min_similarity: float = MIN_ITEM_SIMILARITY,
) -> DataFrame:
    """Return each id's top ``k`` neighbours above the threshold, using pairs in both directions."""
    return top_k_neighbors(
        symmetrize_similarity(filter_similarity(similarity, min_similarity)), k
    )


def item_neighbors(
    ratings: DataFrame,
    k: int = ITEM_NEIGHBORS,
    min_similarity: float = MIN_ITEM_SIMILARITY,
) -> DataFrame:
    """Find each item's neighbours by adjusted cosine, for item-based collaborative filtering."""
    centered, heavy_user_ids = run_concurrently(
        ratings.sparkSession,
        lambda: center_ratings(ratings),
        lambda: find_heavy_users(ratings),
    )
    entries = centered.select(*CELL_KEY, "centered", "n_ratings").toDF(
        *CELL_KEY, "value", "size"
    )
    edges = similarity_edges(entries, ITEMS, COSINE, heavy_user_ids, k)
    return top_k_neighbors(filter_similarity(edges, min_similarity), k)


def similar_catalog_items(
    ratings: DataFrame,
    catalog: DataFrame,
    n: int = 10,
    min_common: int = 5,
    min_similarity: float = MIN_ITEM_SIMILARITY,
) -> DataFrame:
    """Find similar catalogue items, requiring ``min_common`` co-raters to avoid chance matches."""
    catalog_ratings = filter_by_min_raters(
        filter_to_catalog(center_ratings(ratings), catalog), ratings, min_common
    )
    similarity = cosine_of(centered_pair_statistics(catalog_ratings)).filter(
        F.col("n_common") >= min_common
    )
    return top_k_neighbors_above_threshold(similarity, n, min_similarity)
