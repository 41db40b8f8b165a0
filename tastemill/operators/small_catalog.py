"""Alternating least squares for many users and few items, without shuffling user factors.

Ratings are grouped by user and materialized once. Each iteration broadcasts the item factors; a
task solves for its users' factors and accumulates them into the items' normal equations in the same
pass. Only these partial sums are shuffled: one row per item and task, regardless of rating count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.least_squares import (
    EQUATIONS_SCHEMA,
    Batches,
    merge_partial_equations,
    solve,
)
from tastemill.plans.scratch import materialize
from tastemill.plans.sizing import repartition_by_key
from tastemill.plans.tasks import register_module_by_value, to_matrix, to_vectors

MAX_ITEMS = 50_000
MAX_HISTORY = 100_000
# Below this, shuffling the item equations costs about as much as shuffling the user factors.
MIN_RATINGS_PER_ITEM = 1_000
RATINGS_PER_CHUNK = 20_000


def is_suitable(n_ratings: float, n_items: int, longest_history: int) -> bool:
    """Check whether the catalog is small enough to broadcast and dense enough to benefit."""
    is_dense = n_ratings >= MIN_RATINGS_PER_ITEM * n_items
    return is_dense and n_items <= MAX_ITEMS and longest_history <= MAX_HISTORY


def collect_user_histories(ratings: DataFrame) -> DataFrame:
    """Materialize one row per ``user_id``, with arrays of ``item_id`` and ``rating``."""
    typed_ratings = ratings.selectExpr(
        "bigint(user_id)", "bigint(item_id)", "double(rating)"
    )
    rated_items = F.sort_array(F.collect_list(F.struct("item_id", "rating"))).alias(
        "rated"
    )
    histories = (
        repartition_by_key(typed_ratings, "user_id").groupBy("user_id").agg(rated_items)
    )
    return materialize(histories.select("user_id", "rated.item_id", "rated.rating"))


def run_als_iteration(
    histories: DataFrame,
    items: DataFrame,
    rank: int,
    penalty: float,
    confidence: float | None,
) -> tuple[DataFrame, DataFrame]:
    """Solve for user factors with ``items`` fixed, then for item factors, and return both."""
    item_table = items.select("item_id", "features").toArrow().sort_by("item_id")
    catalog = item_table["item_id"].to_numpy().astype(np.int64), to_matrix(
        item_table["features"]
    )
    fit_args = (
        histories.sparkSession.sparkContext.broadcast(catalog),
        penalty,
        confidence,
    )
    users = histories.mapInArrow(
        partial(_user_vectors, *fit_args),
        "user_id long, features array<float>, n_ratings long",
    )
    partial_sums = histories.mapInArrow(
        partial(_item_equations, *fit_args), f"item_id long, {EQUATIONS_SCHEMA}"
    )
    items = solve(merge_partial_equations(partial_sums, "item_id", rank), rank, penalty)
    return users, items.select("item_id", "features", "n_ratings")


def _user_vectors(
    catalog: Broadcast, penalty: float, confidence: float | None, batches: Batches
) -> Batches:
    for chunk, counts, _, user_factors in _fit_users(
        catalog, penalty, confidence, batches
    ):
        features = to_vectors(user_factors.astype(np.float32))
        columns = {
            "user_id": chunk["user_id"],
            "features": features,
            "n_ratings": counts,
        }
        yield pa.record_batch(columns)


def _item_equations(
    catalog: Broadcast, penalty: float, confidence: float | None, batches: Batches
) -> Batches:
    item_ids, item_factors = catalog.value
    n_items, rank = item_factors.shape
    grams = np.zeros((n_items, (rank + 1) * (rank + 2) // 2))
    n_ratings = np.zeros(n_items, np.int64)
    scatter = np.zeros((rank, rank))
    for chunk, counts, item_indices, user_factors in _fit_users(
        catalog, penalty, confidence, batches
    ):
        order = np.argsort(item_indices, kind="stable")
        rated_indices, n_raters = np.unique(item_indices, return_counts=True)
        user_indices = np.repeat(np.arange(len(counts)), counts)[order]
        ratings = chunk["rating"].flatten().to_numpy()[order]
        grams[rated_indices] += _segment_grams(
            user_factors, user_indices, ratings, n_raters
        )
        n_ratings[rated_indices] += n_raters
        scatter += user_factors.T @ user_factors
    grams = to_vectors(_apply_implicit_weights(grams, scatter, confidence))
    yield pa.record_batch({"item_id": item_ids, "n_ratings": n_ratings, "gram": grams})


def _fit_users(
    catalog: Broadcast, penalty: float, confidence: float | None, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each chunk of histories with its rating counts, item indices and fitted user factors."""
    item_ids, item_factors = catalog.value
    rank = item_factors.shape[1]
    scatter = item_factors.T @ item_factors
    rows, columns = np.triu_indices(rank + 1)
    for batch in filter(len, batches):
        lengths = batch["item_id"].value_lengths().to_numpy().astype(np.int64)
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(lengths) // RATINGS_PER_CHUNK)) + 1
        )
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            chunk = batch[start:end]
            counts = lengths[start:end]
            item_indices = np.searchsorted(
                item_ids, chunk["item_id"].flatten().to_numpy()
            )
            sums = _segment_grams(
                item_factors, item_indices, chunk["rating"].flatten().to_numpy(), counts
            )
            gram = np.empty((len(counts), rank + 1, rank + 1))
            gram[:, rows, columns] = gram[:, columns, rows] = _apply_implicit_weights(
                sums, scatter, confidence
            )
            system = gram[:, :rank, :rank] + penalty * counts[:, None, None] * np.eye(
                rank
            )
            yield chunk, counts, item_indices, np.linalg.solve(
                system, gram[:, :rank, rank:]
            )[:, :, 0]


def _segment_grams(
    factors: np.ndarray, indices: np.ndarray, ratings: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the packed Gram matrix of each ratings segment from the factors at ``indices``."""
    z = np.vstack([factors.T.take(indices, axis=1), ratings])
    starts = np.cumsum(lengths) - lengths
    products = [
        np.add.reduceat(z[row] * z[row:], starts, axis=1) for row in range(len(z))
    ]
    return np.vstack(products).T


def _apply_implicit_weights(
    grams: np.ndarray, scatter: np.ndarray, confidence: float | None
) -> np.ndarray:
    """For implicit feedback, apply confidence weights and add all fixed factors' ``scatter`` once."""
    if confidence is None:
        return grams
    rows, columns = np.triu_indices(len(scatter) + 1)
    return (
        grams * (confidence + (columns == len(scatter)))
        + np.pad(scatter, (0, 1))[rows, columns]
    )


register_module_by_value(__name__)
