"""Nearest-neighbor search within one tile, using random projections and a chi-square stopping test.

Under ``m`` Gaussian projections, a pair's squared projected distance is its true squared distance
times a chi-square variable with ``m`` degrees of freedom (Sun et al., 2014). A point closer than a
query's current k-th neighbor therefore lies, with a known probability, within a projected search
radius. The search verifies candidates by increasing projected distance and stops when the next is
outside that radius.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tastemill.llm.kd_tree import KdTree
from tastemill.llm.ragged import Ragged, ranges, run_offsets

POINTS_PER_LEAF = 128
QUERIES_PER_BATCH = 1024
# Tolerance for rounding in matrix products, so that ties are not pruned before the exact comparison.
EPSILON = 1e-9


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the inverse chi-square CDF at ``probability`` by bisection."""

    def cdf(value: float) -> float:
        shapes = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        half = value / 2
        return sum(
            math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in shapes
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class Vectors:
    """A batch of L2-normalized vectors with their ids and projections."""

    ids: np.ndarray
    units: np.ndarray
    projected: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch, projection: np.ndarray) -> Vectors:
        """Read ``vec_id`` and ``embedding``, padding short vectors with zeros."""
        embeddings = Ragged.of_lists(batch["embedding"])
        vectors = np.zeros((len(embeddings), len(projection)))
        vectors[np.arange(len(projection)) < embeddings.sizes[:, None]] = (
            embeddings.values
        )
        # Scaling by a power of two is exact, and keeps the squares from overflowing.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        vectors /= np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
        return cls(batch["vec_id"].to_numpy(), vectors, vectors @ projection)

    def __getitem__(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(self.ids[rows], self.units[rows], self.projected[rows])


@dataclass(frozen=True)
class StoppingTest:
    """The chi-square early termination test, expressed as a bound on squared projected distance."""

    quantile: float

    def reach(self, similarities: np.ndarray) -> np.ndarray:
        """Return the squared search radius for each cosine similarity; ``-inf`` is unbounded."""
        return self.quantile * (2 - 2 * similarities + EPSILON)


def search_tile(
    points: Vectors,
    queries: Vectors,
    thresholds: np.ndarray,
    k: int,
    stopping_test: StoppingTest,
) -> pa.Table:
    """Find each query's top ``k`` neighbors with a cosine similarity of at least its threshold.

    Self-matches are excluded.
    """
    tree = KdTree.fit(points.projected, len(points.ids) // POINTS_PER_LEAF)
    leaf_ids = tree.leaves_of(points.projected)
    leaves = [points[leaf_ids == leaf] for leaf in range(tree.n_leaves)]
    results = []
    for start in range(0, max(len(thresholds), 1), QUERIES_PER_BATCH):
        rows = slice(start, start + QUERIES_PER_BATCH)
        results.append(
            _search_leaves(
                tree, leaves, _TopK(queries[rows], thresholds[rows], k), stopping_test
            )
        )
    return pa.concat_tables(results)


def _search_leaves(
    tree: KdTree, leaves: list[Vectors], top_k: _TopK, stopping_test: StoppingTest
) -> pa.Table:
    """Probe leaves nearest first, in rounds of doubling size, until each query can stop."""
    leaf_distances = tree.squared_gaps(top_k.queries.projected)
    leaf_ranks = np.argsort(np.argsort(leaf_distances, axis=1, kind="stable"), axis=1)
    leaf_rounds = np.frexp(leaf_ranks)[1]
    for round_index in range(tree.n_leaves.bit_length()):
        squared_radii = stopping_test.reach(top_k.floors)
        should_probe = (leaf_rounds == round_index) & (
            leaf_distances <= squared_radii[:, None]
        )
        if not should_probe.any():
            break
        for leaf in np.flatnonzero(should_probe.any(axis=0)):
            query_rows = np.flatnonzero(should_probe[:, leaf])
            top_k.verify(query_rows, leaves[leaf], squared_radii[query_rows])
        top_k.settle()
    return top_k.to_table()


class _TopK:
    """Tracks each query's top-k neighbors and the minimum cosine similarity for new candidates."""

    def __init__(self, queries: Vectors, thresholds: np.ndarray, k: int):
        self.queries = queries
        self.floors = thresholds.copy()
        self._k = k
        self._found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

    def verify(
        self, query_rows: np.ndarray, points: Vectors, squared_radii: np.ndarray
    ) -> None:
        """Score the queries at ``query_rows`` against the ``points`` within their search radii."""
        queries = self.queries[query_rows]
        distances = (
            (queries.projected**2).sum(axis=1)[:, None]
            + (points.projected**2).sum(axis=1)
            - 2 * queries.projected @ points.projected.T
        )
        meets_threshold = (
            queries.units @ points.units.T >= self.floors[query_rows, None] - EPSILON
        )
        is_not_self = queries.ids[:, None] != points.ids
        query_idx, point_idx = np.nonzero(
            (distances <= squared_radii[:, None]) & meets_threshold & is_not_self
        )
        # Unlike a matrix product, this gives a pair the same similarity regardless of batching.
        similarities = (queries.units[query_idx] * points.units[point_idx]).sum(axis=1)
        self._found.append((query_rows[query_idx], points.ids[point_idx], similarities))

    def settle(self) -> None:
        """Prune each query's candidates to the top ``k``; raise its threshold to the k-th score."""
        rows, ids, similarities = map(np.concatenate, zip(*self._found))
        order = np.lexsort((ids, -similarities, rows))
        ranks = ranges(1, np.diff(run_offsets(rows[order]))).values
        kth_idx = order[ranks == self._k]
        top_idx = order[ranks <= self._k]
        self.floors[rows[kth_idx]] = np.maximum(
            self.floors[rows[kth_idx]], similarities[kth_idx]
        )
        self._found = [(rows[top_idx], ids[top_idx], similarities[top_idx])]

    def to_table(self) -> pa.Table:
        """Return the result of the last ``settle`` as ``query_id``, ``vec_id`` and ``score``."""
        rows, ids, similarities = self._found[0]
        return pa.table(
            {"query_id": self.queries.ids[rows], "vec_id": ids, "score": similarities}
        )
