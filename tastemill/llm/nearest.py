"""Approximate cosine nearest neighbours using stable random projections and a distributed kd-tree.

The top levels of the tree partition the projected space into *cells*; each task builds the subtree
for the cell it searches. A query searches its home cell, the one containing its projection, first.
The chi-square test in ``projected_search`` then uses those results to decide which other cells to
probe.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.documents import deduplicate_by_key
from tastemill.llm.kd_tree import KdTree
from tastemill.llm.projected_search import (
    StoppingTest,
    Vectors,
    chi_square_quantile,
    search_tile,
)
from tastemill.llm.ragged import Ragged
from tastemill.plans.joins import TILE, tile_sides
from tastemill.plans.ranking import top_k
from tastemill.plans.scratch import materialize
from tastemill.plans.sizing import copartition
from tastemill.plans.tasks import to_vectors

POINTS_PER_CELL = 8192
# A cell that is too large for one task, due to this cap or otherwise, is searched in tiles.
MAX_CELLS = 4096
SAMPLE_PER_CELL = 64
QUERIES_PER_ROUTING = 512

_NEIGHBOR_SCHEMA = "query_id long, vec_id long, score double"


def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    projections: int = 10,
    confidence: float = 0.97,
    seed: int = 0,
) -> DataFrame:
    """Return the ``k`` nearest ``vectors`` for each query, excluding the one with the same id.

    Both inputs have ``vec_id`` and ``embedding``. Every vector is indexed; only the cell boundaries
    are fitted on a sample, of ``SAMPLE_PER_CELL`` rows per cell. A true neighbour is found with
    probability at least ``confidence``, over the random choice of ``projections``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact cosine similarity
    in double precision. Ties go to the lower id, and a query has fewer than ``k`` results only if
    there are too few candidates. Vectors that are null, empty, all zero or contain a null or
    non-finite value are dropped, as are rows with a null id. Rows are deduplicated by id, short
    vectors are zero-padded, other columns are ignored, and empty input returns no rows.
    """
    if k < 1 or projections < 1 or not 0 < confidence < 1:
        raise ValueError(
            "k and projections must be positive, and confidence between 0 and 1"
        )
    # Among identical vectors only the lowest ids can be returned: k, plus one in case it is the query.
    points = materialize(
        top_k(_filter_valid_vectors(vectors), "embedding", ["vec_id"], k + 1).drop(
            "rank"
        )
    )
    queries = materialize(_filter_valid_vectors(queries))
    max_dim = points.union(queries).agg(F.max(F.size("embedding"))).first()[0] or 1
    projection = np.random.default_rng(seed).standard_normal((max_dim, projections))
    index = _Index.build(points, projection)
    stopping_test = StoppingTest(chi_square_quantile(confidence, projections))

    order = [F.desc("score"), "vec_id"]
    home_matches = index.search(
        queries.withColumn("floor", F.lit(-math.inf)), k, stopping_test, at_home=True
    )
    home_matches = materialize(top_k(home_matches, "query_id", order, k))
    min_scores = home_matches.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    bounded = queries.join(min_scores, "vec_id", "left").fillna({"floor": -math.inf})
    candidates = home_matches.drop("rank").union(
        index.search(bounded, k, stopping_test, at_home=False)
    )
    return top_k(candidates, "query_id", order, k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return deduplicate_by_key(vectors, "vec_id", "embedding").filter(
        is_finite & is_nonzero
    )


@dataclass(frozen=True)
class _Index:
    """An index that assigns each point to the kd-tree ``cell`` containing its projection."""

    points: DataFrame
    projection: np.ndarray
    tree: KdTree

    @classmethod
    def build(cls, points: DataFrame, projection: np.ndarray) -> _Index:
        n_cells = min(math.ceil(points.count() / POINTS_PER_CELL), MAX_CELLS)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = to_vectors(Vectors.of(batch, projection).projected)
                yield pa.record_batch({"vec_id": batch["vec_id"], "projected": vectors})

        projected = points.mapInArrow(project, "vec_id long, projected array<double>")
        sample = (
            projected.orderBy(F.xxhash64("vec_id"))
            .limit(SAMPLE_PER_CELL * n_cells)
            .toArrow()
        )
        sample = Ragged.of_lists(sample["projected"]).values.reshape(
            -1, projection.shape[1]
        )
        tree = KdTree.fit(sample, n_cells)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = tree.leaves_of(Vectors.of(batch, projection).projected)
                yield batch.append_column("cell", pa.array(cells))

        schema = points.withColumn("cell", F.lit(None).cast("long")).schema
        return cls(
            materialize(points.mapInArrow(assign_cells, schema)), projection, tree
        )

    def search(
        self, queries: DataFrame, k: int, stopping_test: StoppingTest, at_home: bool
    ) -> DataFrame:
        """Return each query's top matches scoring above ``floor``, in its home cell or the others."""
        projection = self.projection

        def search_cogroup(tile_points: pa.Table, tile_queries: pa.Table) -> pa.Table:
            min_scores = tile_queries["floor"].to_numpy()
            sides = Vectors.of(tile_points, projection), Vectors.of(
                tile_queries, projection
            )
            return search_tile(*sides, min_scores, k, stopping_test)

        routed = materialize(self._route(queries, stopping_test, at_home))
        probes = routed.select(
            "vec_id", "embedding", "floor", F.explode("cells").alias("cell")
        )
        sides = tile_sides(
            self.points, probes, "cell", ["vec_id", "vec_id"], 2 * POINTS_PER_CELL
        )
        tile_keys = ["cell", *TILE]
        points, probes = (
            side.groupBy(*tile_keys) for side in copartition(sides, *tile_keys)
        )
        return points.cogroup(probes).applyInArrow(search_cogroup, _NEIGHBOR_SCHEMA)

    def _route(
        self, queries: DataFrame, stopping_test: StoppingTest, at_home: bool
    ) -> DataFrame:
        """Add the ``cells`` to probe: each query's home cell, or all others in its search radius."""
        projection, tree = self.projection, self.tree

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for input_batch in batches:
                for start in range(0, len(input_batch), QUERIES_PER_ROUTING):
                    batch = input_batch.slice(start, QUERIES_PER_ROUTING)
                    projected = Vectors.of(batch, projection).projected
                    radius_sq = stopping_test.reach(batch["floor"].to_numpy())
                    is_home = tree.leaves_of(projected)[:, None] == np.arange(
                        tree.n_leaves
                    )
                    probe_mask = (
                        tree.squared_gaps(projected) <= radius_sq[:, None]
                    ) & (is_home == at_home)
                    cells = Ragged.of_sizes(
                        np.nonzero(probe_mask)[1], probe_mask.sum(axis=1)
                    )
                    yield batch.append_column("cells", cells.to_lists())

        schema = queries.withColumn("cells", F.lit(None).cast("array<long>")).schema
        return queries.mapInArrow(route, schema)
