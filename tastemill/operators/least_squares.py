"""One half-step of alternating least squares (ALS).

With one side's factors fixed, each factor vector on the other side is the solution of a small
ridge regression. Its normal equations are sums over its ratings, so a hot key with a third of all
ratings can be partially aggregated in many tasks and merged afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.sampling import hash_bucket, fast_draw
from tastemill.plans.joins import find_hot_keys, lookup
from tastemill.plans.scratch import materialize
from tastemill.plans.sizing import choose_shuffle_partitions, repartition_by_key
from tastemill.plans.tasks import register_module_by_value, to_matrix, to_vectors

MAX_RATINGS_PER_TASK = 100_000

OTHER_SIDE = {"user_id": "item_id", "item_id": "user_id"}
EQUATIONS_SCHEMA = "n_ratings long, gram array<double>"
SOLUTION_SCHEMA = "features array<float>, squared_error double, penalties double"

Batches = Iterator[pa.RecordBatch]


class HalfStep:
    """Fits the factors of one ``side``, ``user_id`` or ``item_id``, to a table of ratings."""

    def __init__(
        self, ratings: DataFrame, side: str, rank: int, penalty: float
    ) -> None:
        self.ratings = ratings
        self.side = side
        self.rank = rank
        self.penalty = penalty
        self.hot_ids = find_hot_keys(ratings, side, MAX_RATINGS_PER_TASK)

    def fit_implicit(self, fixed_factors: DataFrame, confidence: float) -> DataFrame:
        """Fit implicit-feedback factors: rated cells are 1 with ``confidence``, the rest are 0.

        Every fixed vector contributes once to each id, so their Gram matrix is computed once and
        shared (Hu, Koren and Volinsky, 2008). The per-id equations then only need weighting.
        """
        rows, columns = (indices.tolist() for indices in np.triu_indices(self.rank + 1))
        features = F.col("features").cast("array<double>")
        entries = list(zip(rows, columns))
        sums = (
            F.sum(F.get(features, row) * F.get(features, column))
            for row, column in entries
        )
        global_gram = [
            total or 0.0 for total in fixed_factors.agg(F.array(*sums)).first()[0]
        ]
        weights = [float(confidence) + (column == self.rank) for column in columns]
        gram = F.transform(
            "gram", lambda x, i: x * F.lit(weights)[i] + F.lit(global_gram)[i]
        )
        solved = solve(
            self.equations(fixed_factors).withColumn("gram", gram),
            self.rank,
            self.penalty,
        )
        return solved.select(self.side, "n_ratings", "features")

    def fit(self, fixed_factors: DataFrame) -> DataFrame:
        """Fit this side's factors given the other side's ``fixed_factors``; see ``solve``."""
        side = self.side
        rank = self.rank
        penalty = self.penalty
        if self.hot_ids:
            return solve(self.equations(fixed_factors), rank, penalty).drop("gram")

        def sum_and_solve(batches: Batches) -> Batches:
            for batch in _solve_batches(_sum_equations(batches, side), rank, penalty):
                yield batch.drop_columns("gram")

        schema = f"{side} long, n_ratings long, {SOLUTION_SCHEMA}"
        return self._terms(fixed_factors).mapInArrow(sum_and_solve, schema)

    def equations(self, fixed_factors: DataFrame) -> DataFrame:
        """Compute ``n_ratings`` and ``gram`` per id, over its ratings that have a fixed vector.

        ``gram`` is the upper triangle of the sum of ``z z'``, where ``z`` is the fixed vector with
        the rating appended. Both columns are additive over ratings.
        """
        side = self.side
        sums = self._terms(fixed_factors).mapInArrow(
            lambda batches: _sum_equations(batches, side),
            f"{side} long, {EQUATIONS_SCHEMA}",
        )
        return merge_partial_equations(sums, side, self.rank) if self.hot_ids else sums

    def _terms(self, fixed_factors: DataFrame) -> DataFrame:
        """Join ratings to the fixed factors, then partition and sort by id, salting hot ids."""
        id_col = F.col(self.side).cast("long")
        other_side = OTHER_SIDE[self.side]
        vectors = fixed_factors.select(other_side, "features", "n_ratings")
        terms = lookup(self.ratings, vectors, other_side, demand="n_ratings")
        salt = F.when(
            id_col.isin(self.hot_ids),
            hash_bucket(4 * choose_shuffle_partitions(terms), other_side),
        )
        terms = repartition_by_key(terms, id_col, salt).select(
            id_col, "features", "rating"
        )
        return terms.sortWithinPartitions(self.side)


class BlockedHalfStep(HalfStep):
    """A half-step for repeated use that shuffles each fixed vector once per block, not per rating.

    ``blocks`` has the ``side``, ``id``, ``n_ratings`` and ``block`` of every id. Ratings that need
    the same vector in the same block are grouped into one row. Hot ids span all blocks.
    """

    def __init__(
        self,
        ratings: DataFrame,
        side: str,
        rank: int,
        penalty: float,
        blocks: DataFrame,
        n_blocks: int,
    ) -> None:
        super().__init__(ratings, side, rank, penalty)
        id_col = F.col(side).cast("long")
        other_side = OTHER_SIDE[side]
        assignments = blocks.filter(F.col("side") == side.removesuffix("_id"))
        assignments = assignments.select(F.col("id").alias(side), "n_ratings", "block")
        joined = lookup(
            ratings.select(side, other_side, "rating"),
            assignments,
            side,
            demand="n_ratings",
        )
        block = F.when(
            id_col.isin(self.hot_ids), hash_bucket(n_blocks, other_side)
        ).otherwise(F.col("block"))
        cells = F.collect_list(F.struct(id_col.alias(side), "rating")).alias("cells")
        grouped = repartition_by_key(
            joined.withColumn("block", block), other_side, "block"
        ).groupBy(other_side, "block")
        grouped = grouped.agg(cells).select(
            other_side, "block", f"cells.{side}", "cells.rating"
        )
        self.bundles = materialize(grouped)
        self.n_blocks = n_blocks

    def _terms(self, fixed_factors: DataFrame) -> DataFrame:
        other_side = OTHER_SIDE[self.side]
        vectors = fixed_factors.select(other_side, "features", "n_ratings")
        joined = lookup(self.bundles, vectors, other_side, demand="n_ratings")
        cells = F.inline(F.arrays_zip(self.side, "rating"))
        terms = joined.repartitionById(self.n_blocks, "block").select("features", cells)
        return terms.sortWithinPartitions(self.side)


def init_item_factors(ratings: DataFrame, rank: int, seed: int) -> DataFrame:
    """Initialise item factors to the mean rating, then small random values (Zhou et al., 2008)."""
    noise = (fast_draw(seed, F.lit(index), "item_id") - 0.5 for index in range(1, rank))
    features = F.array(F.avg("rating"), *noise).cast("array<float>")
    return ratings.groupBy("item_id").agg(
        features.alias("features"), F.count("*").alias("n_ratings")
    )


def merge_partial_equations(partial_sums: DataFrame, side: str, rank: int) -> DataFrame:
    """Sum each id's partial normal equations across tasks."""
    sums = ", ".join(
        f"sum(gram[{entry}])" for entry in range((rank + 1) * (rank + 2) // 2)
    )
    gram = F.expr(f"array({sums})").alias("gram")
    return partial_sums.groupBy(side).agg(F.sum("n_ratings").alias("n_ratings"), gram)


def solve(equations: DataFrame, rank: int, penalty: float) -> DataFrame:
    """Add ``features`` that minimise squared error plus ``penalty * n_ratings * ||features||^2``.

    Also adds ``squared_error`` and ``penalties``, the share of both sides' regularisation terms
    attributed to these ratings. Summed over one side, the two make up the training objective.
    """
    schema = f"{equations.schema.toDDL()}, {SOLUTION_SCHEMA}"
    return equations.mapInArrow(
        lambda batches: _solve_batches(batches, rank, penalty), schema
    )


def _sum_equations(batches: Batches, side: str) -> Batches:
    """Sum sorted terms per id, buffering each batch's last id as it may continue in the next."""

    def to_record_batch(ids: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        counts = sums[:, 0].astype(np.int64)
        grams = to_vectors(sums[:, 1:])
        return pa.record_batch({side: ids, "n_ratings": counts, "gram": grams})

    last_id = last_sums = None
    for batch in filter(len, batches):
        ids, starts, counts = np.unique(
            batch[side], return_index=True, return_counts=True
        )
        z = np.vstack([to_matrix(batch["features"]).T, batch["rating"]])
        products = (
            np.add.reduceat(z[row] * z[row:], starts, axis=1) for row in range(len(z))
        )
        sums = np.vstack([counts, *products]).T
        if last_id == ids[0]:
            sums[0] += last_sums
        elif last_id is not None:
            ids, sums = np.append(last_id, ids), np.vstack([last_sums, sums])
        last_id, last_sums = ids[-1], sums[-1]
        yield to_record_batch(ids[:-1], sums[:-1])
    if last_id is not None:
        yield to_record_batch(np.array([last_id]), last_sums[None])


def _solve_batches(batches: Batches, rank: int, penalty: float) -> Batches:
    rows, columns = np.triu_indices(rank + 1)
    for batch in filter(len, batches):
        gram = np.empty((len(batch), rank + 1, rank + 1))
        gram[:, rows, columns] = gram[:, columns, rows] = to_matrix(batch["gram"])
        xtx = gram[:, :rank, :rank]
        xty = gram[:, :rank, rank:]
        ridge = penalty * batch["n_ratings"].to_numpy()
        regularized_xtx = xtx + ridge[:, None, None] * np.eye(rank)
        features = np.linalg.solve(regularized_xtx, xty)[:, :, 0]

        residual_coeffs = np.column_stack([features, -np.ones(len(batch))])
        squared_error = np.einsum(
            "ni,nij,nj->n", residual_coeffs, gram, residual_coeffs
        ).clip(min=0)
        penalties = ridge * (features**2).sum(axis=1) + penalty * np.einsum(
            "nii->n", xtx
        )
        yield (
            batch.append_column("features", to_vectors(features.astype(np.float32)))
            .append_column("squared_error", pa.array(squared_error))
            .append_column("penalties", pa.array(penalties))
        )


register_module_by_value(__name__)
