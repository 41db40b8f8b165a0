"""Alternating least squares matrix factorisation with weighted regularisation (Zhou et al., 2008)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import dot
from tastemill.functions.sampling import hash_bucket, explode_buckets
from tastemill.operators import circles, small_catalog
from tastemill.operators.least_squares import (
    BlockedHalfStep,
    HalfStep,
    init_item_factors,
)
from tastemill.operators.ratings import CELL_KEY
from tastemill.plans.joins import lookup
from tastemill.plans.scratch import enable_checkpoints, materialize
from tastemill.plans.sizing import choose_shuffle_partitions

# Spark's ALS holds each rating block in memory, never splits an index, and needs 32-bit indexes.
MAX_BLOCK_RATINGS = 2_000_000
MIN_BLOCK_RATINGS = 25_000
MAX_INDEX = 2**31 - 1


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. Each vector's L2 weight is ``penalty`` times its number of ratings.

    Setting ``confidence`` enables implicit feedback: rating values are ignored, observed pairs have
    preference 1 and weight ``1 + confidence``, and all other pairs have preference 0 and weight 1.
    """

    rank: int = 10
    iterations: int = 10
    penalty: float = 0.01
    seed: int = 42
    confidence: float | None = None

    def __post_init__(self) -> None:
        if min(self.rank, self.iterations) < 1 or self.penalty <= 0:
            raise ValueError("rank, iterations and penalty must be positive")
        if self.confidence is not None and self.confidence <= 0:
            raise ValueError("confidence must be positive")

    def half_step(self, ratings: DataFrame, side: str) -> HalfStep:
        """Build the half-step that fits the factors for ``side`` (``user_id`` or ``item_id``)."""
        return HalfStep(ratings, side, self.rank, self.penalty)

    def half_steps(self, ratings: DataFrame) -> list[HalfStep]:
        """Build the user and item half-steps for reuse across many iterations."""
        n_ratings = ratings.count()
        n_blocks = choose_shuffle_partitions(ratings)
        if n_ratings < circles.MIN_RATINGS:
            return [self.half_step(ratings, side) for side in CELL_KEY]
        blocks = materialize(circles.assign_blocks(ratings, n_ratings, n_blocks))
        return [
            BlockedHalfStep(ratings, side, self.rank, self.penalty, blocks, n_blocks)
            for side in CELL_KEY
        ]

    def refit(self, step: HalfStep, fixed_factors: DataFrame) -> DataFrame:
        """Run a half-step for explicit or implicit feedback and materialize the fitted factors."""
        if self.confidence is None:
            return materialize(step.fit(fixed_factors))
        return materialize(step.fit_implicit(fixed_factors, self.confidence))


# Fits the training ratings closely, at the cost of overfitting.
CLOSE_FIT_SETTINGS = AlsSettings(iterations=20, penalty=0.001)
# Regularised enough to outperform a mean-rating baseline on unseen ratings.
REGULARIZED_SETTINGS = AlsSettings(penalty=0.1)
# Uses implicit feedback, and ranks unseen items better than a popularity baseline.
IMPLICIT_SETTINGS = AlsSettings(penalty=0.1, confidence=10.0)


@dataclass(frozen=True)
class FactorModel:
    """Materialized ``features`` and ``n_ratings`` for every ``user_id`` and ``item_id``."""

    users: DataFrame
    items: DataFrame

    def with_vectors(
        self, pairs: DataFrame, sides: Sequence[str] = ("user", "item")
    ) -> DataFrame:
        """Add ``user_features`` and ``item_features``, dropping pairs that lack either."""
        for side in sides:
            key = f"{side}_id"
            vectors = self.users if side == "user" else self.items
            factors = vectors.select(
                key, F.col("features").alias(f"{side}_features"), "n_ratings"
            )
            pairs = lookup(pairs, factors, key, demand="n_ratings").drop("n_ratings")
        return pairs

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add a dot-product ``score``, dropping pairs with an unknown user or item."""
        score = dot(F.col("user_features"), F.col("item_features"))
        return self.with_vectors(pairs).select(*pairs.columns, score.alias("score"))

    def factors(self) -> DataFrame:
        """Return all factors as ``side`` ("user" or "item"), ``id``, ``features``, ``n_ratings``."""
        users, items = (
            vectors.select(
                F.lit(side).alias("side"),
                F.col(f"{side}_id").alias("id"),
                "features",
                "n_ratings",
            )
            for side, vectors in (("user", self.users), ("item", self.items))
        )
        return users.unionByName(items)

    @classmethod
    def from_factors(cls, factors: DataFrame) -> FactorModel:
        """Build a model from the output of ``factors()``."""
        return cls(_select_side(factors, "user"), _select_side(factors, "item"))


@dataclass(frozen=True)
class Layout:
    """Indexed ``ids`` and their training ``rows``. ``rows`` is None if there are no ratings."""

    ids: DataFrame
    rows: DataFrame | None = None
    n_blocks: int = 0
    has_split_ids: bool = False
    by_user: bool = False


def train_als(
    ratings: DataFrame,
    settings: AlsSettings = AlsSettings(),
    layout: Layout | None = None,
) -> FactorModel:
    """Train user and item factors. Supports 64-bit ids and does not deduplicate ratings.

    Spark's ALS shuffles the ratings into blocks once and then shuffles only factors. An id with
    more ratings than fit in a block is salted into several parts, which a final iteration over all
    its ratings merges. Above two billion ids, use ``train_by_aggregation``. Datasets with many
    ratings and few items use ``small_catalog`` instead, which shuffles very little data.

    Models with the same ratings and feedback type can share a ``layout`` from ``build_layout``.
    """
    layout = layout or build_layout(ratings, settings)
    if layout.rows is None:
        empty_features = F.array().cast("array<float>").alias("features")
        return FactorModel.from_factors(
            layout.ids.select("side", "id", empty_features, "n_ratings")
        )
    if layout.by_user:
        return _train_by_user(
            _prepare_feedback(ratings, settings), layout.rows, settings
        )
    model = _train_in_blocks(layout.rows, layout.ids, settings, layout.n_blocks)
    if layout.has_split_ids:
        return _run_als_iterations(
            _prepare_feedback(ratings, settings), model.items, settings, iterations=1
        )
    return model


def build_layout(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> Layout:
    """Index and partition ratings for ``train_als`` to reduce the shuffle in each iteration."""
    ratings, n_partitions = _prepare_feedback(
        ratings, settings
    ), choose_shuffle_partitions(ratings)
    ids = materialize(_index_ids(ratings, n_partitions))
    n_ratings, max_parts, largest_index, n_items, max_user_ratings = ids.agg(
        F.sum(F.col("n_ratings") / F.col("n_parts")) / 2,
        F.max("n_parts"),
        F.max("index"),
        F.count_if(F.expr("side = 'item' AND part = 0")),
        F.max(F.when(F.col("side") == "user", F.col("n_ratings"))),
    ).first()
    if not n_ratings:
        return Layout(ids)
    if small_catalog.is_suitable(n_ratings, n_items, max_user_ratings):
        return Layout(ids, small_catalog.collect_user_histories(ratings), by_user=True)

    # Every iteration copies a vector to each block that needs it, so extra blocks add shuffle I/O.
    n_cores = ratings.sparkSession.sparkContext.defaultParallelism
    parallelism = min(n_partitions, n_cores, math.ceil(n_ratings / MIN_BLOCK_RATINGS))
    n_blocks = max(2, parallelism, math.ceil(n_ratings / MAX_BLOCK_RATINGS))
    use_clustering = max_parts == 1 and n_ratings >= circles.MIN_RATINGS
    if use_clustering:
        # Spark's ALS assigns each index to block ``index % n_blocks``.
        assignments = circles.assign_blocks(
            ratings, n_ratings, n_blocks
        ).repartitionById(n_blocks, "block")
        assignments = assignments.drop("block").withColumns(
            {"n_parts": F.lit(1), "part": F.lit(0)}
        )
        ids = materialize(_with_partitioned_index(assignments, n_blocks))
        largest_index = ids.agg(F.max("index")).first()[0]
    if largest_index > MAX_INDEX:
        raise ValueError(
            "there are too many ids to number in 32 bits; use train_by_aggregation"
        )
    indexed_ratings = _with_indexes(ratings, ids, n_partitions)
    if use_clustering:
        indexed_ratings = materialize(indexed_ratings.select("user", "item", "rating"))
    return Layout(ids, indexed_ratings, n_blocks, has_split_ids=max_parts > 1)


def train_by_aggregation(
    ratings: DataFrame, settings: AlsSettings = AlsSettings()
) -> FactorModel:
    """Train by alternating ``least_squares`` half-steps. Slower, but supports any number of ids."""
    ratings = _prepare_feedback(ratings, settings)
    items = materialize(init_item_factors(ratings, settings.rank, settings.seed))
    return _run_als_iterations(ratings, items, settings, settings.iterations)


def fold_in_users(
    model: FactorModel, ratings: DataFrame, penalty: float = AlsSettings.penalty
) -> DataFrame:
    """Fit factors for the new users in ``ratings``, holding the model's item factors fixed.

    Ratings of items that are not in the model are ignored.
    """
    (rank,) = model.items.select(F.size("features")).first() or (AlsSettings.rank,)
    new_user_ratings = lookup(
        ratings, model.users, "user_id", "left_anti", demand="n_ratings"
    )
    return HalfStep(materialize(new_user_ratings), "user_id", rank, penalty).fit(
        model.items
    )


def _select_side(df: DataFrame, side: str) -> DataFrame:
    return (
        df.filter(F.col("side") == side)
        .drop("side")
        .withColumnRenamed("id", f"{side}_id")
    )


def _prepare_feedback(ratings: DataFrame, settings: AlsSettings) -> DataFrame:
    rating = F.col("rating") if settings.confidence is None else F.lit(1.0)
    return ratings.select(*CELL_KEY, rating.alias("rating"))


def _run_als_iterations(
    ratings: DataFrame, items: DataFrame, settings: AlsSettings, iterations: int
) -> FactorModel:
    user_step, item_step = (settings.half_step(ratings, side) for side in CELL_KEY)
    for _ in range(iterations):
        users = settings.refit(user_step, items)
        items = settings.refit(item_step, users)
    return FactorModel(users, items)


def _train_by_user(
    ratings: DataFrame, histories: DataFrame, settings: AlsSettings
) -> FactorModel:
    items = init_item_factors(ratings, settings.rank, settings.seed)
    for _ in range(settings.iterations):
        users, items = small_catalog.run_als_iteration(
            histories, items, settings.rank, settings.penalty, settings.confidence
        )
    return FactorModel(materialize(users), materialize(items))


def _index_ids(ratings: DataFrame, n_partitions: int) -> DataFrame:
    """Assign a small, deterministic ``index`` to each ``part`` of every user and item.

    Indexes may have gaps. Those of an id's parts are spaced ``n_partitions`` apart.
    """
    id_structs = (
        F.struct(
            F.lit(key.removesuffix("_id")).alias("side"),
            F.col(key).cast("long").alias("id"),
        )
        for key in CELL_KEY
    )
    ids = ratings.select(F.inline(F.array(*id_structs)))
    ids = ids.groupBy("side", "id").agg(F.count("*").alias("n_ratings"))
    ids = ids.withColumn("n_parts", F.ceil(F.col("n_ratings") / MAX_BLOCK_RATINGS))
    ids = ids.withColumn("part", explode_buckets(F.col("n_parts")))
    return _with_partitioned_index(ids.repartition(n_partitions, "id"), n_partitions)


def _with_partitioned_index(ids: DataFrame, n_partitions: int) -> DataFrame:
    """Add an ``index`` such that ``index % n_partitions`` is the row's partition id."""
    ids = ids.sortWithinPartitions("side", "id", "part")
    partition_id = F.spark_partition_id().cast("long")
    local_index = F.monotonically_increasing_id() - F.shiftleft(partition_id, 33)
    return ids.withColumn("index", local_index * n_partitions + partition_id)


def _with_indexes(ratings: DataFrame, ids: DataFrame, n_partitions: int) -> DataFrame:
    """Add ``user`` and ``item`` columns with the indexes of the parts each rating hashes to."""
    for side, other_key in (("user", "item_id"), ("item", "user_id")):
        base_indexes = _select_side(ids.filter("part = 0"), side)
        index = F.col("index") + n_partitions * hash_bucket(F.col("n_parts"), other_key)
        joined = lookup(ratings, base_indexes, f"{side}_id", demand="n_ratings")
        ratings = joined.select(*ratings.columns, index.alias(side))
    return ratings


def _train_in_blocks(
    indexed_ratings: DataFrame, ids: DataFrame, settings: AlsSettings, n_blocks: int
) -> FactorModel:
    enable_checkpoints(indexed_ratings.sparkSession)
    als_model = ALS(
        rank=settings.rank,
        maxIter=settings.iterations,
        regParam=settings.penalty,
        implicitPrefs=settings.confidence is not None,
        alpha=settings.confidence or 1.0,
        seed=settings.seed,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
    ).fit(indexed_ratings)

    users, items = (
        vectors.select(
            F.lit(side).alias("side"), F.col("id").alias("index"), "features"
        )
        for side, vectors in (
            ("user", als_model.userFactors),
            ("item", als_model.itemFactors),
        )
    )
    factors = users.unionByName(items).join(ids.filter("part = 0"), ["side", "index"])
    return FactorModel.from_factors(
        materialize(factors.drop("index", "part", "n_parts"))
    )
