"""Score every target linked to a user's rated items by a table of item-to-target weights.

This is the sparse product of the rating matrix and the weight matrix. It has fifty or more terms
per rating, which a join and an aggregation would have to shuffle. Instead, users are partitioned,
each partition receives one copy of the weights for the items its users rated, and the terms are
summed and pruned to the top scores within the task. Users with the same MinHash of their items are
co-located, so the weights shuffled per rating stay stable as the partition count grows. The
weights table can be of any size.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastemill.functions.numeric import clamp, rounded, weighted_mean
from tastemill.functions.sampling import hash_bucket, explode_buckets
from tastemill.operators.lanes import SCORED_CELLS_SCHEMA, score_partition
from tastemill.operators.ratings import CELL_KEY, ranking_order, resolve_list_lengths
from tastemill.operators.terms import Formula, weighted_mean_formula
from tastemill.plans.joins import lookup, tiled_join
from tastemill.plans.ranking import top_k
from tastemill.plans.scratch import materialize
from tastemill.plans.sizing import (
    fits_broadcast,
    choose_shuffle_partitions,
    repartition_by_key,
)

RATINGS_PER_LANE = 150_000
# Partitions are roughly balanced if each contains at least this many user groups.
GROUPS_PER_PARTITION = 16
ROWS_PER_TASK = 4_000_000
# A task holds its weights in raw, sorted and indexed form, so each costs more than an output row.
WEIGHTS_PER_TASK = 1_000_000
MAX_BROADCAST_WEIGHTS = 500_000


def score_reachable_cells(
    ratings: DataFrame,
    weights: DataFrame,
    formula: Formula,
    score_with_joins: Callable[[DataFrame], DataFrame],
    exclude_rated: bool = True,
    keeps_few: bool = False,
) -> DataFrame:
    """Return ``user_id``, ``item_id``, rounded ``score`` and ``n_terms`` for every reachable cell.

    ``weights`` is a materialised table of ``item_id`` (rated), ``target_id`` (scored) and
    ``weight``. Extra numeric columns of either input are passed to the formula. If the ratings
    have a per-user ``wanted`` limit, cells that cannot rank within it may be pruned. Set
    ``keeps_few`` if the formula itself leaves most cells unscored.

    Users with too many ratings for one partition fall back to ``score_with_joins``, which takes
    their ratings and returns the same scores without shuffling a user's rows into a single task.
    """

    def score_task(task_ratings: pa.Table, task_weights: pa.Table) -> pa.Table:
        batches = score_partition(task_ratings, task_weights, formula, exclude_rated)
        return pa.Table.from_batches(batches, SCORED_CELLS_SCHEMA)

    def score_with_cogroup(user_ratings: DataFrame) -> DataFrame:
        assigned = assign_partitions(user_ratings, histories, n_ratings, n_partitions)
        left, right = (
            side.repartitionById(n_shuffle_partitions, "task").groupBy("task")
            for side in _route(assigned, weights, n_partitions, n_weights, keeps_few)
        )
        return left.cogroup(right).applyInArrow(
            score_task, from_arrow_schema(SCORED_CELLS_SCHEMA)
        )

    histories = summarize_user_histories(ratings)
    sizes = histories.unionByName(weights, allowMissingColumns=True)
    sizes = sizes.agg(F.sum("count"), F.max("count"), F.count("target_id"))
    n_ratings, max_user_ratings, n_weights = sizes.fillna(0).first()
    n_shuffle_partitions = choose_shuffle_partitions(ratings)
    n_partitions = n_shuffle_partitions * max(
        1, math.ceil(n_ratings / RATINGS_PER_LANE / n_shuffle_partitions)
    )
    if max_user_ratings <= RATINGS_PER_LANE:
        return score_with_cogroup(ratings)

    heavy_users = materialize(histories.where(F.col("count") > RATINGS_PER_LANE))
    heavy_scores = score_with_joins(
        lookup(ratings, heavy_users, "user_id", "left_semi", demand="count")
    )
    if exclude_rated:
        heavy_scores = heavy_scores.join(ratings, CELL_KEY, "left_anti")
    regular_ratings = materialize(
        lookup(ratings, heavy_users, "user_id", "left_anti", demand="count")
    )
    return score_with_cogroup(regular_ratings).unionByName(
        heavy_scores.withColumn("score", rounded(F.col("score")))
    )


def summarize_user_histories(ratings: DataFrame) -> DataFrame:
    """Materialise each user's rating ``count`` and ``anchor``, the MinHash of their items."""
    min_hash = F.min(F.xxhash64("item_id")).alias("anchor")
    return materialize(
        ratings.groupBy("user_id").agg(F.count("*").alias("count"), min_hash)
    )


def assign_partitions(
    ratings: DataFrame, histories: DataFrame, n_ratings: int, n_partitions: int
) -> DataFrame:
    """Add each rating's logical partition id as ``task``, salting hot MinHash values by user."""
    n_groups = F.ceil(
        F.sum("count") * (GROUPS_PER_PARTITION * n_partitions / max(n_ratings, 1))
    )
    min_hash_stats = histories.groupBy("anchor").agg(
        n_groups.alias("n_groups"), F.count("*").alias("n")
    )
    partition_id = hash_bucket(
        n_partitions, "anchor", hash_bucket(F.col("n_groups"), "user_id")
    )
    assignments = lookup(histories, min_hash_stats, "anchor", demand="n")
    assignments = materialize(
        assignments.select("user_id", "count", partition_id.alias("task"))
    )
    return lookup(ratings, assignments, "user_id", demand="count").drop("count")


def weighted_mean_scores(
    ratings: DataFrame,
    weights: DataFrame,
    min_terms: int = 1,
    bounds: tuple[float, float] = (-math.inf, math.inf),
    exclude_rated: bool = True,
) -> DataFrame:
    """Score reachable cells by the clamped weighted mean of at least ``min_terms`` ratings."""

    def score_with_joins(user_ratings: DataFrame) -> DataFrame:
        terms = tiled_join(user_ratings, weights, "item_id", ("user_id", "target_id"))
        return aggregate_weighted_mean(
            terms.withColumn("item_id", F.col("target_id")), min_terms, bounds
        )

    formula = weighted_mean_formula(min_terms, bounds)
    return score_reachable_cells(
        ratings, weights, formula, score_with_joins, exclude_rated
    )


def join_cell_terms(
    cells: DataFrame, ratings: DataFrame, weights: DataFrame, heavy_user_ids: list[int]
) -> DataFrame:
    """Join each cell to the ``rating`` and ``weight`` of every rated item that contributes to it.

    Most cells are joined to their user's ratings first, then to the weights. Cells of
    ``heavy_user_ids`` are joined to their item's weights first, then to the ratings.
    """
    targets = cells.select(*CELL_KEY).toDF("user_id", "target_id")
    user_ratings = ratings.select(*CELL_KEY, "rating")
    edges = weights.select("item_id", "target_id", "weight")
    is_heavy_user = F.col("user_id").isin(heavy_user_ids)
    edge_key = ["target_id", "item_id"]
    terms = lookup(
        tiled_join(targets.where(~is_heavy_user), user_ratings, "user_id", edge_key),
        edges,
        edge_key,
    )
    if heavy_user_ids:
        heavy_user_edges = tiled_join(
            targets.where(is_heavy_user), edges, "target_id", CELL_KEY
        )
        terms = terms.unionByName(heavy_user_edges.join(user_ratings, CELL_KEY))
    return terms.select(
        "user_id", F.col("target_id").alias("item_id"), "rating", "weight"
    )


def aggregate_weighted_mean(
    terms: DataFrame,
    min_terms: int,
    bounds: tuple[float, float] = (-math.inf, math.inf),
    per: tuple[str, ...] = (),
) -> DataFrame:
    """Compute ``score`` as the clamped weighted mean rating, grouped by cell and ``per`` columns.

    Groups with fewer than ``min_terms`` rows, or whose weights sum to zero, are dropped.
    """
    mean = weighted_mean(F.col("rating"), F.col("weight"))
    return (
        terms.groupBy(*CELL_KEY, *per)
        .agg(clamp(mean, *bounds).alias("score"), F.count("*").alias("n_terms"))
        .where(F.isnotnull("score") & (F.col("n_terms") >= min_terms))
    )


def attach_list_lengths(
    ratings: DataFrame, n: int, users: DataFrame | None = None
) -> DataFrame:
    """Filter ratings to ``users``, if given, and add ``wanted``; see ``resolve_list_lengths``."""
    if users is None:
        return ratings.withColumn("wanted", F.lit(n))
    return lookup(ratings, resolve_list_lengths(users, n), "user_id")


def top_n_recommendations(scores: DataFrame, n: int = 10) -> DataFrame:
    """Return each user's top ``n`` items with a 1-based ``rank``. Ties go to the lower item id."""
    return top_k(scores, "user_id", ranking_order(), n).select(
        "user_id", "rank", "item_id", "score"
    )


def _route(
    ratings: DataFrame,
    weights: DataFrame,
    n_partitions: int,
    n_weights: int,
    keeps_few: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Assign ``task`` ids to both inputs so that every task's input and output fit in memory.

    Each logical partition is one task, unless its items have too many weights. It is then split
    by target, and its ratings are replicated to every part.
    """
    keeps_few = keeps_few or "wanted" in ratings.columns
    max_rows = min(ROWS_PER_TASK, WEIGHTS_PER_TASK) if keeps_few else ROWS_PER_TASK
    if keeps_few and n_weights <= max_rows:
        return ratings, _join_partition_weights(
            ratings.select("task", "item_id"), weights, n_weights
        )

    # A task reads an item's weights once, but may emit a cell for each rating-weight pair.
    task_items = ratings.select("task", "item_id").distinct() if keeps_few else ratings
    fan_out = weights.groupBy("item_id").count()
    n_parts = F.ceil(F.sum("count") / max_rows).alias("n_parts")
    part_counts = materialize(
        lookup(task_items, fan_out, "item_id").groupBy("task").agg(n_parts)
    )
    ratings = lookup(ratings, part_counts, "task")
    replicated_ratings = ratings.withColumn("part", explode_buckets(F.col("n_parts")))
    task_weights = _join_partition_weights(
        ratings.select("task", "item_id", "n_parts"), weights, n_weights
    )
    task_weights = task_weights.withColumn(
        "part", hash_bucket(F.col("n_parts"), "target_id")
    )
    # This stride maps the parts of a logical partition to consecutive shuffle partitions.
    task_id = F.col("task") + F.col("part") * (n_partitions + 1)
    return tuple(
        df.withColumn("task", task_id).drop("part", "n_parts")
        for df in (replicated_ratings, task_weights)
    )


def _join_partition_weights(
    task_items: DataFrame, weights: DataFrame, n_weights: int
) -> DataFrame:
    """Join each distinct (``task``, ``item_id``) pair to all the weights of that item."""
    # Re-alias the columns so that cogroup does not reject them as ambiguous with the ratings'.
    task_items = task_items.distinct().toDF(*task_items.columns)
    if n_weights <= MAX_BROADCAST_WEIGHTS and fits_broadcast(weights):
        return repartition_by_key(task_items, "task", "item_id").join(
            F.broadcast(weights), "item_id"
        )
    return tiled_join(
        materialize(task_items), weights, "item_id", ("task", "target_id")
    )
