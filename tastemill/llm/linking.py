"""Connect the members of candidate groups without enumerating all pairs.

Each task receives a *tile* of bounded weight, clusters its members with union-find, and returns one
link per non-root member. A small group fits in one tile. An *oversized* group takes two passes.
First it is split into blocks, with the same few pivots replicated to each, and the members
connected to the most frequent pivot form its *core*. The core is already connected, so the second
pass only tiles pairs that involve an *outlier*, a member outside the core. A large group of near
duplicates therefore costs linear work, and no pair that could still merge components is skipped.
A *sparse* group, one with many outlier blocks, is first split by the caller's finer grouping, if
provided.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.sampling import hash_bucket, explode_buckets
from tastemill.llm.ragged import run_offsets
from tastemill.plans.joins import lookup
from tastemill.plans.ranking import top_k
from tastemill.plans.scratch import materialize, materialize_summary
from tastemill.plans.sizing import choose_shuffle_partitions

PIVOTS = 16
TEXTS_PER_TILE = 1024
TEXT_BYTES_PER_TILE = 4 * 2**20
# The second pass replicates a group once per outlier block. Groups above this limit are sparse.
SMALL_OUTLIER_BLOCK_COUNT = 8

RootFinder = Callable[[pa.Table], np.ndarray]


def text_weight(text_col: str) -> Column:
    """Return the fraction of a tile's capacity used by a member and its text."""
    return F.least(
        1 / TEXTS_PER_TILE + F.octet_length(text_col) / TEXT_BYTES_PER_TILE, F.lit(1.0)
    )


def spanning_links(
    members: DataFrame,
    weight: Column,
    find_roots: RootFinder,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return links (``id_a``, ``id_b``) that span the connected components within each group.

    ``members`` has ``group``, ``id`` and the columns that ``find_roots`` needs; it is scanned
    several times. ``find_roots`` receives rows sorted by ``tile`` and ``id``, and returns for each
    the index of the first row of its component within the tile. ``weight`` sums to about 1 per tile.
    ``regroup`` assigns the members of sparse groups to new groups and materializes the result; it
    must keep every matching pair together.
    """
    sizes = members.groupBy("group").agg(
        F.sum(weight).alias("load"), F.count("*").alias("size")
    )
    sizes = materialize_summary(sizes.filter("size > 1"))
    total_load, max_load = sizes.agg(F.sum("load"), F.max("load")).fillna(0.0).first()
    if max_load <= 1:
        return _as_links(_find_tile_roots(members, F.lit(0), find_roots, total_load))

    oversized_groups = sizes.filter("load > 1")
    ids = lookup(
        members.select("group", "id"), oversized_groups, "group", demand="size"
    )
    pivots = top_k(ids, "group", ["id"], PIVOTS).groupBy(*oversized_groups.columns)
    oversized_groups = materialize_summary(pivots.agg(F.max("id").alias("last_pivot")))
    small_df = lookup(members, oversized_groups, "group", "left_anti", demand="size")
    oversized_df = lookup(members, oversized_groups, "group", demand="size")
    block_roots = materialize(_find_block_roots(oversized_df, find_roots))
    links = _as_links(
        _find_tile_roots(small_df, F.lit(0), find_roots, total_load).union(block_roots)
    )

    flagged, block_counts = _mark_cores(
        oversized_df.withColumn("weight", weight), block_roots
    )
    is_sparse = F.col("n_stray") > SMALL_OUTLIER_BLOCK_COUNT
    if regroup and not block_counts.filter(is_sparse).isEmpty():
        sparse_df = lookup(
            flagged,
            block_counts.filter(is_sparse),
            "group",
            "left_semi",
            demand="demand",
        )
        links = links.union(spanning_links(regroup(sparse_df), weight, find_roots))
        block_counts = block_counts.filter(~is_sparse)
    return links.union(
        _as_links(_find_outlier_roots(flagged, block_counts, find_roots))
    )


def find_verified_roots(
    tiles: np.ndarray,
    find_candidates: Callable[[int, slice], np.ndarray],
    verify: Callable[[int, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Run union-find over the verified candidate pairs within each run of equal ``tiles``.

    Both callbacks take a row and some earlier rows, and return one boolean per earlier row.
    Verification is skipped for pairs that are already in the same component.
    """
    roots = np.arange(len(tiles))
    for start, end in pairwise(run_offsets(tiles).tolist()):
        for row in range(start + 1, end):
            seen_roots = roots[start : row + 1]
            pending = start + np.flatnonzero(find_candidates(row, slice(start, row)))
            batch_size = 1
            while len(pending):
                batch = pending[:batch_size]
                pending = pending[batch_size:]
                min_root, *other_roots = sorted(
                    {roots[row], *roots[batch[verify(row, batch)]]}
                )
                for root in other_roots:
                    seen_roots[seen_roots == root] = min_root
                pending = pending[roots[pending] != min_root]
                batch_size *= 4
    return roots


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union many pairs at once. ``roots`` maps each row to the first row of its component."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def _find_block_roots(oversized_df: DataFrame, find_roots: RootFinder) -> DataFrame:
    """Run the first pass. Pivots are a group's smallest ids, so they become component roots."""
    n_blocks = F.ceil("load").cast("int")
    blocks = F.when(
        F.col("id") <= F.col("last_pivot"), F.sequence(F.lit(0), n_blocks - 1)
    )
    blocks = blocks.otherwise(F.array(hash_bucket(n_blocks, "id")))
    return _find_tile_roots(
        oversized_df.withColumn("block", F.explode(blocks)), F.col("block"), find_roots
    )


def _mark_cores(
    oversized_df: DataFrame, block_roots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return members with ``in_core``, and core and outlier block counts for groups with outliers."""
    root_counts = block_roots.groupBy("group", "root").count()
    core_roots = materialize_summary(
        top_k(root_counts, "group", [F.desc("count"), "root"], 1)
    )
    core = lookup(block_roots, core_roots, ["group", "root"], demand="count")
    core = core.select("group", F.explode(F.array("id", "root")).alias("id")).distinct()
    flagged = oversized_df.join(
        core.withColumn("in_core", F.lit(True)), ["group", "id"], "left"
    )
    flagged = materialize_summary(flagged)

    is_outlier = F.col("in_core").isNull()
    block_counts = flagged.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_outlier, F.col("weight")).otherwise(0))).alias(
            "n_stray"
        ),
        F.ceil(F.sum(F.when(is_outlier, 0).otherwise(F.col("weight")))).alias("n_core"),
        F.count("*").alias("demand"),
    )
    return flagged, materialize_summary(block_counts.filter("n_stray > 0"))


def _find_outlier_roots(
    flagged: DataFrame, block_counts: DataFrame, find_roots: RootFinder
) -> DataFrame:
    """Run the second pass: pair each outlier block with every block in its group, itself included."""
    is_outlier = F.isnull("in_core")
    n_outlier = F.col("n_stray")
    n_core = F.col("n_core")
    block_id = F.when(is_outlier, hash_bucket(n_outlier, "id")).otherwise(
        n_outlier + hash_bucket(n_core, "id")
    )
    bucketed = lookup(flagged, block_counts, "group", demand="demand").withColumn(
        "own", block_id
    )
    bucketed = bucketed.withColumn(
        "other", explode_buckets(n_outlier + F.when(is_outlier, n_core).otherwise(0))
    )
    return _find_tile_roots(bucketed, F.array_sort(F.array("own", "other")), find_roots)


def _find_tile_roots(
    df: DataFrame,
    tile_key: Column,
    find_roots: RootFinder,
    total_load: float | None = None,
) -> DataFrame:
    """Return ``group``, ``id`` and ``root`` for the non-root rows of each (group, ``tile_key``).

    If ``total_load`` is given, tiles are batched to a weight of about 1 to share a UDF call.
    """

    def link_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by(
            [("tile", "ascending"), ("id", "ascending")]
        ).combine_chunks()
        roots = find_roots(batch)
        linked = batch.select(["group", "id"]).append_column(
            "root", batch["id"].take(roots)
        )
        return linked.filter(roots != np.arange(len(roots)))

    n_partitions = choose_shuffle_partitions(
        df, bytes_per_task=TEXT_BYTES_PER_TILE // 2
    )
    batch_key = F.col("tile")
    if total_load is not None:
        batch_key = F.pmod(
            batch_key, F.lit(max(math.ceil(total_load), 4 * n_partitions))
        )
    return (
        df.withColumn("tile", F.xxhash64("group", tile_key))
        .withColumn("parcel", batch_key)
        .repartition(n_partitions, "parcel")
        .groupBy("parcel")
        .applyInArrow(link_batch, df.selectExpr("group", "id", "id AS root").schema)
    )


def _as_links(roots: DataFrame) -> DataFrame:
    return roots.select(F.col("root").alias("id_a"), F.col("id").alias("id_b"))
