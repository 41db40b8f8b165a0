"""Exact similarity edges that avoid a self-join on hot keys, however many there are.

A user who rated everything, or an item that everyone rated, would make the pair count quadratic.
These hot keys are handled together in a separate step. Subjects with identical hot-key values form
a *pattern*, and the hot keys' contribution to a pair's sums is computed once per pair of patterns.
It is merged into the pairs that also share other keys. All remaining pairs of two patterns have the
same similarity. Ties are broken by lowest id, so a top-k query needs only the first members of each
pattern.
"""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.sampling import hash_bucket
from tastemill.operators.ratings import ranking_order
from tastemill.operators.similarity import (
    MAY_SHARE_MORE,
    PAIR_KEY,
    PEARSON,
    USERS,
    Axis,
    SimilarityMeasure,
    as_edges,
    co_rated_pairs,
    join_colocated_pair_terms,
    join_pair_terms,
    symmetrize_similarity,
)
from tastemill.plans.joins import find_hot_keys, lookup, tiled_join
from tastemill.plans.ranking import top_k
from tastemill.plans.scratch import materialize

# A shared key with more ratings than this is hot and is excluded from the correlation join.
BLOCKBUSTER_RATINGS = 1_000

EDGE_COLUMNS = ["id", "neighbor_id"]
PATTERN_COLUMNS = ["pattern_a", "pattern_b"]


def pearson_edges(
    ratings: DataFrame,
    axis: Axis,
    k: int | None = None,
    sources: DataFrame | None = None,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Compute ``similarity_edges`` using the Pearson correlation of ratings."""
    hot_keys = find_hot_keys(ratings, axis.shared, BLOCKBUSTER_RATINGS)
    df = ratings.select(*axis, F.col("rating").alias("value"))
    return similarity_edges(df, axis, PEARSON, hot_keys, k, sources, targets)


def similarity_edges(
    df: DataFrame,
    axis: Axis,
    measure: SimilarityMeasure,
    hot_keys: list,
    k: int | None = None,
    sources: DataFrame | None = None,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Return ``id``, ``neighbor_id``, ``n_common`` and the ``similarity`` of ``value``, if defined.

    If ``k`` is set, edges outside an id's top ``k`` may be omitted. ``sources`` and ``targets``
    restrict the endpoints. An optional ``size`` column holds the row count of each shared key.
    """

    def summarize_colocated(left: DataFrame, right: DataFrame, **options) -> DataFrame:
        if not hot_keys:
            return measure.summarize(
                join_colocated_pair_terms(left, right, axis, **options, value="value")
            )
        # Most user pairs co-occur only once. Prune them early unless they may also share a hot key.
        terms = join_colocated_pair_terms(
            left, right, axis, **options, value="value", marks="marks"
        )
        terms = terms.withColumn(MAY_SHARE_MORE, F.expr("(marks_a & marks_b) <> 0"))
        has_min_common = F.col("n_common") >= measure.min_common
        return measure.summarize(terms).filter(has_min_common | F.col(MAY_SHARE_MORE))

    def summarize(ratings: DataFrame) -> DataFrame:
        # With so many users, a pair's terms do not share a task unless explicitly colocated.
        if sources is None and targets is None:
            size_col = "size" if "size" in ratings.columns else None
            if axis == USERS:
                return summarize_colocated(ratings, ratings, size=size_col)
            return measure.summarize(
                co_rated_pairs(ratings, axis, size_col, value="value")
            )
        sides = (
            _filter_by_keys(ratings, ids, axis.subject) for ids in (sources, targets)
        )
        if axis == USERS:
            return summarize_colocated(*sides, keep=operator.ne)
        return measure.summarize(
            join_pair_terms(*sides, axis, value="value").filter("id_a <> id_b")
        )

    to_edges = (
        symmetrize_similarity if sources is None and targets is None else as_edges
    )
    if not hot_keys:
        return to_edges(measure.finish(summarize(df)).dropna())

    is_hot = F.col(axis.shared).isin(hot_keys)
    hot_df = df.filter(is_hot).select(*axis, "value")
    members = _patterns(hot_df, axis)
    src_members, dst_members = (
        _filter_by_keys(members, ids, axis.subject) for ids in (sources, targets)
    )
    representatives = (
        _filter_by_keys(
            hot_df, side.select(F.col("pattern").alias(axis.subject)), axis.subject
        )
        for side in (src_members, dst_members)
    )
    by_pattern = materialize(
        measure.summarize(join_pair_terms(*representatives, axis, value="value"))
    )

    regular_df = df.filter(~is_hot)
    if axis == USERS:
        regular_df = _with_hot_key_mask(regular_df, hot_df, axis)
    merged = _complete(
        summarize(regular_df).drop(MAY_SHARE_MORE), members, by_pattern, measure
    )
    joined_edges = to_edges(materialize(measure.finish(merged)))
    pattern_edges = (
        measure.finish(by_pattern)
        .dropna()
        .withColumnsRenamed(dict(zip(PAIR_KEY, PATTERN_COLUMNS)))
    )
    if pattern_edges.isEmpty():
        return joined_edges.dropna()
    src_members, dst_members = src_members.toDF("id", "pattern_a"), dst_members.toDF(
        "neighbor_id", "pattern_b"
    )
    if k is None:
        neighbors = tiled_join(
            pattern_edges, dst_members, "pattern_b", ["pattern_a", "neighbor_id"]
        )
        hot_edges = tiled_join(
            src_members, materialize(neighbors), "pattern_a", EDGE_COLUMNS
        )
    else:
        hot_edges = _top_edges_by_pattern(
            src_members, pattern_edges, dst_members, joined_edges, k
        )
    hot_edges = hot_edges.filter("id <> neighbor_id").join(
        joined_edges, EDGE_COLUMNS, "left_anti"
    )
    return joined_edges.dropna().union(hot_edges.select(joined_edges.columns))


def profiles(df: DataFrame, axis: Axis, value: str) -> DataFrame:
    """Fingerprint each subject as a ``profile``: its row count and a 128-bit hash of its rows."""
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), axis.shared, value)) for seed in range(2)
    )
    fields = (
        expr.alias(name)
        for expr, name in zip([F.count("*"), *hashes], ["size", "a", "b"])
    )
    return df.groupBy(axis.subject).agg(F.struct(*fields).alias("profile"))


def _filter_by_keys(df: DataFrame, keys_df: DataFrame | None, key: str) -> DataFrame:
    return (
        df
        if keys_df is None
        else lookup(df, keys_df.select(key).distinct(), key, "left_semi")
    )


def _patterns(hot_df: DataFrame, axis: Axis) -> DataFrame:
    """Map each subject to its ``pattern``, identified by the pattern's lowest subject id."""
    fingerprints = materialize(profiles(hot_df, axis, "value"))
    patterns = fingerprints.groupBy("profile").agg(
        F.min(axis.subject).alias("pattern"), F.count("*").alias("size")
    )
    members = lookup(fingerprints, materialize(patterns), "profile", demand="size")
    return materialize(members.select(axis.subject, "pattern"))


def _with_hot_key_mask(df: DataFrame, hot_df: DataFrame, axis: Axis) -> DataFrame:
    """Materialize ``df`` with ``marks`` bitmasks that overlap when subjects share a hot key."""
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), hash_bucket(64, axis.shared)
    )
    masks = materialize(hot_df.groupBy(axis.subject).agg(F.bit_or(bit).alias("marks")))
    return materialize(lookup(df, masks, axis.subject, "left").fillna({"marks": 0}))


def _complete(
    summaries: DataFrame,
    members: DataFrame,
    by_pattern: DataFrame,
    measure: SimilarityMeasure,
) -> DataFrame:
    """Merge each pair's summary with that of its two patterns, if they share a hot key."""
    stat_cols = summaries.drop(*PAIR_KEY).columns
    for id_col, pattern_col in zip(PAIR_KEY, PATTERN_COLUMNS):
        summaries = lookup(summaries, members.toDF(id_col, pattern_col), id_col, "left")
    hot_stats = by_pattern.select(*PAIR_KEY, F.struct(*stat_cols)).toDF(
        *PATTERN_COLUMNS, "share"
    )
    merged = measure.merge(F.struct(*stat_cols), F.col("share"))
    return lookup(summaries, hot_stats, PATTERN_COLUMNS, "left").select(
        *PAIR_KEY, *(F.coalesce(merged[name], name).alias(name) for name in stat_cols)
    )


def _top_edges_by_pattern(
    src_members: DataFrame,
    pattern_edges: DataFrame,
    dst_members: DataFrame,
    joined_edges: DataFrame,
    k: int,
) -> DataFrame:
    """Return enough top pattern edges per source to include ``k`` not in ``joined_edges``."""
    depth = (F.coalesce("count", F.lit(0)) + k + 1).cast("int").alias("depth")
    src_members = src_members.join(
        joined_edges.groupBy("id").count(), "id", "left"
    ).select("id", "pattern_a", depth)
    src_members = materialize(src_members)
    max_depth = src_members.agg(F.max("depth")).first()[0]
    pattern_limits = src_members.groupBy("pattern_a").agg(
        F.max("depth").alias("need"), F.count("*").alias("n")
    )
    top_members = materialize(
        top_k(dst_members, "pattern_b", ["neighbor_id"], max_depth).drop("rank")
    )

    # Keep a pattern edge only if those with strictly higher similarity yield too few neighbors.
    top_edges = top_k(
        pattern_edges, "pattern_a", ranking_order("similarity", "pattern_b"), max_depth
    ).drop("rank")
    top_edges = lookup(
        top_edges, top_members.groupBy("pattern_b").count(), "pattern_b"
    ).join(pattern_limits, "pattern_a")
    window = Window.partitionBy("pattern_a").orderBy(F.desc("similarity"))
    n_higher = F.sum("count").over(window) - F.sum("count").over(
        window.rangeBetween(0, 0)
    )
    candidate_edges = materialize(
        top_edges.withColumn("better", n_higher).filter("better < need")
    )

    neighbors = tiled_join(
        candidate_edges, top_members, "pattern_b", ["pattern_a", "neighbor_id"]
    )
    neighbors = top_k(
        neighbors, "pattern_a", ranking_order("similarity", "neighbor_id"), max_depth
    )
    requested_ranks = src_members.withColumn(
        "rank", F.explode(F.sequence(F.lit(1), "depth"))
    )
    neighbors = materialize(neighbors.filter("rank <= need"))
    return lookup(requested_ranks, neighbors, ["pattern_a", "rank"], demand="n")
