"""Exact item-item and user-user similarities.

A similarity table has ``id_a`` < ``id_b``, ``n_common`` and ``similarity``, which is null,
never NaN, where it is undefined. Every measure is a sparse matrix product: a tiled join on the
shared user or item, summed per pair in each task and then across tasks. Ratings are never sampled.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numeric import RANKING_DECIMALS, finite_or_null, rounded
from tastemill.operators.ratings import center_ratings, distinct_items, item_popularity
from tastemill.plans.grid import find_missing_pairs
from tastemill.plans.joins import (
    STRIPE,
    colocated_join,
    lookup,
    tiled_join,
    tiled_self_join,
)
from tastemill.plans.scratch import materialize

PAIR_KEY = ["id_a", "id_b"]
# A column that is constant across a pair's terms and is preserved when they are aggregated.
MAY_SHARE_MORE = "may_share_more"

# Below these, a norm or a variance is rounding noise and the similarity is undefined.
MIN_NORM = 1e-9
MIN_VARIANCE = 1e-12


class Axis(NamedTuple):
    """The id column to compare (``subject``) and the join key used to form pairs (``shared``)."""

    subject: str
    shared: str


ITEMS = Axis("item_id", "user_id")
USERS = Axis("user_id", "item_id")


class SimilarityMeasure(NamedTuple):
    """A similarity measure split into three steps to support partial aggregation.

    ``summarize`` aggregates ``value_a`` and ``value_b`` per pair. ``merge`` takes two partial
    aggregates, as structs, and returns the combined columns. ``finish`` computes the similarity,
    which is undefined for a pair with fewer than ``min_common`` terms.
    """

    summarize: Callable[[DataFrame], DataFrame]
    merge: Callable[[Column, Column], dict[str, Column]]
    finish: Callable[[DataFrame], DataFrame]
    min_common: int = 1


def join_pair_terms(
    left: DataFrame,
    right: DataFrame,
    axis: Axis,
    size: str | None = None,
    **value_cols: str,
) -> DataFrame:
    """Join ``left`` (``id_a``) to ``right`` (``id_b``) to produce the terms of a matrix product,
    one row per pair and shared key. The result should be aggregated immediately.

    For example, ``value="centered"`` includes that column as ``value_a`` and ``value_b``. ``size``
    names a column with the precomputed row count of each shared key.
    """
    return tiled_join(
        *_prepare_join_sides(left, right, axis, size, value_cols),
        axis.shared,
        PAIR_KEY,
        size,
    )


def join_colocated_pair_terms(
    left: DataFrame,
    right: DataFrame,
    axis: Axis,
    size: str | None = None,
    keep: Callable[[Column, Column], Column] = operator.lt,
    **value_cols: str,
) -> DataFrame:
    """Return the ``join_pair_terms`` rows whose ids satisfy ``keep``, colocated by pair.

    Use this when id cardinality is too high for map-side aggregation to help. All terms of a pair
    are in the same partition, so ``sum_per_pair`` does not shuffle them.
    """
    return colocated_join(
        *_prepare_join_sides(left, right, axis, size, value_cols),
        axis.shared,
        PAIR_KEY,
        keep,
        size,
    )


def sum_per_pair(terms: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate the terms of each pair, without a shuffle if they are already colocated."""
    extra_keys = [name for name in (STRIPE, MAY_SHARE_MORE) if name in terms.columns]
    return terms.groupBy(*PAIR_KEY, *extra_keys).agg(*agg_exprs).drop(STRIPE)


def co_rated_pairs(
    df: DataFrame, axis: Axis = ITEMS, size: str | None = None, **value_cols: str
) -> DataFrame:
    """Self-join ``df`` to produce the ``join_pair_terms`` rows with ``id_a`` < ``id_b``."""
    shared_cols = [axis.shared] if size is None else [axis.shared, size]
    aliased_cols = (
        F.col(old).alias(new) for new, old in {"id": axis.subject, **value_cols}.items()
    )
    return tiled_self_join(
        df.select(*shared_cols, *aliased_cols), axis.shared, "id", size
    )


def pair_statistics(pairs: DataFrame) -> DataFrame:
    """Compute ``n_common``, ``dot``, ``norm_sq_a`` and ``norm_sq_b`` over each pair's common raters."""
    a, b = F.col("value_a"), F.col("value_b")
    return pairs.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("n_common"),
        F.sum(a * b).alias("dot"),
        F.sum(a * a).alias("norm_sq_a"),
        F.sum(b * b).alias("norm_sq_b"),
    )


def centered_pair_statistics(centered: DataFrame) -> DataFrame:
    """Compute ``pair_statistics`` from the ``centered`` ratings of every co-rated item pair."""
    return pair_statistics(co_rated_pairs(centered, size="n_ratings", value="centered"))


def cosine(scale: float = 1.0) -> Column:
    """Return the cosine expression over pair statistics, multiplied by ``scale`` and rounded."""
    norm_a = F.sqrt("norm_sq_a")
    norm_b = F.sqrt("norm_sq_b")
    ratio = F.when(
        F.least(norm_a, norm_b) >= MIN_NORM, F.try_divide("dot", norm_a * norm_b)
    )
    return finite_or_null(rounded(ratio * scale))


def cosine_of(statistics: DataFrame, scale: float = 1.0) -> DataFrame:
    """Convert pair statistics to a cosine similarity table."""
    return statistics.select(*PAIR_KEY, "n_common", cosine(scale).alias("similarity"))


def adjusted_cosine_similarity(ratings: DataFrame, scale: float = 1.0) -> DataFrame:
    """Compute the cosine of user-centred ratings for every co-rated item pair (Sarwar et al., 2001).

    A user's mean covers all their ratings, but both norms cover only the common raters.
    """
    return cosine_of(centered_pair_statistics(center_ratings(ratings)), scale)


def fill_missing_item_pairs(ratings: DataFrame, sparse: DataFrame) -> DataFrame:
    """Extend a table of co-rated pairs to all pairs of rated items.

    The added pairs have ``n_common`` 0 and nulls elsewhere. Output size is quadratic in the number
    of items.
    """
    sparse = materialize(sparse)
    items = materialize(distinct_items(ratings))
    missing_pairs = find_missing_pairs(items, sparse).withColumn("n_common", F.lit(0))
    return sparse.unionByName(missing_pairs, allowMissingColumns=True)


def dense_cosine_similarity(ratings: DataFrame, scale: float = 2.0) -> DataFrame:
    """Compute the scaled adjusted cosine for all pairs of rated items; null if not co-rated."""
    return fill_missing_item_pairs(ratings, adjusted_cosine_similarity(ratings, scale))


def co_rating_counts(ratings: DataFrame) -> DataFrame:
    """Count the common raters (``n_common``) of every co-rated item pair."""
    return (
        co_rated_pairs(ratings).groupBy(*PAIR_KEY).agg(F.count("*").alias("n_common"))
    )


def city_block(raters_a: Column, raters_b: Column, n_common: Column | int) -> Column:
    """Return 1 / (1 + the number of users who rated exactly one of two items)."""
    return 1.0 / (1 + raters_a + raters_b - 2 * n_common)


def add_city_block_similarity(counts: DataFrame, popularity: DataFrame) -> DataFrame:
    """Add ``raters_a``, ``raters_b`` and the city-block ``similarity`` to co-rating counts."""
    for side in "ab":
        rater_counts = popularity.select("item_id", "n_raters").toDF(
            f"id_{side}", f"raters_{side}"
        )
        counts = lookup(counts, rater_counts, f"id_{side}", demand=f"raters_{side}")
    similarity = city_block(F.col("raters_a"), F.col("raters_b"), F.col("n_common"))
    return counts.withColumn("similarity", similarity)


def city_block_similarity(ratings: DataFrame) -> DataFrame:
    """Compute the city-block similarity for all pairs of rated items, ignoring rating values."""
    counts = fill_missing_item_pairs(ratings, co_rating_counts(ratings))
    return add_city_block_similarity(counts, item_popularity(ratings)).select(
        *PAIR_KEY, "n_common", "similarity"
    )


def pearson_from_pairs(pairs: DataFrame, decimals: int = RANKING_DECIMALS) -> DataFrame:
    """Correlate ``value_a`` and ``value_b`` per pair. The result is null if either is constant."""
    return _correlate(_moments(pairs), decimals)


def item_pearson_similarity(ratings: DataFrame, decimals: int = 9) -> DataFrame:
    """Compute the Pearson correlation of every co-rated item pair over its common raters."""
    return pearson_from_pairs(co_rated_pairs(ratings, ITEMS, value="rating"), decimals)


def user_pearson_similarity(ratings: DataFrame, decimals: int = 9) -> DataFrame:
    """Compute the Pearson correlation over shared items for every user pair with at least one."""
    return pearson_from_pairs(
        join_colocated_pair_terms(ratings, ratings, USERS, value="rating"), decimals
    )


def filter_similarity(similarity: DataFrame, min_similarity: float) -> DataFrame:
    """Keep rows strictly above ``min_similarity``, dropping null and NaN similarities."""
    value = F.col("similarity")
    return similarity.filter((value > min_similarity) & ~F.isnan(value))


def as_edges(similarity: DataFrame) -> DataFrame:
    """Convert each pair to one directed edge, from ``id`` to ``neighbor_id``."""
    return similarity.withColumnsRenamed({"id_a": "id", "id_b": "neighbor_id"})


def symmetrize_similarity(similarity: DataFrame) -> DataFrame:
    """Expand each pair into two directed edges, from ``id`` to ``neighbor_id``."""
    edges = (
        F.struct(F.col(src).alias("id"), F.col(dst).alias("neighbor_id"))
        for src, dst in (PAIR_KEY, reversed(PAIR_KEY))
    )
    return similarity.select(F.inline(F.array(*edges)), "*").drop(*PAIR_KEY)


def sort_similarity(similarity: DataFrame) -> DataFrame:
    """Sort by ascending similarity (nulls last), then by ids, using a range-partitioned sort."""
    return similarity.orderBy(F.asc_nulls_last("similarity"), *PAIR_KEY)


def _prepare_join_sides(
    left: DataFrame,
    right: DataFrame,
    axis: Axis,
    size: str | None,
    value_cols: dict[str, str],
) -> list[DataFrame]:
    shared_cols = [axis.shared] if size is None else [axis.shared, size]
    column_mapping = {"id": axis.subject, **value_cols}
    return [
        df.select(
            *shared_cols,
            *(F.col(old).alias(f"{new}_{side}") for new, old in column_mapping.items()),
        )
        for df, side in ((left, "a"), (right, "b"))
    ]


def _moments(pairs: DataFrame) -> DataFrame:
    """Aggregate Spark's central moments, avoiding the cancellation error of raw sums of squares."""
    return sum_per_pair(
        pairs,
        F.count("*").alias("n_common"),
        F.avg("value_a").alias("mean_a"),
        F.avg("value_b").alias("mean_b"),
        F.var_pop("value_a").alias("variance_a"),
        F.var_pop("value_b").alias("variance_b"),
        F.covar_pop("value_a", "value_b").alias("covariance"),
    )


def _correlate(moments: DataFrame, decimals: int = RANKING_DECIMALS) -> DataFrame:
    stddev_product = F.sqrt(F.col("variance_a") * F.col("variance_b"))
    has_variance = F.least("variance_a", "variance_b") >= MIN_VARIANCE
    correlation = rounded(
        F.when(has_variance, F.try_divide("covariance", stddev_product)), decimals
    )
    return moments.select(
        *PAIR_KEY, "n_common", finite_or_null(correlation).alias("similarity")
    )


def _merge_sums(one: Column, other: Column) -> dict[str, Column]:
    return {
        name: one[name] + other[name]
        for name in ("n_common", "dot", "norm_sq_a", "norm_sq_b")
    }


def _merge_moments(one: Column, other: Column) -> dict[str, Column]:
    """Merge partial moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    n_common = one["n_common"] + other["n_common"]
    weight = other["n_common"] / n_common
    delta_a, delta_b = (other[mean] - one[mean] for mean in ("mean_a", "mean_b"))
    delta_products = {
        "variance_a": delta_a * delta_a,
        "variance_b": delta_b * delta_b,
        "covariance": delta_a * delta_b,
    }
    return {
        "n_common": n_common,
        "mean_a": one["mean_a"] + weight * delta_a,
        "mean_b": one["mean_b"] + weight * delta_b,
        **{
            name: (1 - weight) * (one[name] + weight * product) + weight * other[name]
            for name, product in delta_products.items()
        },
    }


COSINE = SimilarityMeasure(pair_statistics, _merge_sums, cosine_of)
PEARSON = SimilarityMeasure(_moments, _merge_moments, _correlate, min_common=2)
