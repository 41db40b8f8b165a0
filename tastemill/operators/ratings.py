"""Cleaning, summarising and centring ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.dates import month_start
from tastemill.functions.numeric import is_finite
from tastemill.functions.sampling import hash_bucket
from tastemill.plans.joins import find_hot_keys, lookup
from tastemill.plans.scratch import materialize

CELL_KEY = ["user_id", "item_id"]

PROLIFIC_RATINGS = 5_000
# Maximum number of users in a bitmask stored as one long.
FLAG_BITS = 63

# Sketches of 2^13 registers have a standard error of about 1.1%.
SKETCH_BITS = 13


def filter_valid_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Keep the rows of a batch or stream that have a user, an item and a finite rating."""
    return raw_ratings.filter(
        F.isnotnull("user_id") & F.isnotnull("item_id") & is_finite(F.col("rating"))
    )


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate by user and item, returning the mean ``rating`` and the row count ``n_rows``."""
    return ratings.groupBy(*CELL_KEY).agg(
        F.avg("rating").alias("rating"), F.count("*").alias("n_rows")
    )


def prepare_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Drop invalid rows, deduplicate by user and item, and materialise the result."""
    return materialize(dedupe_ratings(filter_valid_ratings(raw_ratings)).drop("n_rows"))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and item, from a batch or a stream.

    A null ``rated_at`` counts as oldest, and ties go to the higher rating.
    """
    latest = F.max(F.struct("rated_at", "rating")).alias("latest")
    return (
        ratings.groupBy(*CELL_KEY)
        .agg(latest)
        .select(*CELL_KEY, "latest.rating", "latest.rated_at")
    )


def distinct_users(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` values."""
    return ratings.select("user_id").distinct()


def distinct_items(df: DataFrame) -> DataFrame:
    """Return the distinct ``item_id`` values."""
    return df.select("item_id").distinct()


def filter_by_users(df: DataFrame, users: DataFrame | None) -> DataFrame:
    """Keep the rows of the given users, or all rows if ``users`` is None."""
    return (
        df
        if users is None
        else lookup(df, distinct_users(users), "user_id", "left_semi")
    )


def find_heavy_users(ratings: DataFrame) -> list[int]:
    """Return the ids of users with too many ratings for pair generation, most active first."""
    return find_hot_keys(ratings, "user_id", PROLIFIC_RATINGS)


def user_bit(user_ids: list[int]) -> Column:
    """Map each of up to ``FLAG_BITS`` users to a distinct bit flag, and all other users to 0."""
    position = F.array_position(F.lit(user_ids).cast("array<long>"), F.col("user_id"))
    one = F.lit(1).cast("long")
    return F.when(
        position > 0, F.call_function("shiftleft", one, position.cast("int") - 1)
    ).otherwise(0)


def resolve_list_lengths(users: DataFrame, n: int, key: str = "user_id") -> DataFrame:
    """Return the requested list length, ``wanted``, for each distinct ``key``.

    The length is ``n``, unless ``users`` has a ``wanted`` column with a lower value. Lists are
    only valid up to that length, so callers must truncate any further entries.
    """
    list_length = (
        F.least(F.max("wanted"), F.lit(n)) if "wanted" in users.columns else F.lit(n)
    )
    return users.groupBy(key).agg(list_length.alias("wanted"))


def rating_range(ratings: DataFrame) -> tuple[float | None, float | None]:
    """Return the minimum and maximum rating."""
    return tuple(ratings.agg(F.min("rating"), F.max("rating")).first())


def user_mean_ratings(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` (including duplicates), ``n_items`` and ``user_mean`` per user."""
    return ratings.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("item_id").alias("n_items"),
        F.avg("rating").alias("user_mean"),
    )


def item_rater_counts(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` (including duplicates), ``n_raters`` and ``mean_rating`` per item."""
    return ratings.groupBy("item_id").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_raters"),
        F.avg("rating").alias("mean_rating"),
    )


def item_popularity(ratings: DataFrame) -> DataFrame:
    """Materialise the row count per ``item_id`` as ``n_raters``."""
    return materialize(ratings.groupBy("item_id").agg(F.count("*").alias("n_raters")))


def filter_by_min_raters(
    df: DataFrame, ratings: DataFrame, min_raters: int
) -> DataFrame:
    """Keep the rows whose item has at least ``min_raters`` rows in ``ratings``."""
    popular_items = item_popularity(ratings).filter(F.col("n_raters") >= min_raters)
    return lookup(df, popular_items, "item_id", "left_semi", demand="n_raters")


def attach_rater_counts(
    ratings: DataFrame, popularity: DataFrame | None = None
) -> DataFrame:
    """Add ``n_raters``, the row count of each rating's item."""
    popularity = item_popularity(ratings) if popularity is None else popularity
    return lookup(ratings, popularity, "item_id", demand="n_raters")


def center_ratings(ratings: DataFrame) -> DataFrame:
    """Add the user's ``n_ratings`` and ``user_mean``, and ``centered`` (rating minus that mean).

    Duplicates are kept and counted. The means are aggregated and joined back, because a window
    would shuffle all of a user's ratings into one task.
    """
    means = materialize(user_mean_ratings(ratings).drop("n_items"))
    with_means = lookup(ratings, means, "user_id", demand="n_ratings")
    return with_means.withColumn("centered", F.col("rating") - F.col("user_mean"))


def item_rating_vectors(centered: DataFrame) -> DataFrame:
    """Build a sparse vector per item: ascending ``user_ids``, with ``centered`` and ``user_means``.

    Each vector must fit in a single row. Use ``item_rating_segments`` if it might not.
    """
    return _collect_raters(centered, ["item_id"])


def item_rating_segments(centered: DataFrame, segment_size: int = 100_000) -> DataFrame:
    """Build ``item_rating_vectors`` in numbered segments of about ``segment_size`` raters."""
    segment = hash_bucket(F.ceil(F.col("n_raters") / segment_size), "user_id")
    segmented = attach_rater_counts(centered).withColumn("segment", segment)
    return _collect_raters(segmented, ["item_id", "segment"])


def monthly_raters(ratings: DataFrame) -> DataFrame:
    """Compute exact ``n_ratings`` and approximate ``n_raters`` per item and UTC month.

    HyperLogLog sketches are merged before the shuffle, so popular items do not cause skew.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS))
    return (
        ratings.filter(F.isnotnull("rated_at"))
        .groupBy("item_id", month_start(F.col("rated_at")).alias("month_start"))
        .agg(
            F.count("*").alias("n_ratings"),
            F.least(estimate, F.count("*")).alias("n_raters"),
        )
    )


def ranking_order(score: str = "score", tie: str = "item_id") -> list[Column]:
    """Return the sort order for all rankings: ``score`` descending, then ``tie`` ascending."""
    return [F.desc(score), F.asc(tie)]


def _collect_raters(centered: DataFrame, key: list[str]) -> DataFrame:
    raters = F.sort_array(F.collect_list(F.struct("user_id", "centered", "user_mean")))
    return (
        centered.groupBy(*key)
        .agg(raters.alias("raters"))
        .select(
            *key,
            F.size("raters").cast("long").alias("n_raters"),
            F.col("raters.user_id").alias("user_ids"),
            F.col("raters.centered").alias("centered"),
            F.col("raters.user_mean").alias("user_means"),
        )
    )
