"""Similarity searches that use sampling and pruning to compare fewer pairs than exact operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.pairs import ordered_pair
from tastemill.functions.sampling import hash_bucket, fast_draw
from tastemill.operators.neighbors import top_k_neighbors
from tastemill.operators.ratings import (
    FLAG_BITS,
    attach_rater_counts,
    ranking_order,
    item_popularity,
    user_bit,
)
from tastemill.operators.similarity import (
    ITEMS,
    PAIR_KEY,
    USERS,
    as_edges,
    co_rated_pairs,
    cosine_of,
    join_pair_terms,
    pair_statistics,
    pearson_from_pairs,
)
from tastemill.operators.user_neighbors import USER_NEIGHBORS
from tastemill.plans.joins import lookup
from tastemill.plans.ranking import number_rows, top_k
from tastemill.plans.scratch import materialize
from tastemill.plans.sizing import repartition_by_key, copartition

COSINE_ERROR = 0.05
# Safety factor: sampling rates assume this many times less overlap than independent items have.
OVERLAP_MARGIN = 4

SIGNATURE_ITEMS = 8
SIGNATURES_PER_USER = 4
ITEMS_PER_PIECE = 1_024
RARE_ITEMS = 32
RATERS_PER_ITEM = 64
SKETCH_WORDS = 3

# Prevents floating-point rounding from pruning a pair that is exactly at the threshold.
EPSILON = 1e-9


def sampled_cosine_similarity(
    ratings: DataFrame,
    min_common: int = 10,
    error: float = COSINE_ERROR,
    seed: int = 42,
) -> DataFrame:
    """Estimate adjusted cosine similarity for item pairs with about ``min_common`` or more raters.

    Each user gets one random value, and each item a sampling rate that decreases with its rater
    count. Two ratings are paired if the value is below the less popular item's rate, which limits
    the cost of popular pairs. An item is computed exactly if its sample gives a standard error
    above ``error`` for any of its pairs. Items with too few raters are never paired. The most
    active users with constant ratings affect only the counts, so they are tracked in a bitmask
    instead. Pairs with an undefined similarity are dropped.
    """
    users = ratings.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("user_mean"),
        (F.min("rating") == F.max("rating")).alias("is_flat"),
    )
    users = materialize(users)
    constant_raters = (
        users.filter("is_flat")
        .orderBy(*ranking_order("n_ratings", "user_id"))
        .limit(FLAG_BITS)
    )
    bit = user_bit([row.user_id for row in constant_raters.collect()])

    n_raters = F.count_if(bit == 0).alias("n_raters")
    items = ratings.groupBy("item_id").agg(n_raters, F.bit_or(bit).alias("flag"))
    items = items.filter(F.col("n_raters") + F.bit_count("flag") >= min_common)
    overlap = F.pow("n_raters", 2) / (OVERLAP_MARGIN * max(users.count(), 1))
    items = items.withColumn("rate", 1 / (1 + overlap * error**2))
    items = materialize(number_rows(items, ranking_order("n_raters"), "place", start=0))

    df = lookup(ratings.filter(bit == 0), users, "user_id", demand="n_ratings")
    df = lookup(df, items, "item_id", demand="n_raters").select(
        "user_id",
        F.col("place").alias("item_id"),
        "n_ratings",
        (F.col("rating") - F.col("user_mean")).alias("centered"),
        (fast_draw(seed, "user_id") < F.col("rate")).alias("is_drawn"),
    )
    sums, rates = _sampled_sums(materialize(df), items, error)

    pairs = lookup(cosine_of(sums).dropna(), rates, "id_b")
    for side in "ab":
        id_map = items.select("place", "item_id", "flag").toDF(
            f"id_{side}", side, f"flag_{side}"
        )
        pairs = lookup(pairs, id_map, f"id_{side}")
    pairs = pairs.filter(
        F.expr("n_common / rate + bit_count(flag_a & flag_b)") >= min_common
    )
    return pairs.select(*ordered_pair("a", "b"), "similarity")


def approximate_user_neighbors(
    ratings: DataFrame, n: int = USER_NEIGHBORS, tolerance: float = 0.05
) -> DataFrame:
    """Find each user's approximate nearest neighbors by Pearson correlation.

    The returned similarities are exact, and nearly all are within ``tolerance`` of the best ones.

    Users who rank two items in the same order correlate well, especially if they share few other
    items. The first pass compares each user with a few such users with short histories. A user is
    resolved once ``n`` neighbors are within ``tolerance`` of a perfect correlation. The rest get a
    second pass over all their signatures and some raters of their rarest items. The cost per user
    is bounded in both passes.
    """
    history_sizes = ratings.groupBy("user_id").agg(
        F.count("*").alias("n_items"),
        (F.min("rating") < F.max("rating")).alias("varies"),
    )
    history_sizes = materialize(history_sizes.filter("varies").drop("varies"))
    df = lookup(ratings, history_sizes, "user_id", demand="n_items")
    df, chunks = attach_rater_counts(df, item_popularity(ratings)), _history_chunks(df)

    def select_top_neighbors(pairs: DataFrame) -> DataFrame:
        co_ratings = (
            _with_histories(pairs.filter("id_a <> id_b").distinct(), chunks)
            .select(
                *PAIR_KEY,
                "history_a",
                F.explode("history_b").alias("item_id", "value_b"),
            )
            .withColumn("value_a", F.try_element_at("history_a", "item_id"))
            .filter(F.isnotnull("value_a"))
        )
        return top_k_neighbors(as_edges(pearson_from_pairs(co_ratings).dropna()), n)

    signatures = _signatures(df)
    concordant = _top_users_per_key(signatures, "signature", ["n_items"], n + 1)
    initial_signatures = signatures.filter(F.col("turn") < SIGNATURES_PER_USER)
    first_pass = materialize(
        select_top_neighbors(
            _join_candidate_pairs(initial_signatures, concordant, "signature")
        )
    )
    resolved = first_pass.filter(
        (F.col("rank") == n) & (F.col("similarity") > 1 - tolerance)
    ).select("id")

    def exclude_resolved(table: DataFrame) -> DataFrame:
        return table.join(resolved.toDF("user_id"), "user_id", "left_anti")

    rare_items = top_k(
        exclude_resolved(df), "user_id", ["n_raters", "item_id"], RARE_ITEMS
    )
    raters = _top_users_per_key(
        df, "item_id", [F.xxhash64("user_id", "item_id")], RATERS_PER_ITEM
    )
    fallback_pairs = _join_candidate_pairs(
        exclude_resolved(signatures), concordant, "signature"
    ).union(_join_candidate_pairs(rare_items, raters, "item_id"))
    return first_pass.join(resolved, "id", "left_semi").unionByName(
        select_top_neighbors(fallback_pairs)
    )


def overlapping_users(ratings: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """Find all user pairs whose item sets have a Jaccard ``overlap`` of at least ``min_overlap``.

    Prefix filtering (Xiao et al., 2008) joins only each user's rarest items, since qualifying sets
    must share one of them. Popular items therefore generate almost no candidates. A bitmap filter
    (Sandes et al., 2020) then prunes most candidates during the join: each item flips a bit in its
    user's sketch, and the Hamming distance between two sketches is a lower bound on the number of
    differing items. Neither filter produces false negatives.
    """
    if not 0 < min_overlap <= 1:
        raise ValueError("min_overlap must be above 0 and at most 1")
    df = attach_rater_counts(ratings)
    # One row per user and distinct rater count: at most sqrt(2 * total ratings) rows per user.
    user_window = Window.partitionBy("user_id")
    sketch = {f"word_{word}": _sketch_word(word) for word in range(SKETCH_WORDS)}
    tiers = df.groupBy("user_id", "n_raters").agg(
        F.count("*").alias("n_in_tier"),
        *(bits.alias(word) for word, bits in sketch.items()),
    )
    tiers = tiers.withColumns(
        {
            "n_items": F.sum("n_in_tier").over(user_window),
            "remaining": F.sum("n_in_tier").over(
                user_window.orderBy(F.desc("n_raters"))
            ),
            **{word: F.bit_xor(word).over(user_window) for word in sketch},
        }
    )
    df = lookup(df, materialize(tiers), ["user_id", "n_raters"], demand="n_in_tier")

    # ``remaining`` counts a user's items at least this popular, bounding any overlap starting here.
    min_fraction = min_overlap / (1 + min_overlap)
    probe_prefix, index_prefix = (
        df.filter(F.col("remaining") + EPSILON >= threshold * F.col("n_items"))
        for threshold in (min_overlap, 2 * min_fraction)
    )
    total_size = F.col("n_a") + F.col("n_b")
    hamming_distance = sum(F.expr(f"bit_count({word}_a ^ {word}_b)") for word in sketch)
    sketch_cols = {word: word for word in sketch}
    candidates = (
        join_pair_terms(
            probe_prefix,
            index_prefix,
            USERS,
            n="n_items",
            remaining="remaining",
            **sketch_cols,
        )
        .filter("n_b < n_a OR (n_b = n_a AND id_b < id_a)")
        .filter(
            F.least("remaining_a", "remaining_b") + EPSILON >= min_fraction * total_size
        )
        .filter(
            (total_size - hamming_distance) / 2 + EPSILON >= min_fraction * total_size
        )
        .select(*PAIR_KEY, total_size.alias("both_sizes"))
        .distinct()
    )
    item_sets = _history_chunks(df).withColumn("history", F.map_keys("history"))
    n_common = F.sum(F.size(F.array_intersect("history_a", "history_b")))
    return (
        _with_histories(candidates, item_sets)
        .groupBy(*PAIR_KEY, "both_sizes")
        .agg(n_common.alias("n_common"))
        .withColumn(
            "overlap", F.col("n_common") / (F.col("both_sizes") - F.col("n_common"))
        )
        .filter(F.col("overlap") >= min_overlap)
        .select(*ordered_pair(*PAIR_KEY), "n_common", "overlap")
    )


def _sketch_word(word_index: int) -> Column:
    """Build an aggregate expression for one 64-bit word of the XOR sketch of a group's items."""
    bit = f"int(pmod(xxhash64(item_id), {64 * SKETCH_WORDS}))"
    return F.expr(
        f"bit_xor(if({bit} DIV 64 = {word_index}, shiftleft(1L, {bit} % 64), 0L))"
    )


def _sampled_sums(
    df: DataFrame, items: DataFrame, error: float
) -> tuple[DataFrame, DataFrame]:
    """Return pair statistics for popularity-indexed items, and each ``id_b``'s sampling rate."""

    def build_pair_terms(ratings: DataFrame) -> DataFrame:
        return co_rated_pairs(ratings, size="n_ratings", value="centered")

    # A user's unsampled items are their most popular ones, so they come first in any pair.
    sampled = df.filter("is_drawn")
    unsampled = df.filter("NOT is_drawn")
    terms = build_pair_terms(sampled).unionByName(
        join_pair_terms(unsampled, sampled, ITEMS, "n_ratings", value="centered")
    )
    sample_stats = materialize(pair_statistics(terms))

    min_samples = F.floor((1 - F.col("rate")) / (2 * error**2)).alias("needed")
    rates = items.select(F.col("place").alias("id_b"), "rate", min_samples)
    valid_pair_counts = (
        lookup(sample_stats, rates, "id_b")
        .filter("n_common >= needed")
        .groupBy("id_b")
        .count()
    )
    rate = F.expr("if(needed = 0 OR coalesce(count, 0) = id_b, rate, 1.0) AS rate")
    rates = materialize(
        rates.join(valid_pair_counts, "id_b", "left").select("id_b", rate)
    )

    exact_items = rates.filter("rate = 1").select(F.col("id_b").alias("item_id"))
    remainder = lookup(unsampled, exact_items, "item_id", "left_semi")
    remainder = join_pair_terms(
        unsampled, remainder, ITEMS, "n_ratings", value="centered"
    ).filter("id_a < id_b")
    totals = (F.sum(name).alias(name) for name in sample_stats.drop(*PAIR_KEY).columns)
    return (
        sample_stats.union(pair_statistics(remainder)).groupBy(*PAIR_KEY).agg(*totals),
        rates,
    )


def _signatures(df: DataFrame) -> DataFrame:
    """Hash how each user ranks each pair of their most popular items into a ``signature``."""
    popular_items = (
        top_k(df, "user_id", ranking_order("n_raters"), SIGNATURE_ITEMS)
        .groupBy("user_id", "n_items")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "item_id", "rating"))).alias(
                "items"
            )
        )
    )

    def hash_pairs_ending_in(second: Column, index: Column) -> Column:
        return F.transform(
            F.filter(
                F.slice("items", 1, index), lambda first: first.rating != second.rating
            ),
            lambda first: F.xxhash64(
                first.item_id, second.item_id, first.rating > second.rating
            ),
        )

    signatures = F.flatten(F.transform("items", hash_pairs_ending_in)).alias(
        "signatures"
    )
    users = materialize(popular_items.select("user_id", "n_items", signatures))
    return users.select(
        "user_id", "n_items", F.posexplode("signatures").alias("turn", "signature")
    )


def _top_users_per_key(
    df: DataFrame, key: str, order: list[Column | str], n: int
) -> DataFrame:
    """Materialize the top ``n`` users (``id_b``) for each ``key``."""
    top_users = top_k(df, key, [*order, "user_id"], n)
    return materialize(top_users.select(key, F.col("user_id").alias("id_b")))


def _join_candidate_pairs(
    queries: DataFrame, candidates: DataFrame, key: str
) -> DataFrame:
    queries = repartition_by_key(
        queries.select(F.col("user_id").alias("id_a"), key), "id_a"
    )
    return lookup(queries, candidates, key).select(*PAIR_KEY)


def _history_chunks(df: DataFrame) -> DataFrame:
    """Materialize each user's ratings as a map, splitting long histories into several chunks."""
    chunk_id = hash_bucket(F.ceil(F.col("n_items") / ITEMS_PER_PIECE), "item_id").alias(
        "piece"
    )
    history = F.map_from_entries(F.collect_list(F.struct("item_id", "rating"))).alias(
        "history"
    )
    return materialize(df.groupBy("user_id", chunk_id).agg(history).drop("piece"))


def _with_histories(pairs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add ``history_a`` and ``history_b``, with one row per combination of a pair's chunks.

    Repeated histories compress so well in a shuffle that adaptive query execution would coalesce
    too many pairs into one task. Rows are therefore partitioned by ``id_a``, and the downstream
    aggregation reuses that partitioning.
    """
    pairs = lookup(pairs, pieces.toDF("id_b", "history_b"), "id_b")
    pairs, histories_a = copartition((pairs, pieces.toDF("id_a", "history_a")), "id_a")
    return pairs.join(histories_a.hint("shuffle_hash"), "id_a")
