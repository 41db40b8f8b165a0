"""Frequent itemset mining, producing ``itemset`` (ascending) and ``support`` (its basket count).

Mining is level-wise (Agrawal and Srikant, 1994) over branches. A branch is a frequent prefix and
the tail of later basket items known to keep it frequent. Tails shrink quickly, so a large basket
is never expanded into all its subsets, and identical branches merge into one weighted row. Once
few candidates remain, all remaining levels are counted in one pass (Lin et al., 2012).

The ``stem`` column holds a prefix plus its next item. Branches are partitioned by it, and its
extensions are counted, pruned and regrouped locally to avoid shuffling the many infrequent ones.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.sampling import hash_bucket, explode_buckets, fast_draw
from tastemill.operators.baskets import (
    MAX_ITEMSET_SIZE,
    MIN_ITEM_COUNT,
    basket_items,
    extend_itemsets,
)
from tastemill.operators.leads import LEAD_ITEM_KEY, LeadItemPartitioner
from tastemill.plans.joins import allow_copartitioned_joins, lookup, compute_salt_counts
from tastemill.plans.scratch import materialize
from tastemill.plans.sizing import choose_shuffle_partitions

MIN_SUPPORT = 2

# Combine the remaining levels into one pass if that generates at most this multiple of the next
# level's candidates, or at most FEW_CANDIDATES, and no single branch exceeds FEW_CANDIDATES.
MAX_COMBINED_PASS_GROWTH = 3
FEW_CANDIDATES = 500_000

# At this relative standard error, an itemset at the minimum support is eight standard errors above
# the sample threshold, and an itemset at half the minimum support is six below it.
SUPPORT_ERROR = 0.04
SAMPLE_THRESHOLD = 2 / 3

PREFIX_KEY = ("stem", "salt")


def frequent_itemsets(
    baskets: DataFrame,
    min_support: int = MIN_SUPPORT,
    min_item_count: int = MIN_ITEM_COUNT,
    max_size: int | None = MAX_ITEMSET_SIZE,
) -> DataFrame:
    """Find all itemsets of up to ``max_size`` items that occur in at least ``min_support`` baskets.

    ``max_size=None`` disables the size limit. Items in fewer than ``min_item_count`` baskets are
    removed first. The result is materialized.
    """
    return mine_itemsets(basket_items(baskets), min_support, min_item_count, max_size)


def mine_itemsets(
    items: DataFrame,
    min_support: int = MIN_SUPPORT,
    min_item_count: int = MIN_ITEM_COUNT,
    max_size: int | None = MAX_ITEMSET_SIZE,
) -> DataFrame:
    """Compute ``frequent_itemsets`` from distinct (``basket_id``, ``item``) rows.

    Infrequent items are filtered out before each basket is aggregated into a single row.
    """
    if max_size is not None and max_size < 1:
        raise ValueError("max_size must be at least 1")
    item_counts = items.groupBy("item").agg(F.count("*").alias("support"))
    item_counts = materialize(
        item_counts.filter(F.col("support") >= max(min_support, min_item_count))
    )
    singleton = F.array("item").alias("itemset")
    levels = [item_counts.select(singleton, "support")]
    occurrences = lookup(items, item_counts, "item", "left_semi", demand="support")
    occurrences = occurrences.select("basket_id", F.lit(1).alias("weight"), singleton)
    occurrences = occurrences.withColumns(
        {"stem": F.slice("itemset", 1, 0), "salt": F.lit(0)}
    )

    for size in count(2) if max_size is None else range(2, max_size + 1):
        with allow_copartitioned_joins(items.sparkSession):
            branches = materialize(_group_by_prefix(occurrences))
        tail_histogram = dict(branches.groupBy(F.size("tail")).count().collect())
        if not tail_histogram:
            break
        max_extension = (
            max(tail_histogram)
            if max_size is None
            else min(max(tail_histogram), max_size - size + 2)
        )
        is_last_pass = _fits_one_pass(tail_histogram, max_extension)
        level, occurrences = _count_extended_itemsets(
            branches, levels[-1], max_extension if is_last_pass else 2, min_support
        )
        levels.append(level)
        if is_last_pass:
            break
    return reduce(DataFrame.unionByName, levels)


def relative_support(
    n_baskets: int, one_in: int, at_least: int = MIN_ITEM_COUNT
) -> int:
    """Return the support count ``ceil(n_baskets / one_in)``, with a minimum of ``at_least``."""
    return max(at_least, -(-n_baskets // one_in))


def sampled_itemsets(
    baskets: DataFrame,
    min_support: int,
    max_size: int | None = MAX_ITEMSET_SIZE,
    relative_error: float = SUPPORT_ERROR,
    seed: int = 42,
) -> DataFrame:
    """Mine frequent itemsets from a sample of baskets and estimate their support (Toivonen, 1996).

    The sampling rate gives a support of ``min_support`` a relative standard error of
    ``relative_error``, so for a relative threshold the sample size stays bounded as the data grows.
    The sample is mined at two thirds of the threshold: with high probability, itemsets that reach
    the threshold are returned and those below half of it are not.
    """
    sample_rate = 1 / (1 + min_support * relative_error**2)
    sample = materialize(baskets.filter(fast_draw(seed, "basket_id") < sample_rate))
    sample_min_support = max(
        1, math.floor(SAMPLE_THRESHOLD * min_support * sample_rate)
    )
    itemsets = frequent_itemsets(sample, sample_min_support, 1, max_size)
    return itemsets.withColumn(
        "support", F.rint(F.col("support") / sample_rate).cast("long")
    )


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the frequent ``itemsets`` that have no frequent superset of equal support.

    ``is_maximal`` marks those with no frequent superset at all. Support never increases as an
    itemset grows, so only supersets with one more item need to be checked.
    """
    max_superset_support = (
        itemsets.filter(F.size("itemset") > 1)
        .withColumn("left_out", F.explode("itemset"))
        .groupBy(F.array_remove("itemset", F.col("left_out")).alias("itemset"))
        .agg(F.max("support").alias("superset_support"))
    )
    return (
        itemsets.join(max_superset_support, "itemset", "left")
        .filter(~F.col("support").eqNullSafe(F.col("superset_support")))
        .select("itemset", "support", F.isnull("superset_support").alias("is_maximal"))
    )


def match_itemsets_to_baskets(
    baskets: DataFrame,
    itemsets: DataFrame,
    max_size: int,
    entries: DataFrame | None = None,
) -> DataFrame:
    """Join materialized baskets to the frequent ``itemsets`` they contain, up to ``max_size`` items.

    If given, ``entries`` is also joined on ``itemset``. Only frequent subsets are extended, so large
    baskets stay cheap. The result is partitioned by ``LEAD_ITEM_KEY``; aggregate and materialize it
    under ``allow_copartitioned_joins`` to avoid shuffling the subsets.
    """
    partitioner = LeadItemPartitioner(
        baskets, choose_shuffle_partitions(baskets, itemsets)
    )
    join_key = [*LEAD_ITEM_KEY, "itemset"]

    def prune_infrequent(candidates: DataFrame, size: int) -> DataFrame:
        level = partitioner.deal(
            itemsets.filter(F.size("itemset") == size).select("itemset")
        )
        level = level.withColumn("is_frequent", F.lit(True)).hint("shuffle_hash")
        is_frequent = (F.size("itemset") < size) | F.isnotnull("is_frequent")
        return (
            candidates.join(level, join_key, "left")
            .filter(is_frequent)
            .drop("is_frequent")
        )

    matches = prune_infrequent(partitioner.branches(), 1)
    for size in range(2, max_size + 1):
        matches = prune_infrequent(extend_itemsets(matches, may_stop=True), size)
    if entries is not None:
        matches = matches.join(partitioner.deal(entries).hint("shuffle_hash"), join_key)
    return matches.withColumn("itemset", F.sort_array("itemset")).drop("tail")


def _count_extended_itemsets(
    branches: DataFrame, previous_level: DataFrame, max_extension: int, min_support: int
) -> tuple[DataFrame, DataFrame]:
    """Count the itemsets that extend a branch's prefix by two to ``max_extension`` tail items.

    Returns the materialized frequent itemsets and every occurrence of the frequent two-item
    extensions. ``previous_level`` holds the one-item extensions.
    """
    n_partitions = choose_shuffle_partitions(branches)
    n_salts = F.coalesce("n_salts", F.lit(1))
    salt_counts = compute_salt_counts(
        previous_level.toDF("stem", "support"), ["stem"], "support", n_partitions
    )

    def partition_by_prefix(df: DataFrame, prefix: Column, salt: Column) -> DataFrame:
        df = df.withColumn("stem", prefix).join(salt_counts, "stem", "left")
        return df.withColumn("salt", salt).repartition(n_partitions, *PREFIX_KEY)

    child_branches = extend_itemsets(branches).filter(F.size("tail") > 0)
    candidates = two_item_extensions = extend_itemsets(
        partition_by_prefix(
            child_branches, F.col("itemset"), hash_bucket(n_salts, "basket_id")
        )
    )
    for _ in range(2, max_extension):
        candidates = extend_itemsets(candidates, may_stop=True)
    is_frequent = F.col("support") >= min_support
    level = materialize(
        candidates.groupBy(*PREFIX_KEY, "n_salts", "itemset")
        .agg(F.sum("weight").alias("support"))
        .filter(is_frequent | (n_salts > 1))
        .groupBy("itemset")
        .agg(F.sum("support").alias("support"))
        .filter(is_frequent)
    )
    prefix = F.slice("itemset", 1, F.size("itemset") - 1)
    salted_level = partition_by_prefix(
        level.select("itemset"), prefix, explode_buckets(n_salts)
    ).drop("n_salts")
    return level, two_item_extensions.join(
        salted_level.hint("shuffle_hash"), [*PREFIX_KEY, "itemset"], "left_semi"
    )


def _group_by_prefix(occurrences: DataFrame) -> DataFrame:
    """Group each basket's frequent itemsets that differ only in their last item into branches."""
    tail = F.sort_array(F.collect_list(F.element_at("itemset", -1)))
    return (
        occurrences.groupBy("basket_id", "weight", *PREFIX_KEY)
        .agg(tail.alias("tail"))
        .filter(F.size("tail") > 1)
        .groupBy(*PREFIX_KEY, "tail")
        .agg(F.sum("weight").alias("weight"))
        .select(F.col("stem").alias("itemset"), "tail", "weight")
        .withColumn("basket_id", F.monotonically_increasing_id())
    )


def _fits_one_pass(tail_histogram: dict[int, int], max_extension: int) -> bool:
    """Return whether one pass can add up to ``max_extension`` items, given tail counts by length."""
    if max_extension == 2:
        return True

    def count_subsets(length: int, max_items: int) -> int:
        return sum(math.comb(length, size) for size in range(2, max_items + 1))

    if count_subsets(max(tail_histogram), max_extension) > FEW_CANDIDATES:
        return False
    n_next_level, n_combined = (
        sum(
            n * count_subsets(length, max_items) for length, n in tail_histogram.items()
        )
        for max_items in (2, max_extension)
    )
    return n_combined <= max(MAX_COMBINED_PASS_GROWTH * n_next_level, FEW_CANDIDATES)
