"""Association rule mining and market basket analysis.

A rule has an ``antecedent`` and a ``consequent``, each of one or more items, the ``support`` of
their union, the ``antecedent_support``, and the ratio of the two supports, the ``confidence``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.pairs import ordered_pair
from tastemill.functions.sampling import draw
from tastemill.operators.baskets import (
    MAX_ITEMSET_SIZE,
    MIN_ITEM_COUNT,
    distinct_baskets,
)
from tastemill.operators.itemsets import (
    MIN_SUPPORT,
    match_itemsets_to_baskets,
    frequent_itemsets,
    mine_itemsets,
    relative_support,
)
from tastemill.operators.leads import LEAD_ITEM_KEY
from tastemill.operators.ratings import ranking_order
from tastemill.plans.components import connected_components
from tastemill.plans.joins import allow_copartitioned_joins, lookup
from tastemill.plans.ranking import top_k
from tastemill.plans.scratch import materialize
from tastemill.plans.sizing import repartition_by_key

MIN_CONFIDENCE = 0.1


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for rule mining. All bounds are inclusive, and supports are basket counts."""

    min_support: int = MIN_SUPPORT
    min_confidence: float = MIN_CONFIDENCE
    min_item_count: int = MIN_ITEM_COUNT
    max_size: int = MAX_ITEMSET_SIZE

    def mine(self, baskets: DataFrame) -> DataFrame:
        """Mine the frequent itemsets used to generate rules."""
        return frequent_itemsets(
            baskets, self.min_support, self.min_item_count, self.max_size
        )


def generate_rule_candidates(itemsets: DataFrame, *extra_cols: str) -> DataFrame:
    """Generate every split of each itemset into a non-empty antecedent and consequent.

    ``support`` and the columns named in ``extra_cols`` are passed through.
    """
    masks = F.sequence(F.lit(1), F.pow(2, F.size("itemset")).cast("long") - 2)
    antecedent = F.filter("itemset", lambda _, index: F.bit_get("mask", index) == 1)
    return (
        repartition_by_key(itemsets.filter(F.size("itemset") > 1), "itemset")
        .withColumn("mask", F.explode(masks))
        .withColumn("antecedent", antecedent)
        .withColumn("consequent", F.array_except("itemset", "antecedent"))
        .select("antecedent", "consequent", "support", *extra_cols)
    )


def add_rule_confidence(candidates: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Add each candidate's ``antecedent_support`` and ``confidence``."""
    rules = _join_support(candidates, itemsets, "antecedent", "antecedent_support")
    return rules.withColumn("confidence", _confidence())


def filter_rules(rules: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Keep the rules whose confidence is at least ``min_confidence``."""
    return rules.filter(F.col("confidence") >= min_confidence)


def generate_rules(
    itemsets: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Generate the rules that meet ``min_confidence`` from materialised frequent itemsets."""
    return filter_rules(
        add_rule_confidence(generate_rule_candidates(itemsets), itemsets),
        min_confidence,
    )


def association_rules(
    baskets: DataFrame, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Mine association rules from a table of baskets."""
    return generate_rules(thresholds.mine(baskets), thresholds.min_confidence)


def rules_with_lift(
    baskets: DataFrame, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Mine rules with ``consequent_support`` and ``lift`` (confidence / consequent base rate).

    The base rate is computed over non-empty baskets. A lift near 1 only reflects popularity.
    """
    n_baskets = baskets.filter(F.size("items") > 0).count()
    itemsets = thresholds.mine(baskets)
    # A rule and its converse need the same two supports, so they are looked up together.
    candidates = generate_rule_candidates(itemsets).filter(
        F.get("antecedent", 0) < F.get("consequent", 0)
    )
    candidates = add_rule_confidence(candidates, itemsets)
    candidates = _join_support(candidates, itemsets, "consequent", "consequent_support")
    sides = ("antecedent", "consequent")
    rule_structs = (
        F.struct(
            F.col(rhs).alias("consequent"),
            F.col(lhs).alias("antecedent"),
            "support",
            F.col(f"{lhs}_support").alias("antecedent_support"),
            (F.col("support") / F.col(f"{lhs}_support")).alias("confidence"),
            F.col(f"{rhs}_support").alias("consequent_support"),
        )
        for lhs, rhs in (sides, reversed(sides))
    )
    rules = filter_rules(
        candidates.select(F.inline(F.array(*rule_structs))), thresholds.min_confidence
    )
    return rules.withColumn(
        "lift", F.col("confidence") * n_baskets / F.col("consequent_support")
    )


def liked_item_rules(
    ratings: DataFrame,
    min_rating: float = 4.0,
    one_in: int = 200,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine "users who liked X also liked Y" rules, treating each user's liked items as a basket.

    The minimum support is ``1 / one_in`` of the users who liked at least one item.
    """
    liked = ratings.filter(F.col("rating") >= min_rating).select("user_id", "item_id")
    min_support = relative_support(liked.select("user_id").distinct().count(), one_in)
    return generate_rules(
        mine_itemsets(liked.toDF("basket_id", "item"), min_support), min_confidence
    )


def pair_rules(itemsets: DataFrame) -> DataFrame:
    """Generate rules in both directions for each frequent pair.

    Returns ``item``, ``partner``, ``support`` and ``confidence``.
    """
    rules = add_rule_confidence(
        _single_consequents(itemsets, 2), _filter_by_size(itemsets, 1)
    )
    return rules.select(
        F.get("antecedent", 0).alias("item"),
        F.col("suggestion").alias("partner"),
        "support",
        "confidence",
    )


def bought_together(
    baskets: DataFrame,
    n: int = 10,
    min_support: int = MIN_SUPPORT,
    min_item_count: int = MIN_ITEM_COUNT,
) -> DataFrame:
    """Return the ``n`` items most often bought with each item, with a 1-based ``rank``."""
    pairs = pair_rules(
        frequent_itemsets(baskets, min_support, min_item_count, max_size=2)
    )
    return top_k(pairs, "item", ranking_order("support", "partner"), n)


def item_families(
    baskets: DataFrame,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_item_count: int = MIN_ITEM_COUNT,
) -> DataFrame:
    """Find connected components of items, linking pairs that meet ``min_confidence`` both ways.

    Returns ``item``, ``family`` (the component's smallest item) and ``family_size``.
    """
    itemsets = frequent_itemsets(baskets, min_support, min_item_count, max_size=2)
    edges = (
        filter_rules(pair_rules(itemsets), min_confidence)
        .groupBy(*ordered_pair("item", "partner"))
        .count()
        .filter(F.col("count") == 2)
    )
    items = _filter_by_size(itemsets, 1).select(F.get("itemset", 0).alias("id"))
    return connected_components(items, edges).toDF("item", "family", "family_size")


def suggest_basket_items(
    baskets: DataFrame,
    itemsets: DataFrame,
    n: int = 3,
    thresholds: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Suggest the top ``n`` items not already in each basket, ranked by highest rule confidence.

    Returns ``basket_id``, ``rank``, ``item`` and ``confidence``. Identical baskets are
    deduplicated before matching.
    """
    rules = add_rule_confidence(_single_consequents(itemsets), itemsets)
    rules = filter_rules(rules, thresholds.min_confidence)
    rules = materialize(
        rules.selectExpr("antecedent AS itemset", "suggestion", "confidence")
    )
    unique_baskets = distinct_baskets(baskets)
    max_confidence = F.max("confidence").alias("confidence")
    order = ranking_order("confidence", "item")
    # Safe to prune: a basket's top-n item is also in the top n for its best rule's lead item.
    row_number = F.row_number().over(
        Window.partitionBy("basket_id", *LEAD_ITEM_KEY).orderBy(*order)
    )
    candidates = (
        match_itemsets_to_baskets(
            unique_baskets, itemsets, thresholds.max_size - 1, rules
        )
        .filter(~F.array_contains("items", F.col("suggestion")))
        .groupBy("basket_id", *LEAD_ITEM_KEY, F.col("suggestion").alias("item"))
        .agg(max_confidence)
        .withColumn("place", row_number)
        .filter(F.col("place") <= n)
    )
    scored_items = (
        repartition_by_key(candidates, "basket_id")
        .groupBy("basket_id", "item")
        .agg(max_confidence)
    )
    top_items = top_k(scored_items, "basket_id", order, n)
    suggestions = top_items.groupBy("basket_id").agg(
        F.collect_list(F.struct("rank", "item", "confidence")).alias("suggestions")
    )
    # Only baskets with duplicates need to be joined back on their items.
    basket_keys = unique_baskets.withColumn(
        "items", F.when(F.col("weight") > 1, F.col("items"))
    )
    with allow_copartitioned_joins(baskets.sparkSession):
        suggestions = materialize(suggestions.join(basket_keys, "basket_id"))
    duplicate_baskets = lookup(
        baskets,
        suggestions.filter("weight > 1").drop("basket_id"),
        "items",
        demand="weight",
    )
    output_cols = "basket_id", F.inline("suggestions")
    return (
        suggestions.filter("weight = 1")
        .select(*output_cols)
        .union(duplicate_baskets.select(*output_cols))
    )


def threshold_sweep(
    itemsets: DataFrame, supports: Sequence[int], confidence_percents: Sequence[int]
) -> DataFrame:
    """Compute ``n_rules`` and ``n_items`` for each pair of support and confidence thresholds.

    Rules are pre-aggregated by item and highest thresholds met, before being compared with every
    combination. Confidence is compared as an integer percentage, so equality is exact.
    """
    threshold_cols = ("min_support", "min_confidence_pct")
    grid = F.array(
        *(
            F.struct(
                *(
                    F.lit(value).alias(name)
                    for name, value in zip(threshold_cols, values)
                )
            )
            for values in product(
                sorted(set(supports)), sorted(set(confidence_percents))
            )
        )
    )

    def max_threshold_met(value: Column, thresholds: Sequence[int]) -> Column:
        return F.array_max(
            F.array(
                *(F.when(value >= threshold, threshold) for threshold in thresholds)
            )
        )

    confidence_pct = F.expr("100 * support div antecedent_support")
    rule_counts = (
        add_rule_confidence(generate_rule_candidates(itemsets), itemsets)
        .select(
            max_threshold_met(F.col("support"), supports).alias("support_met"),
            max_threshold_met(confidence_pct, confidence_percents).alias("percent_met"),
            F.posexplode(F.concat("antecedent", "consequent")).alias("index", "item"),
        )
        .groupBy("support_met", "percent_met", "item")
        .agg(F.count_if(F.col("index") == 0).alias("n_rules"))
        .select("*", F.inline(grid))
        .filter("support_met >= min_support AND percent_met >= min_confidence_pct")
    )
    zero_counts = itemsets.sparkSession.range(1).select(
        F.inline(grid), F.lit(0).alias("n_rules")
    )
    return (
        rule_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(*threshold_cols)
        .agg(
            F.sum("n_rules").alias("n_rules"), F.count_distinct("item").alias("n_items")
        )
    )


def holdout_confidence(
    baskets: DataFrame,
    thresholds: RuleThresholds = RuleThresholds(),
    train_share: float = 0.7,
    seed: int = 42,
) -> DataFrame:
    """Mine rules from a training split of the baskets and evaluate them on the holdout.

    Adds ``test_support``, ``test_antecedent_support`` and ``test_confidence``, which is null
    where ``test_antecedent_support`` is 0.
    """
    is_train = draw(seed, "b", "basket_id") < train_share
    itemsets = thresholds.mine(baskets.filter(is_train))
    test_baskets = distinct_baskets(baskets.filter(~is_train))
    test_matches = match_itemsets_to_baskets(
        test_baskets, itemsets, thresholds.max_size
    )
    supports = test_matches.groupBy("itemset").agg(
        F.sum("weight").alias("test_support")
    )
    with allow_copartitioned_joins(baskets.sparkSession):
        supports = materialize(
            itemsets.join(supports, "itemset", "left").fillna(0, ["test_support"])
        )

    # Itemsets carry both train and test support, so the much larger rules table is joined once.
    antecedents = supports.toDF(
        "antecedent", "antecedent_support", "test_antecedent_support"
    )
    candidates = generate_rule_candidates(supports, "test_support")
    rules = lookup(
        candidates, antecedents, "antecedent", demand="antecedent_support"
    ).select(
        "antecedent",
        "consequent",
        "support",
        "antecedent_support",
        _confidence(),
        "test_antecedent_support",
        "test_support",
        F.try_divide("test_support", "test_antecedent_support").alias(
            "test_confidence"
        ),
    )
    return filter_rules(rules, thresholds.min_confidence)


def _confidence() -> Column:
    return (F.col("support") / F.col("antecedent_support")).alias("confidence")


def _filter_by_size(itemsets: DataFrame, size: int) -> DataFrame:
    return itemsets.filter(F.size("itemset") == size)


def _single_consequents(itemsets: DataFrame, size: int | None = None) -> DataFrame:
    """Generate every split of each itemset into one ``suggestion`` item and an ``antecedent``."""
    filtered = (
        itemsets.filter(F.size("itemset") > 1)
        if size is None
        else _filter_by_size(itemsets, size)
    )
    return filtered.withColumn("suggestion", F.explode("itemset")).select(
        F.array_remove("itemset", F.col("suggestion")).alias("antecedent"),
        "suggestion",
        "support",
    )


def _join_support(
    rules: DataFrame, supports: DataFrame, itemset: str, output_col: str
) -> DataFrame:
    """Look up the support of the set in column ``itemset`` and add it as ``output_col``."""
    support_lookup = supports.select(
        F.col("itemset").alias(itemset), F.col("support").alias(output_col)
    )
    return lookup(rules, support_lookup, itemset, demand=output_col)
