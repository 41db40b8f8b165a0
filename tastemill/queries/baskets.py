"""Market-basket analysis. Itemsets are returned as comma-separated strings in ascending order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.arrays import comma_joined
from tastemill.jobs.baskets import publish_pruned_baskets, publish_rules
from tastemill.operators import baskets, itemsets, rules
from tastemill.plans.scratch import scratch_path
from tastemill.queries import inputs

SWEPT_SUPPORTS = (2, 3, 5, 10)
SWEPT_CONFIDENCE_PERCENTS = (10, 30, 50, 80)

OUTPUT_COLUMN_NAMES = {
    "basket_id": "line_no",
    "item": "product",
    "n_items": "n_products",
}


def read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each basket line as a set of products."""
    return _format_baskets(inputs.baskets(spark, data_dir))


def export_pruned_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the baskets with rare products removed, and return the pruned baskets."""
    input_path = inputs.path(data_dir, "basket_lines")
    output_path = scratch_path(spark, "baskets")
    return _format_baskets(
        publish_pruned_baskets(spark, input_path, output_path), "n_removed"
    )


def product_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the baskets containing each product and flag products too rare to mine."""
    return baskets.item_frequencies(inputs.baskets(spark, data_dir)).withColumnsRenamed(
        OUTPUT_COLUMN_NAMES
    )


def itemsets_of_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every combination of three products in each basket."""
    triples = baskets.itemsets_of_size(inputs.baskets(spark, data_dir), 3)
    return triples.select(
        F.col("basket_id").alias("line_no"), _array_to_string("itemset")
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of up to five products."""
    return _format_itemsets(itemsets.frequent_itemsets(inputs.baskets(spark, data_dir)))


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets that have no mined superset with the same support."""
    frequent = itemsets.frequent_itemsets(inputs.baskets(spark, data_dir))
    return _format_itemsets(itemsets.closed_itemsets(frequent), "is_maximal")


def long_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets of any size at 0.1% minimum support to find large product bundles."""
    baskets_df = inputs.baskets(spark, data_dir)
    min_support = itemsets.relative_support(baskets_df.count(), one_in=1000)
    return _format_itemsets(
        itemsets.frequent_itemsets(baskets_df, min_support, max_size=None)
    )


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets at about 0.2% minimum support, estimating support from a sample."""
    baskets_df = inputs.baskets(spark, data_dir)
    min_support = itemsets.relative_support(baskets_df.count(), one_in=500, at_least=4)
    return _format_itemsets(itemsets.sampled_itemsets(baskets_df, min_support))


def association_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between products and publish them as a rule file."""
    input_path = inputs.path(data_dir, "basket_lines")
    output_path = scratch_path(spark, "rules")
    return _format_rules(
        publish_rules(spark, input_path, output_path),
        "antecedent_support",
        "confidence",
    )


def rule_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules with their lift, which corrects for product popularity."""
    rules_df = rules.rules_with_lift(inputs.baskets(spark, data_dir))
    return _format_rules(rules_df, "confidence", "consequent_support", "lift")


def category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between product categories."""
    category_baskets = baskets.category_baskets(inputs.baskets(spark, data_dir))
    return _format_rules(rules.association_rules(category_baskets), "confidence")


def liked_movie_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between the movies that users like."""
    return _format_rules(
        rules.liked_item_rules(inputs.movie_ratings(spark, data_dir)), "confidence"
    )


def rule_holdout_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules from 70% of the baskets and evaluate their confidence on the holdout set."""
    evaluated_rules = rules.holdout_confidence(inputs.baskets(spark, data_dir))
    return _format_rules(
        evaluated_rules, "confidence", "test_antecedent_support", "test_confidence"
    )


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rules and products for 16 combinations of support and confidence thresholds."""
    frequent = itemsets.frequent_itemsets(
        inputs.baskets(spark, data_dir), min(SWEPT_SUPPORTS)
    )
    sweep = rules.threshold_sweep(frequent, SWEPT_SUPPORTS, SWEPT_CONFIDENCE_PERCENTS)
    return sweep.withColumnsRenamed(OUTPUT_COLUMN_NAMES)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products most often bought with each product."""
    copurchases = rules.bought_together(
        inputs.baskets(spark, data_dir)
    ).withColumnsRenamed(OUTPUT_COLUMN_NAMES)
    return copurchases.select("product", "rank", "partner", "support", "confidence")


def basket_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three additional products per basket using matching association rules."""
    baskets_df = inputs.baskets(spark, data_dir)
    suggestions = rules.suggest_basket_items(
        baskets_df, itemsets.frequent_itemsets(baskets_df)
    )
    return suggestions.withColumnsRenamed(OUTPUT_COLUMN_NAMES)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families: the connected components of bidirectional rules."""
    return rules.item_families(inputs.baskets(spark, data_dir)).withColumnsRenamed(
        OUTPUT_COLUMN_NAMES
    )


def _array_to_string(column: str) -> Column:
    return comma_joined(F.col(column)).alias(column)


def _format_baskets(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        F.col("basket_id").alias("line_no"),
        _array_to_string("items").alias("products"),
        F.size("items").alias("n_products"),
        *extra_cols,
    )


def _format_itemsets(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        _array_to_string("itemset"),
        F.size("itemset").alias("n_products"),
        "support",
        *extra_cols,
    )


def _format_rules(df: DataFrame, *metric_cols: str) -> DataFrame:
    return df.select(
        _array_to_string("antecedent"),
        _array_to_string("consequent"),
        "support",
        *metric_cols,
    )
