"""Batch jobs that process directories of basket files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.folders import validate_output_path
from tastemill.operators.baskets import MIN_ITEM_COUNT, prune_rare_items
from tastemill.operators.rules import RuleThresholds, association_rules
from tastemill.plans.scratch import materialize
from tastemill.sources.readers import read_baskets
from tastemill.sources.writers import write_baskets, write_rules


def publish_rules(
    spark: SparkSession,
    baskets_path: str,
    output: str,
    thresholds: RuleThresholds = RuleThresholds(),
    single_file: bool = True,
) -> DataFrame:
    """Mine association rules and write them to ``output`` as a single file or as part files."""
    validate_output_path(spark, baskets_path, output)
    baskets = read_baskets(spark, baskets_path, numbered=False)
    rules = materialize(association_rules(baskets, thresholds))
    write_rules(rules, output, single_file)
    return rules


def publish_pruned_baskets(
    spark: SparkSession,
    baskets_path: str,
    output: str,
    min_item_count: int = MIN_ITEM_COUNT,
) -> DataFrame:
    """Remove infrequent items from baskets and write the result to ``output``."""
    validate_output_path(spark, baskets_path, output)
    pruned = materialize(
        prune_rare_items(read_baskets(spark, baskets_path), min_item_count)
    )
    write_baskets(pruned, output)
    return pruned
