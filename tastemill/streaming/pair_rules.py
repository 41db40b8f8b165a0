"""Mine pairwise product association rules from a stream of basket lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators.baskets import basket_itemsets
from tastemill.operators.rules import RuleThresholds
from tastemill.plans.joins import filter_by_keys, lookup
from tastemill.plans.scratch import materialize
from tastemill.sources.formats import parse_baskets
from tastemill.sources.keyed_table import DELETED_COLUMN
from tastemill.streaming.base import UpsertJob

RULE_COLUMNS = ("antecedent", "consequent")


class PairRules(UpsertJob):
    """Maintain pairwise association rules, applying the thresholds to cumulative counts.

    Infrequent products and pairs are also counted, so their support is complete once they reach
    the thresholds. Each batch recomputes the rules for its products and deletes those that fall
    below the minimum confidence. Pairs are stored in both directions, so a batch only reads the
    pairs keyed by its own products.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: RuleThresholds = RuleThresholds(),
    ) -> None:
        super().__init__(spark, folder)
        self.thresholds = thresholds
        schema = "antecedent string, consequent string, support long"
        self.products = self._table(
            "products", "product string, support long", ["product"]
        )
        self.pairs = self._table("pairs", schema, RULE_COLUMNS)
        self.rules = self._table("rules", f"{schema}, confidence double", RULE_COLUMNS)

    def result(self) -> DataFrame:
        return self.rules.read()

    def _changes(self, stream: DataFrame) -> DataFrame:
        # Text files have no line_no. The ID only needs to spread baskets, even duplicates, over tasks.
        basket_id = F.xxhash64("line", "line_no", F.spark_partition_id()).alias(
            "basket_id"
        )
        itemsets = basket_itemsets(
            parse_baskets(stream).select(basket_id, "items"), max_size=2
        )
        return itemsets.groupBy("itemset").agg(F.count("*").alias("support"))

    def _commit(self, changes: DataFrame, version: int) -> None:
        first = F.get("itemset", 0)
        second = F.get("itemset", 1)
        product_counts = changes.filter(F.isnull(second)).select(
            first.alias("product"), "support"
        )
        pair_counts = (
            changes.select(first, second, "support")
            .toDF(*RULE_COLUMNS, "support")
            .dropna()
        )
        self.products.commit(product_counts, version)
        self.pairs.commit(_symmetrize_pairs(pair_counts), version)

        thresholds = self.thresholds
        pairs = filter_by_keys(
            self.pairs.read(),
            product_counts.toDF("antecedent", "support"),
            "antecedent",
        )
        pairs = pairs.filter(F.col("support") >= thresholds.min_support)
        rules = materialize(_symmetrize_pairs(pairs).distinct())
        product_keys = rules.select(F.col("antecedent").alias("product"))
        products = filter_by_keys(self.products.read(), product_keys, "product")
        products = materialize(
            products.filter(F.col("support") >= thresholds.min_item_count)
        )
        for join_key in RULE_COLUMNS:
            counts = products.toDF(join_key, f"{join_key}_support")
            rules = lookup(rules, counts, join_key, demand=f"{join_key}_support")
        rules = rules.withColumn(
            "confidence", F.col("support") / F.col("antecedent_support")
        )
        is_low_confidence = F.col("confidence") < thresholds.min_confidence
        self.rules.commit(rules.withColumn(DELETED_COLUMN, is_low_confidence), version)


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(*RULE_COLUMNS, "support").union(
        pairs.select(*reversed(RULE_COLUMNS), "support")
    )
