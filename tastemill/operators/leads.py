"""Co-partition baskets and itemsets by their leading item (Li et al., 2008).

A basket is replicated once per item and co-located with the itemsets that start with that item, so
its subsets are never shuffled. Popular items are salted: their baskets are split across partitions
and their itemsets are replicated to each. They also sort last, so few itemsets start with them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import slice_after
from tastemill.functions.sampling import hash_bucket, explode_buckets
from tastemill.operators.baskets import basket_items

LEAD_ITEM_KEY = ("lead", "salt")
# An item is a hot key if its baskets alone exceed this fraction of an average partition.
TASK_SHARE = 0.5


class LeadItemPartitioner:
    """Co-partitions materialized ``baskets`` and their itemsets into ``n_partitions`` partitions."""

    def __init__(self, baskets: DataFrame, n_partitions: int) -> None:
        self.baskets, self.width = baskets, n_partitions
        items = basket_items(baskets)
        skew_threshold = TASK_SHARE * items.count() / n_partitions
        hot_items = (
            items.groupBy("item")
            .count()
            .filter(F.col("count") > skew_threshold)
            .collect()
        )
        hot_items.sort(key=lambda row: (row["count"], row["item"]))
        self.salts = {
            item: math.ceil(count / skew_threshold) for item, count in hot_items
        }

    def branches(self) -> DataFrame:
        """Explode baskets into one row per item, with that item as ``itemset`` and its ``tail``."""
        df = self.baskets.withColumn("items", self._in_order("items"))
        df = df.select("*", F.posexplode("items").alias("place", "lead"))
        df = df.withColumn("salt", hash_bucket(self._n_salts(), "basket_id"))
        branch_cols = {
            "itemset": F.array("lead"),
            "tail": slice_after(F.col("items"), F.col("place")),
        }
        return (
            df.repartition(self.width, *LEAD_ITEM_KEY)
            .withColumns(branch_cols)
            .drop("place")
        )

    def deal(self, itemsets: DataFrame) -> DataFrame:
        """Reorder each ``itemset`` to match the branches, replicate it per salt and co-partition."""
        df = itemsets.withColumn("itemset", self._in_order("itemset"))
        df = df.withColumn("lead", F.get("itemset", 0))
        return df.withColumn("salt", explode_buckets(self._n_salts())).repartition(
            self.width, *LEAD_ITEM_KEY
        )

    def _in_order(self, items_col: str) -> Column:
        if not self.salts:
            return F.col(items_col)
        hot_items = F.array_intersect(F.lit(list(self.salts)), items_col)
        return F.concat(F.array_except(items_col, hot_items), hot_items)

    def _n_salts(self) -> Column:
        if not self.salts:
            return F.lit(1)
        lead_item = F.col("lead")
        hot_items = list(self.salts)
        salt_counts = F.map_from_arrays(
            F.lit(hot_items), F.lit(list(self.salts.values()))
        )
        return F.when(
            lead_item.isin(hot_items), F.element_at(salt_counts, lead_item)
        ).otherwise(1)
