"""Transform baskets (``basket_id`` and distinct, ascending ``items``) and enumerate itemsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import slice_after
from tastemill.functions.sampling import explode_buckets
from tastemill.plans.joins import lookup
from tastemill.plans.scratch import materialize
from tastemill.plans.sizing import repartition_by_key

MIN_ITEM_COUNT = 3
MAX_ITEMSET_SIZE = 5

# A large basket's itemsets are partitioned by first item, with this many first items per task.
FIRST_ITEMS_PER_TASK = 16


def basket_items(baskets: DataFrame) -> DataFrame:
    """Explode baskets into one row per ``basket_id`` and ``item``."""
    return baskets.select("basket_id", F.explode("items").alias("item"))


def distinct_baskets(baskets: DataFrame) -> DataFrame:
    """Deduplicate and materialize baskets, recording each one's occurrence count as ``weight``."""
    min_id = F.min("basket_id").alias("basket_id")
    weight = F.count("*").alias("weight")
    return materialize(baskets.groupBy("items").agg(min_id, weight))


def item_frequencies(
    baskets: DataFrame, min_item_count: int = MIN_ITEM_COUNT
) -> DataFrame:
    """Compute ``n_baskets`` per ``item``, setting ``is_rare`` if it is below ``min_item_count``."""
    counts = basket_items(baskets).groupBy("item").agg(F.count("*").alias("n_baskets"))
    return counts.withColumn("is_rare", F.col("n_baskets") < min_item_count)


def prune_rare_items(
    baskets: DataFrame, min_item_count: int = MIN_ITEM_COUNT
) -> DataFrame:
    """Remove rare items, count them as ``n_removed``, and drop any baskets left empty."""
    frequencies = materialize(item_frequencies(baskets, min_item_count))
    frequent_items = F.collect_list(F.when(~F.col("is_rare"), F.col("item")))
    return (
        lookup(basket_items(baskets), frequencies, "item", demand="n_baskets")
        .groupBy("basket_id")
        .agg(
            F.sort_array(frequent_items).alias("items"),
            F.count_if("is_rare").cast("int").alias("n_removed"),
        )
        .filter(F.size("items") > 0)
    )


def category_baskets(baskets: DataFrame) -> DataFrame:
    """Map products to the prefix before their first underscore, dropping those without one."""
    prefixed = F.filter("items", lambda product: F.instr(product, "_") > 1)
    categories = F.transform(
        prefixed, lambda product: F.substring_index(product, "_", 1)
    )
    return baskets.withColumn("items", F.sort_array(F.array_distinct(categories)))


def itemsets_of_size(baskets: DataFrame, size: int) -> DataFrame:
    """Generate every ``itemset`` of exactly ``size`` items from each basket."""
    return extend(as_branches(baskets), size, size).select("basket_id", "itemset")


def basket_itemsets(baskets: DataFrame, max_size: int = MAX_ITEMSET_SIZE) -> DataFrame:
    """Generate every ``itemset`` of one to ``max_size`` items from each basket."""
    return extend(as_branches(baskets), 1, max_size).select("basket_id", "itemset")


def as_branches(baskets: DataFrame) -> DataFrame:
    """Initialize a search branch per basket: an empty ``itemset`` and a ``tail`` of candidates."""
    return baskets.withColumns(
        {"itemset": F.slice("items", 1, 0), "tail": F.col("items")}
    )


def extend(branches: DataFrame, min_items: int, max_items: int) -> DataFrame:
    """Extend each itemset with every combination of ``min_items`` to ``max_items`` tail items."""
    if not 1 <= min_items <= max_items:
        raise ValueError(f"cannot choose from {min_items} to {max_items} items")
    n_buckets = F.ceil(F.size("tail") / FIRST_ITEMS_PER_TASK).cast("int")
    bucketed = branches.filter(F.size("tail") >= min_items).withColumn(
        "share", explode_buckets(n_buckets)
    )
    first_index = F.explode(F.sequence("share", F.size("tail") - 1, n_buckets))
    df = _take_tail_item(
        repartition_by_key(bucketed, "basket_id", "share")
        .withColumn("index", first_index)
        .drop("share")
    )
    for n_added in range(1, max_items):
        df = extend_itemsets(df, may_stop=n_added >= min_items)
    return df


def extend_itemsets(branches: DataFrame, may_stop: bool = False) -> DataFrame:
    """Extend each itemset with each tail item, leaving only the subsequent items in the tail.

    If ``may_stop`` is set, also emit the unchanged itemset with an empty tail.
    """
    start = -1 if may_stop else 0
    indexes = F.sequence(F.lit(start), F.size("tail") - 1)
    return _take_tail_item(
        branches.filter(F.size("tail") > start).withColumn("index", F.explode(indexes))
    )


def _take_tail_item(branches: DataFrame) -> DataFrame:
    """Move the tail item at ``index`` to the itemset. An index of -1 only clears the tail."""
    itemset = F.col("itemset")
    tail = F.col("tail")
    index = F.col("index")
    extended = F.concat(itemset, F.array(F.get(tail, index)))
    return branches.withColumns(
        {
            "itemset": F.when(index < 0, itemset).otherwise(extended),
            "tail": slice_after(tail, F.when(index < 0, F.size(tail)).otherwise(index)),
        }
    ).drop("index")
