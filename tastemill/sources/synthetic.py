"""Synthetic shopping baskets, for trying out and load-testing the mining jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.sampling import hash_bucket

# Product categories, and the minimum and maximum number of products per category.
CATEGORIES = ("Q", "Y", "L", "F", "X", "M")
CATEGORY_SIZES = (30, 59)
# Basket size ranges and the percentage of baskets in each. The rest contain a single product.
USUAL_SIZES, USUAL_PERCENT = (2, 5), 80
LARGE_SIZES, LARGE_PERCENT = (6, 10), 10
# Percentage of products sampled from the basket's primary category; the rest use any category.
PRIMARY_CATEGORY_PERCENT = 70


def generate_baskets(
    spark: SparkSession,
    n_baskets: int = 10_000,
    partitions: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Generate ``n_baskets`` baskets of distinct products like ``L_0028``, clustered by category.

    Each basket is deterministic given the seed and its ID. The plan has no shuffle.
    """

    def random_int(
        bounds: tuple[int, int], salt: str, *key_cols: Column | str
    ) -> Column:
        low, high = bounds
        return low + hash_bucket(high - low + 1, F.lit(seed), F.lit(salt), *key_cols)

    category_bounds = (0, len(CATEGORIES) - 1)
    percent_bounds = (0, 99)
    size_bucket = random_int(percent_bounds, "kind", "id")
    basket_size = (
        F.when(size_bucket < USUAL_PERCENT, random_int(USUAL_SIZES, "size", "id"))
        .when(
            size_bucket < USUAL_PERCENT + LARGE_PERCENT,
            random_int(LARGE_SIZES, "size", "id"),
        )
        .otherwise(1)
    )

    def sample_category(slot: Column) -> Column:
        use_primary = (
            random_int(percent_bounds, "at home", "id", slot) < PRIMARY_CATEGORY_PERCENT
        )
        random_category = random_int(category_bounds, "away", "id", slot)
        return F.when(use_primary, random_int(category_bounds, "home", "id")).otherwise(
            random_category
        )

    def sample_products(category: Column) -> Column:
        """Sample one product per slot assigned to ``category``, without replacement."""
        product_numbers = F.sequence(
            F.lit(0), random_int(CATEGORY_SIZES, "stock", category) - 1
        )
        hashed_products = F.transform(
            product_numbers,
            lambda number: F.struct(
                F.xxhash64(F.lit(seed), "id", category, number).alias("ticket"),
                number.alias("number"),
            ),
        )
        n_slots = F.size(
            F.filter("slots", lambda slot_category: slot_category == category)
        )
        sampled_numbers = F.slice(F.sort_array(hashed_products), 1, n_slots)["number"]
        prefix = F.get(F.lit(list(CATEGORIES)), category)
        return F.transform(
            sampled_numbers, lambda number: F.format_string("%s_%04d", prefix, number)
        )

    slot_categories = F.transform(F.sequence(F.lit(1), basket_size), sample_category)
    items = F.sort_array(
        F.flatten(F.transform(F.array_distinct("slots"), sample_products))
    )
    baskets_df = spark.range(0, n_baskets, numPartitions=partitions).withColumn(
        "slots", slot_categories
    )
    return baskets_df.select(F.col("id").alias("basket_id"), items.alias("items"))
