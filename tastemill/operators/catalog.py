"""Item catalog titles, filtering and per-item activity metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.ratings import item_rater_counts
from tastemill.plans.joins import lookup


def catalog_titles(catalog: DataFrame) -> DataFrame:
    """Deduplicate the catalog by ``item_id``, keeping the minimum non-null ``title``."""
    return catalog.groupBy("item_id").agg(F.min("title").alias("title"))


def filter_to_catalog(
    df: DataFrame, catalog: DataFrame | None, column: str = "item_id"
) -> DataFrame:
    """Keep rows whose ``column`` is a catalog item, or all rows if ``catalog`` is None."""
    if catalog is None:
        return df
    return lookup(
        df, catalog.select(F.col("item_id").alias(column)), column, "left_semi"
    )


def catalog_activity(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return rating counts, ``title`` and ``in_catalog`` for every rated or cataloged item."""
    catalog_items = catalog_titles(catalog).withColumn("in_catalog", F.lit(True))
    activity = catalog_items.join(item_rater_counts(ratings), "item_id", "full")
    return activity.fillna({"in_catalog": False, "n_ratings": 0, "n_raters": 0})


def catalog_coverage(
    recommendations: DataFrame, ratings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count how many users each catalog item is recommended to, and how many rated it."""

    def tag_origin(df: DataFrame, origin: str) -> DataFrame:
        return df.select("item_id", F.lit(origin).alias("origin"))

    origin = F.col("origin")
    return (
        tag_origin(catalog, "catalog")
        .unionByName(tag_origin(recommendations, "recommended"))
        .unionByName(tag_origin(ratings, "rated"))
        .groupBy("item_id")
        .agg(
            F.count_if(origin == "recommended").alias("n_recommended"),
            F.count_if(origin == "rated").alias("n_raters"),
            F.bool_or(origin == "catalog").alias("is_listed"),
        )
        .filter("is_listed")
        .drop("is_listed")
    )
