"""Readers for typed DataFrames. Each ``path`` is a text file, a folder of them or a line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.sources import formats
from tastemill.sources.lines import (
    is_line_table,
    is_well_formed,
    read_lines,
    report_malformed,
)


def read_baskets(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read one basket per line as ``basket_id`` (the line number) and ``items``.

    With ``numbered=False``, text lines get arbitrary unique IDs, which avoids a scratch copy.
    """
    parsed_df = formats.parse_baskets(read_lines(spark, path, numbered))
    has_line_no = numbered or is_line_table(path)
    basket_id = F.col("line_no") if has_line_no else F.monotonically_increasing_id()
    return parsed_df.select(basket_id.alias("basket_id"), "items")


def read_ratings(
    spark: SparkSession, path: str, strict: bool = False, numbered: bool = True
) -> DataFrame:
    """Read ``line_no``, ``user_id``, ``item_id``, ``rating`` and ``rated_at`` from valid lines.

    Headers and other malformed lines are dropped, or raise an error if ``strict`` is set.
    """
    parsed_df = formats.parse_ratings(read_lines(spark, path, numbered or strict))
    return _filter_well_formed(parsed_df, strict).select(
        "line_no", "user_id", "item_id", "rating", "rated_at"
    )


def read_named_ratings(
    spark: SparkSession, path: str, strict: bool = False
) -> DataFrame:
    """Read ``line_no``, ``user_name``, ``item_id`` and ``rating`` from valid lines."""
    parsed_df = formats.parse_named_ratings(read_lines(spark, path))
    return _filter_well_formed(parsed_df, strict).select(
        "line_no", "user_name", "item_id", "rating"
    )


def read_catalog(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read ``line_no``, ``item_id`` and ``title`` from valid lines, keeping duplicate IDs."""
    parsed_df = formats.parse_catalog(read_lines(spark, path))
    return _filter_well_formed(parsed_df, strict).select("line_no", "item_id", "title")


def read_preference_changes(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest preference change for each user and item; see ``get_latest_changes``."""
    return get_latest_changes(read_lines(spark, path))


def read_preferences(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest rating per user and item from a preference file, excluding deleted ones."""
    changes_df = read_preference_changes(spark, path)
    return changes_df.filter(F.isnotnull("rating")).drop("line_no")


def get_latest_changes(lines_df: DataFrame) -> DataFrame:
    """Return the latest ``rating`` (null for a delete) and ``line_no`` for each user and item."""
    return (
        formats.parse_preferences(lines_df)
        .filter(is_well_formed())
        .groupBy("user_id", "item_id")
        .agg(
            F.max_by("rating", "line_no").alias("rating"),
            F.max("line_no").alias("line_no"),
        )
    )


def read_similarity(spark: SparkSession, path: str) -> DataFrame:
    """Read ``id_a``, ``id_b``, ``similarity`` and ``position`` from a similarity output folder."""
    parsed_df = formats.parse_similarity(read_lines(spark, path))
    return parsed_df.select(
        "id_a", "id_b", "similarity", F.col("line_no").alias("position")
    )


def _filter_well_formed(parsed_df: DataFrame, strict: bool) -> DataFrame:
    if strict:
        report_malformed(parsed_df, strict=True)
    return parsed_df.filter(is_well_formed())
