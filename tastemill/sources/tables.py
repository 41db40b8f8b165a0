"""Schemas and helpers for Parquet inputs. ``movie_id`` is renamed to ``item_id`` on read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATING_LOG_SCHEMA = "user_id long, movie_id long, rating double, rated_at timestamp"
PREFERENCES_SCHEMA = "user_id long, item_id long, rating double"
MOVIES_SCHEMA = "movie_id long, title string"
CHART_SCHEMA = "movie_id long, score double"
REQUESTS_SCHEMA = "request_id long, user_id long, movie_id long, how_many int"


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or folder using one of the schemas above."""
    return rename_movie_to_item(spark.read.schema(schema).parquet(path))


def rename_movie_to_item(df: DataFrame) -> DataFrame:
    """Rename ``movie_id`` to ``item_id``, if present."""
    return df.withColumnRenamed("movie_id", "item_id")


def rename_item_to_movie(df: DataFrame, *columns: str) -> DataFrame:
    """Rename item columns to their movie equivalents and select ``columns`` (all by default)."""
    renamed_df = df.withColumnsRenamed(
        {"item_id": "movie_id", "item_features": "movie_features"}
    )
    return renamed_df.select(*columns) if columns else renamed_df
