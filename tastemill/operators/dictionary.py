"""Dictionary encoding and decoding between user names and dense integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.plans.joins import lookup
from tastemill.plans.ranking import number_rows


def user_dictionary(df: DataFrame, key: str = "user_name", start: int = 0) -> DataFrame:
    """Assign consecutive indexes to the distinct values of ``key`` in ascending order.

    Returns ``key``, ``n_rows`` (its occurrence count) and ``user_index``.
    """
    key_counts = df.groupBy(key).agg(F.count("*").alias("n_rows"))
    return number_rows(key_counts, [key], "user_index", start)


def new_dictionary_entries(dictionary: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Create entries for keys missing from ``dictionary``, starting after its maximum index."""
    (max_index,) = dictionary.agg(F.max("user_index")).first()
    new_keys = df.select(key).distinct().join(dictionary, key, "left_anti")
    return number_rows(
        new_keys, [key], "user_index", 0 if max_index is None else max_index + 1
    )


def encode_users(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add each row's ``user_index``, looked up by ``user_name``."""
    return lookup(df, dictionary, "user_name", demand="n_rows").drop("n_rows")


def decode_users(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the ``user_name`` of each ``user_id``, falling back to the id as a string."""
    names = dictionary.select(F.col("user_index").alias("user_id"), "user_name")
    name = F.coalesce("user_name", F.col("user_id").cast("string"))
    return lookup(df, names, "user_id", "left").withColumn("user_name", name)
