"""Find the missing cells of a sparse matrix, for results that are inherently dense."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.pairs import ordered_pair
from tastemill.functions.sampling import hash_bucket, explode_buckets
from tastemill.plans.sizing import choose_shuffle_partitions, copartition

COLUMNS_PER_STRIP = 1024


def find_missing_cells(
    rows: DataFrame, columns: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return every (row id, column id) combination that is not in ``existing``.

    ``rows`` and ``columns`` each have one column of distinct ids, named as in ``existing``. The
    column ids are hashed into buckets (strips) of bounded size, and each row's existing cells
    are subtracted from each strip. Only sparse data is shuffled; the dense result is generated
    in the final stage, evenly distributed across partitions.
    """
    return _find_missing_cells(rows, columns, existing, upper_half=False).drop(
        "is_own_strip"
    )


def find_missing_pairs(ids: DataFrame, existing: DataFrame) -> DataFrame:
    """Return every pair of the distinct ``ids`` that is not in ``existing``, with ``id_a < id_b``.

    Each id is joined only to its own strip and later strips, so each pair is generated once.
    """
    symmetric_pairs = existing.select("id_a", "id_b").union(
        existing.select("id_b", "id_a")
    )
    cells = _find_missing_cells(
        ids.toDF("id_a"), ids.toDF("id_b"), symmetric_pairs, upper_half=True
    )
    return cells.filter("id_a < id_b OR NOT is_own_strip").select(
        *ordered_pair("id_a", "id_b")
    )


def _find_missing_cells(
    rows: DataFrame, columns: DataFrame, existing: DataFrame, upper_half: bool
) -> DataFrame:
    (row_key,), (column_key,) = rows.columns, columns.columns
    n_strips = max(1, math.ceil(columns.count() / COLUMNS_PER_STRIP))
    n_salts = math.ceil(
        8 * choose_shuffle_partitions(rows, columns, existing) / n_strips
    )
    strip = hash_bucket(n_strips, column_key).alias("strip")

    strips = (
        columns.groupBy(strip)
        .agg(F.collect_list(column_key).alias("in_strip"))
        .withColumn("lane", explode_buckets(n_salts))
    )
    existing_by_strip = (
        rows.withColumn("strip", explode_buckets(n_strips))
        .unionByName(
            existing.select(row_key, strip, column_key), allowMissingColumns=True
        )
        .filter(F.col("strip") >= (hash_bucket(n_strips, row_key) if upper_half else 0))
        .groupBy(row_key, "strip")
        .agg(F.collect_list(column_key).alias("taken"))
        .withColumn("lane", hash_bucket(n_salts, row_key))
    )
    join_keys = ["strip", "lane"]
    existing_by_strip, strips = copartition((existing_by_strip, strips), *join_keys)
    missing_id = F.explode(F.array_except("in_strip", "taken")).alias(column_key)
    is_own_strip = (F.col("strip") == hash_bucket(n_strips, row_key)).alias(
        "is_own_strip"
    )
    return existing_by_strip.join(strips.hint("merge"), join_keys).select(
        row_key, missing_id, is_own_strip
    )
