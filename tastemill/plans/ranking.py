"""Per-group ranking and consecutive row numbering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.plans.joins import lookup
from tastemill.plans.scratch import materialize


def top_k(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit both before and after the shuffle, so even a very large group shuffles
    at most ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers from ``start``. ``order_by`` must define a total order."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = sorted_df.withColumn("range_no", F.spark_partition_id())
    return number_blocks(sorted_df, ["range_no"], output_col, start).drop("range_no")


def number_blocks(
    df: DataFrame, block_cols: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers to already ordered rows, such as lines read from files.

    ``block_cols`` identify and order blocks of consecutive rows, each within a single partition.
    Only one summary row per block is collected to the driver to compute the cumulative offsets.
    """
    indexed = materialize(df.withColumn("serial", F.monotonically_increasing_id()))
    block_stats = (
        indexed.groupBy(*block_cols)
        .agg(F.count("*").alias("block_size"), F.max("serial").alias("last_serial"))
        .toArrow()
        .sort_by([(column, "ascending") for column in block_cols])
    )
    block_stats = block_stats.append_column(
        "block_end", pc.cumulative_sum(block_stats["block_size"])
    )
    row_number = (
        F.col("block_end") - (F.col("last_serial") - F.col("serial")) + (start - 1)
    )
    with_offsets = lookup(
        indexed, df.sparkSession.createDataFrame(block_stats), block_cols
    )
    return with_offsets.select(*df.columns, row_number.alias(output_col))
