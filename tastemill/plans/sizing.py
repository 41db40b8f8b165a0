"""Partitioning and broadcast decisions based on the on-disk size of a plan's inputs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

# Kept small because the input is compressed and feeds steps with a high row fan-out.
STORED_BYTES_PER_TASK = 2**20


def choose_shuffle_partitions(
    *dfs: DataFrame, bytes_per_task: int = STORED_BYTES_PER_TASK
) -> int:
    """Return the session's shuffle partition count, reduced toward one per core for small inputs."""
    spark = dfs[0].sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(
        sum(map(_estimate_scan_bytes, dfs)) / (n_cores * bytes_per_task)
    )
    return min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        n_cores * max(1, tasks_per_core),
    )


def repartition_by_key(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition ``rows`` by ``keys`` before a step with a high row fan-out.

    AQE sizes partitions by their input, so it would coalesce a small input even when the output
    is large. An explicit partition count prevents this.
    """
    return rows.repartition(choose_shuffle_partitions(rows), *keys)


def copartition(dfs: Sequence[DataFrame], *keys: str) -> list[DataFrame]:
    """Hash-partition the inputs of a join by ``keys`` into the same number of partitions."""
    n_partitions = choose_shuffle_partitions(*dfs)
    return [df.repartition(n_partitions, *keys) for df in dfs]


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table is within the session's broadcast threshold."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def _estimate_scan_bytes(rows: DataFrame) -> int:
    """Estimate the total bytes a plan scans. Spark treats sources of unknown size as very large."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
