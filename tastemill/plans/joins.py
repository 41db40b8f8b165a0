"""Join strategies that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampType

from tastemill.functions.sampling import hash_bucket, explode_buckets
from tastemill.plans.sizing import (
    fits_broadcast,
    choose_shuffle_partitions,
    repartition_by_key,
    copartition,
)
from tastemill.session import setting

# Split at most this many keys, largest first, to bound the broadcast key list. Any other key
# accounts for less than 1/10,000 of the work and is joined unsplit, so no rows are dropped.
MAX_SPLIT_KEYS = 10_000
ROWS_PER_SALT = 20_000
MAX_FILTER_KEYS = 500
TILE_SIDE = 256
TILE = ("tile_row", "tile_column")
STRIPE = "stripe"

_HASHABLE = (NumericType, StringType, DateType, TimestampType)


def find_hot_keys(rows: DataFrame, key: str, max_rows: int) -> list:
    """Return up to ``MAX_SPLIT_KEYS`` keys with more than ``max_rows`` rows, largest first."""
    key_counts = rows.groupBy(key).count().filter(F.col("count") > max_rows)
    return [
        row[key]
        for row in _top_keys_by_size(key_counts, [key], F.col("count")).collect()
    ]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    demand: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a materialized lookup ``table`` that has one or a few rows per key.

    The table is broadcast if it fits the broadcast threshold. Otherwise both sides are shuffled
    and hot keys are salted: their rows are distributed over several tasks, and the matching table
    rows are replicated to each. ``demand`` names a table column that estimates how many input rows
    match each key. If it is omitted, skewed partitions are left to AQE skew join handling.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    key = [key] if isinstance(key, str) else list(key)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key, how)
    if demand is None:
        # AQE splits a skewed partition only if both sides come directly from a shuffle. An
        # aggregated table would keep its partitioning, so repartition it to force a shuffle.
        return rows.join(
            repartition_by_key(table, F.xxhash64(*key)).hint("merge"), key, how
        )

    hot_keys = compute_salt_counts(table, key, demand, choose_shuffle_partitions(rows))
    n_salts = F.coalesce("n_salts", F.lit(1))
    # Hash the column values to spread rows from the same partition, and the partition id to spread
    # duplicate rows. Both are deterministic across task retries.
    hash_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, _HASHABLE)
    ]
    salt = F.when(
        n_salts > 1, hash_bucket(n_salts, F.spark_partition_id(), *hash_cols)
    ).otherwise(0)
    salted = rows.join(hot_keys, key, "left").select(*rows.columns, salt.alias("salt"))
    replicated = table.join(hot_keys, key, "left").select(
        *table.columns, explode_buckets(n_salts).alias("salt")
    )
    return salted.join(replicated.hint("merge"), [*key, "salt"], how).drop("salt")


def compute_salt_counts(
    table: DataFrame, key: Sequence[str], demand: str, n_partitions: int
) -> DataFrame:
    """Return a broadcast table of the keys with the highest ``demand`` and their ``n_salts``."""
    n_salts = F.least(F.ceil(F.max(demand) / ROWS_PER_SALT), F.lit(4 * n_partitions))
    hot_keys = (
        table.filter(F.col(demand) > ROWS_PER_SALT)
        .groupBy(*key)
        .agg(n_salts.alias("n_salts"))
    )
    return F.broadcast(_top_keys_by_size(hot_keys, key, F.col("n_salts")))


def allow_copartitioned_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily skip the shuffle for inputs co-partitioned on a subset of the join keys.

    Outside this context, Spark reshuffles them on the full join key. The result is the same.
    """
    return setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


def filter_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` appears in ``keys``.

    A small key set is pushed down as an IN filter, which lets Parquet skip pages when the table is
    sorted by the key. Larger sets use a semi join.
    """
    keys = keys.select(key).dropna().distinct()
    key_values = [row[key] for row in keys.limit(MAX_FILTER_KEYS + 1).collect()]
    if len(key_values) <= MAX_FILTER_KEYS:
        return rows.filter(F.col(key).isin(key_values))
    return lookup(rows, keys, key, "left_semi")


def tile_sides(
    left: DataFrame,
    right: DataFrame,
    key: str,
    id_cols: Sequence[str],
    tile_size: int,
    size: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split each key's cross product into tiles of about ``tile_size`` by ``tile_size`` rows.

    ``id_cols`` names the column of each input that identifies a row within a key. Both inputs are
    returned with the ``TILE`` columns; a left and right row of one key share exactly one tile.
    Rows per key are counted first, unless both inputs carry the same count in the ``size`` column.
    """
    left_cols = [name for name in left.columns if name != size]
    right_cols = [name for name in right.columns if name != size]
    if size is None:
        large_keys = F.broadcast(_find_large_keys(left, right, key, tile_size))
        left, right = left.join(large_keys, key, "left"), right.join(
            large_keys, key, "left"
        )
    n_tile_rows, n_tile_columns = (
        F.greatest(F.ceil(F.col(size or count_col) / tile_size), F.lit(1))
        for count_col in ("n_left", "n_right")
    )
    return (
        left.select(
            *left_cols,
            hash_bucket(n_tile_rows, id_cols[0]).alias("tile_row"),
            explode_buckets(n_tile_columns).alias("tile_column"),
        ),
        right.select(
            *right_cols,
            explode_buckets(n_tile_rows).alias("tile_row"),
            hash_bucket(n_tile_columns, id_cols[1]).alias("tile_column"),
        ),
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    id_cols: Sequence[str],
    size: str | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join, splitting large keys into tiles across many tasks.

    Follow it with an aggregation so that each task partially aggregates its matches before the
    shuffle. The inputs must share no columns except ``key`` and ``size``; see ``tile_sides``.
    """
    join_keys = [key, *TILE]
    tiled_dfs = tile_sides(left, right, key, id_cols, TILE_SIDE, size)
    left, right = copartition(tiled_dfs, *join_keys)
    return left.join(right.hint("merge"), join_keys).drop(*TILE)


def tiled_self_join(
    rows: DataFrame, key: str, id_col: str, size: str | None = None
) -> DataFrame:
    """Self-join ``rows`` as in ``tiled_join``, returning each unordered pair once per key.

    Only tiles on or above the diagonal are built. Columns other than ``key`` and ``size`` are
    suffixed with ``_a`` for the row with the lower ``id_col`` and ``_b`` for the higher.
    """
    value_cols = [name for name in rows.columns if name not in (key, size)]
    left, right = (
        rows.withColumnsRenamed({c: f"{c}_{suffix}" for c in value_cols})
        for suffix in "ab"
    )
    id_cols = [f"{id_col}_{suffix}" for suffix in "ab"]
    join_keys = [key, *TILE]
    tiled_dfs = tile_sides(left, right, key, id_cols, TILE_SIDE, size)
    left, right = copartition(
        [df.filter("tile_row <= tile_column") for df in tiled_dfs], *join_keys
    )

    is_ascending = F.col(id_cols[0]) < F.col(id_cols[1])
    is_above_diagonal = F.col("tile_row") < F.col("tile_column")
    ordered_cols = (
        F.when(is_ascending, F.col(f"{c}_{suffix}"))
        .otherwise(F.col(f"{c}_{other}"))
        .alias(f"{c}_{suffix}")
        for suffix, other in ("ab", "ba")
        for c in value_cols
    )
    pairs = left.join(right.hint("merge"), join_keys).filter(
        is_ascending | is_above_diagonal
    )
    return pairs.select(key, *ordered_cols)


def colocated_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    id_cols: Sequence[str],
    keep: Callable[[Column, Column], Column],
    size: str | None = None,
) -> DataFrame:
    """Join as in ``tiled_join``, colocating all matches of each id pair that satisfies ``keep``.

    With high-cardinality ids, a tile's task sees each pair about once, so partial aggregation does
    not help. Instead, each left row is shuffled by its id with its matches as plain arrays, which
    are much smaller than rows of partial sums. Matches of hot ids are salted by ``STRIPE``.
    Grouping by both ids and that column needs no further shuffle. ``key`` is not returned.
    """
    join_keys, (left_id, right_id), n_partitions = (
        [key, *TILE],
        id_cols,
        choose_shuffle_partitions(left, right),
    )
    left_cols, right_cols = (
        [c for c in df.columns if c not in (key, size)] for df in (left, right)
    )
    hot_ids = left.groupBy(left_id).count().filter(F.col("count") > ROWS_PER_SALT)
    hot_ids = _top_keys_by_size(hot_ids, [left_id], F.col("count"))
    hot_ids = hot_ids.select(
        left_id, F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(n_partitions))
    )

    left, right = copartition(
        tile_sides(left, right, key, id_cols, TILE_SIDE, size), *join_keys
    )
    right_by_tile = right.groupBy(*join_keys).agg(
        F.collect_list(F.struct(*right_cols)).alias("partners")
    )
    joined = left.join(right_by_tile.hint("merge"), join_keys)
    joined = joined.join(
        F.broadcast(hot_ids.toDF(left_id, "n_stripes")), left_id, "left"
    )
    is_unsalted = F.isnull("n_stripes")

    def get_stripe(partner: Column) -> Column:
        return hash_bucket(F.col("n_stripes"), partner[right_id])

    def should_include(partner: Column) -> Column:
        return keep(F.col(left_id), partner[right_id]) & (
            is_unsalted | (get_stripe(partner) == F.col(STRIPE))
        )

    stripes = F.array_distinct(F.transform("partners", get_stripe))
    return (
        joined.withColumn(
            STRIPE, F.explode(F.when(is_unsalted, F.lit([0])).otherwise(stripes))
        )
        .withColumn("partners", F.filter("partners", should_include))
        .select(*left_cols, STRIPE, *(f"partners.{name}" for name in right_cols))
        .repartition(n_partitions, left_id, STRIPE)
        .select(*left_cols, STRIPE, F.inline(F.arrays_zip(*right_cols)))
    )


def _find_large_keys(
    left: DataFrame, right: DataFrame, key: str, tile_size: int
) -> DataFrame:
    key_counts = (
        left.select(key, F.lit(True).alias("is_left"))
        .unionByName(right.select(key, F.lit(False).alias("is_left")))
        .groupBy(key)
        .agg(
            F.count_if("is_left").alias("n_left"),
            F.count_if(~F.col("is_left")).alias("n_right"),
        )
    )
    join_cost = (F.col("n_left") + 1.0) * (F.col("n_right") + 1.0)
    return _top_keys_by_size(
        key_counts.filter(F.greatest("n_left", "n_right") > tile_size), [key], join_cost
    )


def _top_keys_by_size(keys: DataFrame, key: Sequence[str], size: Column) -> DataFrame:
    return keys.orderBy(size.desc(), *key).limit(MAX_SPLIT_KEYS)
