import random
from collections import Counter
from itertools import combinations, product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tastemill.plans.components import connected_components
from tastemill.plans.grid import find_missing_cells, find_missing_pairs
from tastemill.plans.joins import filter_by_keys, lookup, tiled_join, tiled_self_join
from tastemill.plans.ranking import number_rows, top_k
from tastemill.plans.scratch import materialize, scratch_scope, get_checkpoint_dir
from tastemill.plans.sizing import choose_shuffle_partitions
from tastemill.session import setting
from tests.support import create_df, get_physical_plan, collect_tuples


def largest_partition_fraction(df):
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id()).collect())
    return max(sizes.values()) / sum(sizes.values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, either_route, how):
    df = create_df(spark, [(1,)] * 60 + [(2,), (3,), (None,)], "key long").repartition(
        6
    )
    lookup_df = create_df(
        spark, [(1, 60, "a"), (1, 60, "b"), (2, 1, "c")], "key long, n long, tag string"
    )
    assert collect_tuples(lookup(df, lookup_df, "key", how, "n")) == collect_tuples(
        df.join(lookup_df, "key", how)
    )


def test_lookup_distributes_duplicate_hot_key_rows_across_partitions(spark, as_if_huge):
    df = spark.range(0, 2_400, numPartitions=24).selectExpr("id div 2400 AS key")
    lookup_df = create_df(spark, [(0, 2_400)], "key long, n long")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        assert largest_partition_fraction(df.join(lookup_df, "key")) == 1
        assert (
            largest_partition_fraction(lookup(df, lookup_df, "key", demand="n")) < 0.6
        )


def test_lookup_distributes_hot_key_from_single_input_partition(spark, as_if_huge):
    df = spark.range(0, 2_400, numPartitions=1).selectExpr("id", "id div 2400 AS key")
    lookup_df = create_df(spark, [(0, 2_400)], "key long, n long")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        assert (
            largest_partition_fraction(lookup(df, lookup_df, "key", demand="n")) < 0.6
        )


def test_filter_by_keys_pushes_down_small_key_sets(spark):
    keys = create_df(spark, [(7,), (None,)], "id long")
    filtered = filter_by_keys(materialize(spark.range(100)), keys, "id")
    assert collect_tuples(filtered) == [(7,)]
    assert "EqualTo(id,7)" in get_physical_plan(filtered)


def test_tiled_self_join_emits_each_pair_once_with_lower_id_first(spark, as_if_huge):
    df = create_df(
        spark, [(0, n, -n) for n in range(40)], "key long, id long, value long"
    )
    expected = [(0, a, -a, b, -b) for a, b in combinations(range(40), 2)]
    assert collect_tuples(tiled_self_join(df, "key", "id")) == expected


def test_find_missing_pairs_emits_each_pair_once(spark, as_if_huge):
    existing = [(0, other_id) for other_id in range(1, 40)] + [(3, 17)]
    pairs = find_missing_pairs(
        spark.range(40), create_df(spark, existing, "id_a long, id_b long")
    )
    assert collect_tuples(pairs) == sorted(
        set(combinations(range(40), 2)) - set(existing)
    )


def test_lookup_without_counts_uses_aqe_skew_join(spark, as_if_huge):
    df = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "id", "if(id % 9 = 0, id, 0) AS key"
    )
    joined = lookup(df, df.groupBy("key").count(), "key")
    with (
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k"),
    ):
        assert len(joined.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined)


def test_tiled_join_matches_standard_join_including_unsplit_keys(spark, as_if_huge):
    left = create_df(
        spark, [(k, a) for k in range(9) for a in range(4 * k)], "key long, a long"
    )
    right = create_df(
        spark, [(k, b) for k in range(9) for b in range(20 - k)], "key long, b long"
    )
    assert collect_tuples(tiled_join(left, right, "key", "ab")) == collect_tuples(
        left.join(right, "key")
    )


def test_tiled_join_distributes_single_key_across_partitions(spark, as_if_huge):
    members = create_df(
        spark, [(0, member, 100) for member in range(100)], "key long, a long, n long"
    )
    pairs = tiled_join(
        members, members.withColumnRenamed("a", "b"), "key", "ab", size="n"
    )
    assert collect_tuples(pairs, "a", "b") == list(product(range(100), repeat=2))
    assert largest_partition_fraction(pairs) < 0.5


def test_shuffle_partitions_scale_from_default_parallelism_to_configured_count(spark):
    with setting(spark, "spark.sql.shuffle.partitions", "500"):
        assert (
            choose_shuffle_partitions(spark.range(10))
            == spark.sparkContext.defaultParallelism
        )
        assert choose_shuffle_partitions(spark.range(10), spark.range(10**12)) == 500


def test_top_k_limits_groups_before_the_shuffle(spark):
    df = spark.range(0, 100, numPartitions=4).withColumn("group", F.col("id") % 2)
    ranked = top_k(df, "group", [F.desc("id")], 2)
    assert collect_tuples(ranked, "group", "rank", "id") == [
        (0, 1, 98),
        (0, 2, 96),
        (1, 1, 99),
        (1, 2, 97),
    ]
    assert "row_number(), 2, Partial" in get_physical_plan(ranked)


@pytest.mark.parametrize("n", [0, 1, 500])
def test_row_numbers_are_contiguous_across_partitions(spark, n):
    values = random.Random(0).sample(range(-1_000, 1_000), n)
    df = create_df(spark, [(value,) for value in values], "value long")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        numbered = number_rows(df, [F.desc("value")], "place", start=7)
    assert collect_tuples(numbered, "place", "value") == list(
        enumerate(sorted(values, reverse=True), 7)
    )


def test_find_missing_cells_returns_complement_of_existing_cells(spark, either_route):
    existing = [(0, column) for column in range(40)] + [(1, 3), (1, 99)]
    rows = spark.range(3).toDF("row")
    columns = spark.range(40).toDF("column")
    cells = find_missing_cells(
        rows, columns, create_df(spark, existing, "row long, column long")
    )
    assert collect_tuples(cells) == sorted(
        set(product(range(3), range(40))) - set(existing)
    )


def test_connected_components_handles_long_chains_stars_and_self_loops(
    spark, either_route
):
    chain = random.Random(0).sample(range(80), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((100, leaf) for leaf in range(80, 100)),
        (101, 101),
    ]
    labels = connected_components(
        spark.range(103), create_df(spark, edges * 2, "id_a long, id_b long")
    )
    assert collect_tuples(labels) == [
        *((node, 0, 80) for node in range(80)),
        *((node, 80, 21) for node in range(80, 101)),
        (101, 101, 1),
        (102, 102, 1),
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_first_input_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_path = get_first_input_path(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_path = get_first_input_path(materialize(spark.range(3)))
        assert scoped_path.exists()
    assert outer_path.exists() and not scoped_path.exists()
    assert outer_path.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)


def test_checkpoint_dir_falls_back_to_warehouse_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:/w/"}
    )
    assert get_checkpoint_dir(session) == "hdfs:/w/_checkpoints"
