"""Partition users and items into balanced blocks that keep many ratings block-local.

Training replicates a vector to every block that holds one of its ratings. Users with the same
max-hash of their items seed a community (the ``circle`` column). Label propagation then assigns
each item to the most common community of its raters, and each user to that of their items. Small
communities are colocated and large ones are split. If the ratings have no community structure, the
assignment is effectively random.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.sampling import hash_bucket
from tastemill.operators.ratings import CELL_KEY
from tastemill.plans.joins import find_hot_keys, lookup
from tastemill.plans.scratch import materialize

# With fewer ratings, community detection costs more time than it saves in shuffle traffic.
MIN_RATINGS = 500_000
# Blocks are roughly balanced if each contains at least this many groups of ids.
GROUPS_PER_BLOCK = 16
COMMUNITY_BITS = 30


def assign_blocks(ratings: DataFrame, n_ratings: float, n_blocks: int) -> DataFrame:
    """Return ``side`` ("user" or "item"), ``id``, ``n_ratings`` and ``block`` for every id."""
    cells = ratings.select(*CELL_KEY)
    # Exclude hot items as seeds, since they would put unrelated users in the same community.
    hot_items = find_hot_keys(
        cells, "item_id", int(n_ratings / (GROUPS_PER_BLOCK * n_blocks))
    )
    item_hash = F.when(
        ~F.col("item_id").isin(hot_items), hash_bucket(2**COMMUNITY_BITS, "item_id")
    )
    seed_label = F.coalesce(F.max(item_hash), hash_bucket(2**COMMUNITY_BITS, "user_id"))
    users = cells.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"), seed_label.alias("circle")
    )
    items = _propagate_labels(cells, materialize(users), "user_id", "item_id")
    users = _propagate_labels(cells, items, "item_id", "user_id")

    users, items = (
        ids.selectExpr(
            f"'{side}' AS side", f"bigint({side}_id) AS id", "n_ratings", "circle"
        )
        for side, ids in (("user", users), ("item", items))
    )
    ids, community_key = users.union(items), ["side", "circle"]
    n_groups = F.ceil(F.sum("n_ratings") * (GROUPS_PER_BLOCK * n_blocks / n_ratings))
    large_communities = (
        ids.groupBy(*community_key)
        .agg(n_groups.alias("n_groups"))
        .filter("n_groups > 1")
    )
    block = hash_bucket(
        n_blocks, "circle", hash_bucket(F.coalesce("n_groups", F.lit(1)), "id")
    )
    ids = ids.join(F.broadcast(large_communities), community_key, "left")
    return ids.select("side", "id", "n_ratings", block.alias("block"))


def _propagate_labels(
    cells: DataFrame, labels: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    votes = (
        lookup(cells, labels, src_col, demand="n_ratings")
        .groupBy(dst_col, "circle")
        .count()
    )
    top_label = F.max_by(
        "circle", F.shiftleft("count", COMMUNITY_BITS) + F.col("circle")
    )
    n_ratings = F.sum("count").alias("n_ratings")
    return materialize(votes.groupBy(dst_col).agg(n_ratings, top_label.alias("circle")))
