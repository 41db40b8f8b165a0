"""Item-based scoring: the mean of all of a user's ratings, weighted by city-block similarity.

The similarity is positive even without a common rater, so every rating contributes to every item's
score. This base weight depends only on the two items' rater counts. It is summed once per user and
distinct count, and only the excess weight of co-rated pairs is materialized.

Heavy users who rated nearly everything would make all pairs co-rated. Their contribution is also
included in the base weight: each sets a bit in the ``flag`` bitmask of the items they rated.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.operators.catalog import filter_to_catalog
from tastemill.operators.ratings import (
    CELL_KEY,
    FLAG_BITS,
    distinct_items,
    filter_by_users,
    find_heavy_users,
    user_bit,
)
from tastemill.operators.scoring import (
    attach_list_lengths,
    join_cell_terms,
    score_reachable_cells,
    top_n_recommendations,
)
from tastemill.operators.similarity import (
    ITEMS,
    PAIR_KEY,
    city_block,
    co_rating_counts,
    join_pair_terms,
    symmetrize_similarity,
)
from tastemill.operators.terms import Scores, Terms
from tastemill.plans.joins import lookup, tiled_join
from tastemill.plans.scratch import materialize
from tastemill.plans.tasks import register_module_by_value

MIN_RATINGS = 2
BASE_TERMS_PER_BLOCK = 100_000

RATED_COLUMNS = ("item_id", "n_raters", "flag")
TARGET_COLUMNS = ("target_id", "target_raters", "target_flag")


class CityBlockModel:
    """Materialized rater counts and excess weights for scoring ``users`` (all users by default)."""

    def __init__(self, ratings: DataFrame, users: DataFrame | None = None) -> None:
        self.users = users
        self.prolific = find_heavy_users(ratings)
        bit = user_bit(self.prolific[:FLAG_BITS])
        counts = ratings.groupBy("item_id").agg(F.count("*"), F.bit_or(bit))
        self.items = materialize(counts.toDF(*RATED_COLUMNS))
        user_ratings = filter_by_users(ratings, users).select(*CELL_KEY, "rating")
        self.ratings = self._describe(user_ratings, RATED_COLUMNS)

        unflagged = ratings.filter(bit == 0)
        if users is None:
            edges = symmetrize_similarity(co_rating_counts(unflagged))
        else:
            source_ratings = filter_to_catalog(
                unflagged, materialize(distinct_items(user_ratings))
            )
            edges = (
                join_pair_terms(source_ratings, unflagged, ITEMS)
                .filter("id_a <> id_b")
                .groupBy(*PAIR_KEY)
                .count()
            )
        edges = edges.toDF("item_id", "target_id", "n_common")
        excess = (_similarity(F.col("n_common")) - _similarity(0)).alias("weight")
        enriched_edges = self._describe(
            self._describe(edges, RATED_COLUMNS), TARGET_COLUMNS
        )
        self.weights = materialize(
            enriched_edges.select("item_id", *TARGET_COLUMNS, excess)
        )

    def score(self, cells: DataFrame) -> DataFrame:
        """Compute the unrounded ``score`` of distinct unrated cells of known items and users."""
        rating, weight = F.col("rating"), F.col("weight")
        terms = join_cell_terms(cells, self.ratings, self.weights, self.prolific)
        excess = terms.groupBy(*CELL_KEY).agg(
            F.sum(weight * rating).alias("total"),
            F.sum(weight).alias("mass"),
            F.count("*").alias("n_terms"),
        )
        score = (F.col("base_total") + F.col("total")) / (
            F.col("base_mass") + F.col("mass")
        )
        sums = self._base_sums(cells).join(excess, CELL_KEY, "left").fillna(0)
        return sums.select(*CELL_KEY, score.alias("score"), "n_terms")

    def recommend(self, n: int = 10) -> DataFrame:
        """Each user's ``n`` best unrated items among those co-rated with any of their own."""
        ratings, weights = (
            self._link_flagged() if self.prolific else (self.ratings, self.weights)
        )

        def score_with_joins(df: DataFrame) -> DataFrame:
            cell_key = ("user_id", "target_id")
            candidates = (
                tiled_join(df, weights, "item_id", cell_key)
                .select(*cell_key)
                .distinct()
            )
            return self.score(materialize(candidates.toDF(*CELL_KEY)))

        scores = score_reachable_cells(
            attach_list_lengths(ratings, n, self.users),
            weights,
            formula,
            score_with_joins,
        )
        return top_n_recommendations(scores, n)

    def _describe(self, df: DataFrame, columns: tuple[str, str, str]) -> DataFrame:
        return lookup(df, self.items.toDF(*columns), columns[0], demand=columns[1])

    def _base_sums(self, cells: DataFrame) -> DataFrame:
        group_key = ["user_id", *TARGET_COLUMNS[1:]]
        queries = self._describe(
            cells.select(*CELL_KEY).toDF("user_id", "target_id"), TARGET_COLUMNS
        )
        history = self.ratings.groupBy("user_id", *RATED_COLUMNS[1:]).agg(
            F.sum("rating").alias("rating_sum"), F.count("*").alias("n_rated")
        )
        sums = (
            tiled_join(
                queries.select(*group_key).distinct(),
                history,
                "user_id",
                (TARGET_COLUMNS[1], RATED_COLUMNS[1]),
            )
            .groupBy(*group_key)
            .agg(
                F.sum(_similarity(0) * F.col("rating_sum")).alias("base_total"),
                F.sum(_similarity(0) * F.col("n_rated")).alias("base_mass"),
                F.sum("n_rated").alias("n_rated"),
            )
            .filter(F.col("n_rated") >= MIN_RATINGS)
        )
        return lookup(queries, sums, group_key).withColumnRenamed(
            "target_id", "item_id"
        )

    def _link_flagged(self) -> tuple[DataFrame, DataFrame]:
        """Make all items that share a flag bit candidates for any user who rated one of them.

        Those users get a rating for a synthetic item linked to every item with that bit. Its rater
        count is infinite, so its weight is zero.
        """
        ids = self.items.select("item_id")
        n_bits = len(self.prolific[:FLAG_BITS])
        hashes = F.explode(
            F.array(*(F.xxhash64("item_id", F.lit(bit)) for bit in range(n_bits)))
        )
        unused_ids = [
            row[0] for row in ids.select(hashes).subtract(ids).limit(n_bits).collect()
        ]
        synthetic_ids = F.filter(
            F.lit(unused_ids), lambda _, bit: F.bit_get("flag", bit) == 1
        )
        synthetic_id = F.explode(synthetic_ids.cast("array<long>")).alias("item_id")
        zero = F.lit(0.0)
        synthetic_cells = self.ratings.select("user_id", synthetic_id).distinct()
        synthetic_ratings = synthetic_cells.withColumns(
            {"rating": zero, "n_raters": F.lit(float("inf")), "flag": F.lit(0)}
        )
        target_cols = (
            F.col(old).alias(new) for old, new in zip(RATED_COLUMNS, TARGET_COLUMNS)
        )
        synthetic_weights = self.items.select(
            synthetic_id, *target_cols, zero.alias("weight")
        )
        return self.ratings.unionByName(synthetic_ratings), self.weights.unionByName(
            synthetic_weights
        )


def formula(terms: Terms) -> Scores:
    """Compute the NumPy equivalent of ``CityBlockModel.score`` within a scoring task."""
    ratings = terms.ratings
    _, offsets, n_rated = np.unique(
        terms.user_of_rating, return_index=True, return_counts=True
    )
    raters, flags = (
        terms.weights[name][terms.weight_of_cell] for name in TARGET_COLUMNS[1:]
    )
    masks, mask_of_cell = np.unique(flags, return_inverse=True)
    groups, group_of_cell = np.unique(
        raters * len(masks) + mask_of_cell, return_inverse=True
    )

    base_total, base_weight = np.empty((2, len(groups), len(offsets)))
    block_size = max(1, BASE_TERMS_PER_BLOCK // n_rated.sum())
    for start in range(0, len(groups), block_size):
        block = slice(start, start + block_size)
        raters, mask_index = np.divmod(groups[block, None], len(masks))
        n_common_heavy = np.bitwise_count(masks[mask_index] & ratings["flag"])
        base = 1.0 / (1 + raters + ratings["n_raters"] - 2 * n_common_heavy)
        base_total[block] = np.add.reduceat(base * ratings["rating"], offsets, axis=1)
        base_weight[block] = np.add.reduceat(base, offsets, axis=1)

    excess_total, excess_weight = terms.sums()
    cell_index = (group_of_cell, terms.user_of_cell)
    means = (excess_total + base_total[cell_index]) / (
        excess_weight + base_weight[cell_index]
    )
    n_real = np.bincount(terms.user_of_rating, np.isfinite(ratings["n_raters"]))
    return Scores(
        np.where(n_real[terms.user_of_cell] >= MIN_RATINGS, means, np.nan),
        terms.n_terms,
    )


def _similarity(n_common: Column | int) -> Column:
    n_common_heavy = F.bit_count(F.col("flag").bitwiseAND(F.col("target_flag")))
    return city_block(
        F.col("n_raters"), F.col("target_raters"), n_common + n_common_heavy
    )


register_module_by_value(__name__)
