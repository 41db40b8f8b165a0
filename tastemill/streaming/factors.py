"""Incrementally update an ALS factor model from a stream of ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators.als import AlsSettings, FactorModel
from tastemill.operators.least_squares import solve, init_item_factors
from tastemill.operators.ratings import CELL_KEY, dedupe_ratings, filter_valid_ratings
from tastemill.plans.joins import filter_by_keys
from tastemill.plans.scratch import materialize
from tastemill.streaming.base import UpsertJob

PER_BATCH_ALS_SETTINGS = AlsSettings(iterations=3, penalty=0.1)


class FactorUpdates(UpsertJob):
    """Refit each micro-batch's users, and the items they rated, with a few ALS iterations.

    The normal equations are stored per item. Each batch subtracts its users' previous terms and
    adds the updated ones, so an item's vector stays optimal for all its raters even though only
    active users are reprocessed. Duplicate ratings are averaged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: AlsSettings = PER_BATCH_ALS_SETTINGS,
    ) -> None:
        super().__init__(spark, folder)
        self.settings = settings
        factor_schema = "features array<float>, n_ratings long"
        self.ratings = self._table(
            "ratings", "user_id long, item_id long, rating double", CELL_KEY
        )
        self.users = self._table("users", f"user_id long, {factor_schema}", ["user_id"])
        self.items = self._table(
            "items", f"item_id long, {factor_schema}, gram array<double>", ["item_id"]
        )

    def model(self) -> FactorModel:
        """Return the model as of the last completed batch."""
        version = self.items.version()
        return FactorModel(
            self.users.read(version), self.items.read(version).drop("gram")
        )

    def result(self) -> DataFrame:
        return self.model().factors()

    def _changes(self, stream: DataFrame) -> DataFrame:
        return dedupe_ratings(filter_valid_ratings(stream))

    def _commit(self, changes: DataFrame, version: int) -> None:
        self.ratings.commit(changes, version)
        ratings = materialize(
            filter_by_keys(self.ratings.read(version), changes, "user_id")
        )
        user_step, item_step = (
            self.settings.half_step(ratings, id_col) for id_col in CELL_KEY
        )
        items = base_items = materialize(
            self._resting_items(ratings, changes, version - 1)
        )

        def fit_items(users: DataFrame) -> DataFrame:
            equations = _update_normal_equations(
                item_step.equations(users), base_items, +1
            )
            return solve(equations, self.settings.rank, self.settings.penalty)

        for _ in range(1, self.settings.iterations):
            users = materialize(user_step.fit(items))
            items = materialize(fit_items(users).drop("gram"))
        self.users.commit(user_step.fit(items), version)
        self.items.commit(fit_items(self.users.read(version)), version)

    def _resting_items(
        self, ratings: DataFrame, active_users: DataFrame, version: int
    ) -> DataFrame:
        """Return the initial vector and inactive users' terms for each item in ``ratings``."""
        initial_factors = init_item_factors(
            ratings, self.settings.rank, self.settings.seed
        )
        item_state = (
            initial_factors.select("item_id", F.col("features").alias("start"))
            .join(
                filter_by_keys(self.items.read(version), ratings, "item_id"),
                "item_id",
                "left",
            )
            .withColumn("features", F.coalesce("features", "start"))
            .drop("start")
        )
        previous_ratings, users = (
            filter_by_keys(table.read(version), active_users, "user_id")
            for table in (self.ratings, self.users)
        )
        terms = self.settings.half_step(previous_ratings, "item_id").equations(users)
        return _update_normal_equations(item_state, terms, -1)


def _update_normal_equations(
    equations: DataFrame, terms: DataFrame, sign: int
) -> DataFrame:
    """Add ``sign * terms`` to each item's normal equations, leaving unmatched items unchanged."""
    terms = terms.select("item_id", "n_ratings", "gram").toDF(
        "item_id", "n_terms", "terms"
    )
    gram = F.zip_with("gram", "terms", lambda total, term: total + sign * term)
    return (
        equations.join(terms, "item_id", "left")
        .withColumn("gram", F.coalesce(gram, "gram"))
        .withColumn(
            "n_ratings", F.col("n_ratings") + sign * F.coalesce("n_terms", F.lit(0))
        )
        .drop("n_terms", "terms")
    )
