"""Score a stream of user-item rating prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators.neighbors import item_neighbors
from tastemill.operators.ratings import CELL_KEY, dedupe_ratings, filter_valid_ratings
from tastemill.operators.serving import serve_ratings
from tastemill.plans.joins import filter_by_keys
from tastemill.streaming.base import UpsertJob


class RequestScorer(UpsertJob):
    """Score each ``request_id`` once, using a precomputed item-based model."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.ratings = self._table(
            "ratings", "user_id long, item_id long, rating double", CELL_KEY
        )
        self.neighbors = self._table(
            "neighbors",
            "id long, neighbor_id long, similarity double",
            ["id", "neighbor_id"],
        )
        self.answers = self._table(
            "answers", "request_id long, rating double, source string", ["request_id"]
        )

    def seed(self, rating_log: DataFrame) -> None:
        """Build the model from a rating log and store it. No-op on a resumed job."""
        self.ratings.commit(dedupe_ratings(filter_valid_ratings(rating_log)), version=0)
        if not self.neighbors.exists():
            self.neighbors.commit(item_neighbors(self.ratings.read()))

    def result(self) -> DataFrame:
        return self.answers.read()

    def _changes(self, stream: DataFrame) -> DataFrame:
        if not self.neighbors.exists():
            raise FileNotFoundError(f"no item model has been stored in {self.folder}")
        return stream.select("request_id", *CELL_KEY).dropDuplicates(["request_id"])

    def _commit(self, changes: DataFrame, version: int) -> None:
        ratings = filter_by_keys(self.ratings.read(), changes, "user_id")
        neighbors = filter_by_keys(
            self.neighbors.read(), changes.selectExpr("item_id AS id"), "id"
        )
        self.answers.commit(serve_ratings(changes, ratings, neighbors), version)
