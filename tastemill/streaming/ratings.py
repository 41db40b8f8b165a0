"""Maintain tables from a stream of ``user_id``, ``item_id``, ``rating`` and ``rated_at``.

Late-arriving ratings must always be counted, so these jobs set no watermark and never evict state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.dates import week_start
from tastemill.functions.pairs import ordered_pair
from tastemill.operators.ratings import (
    CELL_KEY,
    ranking_order,
    latest_ratings,
    filter_valid_ratings,
)
from tastemill.operators.similarity import (
    ITEMS,
    PAIR_KEY,
    add_city_block_similarity,
    join_pair_terms,
)
from tastemill.plans.joins import filter_by_keys
from tastemill.plans.ranking import top_k
from tastemill.streaming.base import UpsertJob


class UserMeans(UpsertJob):
    """Maintain ``n_ratings``, ``user_mean`` and ``last_rated_at`` per user, counting duplicates."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "user_id long, n_ratings long, user_mean double, last_rated_at timestamp"
        )
        self.means = self._table("means", schema, ["user_id"])

    def result(self) -> DataFrame:
        return self.means.read()

    def _changes(self, stream: DataFrame) -> DataFrame:
        return (
            filter_valid_ratings(stream)
            .groupBy("user_id")
            .agg(
                F.count("*").alias("n_ratings"),
                F.avg("rating").alias("user_mean"),
                F.max("rated_at").alias("last_rated_at"),
            )
        )

    def _commit(self, changes: DataFrame, version: int) -> None:
        self.means.commit(changes, version)


class LatestRatings(UpsertJob):
    """Maintain the latest rating for each user and item, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "user_id long, item_id long, rating double, rated_at timestamp"
        self.current = self._table("current", schema, CELL_KEY)

    def result(self) -> DataFrame:
        return self.current.read()

    def _changes(self, stream: DataFrame) -> DataFrame:
        return latest_ratings(filter_valid_ratings(stream))

    def _commit(self, changes: DataFrame, version: int) -> None:
        self.current.commit(changes, version)


class WeeklyChart(UpsertJob):
    """Rank the top ``n`` items by distinct raters per UTC week. Late rows update past weeks."""

    def __init__(self, spark: SparkSession, folder: str, n: int = 10) -> None:
        super().__init__(spark, folder)
        self.n = n
        schema = "week_start date, item_id long, n_raters long, mean_rating double"
        self.totals = self._table("totals", schema, ["week_start", "item_id"])
        self.chart = self._table("chart", f"{schema}, rank int", ["week_start", "rank"])

    def result(self) -> DataFrame:
        return self.chart.read()

    def _changes(self, stream: DataFrame) -> DataFrame:
        # Streaming does not support distinct counts, so emit an extra marker row (null rating and
        # timestamp) for each input row. Deduplication keeps one marker per week, item and user.
        rating_struct = F.struct("rating", "rated_at")
        return (
            filter_valid_ratings(stream)
            .filter(F.isnotnull("rated_at"))
            .select(
                week_start(F.col("rated_at")).alias("week_start"),
                *CELL_KEY,
                F.inline(F.array(rating_struct, F.lit(None))),
            )
            .dropDuplicates()
            .groupBy("week_start", "item_id")
            .agg(
                F.count_if(F.isnull("rating")).alias("n_raters"),
                F.avg("rating").alias("mean_rating"),
            )
        )

    def _commit(self, changes: DataFrame, version: int) -> None:
        self.totals.commit(changes, version)
        weekly_totals = filter_by_keys(self.totals.read(), changes, "week_start")
        self.chart.commit(
            top_k(weekly_totals, "week_start", ranking_order("n_raters"), self.n),
            version,
        )


class ItemSimilarity(UpsertJob):
    """Maintain co-rating counts and city-block similarity for every co-rated item pair.

    Each batch joins only its new user-item rows, with each other and with those users' history.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.rated = self._table("rated", "user_id long, item_id long", CELL_KEY)
        self.items = self._table(
            "items", "item_id long, n_raters long", ["item_id"], additive=True
        )
        self.pairs = self._table(
            "pairs", "id_a long, id_b long, n_common long", PAIR_KEY, additive=True
        )

    def result(self) -> DataFrame:
        similarity = add_city_block_similarity(self.pairs.read(), self.items.read())
        return similarity.select(*PAIR_KEY, "n_common", "similarity")

    def _changes(self, stream: DataFrame) -> DataFrame:
        return filter_valid_ratings(stream).select(*CELL_KEY).dropDuplicates()

    def _commit(self, changes: DataFrame, version: int) -> None:
        previous_ratings = filter_by_keys(
            self.rated.read(version - 1), changes, "user_id"
        )
        new_ratings = changes.withColumn("is_earlier", F.lit(False))
        all_ratings = new_ratings.unionByName(
            previous_ratings.withColumn("is_earlier", F.lit(True))
        )
        pair_increments = (
            join_pair_terms(new_ratings, all_ratings, ITEMS, is_earlier="is_earlier")
            .filter("is_earlier_b OR id_a < id_b")
            .groupBy(*ordered_pair(*PAIR_KEY))
            .agg(F.count("*").alias("n_common"))
        )
        self.pairs.commit(pair_increments, version)
        self.items.commit(
            changes.groupBy("item_id").agg(F.count("*").alias("n_raters")), version
        )
        self.rated.commit(changes, version)
