"""Maintain a preference store from a stream of numbered preference lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators.ratings import CELL_KEY
from tastemill.sources.keyed_table import DELETED_COLUMN
from tastemill.sources.readers import get_latest_changes
from tastemill.streaming.base import UpsertJob


class PreferenceUpdates(UpsertJob):
    """Apply upserts and deletes in ``line_no`` order, regardless of arrival order.

    The streaming state retains tombstones, so a late-arriving line cannot undo a delete.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "user_id long, item_id long, rating double, line_no long"
        self.store = self._table("store", schema, CELL_KEY)

    def seed(self, preferences: DataFrame) -> None:
        """Load initial ``preferences``, which any streamed line overrides. No-op on a resumed job."""
        self.store.commit(preferences.withColumn("line_no", F.lit(None)), version=0)

    def result(self) -> DataFrame:
        return self.store.read()

    def _changes(self, stream: DataFrame) -> DataFrame:
        line_no = F.coalesce(
            "line_no", F.raise_error("preference lines need a line_no")
        )
        return get_latest_changes(stream.withColumn("line_no", line_no))

    def _commit(self, changes: DataFrame, version: int) -> None:
        self.store.commit(
            changes.withColumn(DELETED_COLUMN, F.isnull("rating")), version
        )
