"""Base classes for streaming jobs: checkpointing, triggers and exactly-once table writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tastemill.plans.scratch import materialize, scratch_scope
from tastemill.session import setting
from tastemill.sources.keyed_table import KeyedTable

# State is never evicted, so store it on disk in RocksDB unless the session sets another provider.
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder`` and resumes from it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. "1 minute"), or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with setting(
            self.spark,
            STATE_STORE_PROVIDER_KEY,
            self.spark.conf.get(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER),
        ):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the ``result``."""
        self.start(stream_df).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""


class UpsertJob(StreamJob):
    """A job that commits each micro-batch of a stateful stream to keyed tables.

    Batch ``n`` commits version ``n + 1`` of each table, reserving version 0 for the initial state.
    When Spark replays a batch after a restart, tables that already have its version skip it.
    """

    def _table(
        self, name: str, schema: str, key: Sequence[str], additive: bool = False
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key, additive)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )

    def _on_batch(self, changes_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so streaming state is updated only once, however often it is read.
        with scratch_scope(self.spark):
            self._commit(materialize(changes_df, self.spark), batch_id + 1)

    @abstractmethod
    def _changes(self, stream_df: DataFrame) -> DataFrame:
        """Return a stream of new or updated rows."""

    @abstractmethod
    def _commit(self, changes_df: DataFrame, version: int) -> None:
        """Commit the batch's changes to every table as ``version``."""
