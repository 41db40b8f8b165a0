"""Ingest rating files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tastemill.sources.formats import parse_ratings
from tastemill.sources.lines import is_well_formed
from tastemill.streaming.base import StreamJob

RATING_COLUMNS = ("user_id", "item_id", "rating", "rated_at")
INGESTED_SCHEMA = (
    "file_name string, line_no long, status string, line string, "
    "user_id long, item_id long, rating double, rated_at timestamp, destination string"
)


class RatingIngest(StreamJob):
    """Append valid lines to a ratings table and quarantine malformed ones with their raw text.

    Both outputs are partitions of one Parquet sink. Each line is parsed once, and Spark's sink log
    commits both partitions of a batch atomically.
    """

    def result(self) -> DataFrame:
        """Return all lines ingested so far, with their ``status``."""
        return self.spark.read.schema(INGESTED_SCHEMA).parquet(f"{self.folder}/lines")

    def ratings(self) -> DataFrame:
        """Return the typed ratings parsed from valid lines."""
        valid_df = self.result().filter(F.col("destination") == "ratings")
        return valid_df.select("file_name", "line_no", *RATING_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the malformed lines, with the rejection reason in ``status``."""
        malformed_df = self.result().filter(F.col("destination") == "quarantine")
        return malformed_df.select("file_name", "line_no", "line", "status")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        is_valid = is_well_formed()
        routed_df = parse_ratings(stream).withColumns(
            {
                **{name: F.when(is_valid, F.col(name)) for name in RATING_COLUMNS},
                "line": F.when(~is_valid, F.col("line")),
                "destination": F.when(is_valid, "ratings").otherwise("quarantine"),
            }
        )
        writer = routed_df.writeStream.format("parquet").partitionBy("destination")
        return writer.option("path", f"{self.folder}/lines")
