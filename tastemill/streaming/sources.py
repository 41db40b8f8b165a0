"""File sources for Structured Streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tastemill.folders import is_file
from tastemill.sources.lines import is_line_table, scan_lines
from tastemill.sources.tables import rename_movie_to_item

# Cap the micro-batch size so that little work is lost if a query stops while processing a backlog.
MAX_BYTES_PER_BATCH = 64 * 2**30


def stream_table(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at ``path`` with a fixed schema."""
    return rename_movie_to_item(
        _build_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(_resolve_source_path(spark, path))
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines arriving at ``path``. Line tables supply ``line_no``; text files do not."""
    lines = scan_lines(
        _build_stream_reader(spark, files_per_batch),
        _resolve_source_path(spark, path),
        is_line_table(path),
    )
    return lines.select("file_name", "line_no", "line")


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)


def _resolve_source_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, as the file source only accepts directories and globs."""
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}{{{name}}}" if is_file(spark, path) else path
