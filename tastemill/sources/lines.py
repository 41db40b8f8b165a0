"""Read raw lines from text files or Parquet line tables, and report malformed lines."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tastemill.plans.ranking import number_blocks

LINE_TABLE_SCHEMA = "line_no long, file_name string, line string"
STATUS_OK = "ok"

log = logging.getLogger(__name__)


class MalformedLinesError(ValueError):
    """Raised when a strict read encounters lines that cannot be parsed."""


def read_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read ``file_name``, ``line_no`` and ``line`` from a UTF-8 file, a folder or a line table.

    Text lines are numbered from 1 across all files in name order. This requires one scratch copy
    of the data; ``numbered=False`` skips the copy and leaves ``line_no`` null.
    """
    lines_df = scan_lines(spark.read, path, is_line_table(path))
    if numbered and not is_line_table(path):
        lines_df = number_blocks(
            lines_df.drop("line_no"), ["file_name", "offset"], "line_no"
        )
    return lines_df.select("file_name", "line_no", "line")


def is_line_table(path: str) -> bool:
    """Return whether ``path`` is a ``.parquet`` table of ``line_no`` and ``line``, not text."""
    return path.rstrip("/").endswith(".parquet")


def scan_lines(
    reader: DataFrameReader | DataStreamReader, path: str, is_table: bool
) -> DataFrame:
    """Scan lines with their file name, file block ``offset`` and any stored ``line_no``."""
    source_file = F.col("_metadata.file_path")
    offset = F.col("_metadata.file_block_start").alias("offset")
    if is_table:
        file_name = F.coalesce("file_name", source_file).alias("file_name")
        return (
            reader.schema(LINE_TABLE_SCHEMA)
            .parquet(path)
            .select(file_name, offset, "line_no", "line")
        )
    return reader.text(path).select(
        source_file.alias("file_name"),
        offset,
        F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line"),
    )


def is_well_formed() -> Column:
    """Return a predicate that matches successfully parsed lines."""
    return F.col("status") == STATUS_OK


def get_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the location, raw text and error status of each malformed line."""
    return parsed_df.filter(~is_well_formed()).select(
        "file_name", "line_no", "line", "status"
    )


def report_malformed(parsed_df: DataFrame, strict: bool = False) -> DataFrame:
    """Log a summary of the malformed lines and return them; if ``strict``, raise instead."""
    malformed_df = get_malformed_lines(parsed_df)
    first_error_expr = F.min(F.struct("line_no", "file_name", "status"))
    n_malformed, first_error = malformed_df.agg(F.count("*"), first_error_expr).first()
    if n_malformed:
        summary = (
            f"{n_malformed} malformed line(s); the first is line {first_error.line_no} of the input,"
            f" in {first_error.file_name} ({first_error.status})"
        )
        if strict:
            raise MalformedLinesError(summary)
        log.warning(summary)
    return malformed_df
