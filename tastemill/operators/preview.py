"""Expose tables to SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_preview(df: DataFrame, view_name: str, n: int = 10) -> DataFrame:
    """Register ``df`` as a temporary view and return its first ``n`` rows sorted by all columns."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(
        "SELECT * FROM IDENTIFIER(:view) ORDER BY ALL LIMIT :n",
        args={"view": view_name, "n": n},
    )
