"""Parsers for line-based text formats.

Each parser takes a batch or streaming DataFrame with a ``line`` column and adds typed columns.
Parsers that validate their input also add ``status``: ``ok``, or the first validation error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.fields import as_finite, as_integer, leading_text, trim_field
from tastemill.sources.lines import STATUS_OK

MAX_EPOCH_SECONDS = 9_999_999_999


def parse_baskets(lines_df: DataFrame) -> DataFrame:
    """Parse ``A,B,C`` into ``items``: distinct, non-empty, untrimmed fields in ascending order."""
    fields = F.array_remove(F.split("line", ","), "")
    return lines_df.withColumn("items", F.sort_array(F.array_distinct(fields)))


def parse_ratings(lines_df: DataFrame) -> DataFrame:
    """Parse ``user,item,rating[,epoch seconds]``. Missing or invalid times are null, not errors."""
    parsed_df = _split_fields(
        lines_df,
        ",",
        user_id=as_integer(_field(0)),
        item_id=as_integer(_field(1)),
        rating=as_finite(_field(2)),
        seconds=as_integer(_field(3)),
    )
    is_valid_timestamp = F.col("seconds").between(0, MAX_EPOCH_SECONDS)
    return parsed_df.withColumns(
        {
            "rated_at": F.when(is_valid_timestamp, F.timestamp_seconds("seconds")),
            "status": _rating_status(F.isnull("user_id"), F.isnull("rating")),
        }
    ).drop("seconds", "n_fields")


def parse_named_ratings(lines_df: DataFrame) -> DataFrame:
    """Parse ``name,item,rating``. The name is trimmed and must not be empty."""
    parsed_df = _split_fields(
        lines_df,
        ",",
        user_name=trim_field(_field(0)),
        item_id=as_integer(_field(1)),
        rating=as_finite(_field(2)),
    )
    status = _rating_status(F.col("user_name") == "", F.isnull("rating"))
    return parsed_df.withColumn("status", status).drop("n_fields")


def parse_preferences(lines_df: DataFrame) -> DataFrame:
    """Parse comma- or tab-delimited ``user,item,rating``. An empty rating (a delete) is null."""
    parsed_df = _split_fields(
        lines_df,
        "[,\t]",
        user_id=as_integer(_field(0)),
        item_id=as_integer(_field(1)),
        rating=as_finite(_field(2)),
        has_rating=trim_field(_field(2)) != "",
    )
    status = _rating_status(
        F.isnull("user_id"), F.isnull("rating") & F.col("has_rating")
    )
    return parsed_df.withColumn("status", status).drop("has_rating", "n_fields")


def parse_catalog(lines_df: DataFrame) -> DataFrame:
    """Parse ``item,title[,...]``. The title may be double-quoted."""
    text_after_id = F.substr("line", F.instr("line", ",") + 1)
    parsed_df = _split_fields(
        lines_df, ",", item_id=as_integer(_field(0)), title=leading_text(text_after_id)
    )
    status = F.when(F.col("n_fields") < 2, "short").when(
        F.isnull("item_id"), "bad_movie"
    )
    return parsed_df.withColumn("status", status.otherwise(STATUS_OK)).drop("n_fields")


def parse_similarity(lines_df: DataFrame) -> DataFrame:
    """Parse ``a,b,similarity``. An empty similarity is undefined and becomes null."""
    return _split_fields(
        lines_df,
        ",",
        id_a=as_integer(_field(0)),
        id_b=as_integer(_field(1)),
        similarity=as_finite(_field(2)),
    ).drop("n_fields")


def _field(index: int) -> Column:
    return F.get("fields", index)


def _split_fields(lines_df: DataFrame, separator: str, **exprs: Column) -> DataFrame:
    """Split each line and add ``n_fields`` plus a column for each named expression in ``exprs``.

    The expressions are wrapped in a single-row generator. Catalyst does not push predicates
    through it, so each line is parsed once rather than again for every downstream filter.
    """
    exprs = {**exprs, "n_fields": F.size("fields")}
    record = F.struct(*(expr.alias(name) for name, expr in exprs.items()))
    split_df = lines_df.withColumn("fields", F.split("line", separator, len(exprs)))
    return split_df.select(*lines_df.columns, F.inline(F.array(record)))


def _rating_status(is_invalid_user: Column, is_invalid_rating: Column) -> Column:
    return (
        F.when(F.col("n_fields") < 3, "short")
        .when(is_invalid_user, "bad_user")
        .when(F.isnull("item_id"), "bad_movie")
        .when(is_invalid_rating, "bad_rating")
        .otherwise(STATUS_OK)
    )
