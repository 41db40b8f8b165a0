"""Expressions that parse text fields into typed values, returning null for invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemill.functions.numeric import finite_or_null

# Validate fields before casting, because Spark also accepts values like "1d", "0x1p3" and "NaN".
INTEGER_PATTERN = r"^[ \t]*+[+-]?[0-9]++[ \t]*+\z"
DECIMAL_PATTERN = (
    r"^[ \t]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t]*+\z"
)
QUOTED_PATTERN = r'^"((?:[^"]++|"")*+)'


def trim_field(field: Column) -> Column:
    """Trim leading and trailing spaces and tabs."""
    return F.btrim(field, F.lit(" \t"))


def as_integer(field: Column) -> Column:
    """Parse a 64-bit integer from an optional sign followed by ASCII digits."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("long"))


def as_finite(field: Column) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    return F.when(
        field.rlike(DECIMAL_PATTERN), finite_or_null(field.try_cast("double"))
    )


def leading_text(text: Column) -> Column:
    """Return the first comma-separated field of ``text``, unquoted and trimmed.

    A field that starts with a double quote extends to the closing quote or the end of the text.
    It may contain commas, and a doubled quote is unescaped to one literal quote.
    """
    unquoted = F.replace(
        F.regexp_extract(text, QUOTED_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    plain = F.substring_index(text, ",", 1)
    return trim_field(F.when(text.startswith('"'), unquoted).otherwise(plain))
