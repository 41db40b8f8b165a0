"""Rounding, clamping and weighting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Similarities and scores are rounded to this many decimals before they are compared, so that
# rankings do not depend on the order in which partitions were summed.
RANKING_DECIMALS = 6

# Scales values slightly so that decimal ties round away from zero despite floating-point error.
HALF_UP_FACTOR = 1 + 4e-15


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values. Spark orders NaN above every number."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def rounded(value: Column, decimals: int = RANKING_DECIMALS) -> Column:
    """Round half away from zero, never returning negative zero.

    Uses double arithmetic to avoid the per-row ``BigDecimal`` allocation of the built-in ``round``.
    """
    scale = 10.0**decimals
    return F.rint(value * (scale * HALF_UP_FACTOR)) / scale + 0.0


def to_integer_weight(similarity: Column) -> Column:
    """Scale a rounded similarity to a whole number of millionths so that weights sum exactly."""
    return F.rint(similarity * 10.0**RANKING_DECIMALS)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of a group, or null if the weights sum to zero."""
    return F.try_divide(F.sum(weight * value), F.sum(weight))


def clamp(value: Column, low: float | None, high: float | None) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return (
        F.when(value < F.lit(low), low).when(value > F.lit(high), high).otherwise(value)
    )
