"""Column expressions for sets and vectors stored as arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def comma_joined(items: Column) -> Column:
    """Join array elements into a comma-separated string, preserving their order."""
    return F.array_join(items.cast("array<string>"), ",")


def slice_after(items: Column, index: Column) -> Column:
    """Return the elements after the zero-based ``index``."""
    return F.slice(items, index + 2, F.size(items))


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two vectors in double precision."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def length(vector: Column) -> Column:
    """Compute the Euclidean (L2) norm of a vector."""
    return F.sqrt(dot(vector, vector))
