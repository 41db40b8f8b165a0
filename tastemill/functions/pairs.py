"""Column expressions for unordered ID pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered_pair(left: str, right: str) -> list[Column]:
    """Return the lower of two ID columns as ``id_a`` and the higher as ``id_b``."""
    return [F.least(left, right).alias("id_a"), F.greatest(left, right).alias("id_b")]
