"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tastemill.queries import (
    baskets,
    evaluation,
    factors,
    loading,
    ratings,
    recommendations,
    similarity,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    loading,
    ratings,
    similarity,
    recommendations,
    baskets,
    evaluation,
    factors,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions of the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def find_query(name: str) -> Query:
    """Return the query with the given name, or raise ``ValueError`` if it does not exist."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name]
