"""Helpers for building test inputs and collecting results."""

from __future__ import annotations

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RATINGS_SCHEMA = "user_id long, item_id long, rating double"


def create_df(spark, rows, schema=RATINGS_SCHEMA):
    """Create a small DataFrame from tuples and a DDL schema."""
    schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_dict(df, value_col, *key_cols):
    """Collect a dict mapping ``key_cols`` to ``value_col``, asserting that keys are unique."""
    rows = df.select(*key_cols, value_col).collect()
    result = {(row[:-1] if len(key_cols) > 1 else row[0]): row[-1] for row in rows}
    assert len(result) == len(rows)
    return result


def collect_vectors(df, key_col):
    """Collect the ``features`` column as NumPy arrays keyed by ``key_col``."""
    return {
        id_: np.array(values)
        for id_, values in collect_dict(df, "features", key_col).items()
    }


def collect_rankings(df, key_col, value_col):
    """Collect each key's values in rank order, asserting that ranks are consecutive from 1."""
    rankings = defaultdict(list)
    for key, rank, value in collect_tuples(df, key_col, "rank", value_col):
        rankings[key].append(value)
        assert rank == len(rankings[key])
    return dict(rankings)


def make_low_rank_ratings(n_users, n_items, density, noise=0.1, seed=0):
    """Sample ratings from a noisy rank-3 matrix, with ids outside the 32-bit range."""
    rng = np.random.default_rng(seed)
    user_factors = rng.normal(size=(n_users, 2))
    item_factors = rng.normal(size=(n_items, 2))
    matrix = (
        3
        + 0.7 * user_factors @ item_factors.T
        + rng.normal(scale=noise, size=(n_users, n_items))
    )
    observed = np.argwhere(rng.random(matrix.shape) < density).tolist()
    return [
        (2**40 + user, -(2**35) + item, matrix[user, item].item())
        for user, item in observed
    ]


def random_baskets(n_baskets, n_products=14, seed=0):
    """Generate baskets of up to 8 products with skewed popularity; some are empty or duplicates."""
    rng = random.Random(seed)
    products = [f"p{index:02d}" for index in range(n_products)]
    weights = [1 / (rank + 1) for rank in range(n_products)]
    sizes = (rng.randrange(9) for _ in range(n_baskets))
    return [sorted(set(rng.choices(products, weights, k=size))) for size in sizes]


def write_lines(path: Path, lines) -> str:
    """Write lines to a text file, creating parent directories as needed, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(output_dir) -> list[str]:
    """Read the lines of all part files in a directory, in filename order."""
    files = sorted(Path(output_dir).glob("part-*"))
    return [
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    ]


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
