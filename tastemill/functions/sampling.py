"""Deterministic sampling and bucketing based on a hash of the row key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a value in [0, 1) from the first 32 bits of the MD5 of ``seed:salt:key_cols...``.

    The value is stable across task retries and repartitioning, and any tool with MD5 can
    reproduce it.
    """
    digest = F.md5(F.concat_ws(":", F.lit(f"{seed}:{salt}"), *key_cols))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / float(2**32)


def fast_draw(seed: int, *key_cols: Column | str) -> Column:
    """Return a deterministic value in [0, 1) using ``xxhash64``.

    Much cheaper than ``draw``. Use it when other tools do not need to reproduce the value.
    """
    return hash_bucket(2**30, F.lit(seed), *key_cols) / float(2**30)


def hash_bucket(n_buckets: Column | int, *key_cols: Column | str) -> Column:
    """Hash the key to a uniformly distributed bucket ID from 0 to ``n_buckets - 1``."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(n_buckets)).cast("int")


def explode_buckets(n_buckets: Column | int) -> Column:
    """Generate one row for each bucket ID from 0 to ``n_buckets - 1``."""
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets).cast("int") - 1))
