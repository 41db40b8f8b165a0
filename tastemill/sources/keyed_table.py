"""Upserts on plain Parquet folders, for incremental batch and streaming jobs."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tastemill.folders import exists, list_directory

DELETED_COLUMN = "is_deleted"
CHANGES_PER_SNAPSHOT = 16

FOLDER_NAME_PATTERN = re.compile(r"(?P<version>\d{12})-(?P<kind>changes|snapshot)-\w+")


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus later changes.

    Each commit writes only its own rows to a new folder, which becomes visible once Spark writes
    the ``_SUCCESS`` marker. Interrupted writes are therefore ignored, and committing a version is
    idempotent. Files are never deleted. Concurrent writers are not supported.

    Committed rows are upserted by key, or delete the key if ``is_deleted`` is true. In an
    ``additive`` table their values are added to the existing values instead.

    Files are sorted by the first key column, so filters on it can skip Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        additive: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.additive = additive
        self._complete: set[str] = set()

    def version(self) -> int:
        """Return the latest committed version, or -1 before the first commit."""
        return max((int(folder["version"]) for folder in self._folders()), default=-1)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() >= 0

    def commit(self, changes_df: DataFrame, version: int | None = None) -> bool:
        """Commit changes (at most one per key) as ``version``, which defaults to the next version.

        Returns False without evaluating ``changes_df`` if the table has reached that version.
        """
        if len(self._live_folders()) > CHANGES_PER_SNAPSHOT:
            self._write(self.read(), self.version(), "snapshot")
        return self._advance(
            changes_df, version, "changes" if self.exists() else "snapshot"
        )

    def replace(self, df: DataFrame, version: int | None = None) -> bool:
        """Overwrite the table with ``df``, using the same versioning rules as ``commit``."""
        return self._advance(df, version, "snapshot")

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at version ``as_of``, which defaults to the latest version."""
        storage_schema = StructType(
            [*self.schema, StructField(DELETED_COLUMN, BooleanType())]
        )
        dfs = [
            self.spark.read.schema(storage_schema).parquet(f"{self.path}/{name}")
            for name in self._live_folders(as_of)
        ]
        if not dfs:
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(1).select(*null_cols).limit(0)
        merged_df = dfs[0] if len(dfs) == 1 else self._merge(dfs[0], dfs[1:])
        return merged_df.filter(~F.col(DELETED_COLUMN)).select(*self.schema.names)

    def keys_of(self, version: int) -> DataFrame:
        """Return the keys written by the commit for ``version``."""
        name = next(
            folder.string
            for folder in self._folders()
            if int(folder["version"]) == version
        )
        return (
            self.spark.read.schema(self.schema)
            .parquet(f"{self.path}/{name}")
            .select(*self.key)
        )

    def superseded_folders(self) -> list[str]:
        """List the folders that neither the current nor the previous version needs."""
        live_names = {*self._live_folders(), *self._live_folders(self.version() - 1)}
        names = (folder.string for folder in self._folders())
        return [f"{self.path}/{name}" for name in names if name not in live_names]

    def _merge(self, snapshot_df: DataFrame, change_dfs: list[DataFrame]) -> DataFrame:
        value_cols = [name for name in self.schema.names if name not in self.key]
        if self.additive:
            union_df = reduce(DataFrame.unionByName, change_dfs, snapshot_df)
            sum_exprs = (F.sum(name).alias(name) for name in value_cols)
            return union_df.groupBy(*self.key).agg(
                *sum_exprs, F.lit(False).alias(DELETED_COLUMN)
            )
        sequenced_dfs = (
            df.withColumn("order", F.lit(i)) for i, df in enumerate(change_dfs)
        )
        union_df = reduce(DataFrame.unionByName, sequenced_dfs)
        latest_exprs = (
            F.max_by(name, "order").alias(name)
            for name in [*value_cols, DELETED_COLUMN]
        )
        latest_df = (
            union_df.groupBy(*self.key).agg(*latest_exprs)
            if len(change_dfs) > 1
            else change_dfs[0]
        )
        return snapshot_df.join(union_df, self.key, "left_anti").unionByName(latest_df)

    def _advance(self, df: DataFrame, version: int | None, kind: str) -> bool:
        current_version = self.version()
        if version is not None and version <= current_version:
            return False
        self._write(df, current_version + 1 if version is None else version, kind)
        return True

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        columns = (F.col(field.name).cast(field.dataType) for field in self.schema)
        is_deleted = (
            F.col(DELETED_COLUMN)
            if DELETED_COLUMN in df.columns
            else F.lit(False).alias(DELETED_COLUMN)
        )
        writer = df.select(*columns, is_deleted).sortWithinPartitions(self.key[0]).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            f"{self.path}/{version:012d}-{kind}-{uuid4().hex}"
        )

    def _folders(self) -> list[re.Match]:
        """List committed folders, oldest first. Within a version, changes precede the snapshot."""
        names = list(
            filter(FOLDER_NAME_PATTERN.fullmatch, list_directory(self.spark, self.path))
        )
        for name in set(names) - self._complete:
            if exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                self._complete.add(name)
        return [
            FOLDER_NAME_PATTERN.fullmatch(name)
            for name in names
            if name in self._complete
        ]

    def _live_folders(self, as_of: int | None = None) -> list[str]:
        """List the latest snapshot folder and later change folders, up to version ``as_of``."""
        live_names: list[str] = []
        for folder in self._folders():
            if as_of is None or int(folder["version"]) <= as_of:
                live_names = (
                    [folder.string]
                    if folder["kind"] == "snapshot"
                    else [*live_names, folder.string]
                )
        return live_names
