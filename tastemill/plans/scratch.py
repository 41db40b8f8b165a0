"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are reused or that end an iteration are written as Parquet under
``spark.checkpoint.dir``. This protects them from executor loss, truncates their lineage, and
gives Spark accurate size statistics for choosing a join strategy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tastemill.folders import resolve_hadoop_path
from tastemill.plans.sizing import choose_shuffle_partitions
from tastemill.session import setting

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_application_folders: dict[tuple[str, str], str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, defaulting to one under its warehouse."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        configured_dir
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    )


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory for Spark's built-in iterative algorithms, if it is unset."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_application_folder(spark))


def scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path, deleted when the enclosing scope (or else the application) ends."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, reader_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    The result belongs to ``reader_session``, which defaults to the session of ``df``.
    """
    spark = reader_session or df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_summary(df: DataFrame) -> DataFrame:
    """Materialize a result no larger than its inputs, coalescing it based on the input size.

    A few rows spread over hundreds of small files would look too large to broadcast.
    """
    return materialize(df.coalesce(choose_shuffle_partitions(df)))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and delete its intermediate data.

    Scratch tables are deleted at the end, and shuffle files as soon as each step is written.
    Otherwise, shuffle files would accumulate on disk until garbage collection.
    """
    path = scratch_path(spark)
    with scratch_scope(spark), setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context when it exits.

    Long-running applications should use a scope per unit of work and consume its results inside it.
    """
    scope_dir = scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, hadoop_path = resolve_hadoop_path(spark, scope_dir)
        file_system.delete(hadoop_path, True)


def _application_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        app_dir = f"{checkpoint_dir.rstrip('/')}/tastemill-{uuid4().hex}"
        file_system, hadoop_path = resolve_hadoop_path(spark, app_dir)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        _application_folders[cache_key] = app_dir
    return _application_folders[cache_key]
