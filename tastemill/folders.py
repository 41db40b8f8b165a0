"""File and directory utilities for any file system accessible to the Spark session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

COPY_BUFFER_BYTES = 2**20


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority so it resolves identically on every node."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def validate_output_path(spark: SparkSession, source: str, output: str) -> None:
    """Raise ``ValueError`` if the output directory equals or contains the input path."""
    source_path, output_path = (
        qualify_path(spark, path).rstrip("/") for path in (source, output)
    )
    if f"{source_path}/".startswith(f"{output_path}/"):
        raise ValueError(f"the output folder {output} holds the input {source}")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces the directory at ``path`` when the block succeeds.

    Readers see the old contents until the swap. The old directory is kept as a hidden sibling
    backup, ``_NAME.replaced-ID``, so a mistyped path does not cause data loss. Raises
    ``FileExistsError`` if ``path`` is a file.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, qualify_path(spark, path))
    if file_system.isFile(hadoop_path):
        raise FileExistsError(f"{path} is a file, not a folder")
    prefix = f"{hadoop_path.getParent()}/_{hadoop_path.getName()}"
    run_id = uuid4().hex
    staging, backup = (
        resolve_hadoop_path(spark, f"{prefix}.{state}-{run_id}")[1]
        for state in ("new", "replaced")
    )
    yield staging.toString()
    moves = [(hadoop_path, backup)] if file_system.exists(hadoop_path) else []
    for source, target in [*moves, (staging, hadoop_path)]:
        if not file_system.rename(source, target):
            raise OSError(f"could not move {source} to {target}")


def merge_part_files(spark: SparkSession, source_dir: str, output_file: str) -> None:
    """Concatenate a directory's part files, in name order, by streaming them into a new file."""
    copy_bytes = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
    file_system, hadoop_path = resolve_hadoop_path(spark, output_file)
    with closing(file_system.create(hadoop_path, False)) as output_stream:
        for name in list_directory(spark, source_dir):
            if name.startswith("part-"):
                source_fs, part_path = resolve_hadoop_path(
                    spark, f"{source_dir}/{name}"
                )
                with closing(source_fs.open(part_path)) as input_stream:
                    copy_bytes(input_stream, output_stream, COPY_BUFFER_BYTES, False)
