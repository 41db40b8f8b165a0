"""Read and write a tokenized corpus as Simple-8b shards, with a manifest recording their order.

A shard is a sequence of little-endian 64-bit integers:

- the magic bytes ``SIMPLE8B``, then the lengths of the five arrays that follow;
- the document ids;
- the token offset of each document, plus the final end offset;
- the word offset of each block, plus the final end offset;
- the packed words;
- the escaped values.

The manifest is a Parquet table of ``file``, ``start`` (the token count of all earlier shards),
``n_tokens`` and ``n_documents``. It is written last, and shards it does not list are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemill.folders import qualify_path, resolve_hadoop_path
from tastemill.llm.documents import Chunk, document_texts, map_texts
from tastemill.llm.ragged import Ragged, bounded_slices
from tastemill.llm.simple8b import Packed, encode
from tastemill.llm.tokenization import (
    ID_TYPE,
    TEXT_BYTES_PER_CALL,
    TextEncoder,
    read_tokenizer,
    count_tokenization_tasks,
)

MAGIC = b"SIMPLE8B"
N_ARRAYS = 5
MANIFEST = "manifest.parquet"
TOKENS_PER_READ = 2**18
SHARDS_PER_READ_TASK = 8

_WRITTEN_SHARD_SCHEMA = (
    "part int, file string, start long, n_tokens long, n_documents long"
)


@dataclass(frozen=True)
class Shard:
    """The contents of one shard file. Training code can read it without Spark."""

    doc_ids: np.ndarray
    doc_offsets: np.ndarray
    tokens: Packed

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        """Parse a shard without decoding tokens. Raises ``ValueError`` if invalid or truncated."""
        values = np.frombuffer(data, "<i8")[1:]
        lengths = values[:N_ARRAYS]
        body = values[N_ARRAYS:]
        if (
            data[: len(MAGIC)] != MAGIC
            or len(lengths) < N_ARRAYS
            or lengths.sum() != len(body)
        ):
            raise ValueError("not a whole Simple-8b shard")
        doc_ids, doc_offsets, block_offsets, words, escapes = np.split(
            body, np.cumsum(lengths)[:-1]
        )
        return cls(
            doc_ids,
            doc_offsets,
            Packed(words.view("<u8"), block_offsets, escapes.view("<u8")),
        )

    def to_bytes(self) -> bytes:
        """Serialize the shard to its on-disk format."""
        arrays = [self.doc_ids, self.doc_offsets]
        arrays += [self.tokens.block_offsets, self.tokens.words, self.tokens.escapes]
        arrays.insert(0, np.array([len(array) for array in arrays]))
        return b"".join(
            [MAGIC, *(array.astype("<u8", copy=False).data for array in arrays)]
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 2**23,
) -> DataFrame:
    """Tokenize documents into a new directory in ``doc_id`` order, and return the manifest.

    Each document ends with ``end_id`` and never spans shards. A shard is closed once it reaches
    ``shard_tokens`` tokens. Tasks write to a temporary file and then rename it, and retries are
    idempotent, so the write tolerates executor loss. ``path`` must be accessible to PyArrow.

    A null or empty text produces only ``end_id``. Rows with a null id are dropped, the rest are
    deduplicated by id, and other columns are ignored. Empty input produces an empty manifest.
    """
    if not 0 <= end_id < 2**32 or shard_tokens < 1:
        raise ValueError(
            "end_id must fit 32 unsigned bits, and shard_tokens be positive"
        )
    spark = docs.sparkSession
    definition = read_tokenizer(tokenizer_path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    file_system.mkdirs(hadoop_path)

    texts = document_texts(docs)
    partitioned = texts.repartitionByRange(count_tokenization_tasks(texts), "doc_id")
    write = partial(
        _write_shards, qualify_path(spark, path), definition, end_id, shard_tokens
    )
    shards = map_texts(
        partitioned.sortWithinPartitions("doc_id"),
        write,
        _WRITTEN_SHARD_SCHEMA,
        TEXT_BYTES_PER_CALL,
    )

    # The global window needs only one row per partition to compute the starting token offsets.
    partition_sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    manifest = shards.join(
        partition_sizes.select("part", offset.alias("before")), "part"
    ).select(
        "file",
        (F.col("before") + F.col("start")).alias("start"),
        "n_tokens",
        "n_documents",
    )
    manifest.write.parquet(f"{path}/{MANIFEST}")
    return spark.read.parquet(f"{path}/{MANIFEST}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read shards into one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` holds its token ids, including
    the end id, as little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(f"{path}/{MANIFEST}").select("file", "start")
    n_tasks = max(
        spark.sparkContext.defaultParallelism, manifest.count() // SHARDS_PER_READ_TASK
    )
    return manifest.repartitionByRange(n_tasks, "start").mapInArrow(
        partial(_read_shards, qualify_path(spark, path)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_shards(
    folder: str,
    definition: str,
    end_id: int,
    shard_tokens: int,
    chunks: Iterator[Chunk],
) -> Iterator[list]:
    file_system, folder = _open_folder(folder)
    task, token_offset = TaskContext.get(), 0
    encoder = TextEncoder(definition)
    encoded = (
        (ids.to_numpy().copy(), encoder.encode(texts, end_id)) for ids, texts in chunks
    )
    for shard_index, batch in enumerate(_group_into_shards(encoded, shard_tokens)):
        doc_ids, tokens = zip(*batch)
        doc_ids = np.concatenate(doc_ids)
        tokens = Ragged.concatenate(tokens)
        name = f"tokens-{task.partitionId():07d}-{shard_index:05d}.s8b"
        temp_path = f"{folder}/.{name}.{task.taskAttemptId()}"
        with file_system.open_output_stream(temp_path) as stream:
            stream.write(
                Shard(doc_ids, tokens.offsets, encode(tokens.values)).to_bytes()
            )
        file_system.move(temp_path, f"{folder}/{name}")
        yield [
            [task.partitionId()],
            [name],
            [token_offset],
            [len(tokens.values)],
            [len(doc_ids)],
        ]
        token_offset += len(tokens.values)


def _group_into_shards(
    encoded: Iterator[tuple[np.ndarray, Ragged]], shard_tokens: int
) -> Iterator[list]:
    """Group documents into shards, each ending with the document that reaches ``shard_tokens``."""
    batch, remaining = [], shard_tokens
    for doc_ids, tokens in encoded:
        start = 0
        while start < len(tokens):
            end = min(
                np.searchsorted(tokens.offsets, tokens.offsets[start] + remaining),
                len(tokens),
            )
            batch.append((doc_ids[start:end], tokens.rows(slice(start, end))))
            remaining -= tokens.offsets[end] - tokens.offsets[start]
            start = end
            if remaining <= 0:
                yield batch
                batch, remaining = [], shard_tokens
    if batch:
        yield batch


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = _open_folder(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with file_system.open_input_file(f"{folder}/{entry['file']}") as file:
            shard = Shard.from_bytes(file.read())
        for doc_slice in bounded_slices(shard.doc_offsets, TOKENS_PER_READ):
            offsets = shard.doc_offsets[doc_slice.start : doc_slice.stop + 1]
            tokens = Ragged(
                shard.tokens.decode(offsets[0], offsets[-1]), offsets - offsets[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids[doc_slice],
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": tokens.sizes,
                    "ids": tokens.to_binary(ID_TYPE),
                }
            )


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(path).scheme == "file":
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
