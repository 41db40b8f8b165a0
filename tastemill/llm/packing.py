"""Pack tokenized documents into training sequences with little padding."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.sampling import hash_bucket
from tastemill.llm.documents import Chunk, document_texts, map_texts
from tastemill.llm.packing_plan import PackingPattern, plan_packing
from tastemill.llm.ragged import Ragged, ranges
from tastemill.llm.tokenization import (
    ID_TYPE,
    TEXT_BYTES_PER_CALL,
    TextEncoder,
    read_tokenizer,
    count_tokenization_tasks,
)
from tastemill.plans.scratch import materialize

# Minimum bucket size and maximum bucket count used when ranking pieces of the same length.
PIECES_PER_BUCKET = 256
MAX_BUCKETS = 2**16

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
]


def split_documents(
    docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds the window.

    Returns a materialized DataFrame of ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers). Null or empty text produces a piece containing only
    ``end_id``. Rows with a null id are dropped, rows are deduplicated by id, and other columns are
    ignored.
    """
    if window < 1 or not 0 <= end_id < 2**32:
        raise ValueError("window must be positive, and end_id fit 32 unsigned bits")
    tokenizer_config = read_tokenizer(tokenizer)

    def tokenize_and_split(chunks: Iterator[Chunk]) -> Iterator[list]:
        encoder = TextEncoder(tokenizer_config)
        for doc_ids, texts in chunks:
            tokens = encoder.encode(texts, end_id)
            piece_indices = ranges(0, -(-tokens.sizes // window))
            starts = window * piece_indices.values
            doc_tokens = tokens.sizes[piece_indices.owners]
            pieces = Ragged.of_sizes(
                tokens.values, np.minimum(doc_tokens - starts, window)
            )
            ids = pieces.to_binary(ID_TYPE)
            yield [
                doc_ids.take(piece_indices.owners),
                starts,
                pieces.sizes,
                doc_tokens,
                ids,
            ]

    texts = document_texts(docs)
    texts = texts.coalesce(count_tokenization_tasks(texts))
    return map_texts(texts, tokenize_and_split, PIECE_SCHEMA, TEXT_BYTES_PER_CALL)


def place_pieces(pieces: DataFrame, window: int = 2048, depth: int = 3) -> DataFrame:
    """Add ``sequence_id`` (contiguous from 0) and ``offset`` to each piece.

    ``pieces`` has one row per ``doc_id`` and ``start``, and a ``length`` from 1 to ``window``; other
    columns are passed through. Only the length histogram is collected to the driver, to plan
    combinations of up to ``depth`` pieces (see ``plan_packing``). The n-th piece of each length is
    then assigned to the n-th slot of that length. The result does not depend on partitioning.
    """
    counts = dict(pieces.groupBy("length").count().limit(window + 1).collect())
    if not set(counts) <= set(range(1, window + 1)):
        raise ValueError(f"every piece needs a length from 1 to {window}")
    histogram = np.array([counts.get(length, 0) for length in range(window + 1)])
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_packing(histogram, depth))
    )

    piece = F.struct(pieces.drop("sequence_id", "offset")["*"]).alias("piece")
    ranked = _rank_within_length(
        pieces.select("doc_id", "start", "length", piece), histogram
    )
    candidate_slots = ranked.join(F.broadcast(slots), "length")
    return candidate_slots.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(placed: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Concatenate placed pieces into rows of ``sequence_id``, ``n_tokens`` and ``ids``.

    ``ids`` is padded to the window, unless ``n_tokens`` is a power of two and can be batched at that
    length. ``doc_ids``, ``starts`` and ``lengths`` describe the pieces, for attention masks.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = placed.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    n_padding = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        window - F.col("n_tokens")
    )
    pad_hex = F.lit(np.array(pad_id, ID_TYPE).tobytes().hex())
    token_ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.start").alias("starts"),
        F.col("pieces.length").alias("lengths"),
        F.concat(token_ids, F.unhex(F.repeat(pad_hex, n_padding.cast("int")))).alias(
            "ids"
        ),
    )


def _rank_within_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a 0-based ``rank`` within each length. Frequent lengths are bucketed to avoid skew."""
    bucket_size = max(PIECES_PER_BUCKET, -(-histogram.sum() // MAX_BUCKETS))
    n_buckets = F.expr(f"array({', '.join(map(str, -(-histogram // bucket_size)))})")
    bucket = hash_bucket(n_buckets[F.col("length").cast("int")], "doc_id", "start")
    bucketed = pieces.withColumn("lane", bucket)

    offset = F.sum("count").over(Window.partitionBy("length").orderBy("lane")) - F.col(
        "count"
    )
    bucket_offsets = (
        bucketed.groupBy("length", "lane")
        .count()
        .select("length", "lane", offset.alias("before"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("doc_id", "start")
    )
    with_offsets = bucketed.join(
        F.broadcast(materialize(bucket_offsets)), ["length", "lane"]
    )
    return with_offsets.withColumn("rank", F.col("before") + rank_in_bucket - 1)


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Return the rank range, first sequence id and first offset for each length in each pattern."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.slots:
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.repeat
            rows.append(
                (length, first_rank, next_rank[length], copies, sequence_id, offset)
            )
            offset += copies * length
        sequence_id += pattern.repeat
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )
