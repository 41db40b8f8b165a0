"""Link all lines that meet an edit similarity threshold, with no false negatives.

Lines of similar length are grouped into *blocks*, and every pair of length-compatible blocks is
compared in a task. Two lower bounds on the edit distance prune nearly all pairs: first the cheap
prefilter in ``line_sieve``, then a tighter q-gram bound. The remaining candidates are verified.
Memory is independent of the number of pairs, but runtime is quadratic in the number of distinct
lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.sampling import hash_bucket
from tastemill.llm.edit_distance import are_similar, have_similar_heads
from tastemill.llm.line_sieve import SLACK, Cuts, Table, centered, reach_of, sift
from tastemill.llm.linking import find_verified_roots, merge_roots
from tastemill.llm.words import GOLDEN_RATIO_64
from tastemill.plans.scratch import materialize, materialize_summary
from tastemill.plans.sizing import repartition_by_key
from tastemill.session import setting

SCAN_ROWS_SETTING = "spark.sql.parquet.columnarReaderBatchSize"
ARROW_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

# Line lengths within a block differ by less than this factor.
LENGTH_STEP = 1.06
# Lines are preprocessed again for every block pair; large blocks amortize that cost.
LINES_PER_BLOCK = 2**16
BYTES_PER_BLOCK = 2 * 2**20
# Blocks of similar length are colocated, so a block is segmented once and reused across them.
BLOCKS_PER_GROUP = 4
# Longer lines share so many segments by chance that the prefilter is not worth its cost.
MAX_PREFILTER_LENGTH = 1400
UNFILTERED_TILE_SIZE = 1024
# Per-side batch limits for the q-gram bound, in lines and in characters.
BOUND_LINES = 512
BOUND_CHARACTERS = 2**20
# Above this candidate density, bounding all pairs is cheaper than comparing candidate prefixes.
DENSE_SHARE = 0.005
# Lines with more candidates each are near duplicates, so a few verified pairs will connect them.
DENSE_MATCH_THRESHOLD = 64
GRAM_SIZE = 4
# Segments per line. Each is looked up only among the q-grams that could align with it.
POSITION_SEGMENTS = 12
BUCKETS_PER_GRAM = 16


def similar_line_links(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return links (``id_a``, ``id_b``) that connect all similar ``lines`` (``id``, ``line``).

    ``lines`` is scanned twice and must not contain empty lines.
    """
    length = F.length("line")
    lines = lines.withColumn("tier", F.floor(F.log(LENGTH_STEP, length)))
    weight = F.least(
        1 / LINES_PER_BLOCK + F.octet_length("line") / BYTES_PER_BLOCK, F.lit(1.0)
    )
    tiers = lines.groupBy("tier").agg(F.ceil(F.sum(weight)).alias("n_blocks"))
    bucketed = lines.join(F.broadcast(materialize_summary(tiers)), "tier")
    bucket = hash_bucket(F.col("n_blocks"), "id")
    block_group = F.struct("tier", F.floor(bucket / BLOCKS_PER_GROUP))
    bucketed = bucketed.withColumns(
        {"shelf": block_group, "block": F.struct("tier", bucket)}
    )
    blocks = (
        repartition_by_key(bucketed, "shelf")
        .groupBy("shelf", "block")
        .agg(
            F.min(length).alias("shortest"),
            F.max(length).alias("longest"),
            F.collect_list(F.struct("id", "line")).alias("members"),
        )
    )
    blocks = materialize(blocks.drop("shelf"))

    lengths_compatible = F.col("b.longest") + SLACK >= min_similarity * F.col(
        "a.shortest"
    )
    # Each task of this join rereads the materialized blocks, which avoids shuffling replicas.
    tiles = blocks.alias("a").join(
        blocks.alias("b").hint("shuffle_replicate_nl"),
        F.expr("a.block >= b.block") & lengths_compatible,
    )
    tiles = tiles.selectExpr(
        "a.block", "a.members AS own", "b.members AS other", "a.block = b.block AS same"
    )
    links = tiles.mapInArrow(
        partial(_link_tiles, min_similarity),
        lines.selectExpr("id AS id_a", "id AS id_b").schema,
    )
    # Each row holds a whole block, so the default batch sizes would use too much memory.
    spark = lines.sparkSession
    with setting(spark, SCAN_ROWS_SETTING, "1"), setting(
        spark, ARROW_ROWS_SETTING, "1"
    ):
        return materialize(links)


def candidate_pair_mask(
    lines: list[str], others: list[str], min_similarity: float
) -> np.ndarray:
    """Return a ``lines`` by ``others`` mask of all similar pairs, with possible false positives."""
    step = min(BOUND_CHARACTERS // max(map(len, lines + others)) + 1, BOUND_LINES)
    left, right = (
        [side[i : i + step] for i in range(0, len(side), step)]
        for side in (lines, others)
    )
    return np.block(
        [[_within_both_bounds(a, b, min_similarity) for b in right] for a in left]
    )


def _within_both_bounds(
    lines: list[str], others: list[str], min_similarity: float
) -> np.ndarray:
    mask = _within_bound(lines, others, min_similarity)
    rows, columns = (np.flatnonzero(mask.any(axis)) for axis in (1, 0))
    if len(rows):
        lines, others = [lines[row] for row in rows], [
            others[column] for column in columns
        ]
        mask[np.ix_(rows, columns)] &= _within_bound(others, lines, min_similarity).T
    return mask


def _within_bound(
    lines: list[str], others: list[str], min_similarity: float
) -> np.ndarray:
    """Return a ``lines`` by ``others`` mask of the pairs that pass the q-gram lower bound.

    A q-gram that is missing from every alignable position in the other line must contain an edit.
    The number of non-overlapping missing q-grams is therefore a lower bound on the edit distance.
    """
    left_len, right_len = (
        np.array(list(map(len, side)), np.int32) for side in (lines, others)
    )
    left_edits, right_edits = (
        ((1 - min_similarity) * side + SLACK).astype(np.int32)
        for side in (left_len, right_len)
    )
    max_edits = np.maximum.outer(left_edits, right_edits)
    length_diff = np.subtract.outer(left_len, right_len)
    lengths_compatible = np.abs(length_diff) <= max_edits
    width = int(max(left_len.max(), right_len.max()))
    grams = (_hash_grams(centered(side, width)) for side in (lines, others))
    missing = _missing_gram_masks(*grams, reach_of(width, min_similarity))
    return lengths_compatible & (
        _count_non_overlapping(missing)[:, : len(others)] <= max_edits
    )


def _link_tiles(
    min_similarity: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cached_block, cache = None, {}
    for batch in batches:
        # Arrow's pool retains memory freed by earlier batches and tasks, so NumPy cannot reuse it.
        pa.default_memory_pool().release_unused()
        for block, left, right, same_block in zip(*batch.columns):
            if block.as_py() != cached_block:
                cached_block, cache = block.as_py(), {}
            yield _link_blocks(
                left.values, right.values, same_block.as_py(), min_similarity, cache
            )


def _link_blocks(
    left: pa.StructArray,
    right: pa.StructArray,
    same_block: bool,
    min_similarity: float,
    cache: Cuts | None = None,
) -> pa.RecordBatch:
    """Link each non-root line to its root, to avoid enumerating all pairs in a large cluster."""
    members = left if same_block else pa.concat_arrays([right, left])
    ids = members.field("id")
    lines = members.field("line").to_pylist()
    roots = np.arange(len(members))
    left_offset = len(members) - len(left)
    sides = lines[left_offset:], lines[: len(right)]
    for rows, columns, mask in _iter_candidate_tables(
        *sides, min_similarity, same_block, cache
    ):
        rows = left_offset + rows
        mask &= (rows[:, None] > columns) & (roots[rows, None] != roots[columns])
        roots = merge_roots(
            roots, *_verify_candidates(lines, rows, columns, mask, min_similarity)
        )
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"id_a": ids.take(roots[non_roots]), "id_b": ids.take(non_roots)}
    )


def _iter_candidate_tables(
    lines: list[str],
    others: list[str],
    min_similarity: float,
    lower_triangle_only: bool,
    cache: Cuts | None,
) -> Iterator[Table]:
    """Yield candidate tables of bounded size that together cover all similar pairs."""

    def compute_mask(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return candidate_pair_mask(
            _take_lines(lines, rows), _take_lines(others, columns), min_similarity
        )

    if max(map(len, lines + others)) <= MAX_PREFILTER_LENGTH:
        for candidates in sift(
            lines, others, min_similarity, lower_triangle_only, cache
        ):
            rows, columns, mask = _trim_table(*candidates)
            if np.count_nonzero(mask) > sum(mask.shape) + DENSE_SHARE * mask.size:
                mask &= compute_mask(rows, columns)
            yield rows, columns, mask
        return
    sizes = len(lines), len(others)
    chunks = (
        np.array_split(np.arange(size), -(-size // UNFILTERED_TILE_SIZE))
        for size in sizes
    )
    for rows, columns in product(*chunks):
        if not lower_triangle_only or rows[-1] > columns[0]:
            yield _trim_table(rows, columns, compute_mask(rows, columns))


def _verify_candidates(
    lines: list[str],
    rows: np.ndarray,
    columns: np.ndarray,
    mask: np.ndarray,
    min_similarity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs of indices into ``lines`` that connect all similar pairs in ``mask``."""
    if np.count_nonzero(mask) <= DENSE_MATCH_THRESHOLD * max(mask.shape):
        left, right = np.unravel_index(np.flatnonzero(mask), mask.shape)
        pairs = _take_lines(lines, rows[left]), _take_lines(lines, columns[right])
        mask[left, right] = have_similar_heads(*pairs, min_similarity)

    rows, columns, mask = _trim_table(rows, columns, mask)
    indices = np.concatenate([columns, rows])
    mask = np.pad(mask, [(len(columns), 0), (0, len(rows))])

    def verify(row: int, others: np.ndarray) -> np.ndarray:
        line = lines[indices[row]]
        return np.array(
            [
                are_similar(line, other, min_similarity)
                for other in _take_lines(lines, indices[others])
            ]
        )

    roots = find_verified_roots(
        np.zeros(len(indices)), lambda row, others: mask[row, others], verify
    )
    return indices[roots], indices


def _trim_table(rows: np.ndarray, columns: np.ndarray, mask: np.ndarray) -> Table:
    row_mask = mask.any(axis=1)
    column_mask = mask.any(axis=0)
    return (
        rows[row_mask],
        columns[column_mask],
        mask[row_mask].compress(column_mask, axis=1),
    )


def _take_lines(lines: list[str], indices: np.ndarray) -> list[str]:
    return [lines[index] for index in indices.tolist()]


def _hash_grams(lines: list[str]) -> np.ndarray:
    """Return q-gram hashes of padded lines, indexed by position and line; zero outside a line."""
    characters = np.array(lines).view(np.uint32).reshape(len(lines), -1)
    padded = np.pad(
        np.ascontiguousarray(characters.T), [(GRAM_SIZE - 1, GRAM_SIZE - 1), (0, 0)]
    )
    hashes = np.zeros_like(padded[GRAM_SIZE - 1 :])
    for offset in range(GRAM_SIZE):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= np.uint32(GOLDEN_RATIO_64 >> 32)
    return hashes


def _missing_gram_masks(
    grams: np.ndarray, other_grams: np.ndarray, max_shift: int
) -> Iterator[np.ndarray]:
    """For each position, yield one bitmask per line of the other lines missing its q-gram nearby."""
    segment_size = max(len(grams) // POSITION_SEGMENTS, GRAM_SIZE)
    bits = min((BUCKETS_PER_GRAM * (segment_size + 2 * max_shift)).bit_length(), 20)
    word_indices, bit_offsets = np.divmod(np.arange(other_grams.shape[1]), 64)
    n_words = word_indices[-1] + 1
    flags = np.uint64(1) << bit_offsets.astype(np.uint64)
    for start in range(0, len(grams), segment_size):
        nearby = other_grams[
            max(start - max_shift, 0) : start + segment_size + max_shift
        ] >> (32 - bits)
        present = np.zeros(n_words << bits, "<u8")
        np.bitwise_or.at(
            present,
            (nearby * n_words + word_indices).ravel(),
            np.tile(flags, len(nearby)),
        )
        missing = np.invert(present, out=present).reshape(-1, n_words)
        missing[0] = 0
        for buckets in grams[start : start + segment_size] >> (32 - bits):
            yield missing.take(buckets, axis=0)


def _count_non_overlapping(masks: Iterator[np.ndarray]) -> np.ndarray:
    """For each bit, count its occurrences in ``masks`` at least ``GRAM_SIZE`` positions apart."""
    window = [next(masks)]
    window_union, counter_bits = window[0].copy(), []

    def increment(carry: np.ndarray, max_count: int) -> None:
        if max_count.bit_length() > len(counter_bits):
            counter_bits.append(np.zeros_like(carry))
        for bit_plane in counter_bits:
            overflow = bit_plane & carry
            bit_plane ^= carry
            carry = overflow

    # ``window_union`` is the OR of the masks in ``window``; each bit is set in at most one of them.
    n_masks = 1
    for n_masks, mask in enumerate(masks, 2):
        if len(window) == GRAM_SIZE:
            window_union ^= window.pop(0)
        mask &= ~window_union
        window_union |= mask
        window.append(mask)
        if n_masks % GRAM_SIZE == 0:
            increment(window_union, n_masks // GRAM_SIZE)
    for mask in window[len(window) - n_masks % GRAM_SIZE :]:
        increment(mask, n_masks // GRAM_SIZE + 1)

    counts = np.zeros(
        (len(window_union), 64 * window_union.shape[1]), np.min_scalar_type(n_masks)
    )
    for bit_plane in reversed(counter_bits):
        counts += counts
        counts += np.unpackbits(bit_plane.view(np.uint8), axis=1, bitorder="little")
    return counts
