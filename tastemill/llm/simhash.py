"""SimHash fingerprints (Charikar, 2002) and block-based Hamming search with no false negatives."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tastemill.llm.ragged import Ragged, ranges
from tastemill.llm.words import mix64

BITS = 64
BYTE_COUNT_LIMIT = 255

INDEX_BLOCKS = 4
BLOCK_VALUES = 2 ** (BITS // INDEX_BLOCKS)


def fingerprints(features: Ragged) -> np.ndarray:
    """Compute the SimHash of each non-empty row of feature hashes by bitwise majority vote.

    A row's first feature breaks ties, so that bits stay unbiased in rows of even length.
    """
    n_chunks = -(-features.sizes // BYTE_COUNT_LIMIT)
    chunks = ranges(0, n_chunks)
    starts = (
        np.repeat(features.offsets[:-1], n_chunks) + BYTE_COUNT_LIMIT * chunks.values
    )
    bits = _unpack_bits(mix64(features.values))
    # Adding 64-bit words adds eight 8-bit counters at once; the chunks are too short to overflow.
    chunk_counts = np.add.reduceat(bits.view(np.uint64), starts).view(np.uint8)
    bit_counts = np.add.reduceat(
        chunk_counts.astype(np.int32), chunks.offsets[:-1], dtype=np.int32
    )
    majority = 2 * bit_counts + bits[features.offsets[:-1]] > features.sizes[:, None]
    return np.packbits(majority).view(np.uint64)


class WindowFingerprints:
    """Sliding-window fingerprints over a feature sequence, from prefix sums of bit counts."""

    def __init__(self, features: np.ndarray, max_window_size: int):
        self._count_type = np.min_scalar_type(max_window_size)
        bits = _unpack_bits(np.concatenate([np.zeros(1, np.uint64), features]))
        # Counters overflow into adjacent lanes of the word, but the carries cancel on subtraction.
        self._running = np.cumsum(
            bits.astype(self._count_type, copy=False).view(np.uint64), axis=0
        )

    def of_size(self, size: int, limit: int | None = None) -> np.ndarray:
        """Return the fingerprint of each full window, or of only the first ``limit`` windows."""
        end_sums = self._running[size:][:limit]
        bit_counts = (end_sums - self._running[: len(end_sums)]).view(self._count_type)
        return np.packbits(bit_counts > size // 2).view(np.uint64)


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    A budget of ``radius + 1`` bits is split across four blocks, so fingerprints within the radius
    differ in at least one block by less than its budget. Each entry is indexed under all such
    variants of its blocks, so a search needs only four lookups.
    """

    entries: np.ndarray
    radius: int
    tables: list[Ragged]
    is_used: np.ndarray

    @classmethod
    def build(cls, entries: np.ndarray, radius: int) -> HammingIndex:
        """Build an index over the fingerprints in ``entries``."""
        values = np.arange(BLOCK_VALUES).astype(np.uint16)
        tables = []
        for block_index, block in enumerate(_split_blocks(entries)):
            flip_masks = values[
                np.bitwise_count(values) < (radius + 1 + block_index) // INDEX_BLOCKS
            ]
            variants = (block[:, None] ^ flip_masks).ravel()
            entry_idx = np.arange(len(entries), dtype=np.int32).repeat(len(flip_masks))
            postings = entry_idx[np.argsort(variants, kind="stable")]
            tables.append(
                Ragged.of_sizes(postings, np.bincount(variants, minlength=BLOCK_VALUES))
            )
        return cls(
            entries, radius, tables, np.array([table.sizes > 0 for table in tables])
        )

    def search(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and entry indices of all pairs within the radius; pairs may repeat."""
        matches = []
        for block, table, is_used in zip(
            _split_blocks(probes), self.tables, self.is_used
        ):
            probe_idx = np.flatnonzero(is_used.take(block))
            candidates = table.take(block[probe_idx].astype(np.intp))
            probe_idx = np.repeat(probe_idx, candidates.sizes)
            is_match = (
                np.bitwise_count(probes[probe_idx] ^ self.entries[candidates.values])
                <= self.radius
            )
            matches.append((probe_idx[is_match], candidates.values[is_match]))
        return tuple(map(np.concatenate, zip(*matches)))


def pigeonhole_masks(
    radius: int, key_bits: float, interleaved: bool = False
) -> np.ndarray:
    """Build masks of about ``key_bits`` bits or more for bucketing fingerprints.

    With ``radius + k`` blocks, fingerprints within ``radius`` bits share ``k`` whole blocks (Manku,
    Jain and Das Sarma, 2007), so they match under at least one mask. Wider keys make smaller
    buckets and need more masks.
    """
    n_shared = 1
    while BITS * n_shared < min(key_bits, BITS / 2) * (radius + n_shared):
        n_shared += 1
    n_blocks = radius + n_shared
    block_masks = [0] * n_blocks
    for bit in range(BITS):
        block_masks[bit % n_blocks if interleaved else bit * n_blocks // BITS] |= (
            1 << bit
        )
    return np.array(
        [sum(subset) for subset in combinations(block_masks, n_shared)], np.uint64
    )


def _unpack_bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)


def _split_blocks(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.uint16).reshape(-1, INDEX_BLOCKS).T
