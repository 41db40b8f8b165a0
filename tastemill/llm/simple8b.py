"""Simple-8b encoding (Anh and Moffat, 2010): pack as many integers as fit into each 64-bit word.

A word's top four bits select the layout of its 60-bit payload. Selector 0 is an escape for a value
that needs more than 60 bits: the payload holds the value's index in a table of escaped values.
Every ``BLOCK_VALUES`` values a new word starts, and its offset is recorded. Encoding is therefore
vectorized across blocks, and any range can be decoded without reading the preceding blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tastemill.llm.ragged import offsets_from_sizes

PAYLOAD_BITS = 60
ESCAPE = 0
# Values per word and bits per value, indexed by selector.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = (60, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

BLOCK_VALUES = 1024
BLOCKS_PER_BATCH = 1024


@dataclass(frozen=True)
class Packed:
    """Encoded values. Block ``i`` is stored in ``words[block_offsets[i]:block_offsets[i + 1]]``."""

    words: np.ndarray
    block_offsets: np.ndarray
    escapes: np.ndarray

    def decode(self, start: int, end: int) -> np.ndarray:
        """Decode the values in ``[start, end)``, unpacking words in bulk by selector."""
        start_block = start // BLOCK_VALUES
        end_block = -(-end // BLOCK_VALUES)
        words = self.words[
            self.block_offsets[start_block] : self.block_offsets[end_block]
        ]
        selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
        value_offsets = offsets_from_sizes(COUNTS.take(selectors))
        values = np.empty(value_offsets[-1], np.uint64)
        for selector, indices in _group_by_selector(selectors):
            payloads = words[indices]
            offsets = value_offsets[indices]
            width = WIDTHS[selector]
            if selector == ESCAPE:
                values[offsets] = self.escapes[payloads]
                continue
            for slot in range(COUNTS[selector]):
                values[slot:][offsets] = (payloads >> (slot * width)) & (2**width - 1)
        return values[
            start - start_block * BLOCK_VALUES : end - start_block * BLOCK_VALUES
        ]


def encode(values: np.ndarray) -> Packed:
    """Greedily pack unsigned integers of any width."""
    batch_size = BLOCK_VALUES * BLOCKS_PER_BATCH
    batches = [
        _encode_blocks(values[i : i + batch_size])
        for i in range(0, max(len(values), 1), batch_size)
    ]
    words, block_sizes = map(np.concatenate, zip(*batches))
    escapes = values[values >= 2**PAYLOAD_BITS].astype(np.uint64)
    words[words < 2**PAYLOAD_BITS] = np.arange(len(escapes))
    return Packed(words, offsets_from_sizes(block_sizes), escapes)


def _encode_blocks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode a batch of blocks and return the packed words and the word count of each block."""
    selectors = _best_selectors(values)
    block_starts = np.arange(0, len(values), BLOCK_VALUES)
    is_start = np.zeros(len(values) + 1, bool)
    is_start[-1] = True
    cursors = block_starts
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + COUNTS.take(selectors.take(cursors))
        cursors = cursors[~is_start.take(cursors)]

    starts = np.flatnonzero(is_start[:-1])
    words = np.empty(len(starts), np.uint64)
    for selector, indices in _group_by_selector(selectors.take(starts)):
        offsets = starts[indices]
        packed = np.full(len(indices), selector << PAYLOAD_BITS, np.uint64)
        for slot in range(0 if selector == ESCAPE else COUNTS[selector]):
            packed |= values[slot:].take(offsets).astype(np.uint64) << (
                slot * WIDTHS[selector]
            )
        words[indices] = packed
    return words, np.diff(np.searchsorted(starts, np.append(block_starts, len(values))))


def _best_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values within the block."""
    smeared = values.copy()
    for shift in (1, 2, 4, 8, 16, 32)[: 2 + values.itemsize.bit_length()]:
        smeared |= smeared >> shift
    # Pad each block with sentinels too wide for any selector, so no word crosses a block boundary.
    n_blocks = -(-len(values) // BLOCK_VALUES)
    pad_kwargs = {"constant_values": PAYLOAD_BITS + 1}
    widths = np.pad(
        np.bitwise_count(smeared), (0, -len(values) % BLOCK_VALUES), **pad_kwargs
    )
    widths = np.pad(
        widths.reshape(n_blocks, BLOCK_VALUES),
        [(0, 0), (0, COUNTS.max())],
        **pad_kwargs,
    )

    # If a selector fits, all later ones do too, so it is enough to count those that fit.
    max_widths, n_fitting = np.zeros((2, n_blocks, BLOCK_VALUES), np.uint8)
    n_scanned = 0
    for selector in range(len(COUNTS) - 1, ESCAPE, -1):
        for slot in range(n_scanned, COUNTS[selector]):
            np.maximum(
                max_widths, widths[:, slot : slot + BLOCK_VALUES], out=max_widths
            )
        n_scanned = COUNTS[selector]
        fits = max_widths <= WIDTHS[selector]
        if not fits.any():
            break
        n_fitting += fits
    return ((len(COUNTS) - n_fitting) & (len(COUNTS) - 1)).ravel()


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    groups = [
        (selector, np.flatnonzero(selectors == selector))
        for selector in range(len(COUNTS))
    ]
    return [(selector, indices) for selector, indices in groups if len(indices)]
