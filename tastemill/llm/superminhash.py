"""SuperMinHash signatures (Ertl, 2017) and locality-sensitive hashing (LSH) bands."""

from __future__ import annotations

import numpy as np

from tastemill.llm.ragged import Ragged
from tastemill.llm.words import GOLDEN_RATIO_64, mix64

SLOTS = 256
FRACTION_BITS = 32
EMPTY = np.iinfo(np.uint64).max


def compute_signatures(sets: Ragged, n_slots: int = SLOTS) -> np.ndarray:
    """Compute one signature per set of hashes.

    Two sets match in a slot with probability equal to their Jaccard similarity. Each element seeds
    its own permutation of the slots and assigns ``rank + fraction`` to the slot at each rank; a
    slot keeps its minimum value. Since an element has only one low rank, slots are distributed
    across elements more evenly than under MinHash, which lowers the variance.

    Elements are processed one rank at a time. A set stops once all its slots are filled, because
    higher ranks cannot lower any minimum; large sets stop after the first rank.
    """
    signatures = np.full((len(sets), n_slots), EMPTY, np.uint64)
    elements, set_ids = sets.values, sets.owners
    first_slots, values = _draw(elements, 0, n_slots)
    np.minimum.at(signatures.ravel(), set_ids * n_slots + first_slots, values)

    # Only elements of sets that still have empty slots need a row in ``permutations``.
    active_sets = np.flatnonzero((signatures == EMPTY).any(axis=1) & (sets.sizes > 0))
    mask = np.isin(set_ids, active_sets)
    elements = elements[mask]
    set_ids = set_ids[mask]
    first_slots = first_slots[mask]
    permutations = np.tile(
        np.arange(n_slots).astype(np.min_scalar_type(n_slots - 1)), len(elements)
    )
    row_offsets = np.arange(len(elements)) * n_slots
    permutations[row_offsets + first_slots] = 0

    for rank in range(1, n_slots):
        if not len(active_sets):
            break
        swap_indices, values = _draw(elements, rank, n_slots)
        swap_indices += row_offsets
        np.minimum.at(
            signatures.ravel(), set_ids * n_slots + permutations[swap_indices], values
        )
        permutations[swap_indices] = permutations[row_offsets + rank]
        is_active = (signatures[active_sets] == EMPTY).any(axis=1)
        if not is_active.all():
            mask = np.repeat(is_active, sets.sizes[active_sets])
            elements = elements[mask]
            set_ids = set_ids[mask]
            row_offsets = row_offsets[mask]
            active_sets = active_sets[is_active]
    return signatures


def band_height(threshold: float, max_miss_rate: float, n_slots: int = SLOTS) -> int:
    """Return the largest band size within ``max_miss_rate`` at similarity ``threshold``, else 1."""
    heights = range(n_slots, 0, -1)
    return next(
        (h for h in heights if (1 - threshold**h) ** (n_slots // h) <= max_miss_rate), 1
    )


def band_keys(signatures: np.ndarray, height: int) -> np.ndarray:
    """Hash each band of ``height`` slots, along with its position, to a signed 64-bit key."""
    n_bands = signatures.shape[1] // height
    positions = np.arange(n_bands * height, dtype=np.uint64)
    hashes = mix64(signatures[:, : len(positions)] + positions * GOLDEN_RATIO_64)
    return hashes.reshape(len(signatures), n_bands, height).sum(axis=2).view(np.int64)


def _draw(
    elements: np.ndarray, rank: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw each element's Fisher-Yates swap index in ``[rank, n_slots)`` and its slot value."""
    bits = mix64(elements + np.uint64((rank + 1) * int(GOLDEN_RATIO_64) % 2**64))
    offsets = ((bits >> FRACTION_BITS) * (n_slots - rank)) >> FRACTION_BITS
    return offsets.view(np.int64) + rank, (bits & (2**FRACTION_BITS - 1)) | (
        rank << FRACTION_BITS
    )
