"""Plan sequence packing from a histogram of chunk lengths alone (Krell et al., 2021).

Runtime and plan size depend on the maximum sequence length, not on the number of chunks.
"""

from __future__ import annotations

import bisect
from collections import Counter
from dataclasses import dataclass

import numpy as np

# Lengths are rounded up into at most this many classes for the least-squares step.
LENGTH_CLASSES = 256


@dataclass(frozen=True)
class PackingPattern:
    """A layout of ordered ``(length, copies)`` slots, shared by ``repeat`` sequences."""

    slots: tuple[tuple[int, int], ...]
    repeat: int

    @property
    def used(self) -> int:
        """The number of tokens in one sequence with this pattern."""
        return sum(length * copies for length, copies in self.slots)


def plan_packing(histogram: np.ndarray, max_depth: int = 3) -> list[PackingPattern]:
    """Return patterns that pack exactly ``histogram[n]`` chunks of each length ``n``.

    The maximum sequence length is ``len(histogram) - 1``. Every combination of up to ``max_depth``
    length classes that fills a sequence gets a repeat count by non-negative least squares against
    the histogram. The counts are rounded, and actual chunk lengths are allocated until they run
    out. Residual chunks are packed with best-fit decreasing.
    """
    max_length = len(histogram) - 1
    class_width = -(-max_length // LENGTH_CLASSES)
    demand = np.bincount(-(-np.arange(max_length + 1) // class_width), histogram)
    combinations = enumerate_exact_fits(
        np.flatnonzero(demand), max_length // class_width, max_depth
    )
    repeats = np.rint(solve_repeats(combinations, demand)).astype(np.int64)

    available = Counter({int(n): int(histogram[n]) for n in np.flatnonzero(histogram)})
    patterns = []
    for row in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        classes = [size for size in combinations[row].tolist() if size]
        length_ranges = [
            range(size * class_width, (size - 1) * class_width, -1) for size in classes
        ]
        patterns += _allocate_sequences(length_ranges, int(repeats[row]), available)
    return _pack_residuals(patterns, available, max_length)


def enumerate_exact_fits(
    sizes: np.ndarray, capacity: int, max_depth: int
) -> np.ndarray:
    """Return all combinations of at most ``max_depth`` sizes that sum to ``capacity``.

    Each row is in descending order and zero-padded.
    """
    candidates = np.append(0, sizes)
    combinations = np.zeros((1, 0), np.int64)
    for n_open_slots in range(max_depth, 0, -1):
        remaining = capacity - combinations.sum(axis=1, keepdims=True)
        max_size = np.minimum(
            remaining, combinations.min(axis=1, keepdims=True, initial=capacity)
        )
        rows, cols = np.nonzero(
            (candidates <= max_size) & (candidates * n_open_slots >= remaining)
        )
        combinations = np.column_stack([combinations[rows], candidates[cols]])
    return combinations


def solve_repeats(combinations: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Solve for the repeat counts that best match ``demand``, by non-negative least squares.

    This is the active-set method of Lawson and Hanson (1974). It uses at most one combination for
    each size, so rounding the counts introduces little error.
    """
    tolerance = 1e-9 * max(demand.max(), 1)
    active = np.zeros(0, np.int64)
    counts = np.zeros(0)
    basis = np.zeros((0, len(demand)))
    for _ in range(20 * len(demand) if len(combinations) else 0):
        gains = (demand - counts @ basis)[combinations.T].sum(axis=0)
        gains[active] = 0
        if gains.max() <= tolerance:
            break
        entering = combinations[gains.argmax()]
        basis = np.vstack(
            [basis, np.bincount(entering[entering > 0], minlength=len(demand))]
        )
        active = np.append(active, gains.argmax())
        counts = np.append(counts, 0)
        while (
            unconstrained := np.linalg.solve(basis @ basis.T, basis @ demand)
        ).min() < 0:
            infeasible = np.flatnonzero(unconstrained < 0)
            steps = counts[infeasible] / (
                counts[infeasible] - unconstrained[infeasible]
            )
            counts = counts + steps.min() * (unconstrained - counts)
            keep_mask = np.arange(len(active)) != infeasible[steps.argmin()]
            active = active[keep_mask]
            counts = counts[keep_mask].clip(0)
            basis = basis[keep_mask]
        counts = unconstrained
    return np.bincount(active, counts, len(combinations))


def _allocate_sequences(
    length_ranges: list[range], repeat: int, available: Counter
) -> list[PackingPattern]:
    """Allocate up to ``repeat`` sequences with one chunk per range, decrementing ``available``."""
    patterns = []
    while repeat:
        selected = Counter()
        for lengths in length_ranges:
            length = next((n for n in lengths if available[n] > selected[n]), None)
            if length is None:
                return patterns
            selected[length] += 1
        n_allocated = min(
            repeat,
            *(available[length] // copies for length, copies in selected.items()),
        )
        available.subtract(
            {length: n_allocated * copies for length, copies in selected.items()}
        )
        patterns.append(PackingPattern(tuple(selected.items()), n_allocated))
        repeat -= n_allocated
    return patterns


def _pack_residuals(
    patterns: list[PackingPattern], residuals: Counter, max_length: int
) -> list[PackingPattern]:
    """Pack residual chunks with best-fit decreasing, updating a pattern's sequences in bulk."""
    patterns = sorted(patterns, key=lambda pattern: pattern.used)
    for length, remaining in sorted(residuals.items(), reverse=True):
        while remaining:
            n_fitting = bisect.bisect_right(
                patterns, max_length - length, key=lambda pattern: pattern.used
            )
            target = (
                patterns.pop(n_fitting - 1)
                if n_fitting
                else PackingPattern((), remaining)
            )
            copies = min((max_length - target.used) // length, remaining)
            filled = PackingPattern(
                (*target.slots, (length, copies)),
                min(target.repeat, remaining // copies),
            )
            remaining -= copies * filled.repeat
            for pattern in (
                filled,
                PackingPattern(target.slots, target.repeat - filled.repeat),
            ):
                if pattern.slots and pattern.repeat:
                    bisect.insort(patterns, pattern, key=lambda pattern: pattern.used)
    return patterns
