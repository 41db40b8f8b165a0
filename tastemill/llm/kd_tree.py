"""A balanced kd-tree for low-dimensional data, built and queried level by level."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """An array-backed kd-tree rooted at node 1.

    Node ``i`` splits ``axes[i]`` at ``cuts[i]`` into children ``2i`` and ``2i + 1``. Leaves are
    numbered from 0, and leaf ``j`` has the bounding box from ``lows[j]`` to ``highs[j]``. The boxes
    partition the whole space, so unseen points also map to a leaf.
    """

    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, min_leaves: int) -> KdTree:
        """Build at least ``min_leaves`` leaves by median splits on the highest-variance axis."""
        n_leaves = 1 << (max(min_leaves, 1) - 1).bit_length()
        axes = np.zeros(n_leaves, np.int64)
        cuts = np.zeros(n_leaves)
        highs = np.full((2 * n_leaves, points.shape[1]), np.inf)
        lows = -highs
        points_by_node = {1: points}
        for node in range(1, n_leaves):
            subset = points_by_node.pop(node)
            left = 2 * node
            right = 2 * node + 1
            axis = axes[node] = subset.var(axis=0).argmax() if len(subset) else 0
            median = np.median(subset[:, axis]) if len(subset) else 0
            cut = cuts[node] = np.clip(median, lows[node, axis], highs[node, axis])
            lows[[left, right]], highs[[left, right]] = lows[node], highs[node]
            highs[left, axis] = lows[right, axis] = cut
            points_by_node[left], points_by_node[right] = (
                subset[subset[:, axis] <= cut],
                subset[subset[:, axis] > cut],
            )
        return cls(axes, cuts, lows[n_leaves:], highs[n_leaves:])

    @property
    def n_leaves(self) -> int:
        """The number of leaves, a power of two."""
        return len(self.lows)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index of each point."""
        nodes = np.ones(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(self.n_leaves.bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - self.n_leaves

    def squared_gaps(self, points: np.ndarray) -> np.ndarray:
        """Return squared distances from each point (row) to each leaf's bounding box (column)."""
        squared_distances = np.zeros((len(points), self.n_leaves))
        for values, lows, highs in zip(points.T[:, :, None], self.lows.T, self.highs.T):
            squared_distances += (values - np.clip(values, lows, highs)) ** 2
        return squared_distances
