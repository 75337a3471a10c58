"""A balanced kd-tree with vectorized batch queries."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """Array-backed kd-tree. Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``.

    The leaf bounding boxes cover the whole space, so points not seen during fitting can be queried.
    """

    depth: int
    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> KdTree:
        """Split the points ``depth`` times, each at the median of the highest-variance axis."""
        num_leaves = 1 << depth
        axes = np.zeros(num_leaves, np.intp)
        split_values = np.zeros(num_leaves)
        highs = np.full((2 * num_leaves, points.shape[1]), np.inf)
        lows, points_by_node = -highs, {1: points}
        for node in range(1, num_leaves):
            node_points = points_by_node.pop(node)
            left = 2 * node
            right = 2 * node + 1
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                split_values[node] = np.median(node_points[:, axes[node]])
            else:
                split_values[node] = np.clip(0, lows[node, 0], highs[node, 0])
            lows[[left, right]], highs[[left, right]] = lows[node], highs[node]
            highs[left, axes[node]] = lows[right, axes[node]] = split_values[node]
            is_right = node_points[:, axes[node]] > split_values[node]
            points_by_node[left], points_by_node[right] = (
                node_points[~is_right],
                node_points[is_right],
            )
        return cls(depth, axes, split_values, lows, highs)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf containing each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.intp)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - (1 << self.depth)

    def leaves_within(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find all leaves within each point's search radius, given squared in ``sq_radii``.

        Returns point indices, leaf indices and squared distances, sorted by point, then distance.
        """
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.intp)
        sq_distances = np.zeros(len(points))
        for _ in range(self.depth):
            rows = np.repeat(rows, 2)
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            nearest = np.clip(points[rows], self.lows[nodes], self.highs[nodes])
            sq_distances = ((nearest - points[rows]) ** 2).sum(axis=1)
            in_radius = sq_distances <= sq_radii[rows]
            rows = rows[in_radius]
            nodes = nodes[in_radius]
            sq_distances = sq_distances[in_radius]
        order = np.lexsort((sq_distances, rows))
        return rows[order], nodes[order] - (1 << self.depth), sq_distances[order]
