"""Vantage-point trees over 64-bit fingerprints under Hamming distance (Yianilos, SODA 1993).

Each node assigns points within ``limit`` of its vantage point to its inner subtree and the rest to its outer subtree.
By the triangle inequality, a query at distance ``d`` from the vantage point can have neighbours within ``radius`` in
the inner subtree only if ``d - radius <= limit``, and in the outer subtree only if ``d + radius > limit``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree in which node ``n`` has children ``2n + 1`` (inner) and ``2n + 2`` (outer)."""

    depth: int
    vantages: np.ndarray
    limits: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> "VantageTree":
        """Build the tree level by level, choosing a random vantage point and the most balanced split for each node."""
        points = points[np.random.default_rng(0).permutation(len(points))]
        tree = cls(
            depth, np.zeros(2**depth - 1, np.int64), np.zeros(2**depth - 1, np.int16)
        )
        node_offsets = np.zeros(len(points), np.intp)
        for width in 2 ** np.arange(depth):
            level = slice(width - 1, 2 * width - 1)
            nonempty_nodes, first_indexes = np.unique(node_offsets, return_index=True)
            tree.vantages[level][nonempty_nodes] = points[first_indexes]
            distances = hamming_distance(points, tree.vantages[level][node_offsets])
            cumulative_counts = (
                np.bincount(65 * node_offsets + distances, minlength=65 * width)
                .reshape(width, 65)
                .cumsum(axis=1)
            )
            tree.limits[level] = np.abs(
                2 * cumulative_counts - cumulative_counts[:, -1:]
            ).argmin(axis=1)
            node_offsets = 2 * node_offsets + (
                distances > tree.limits[level][node_offsets]
            )
        return tree

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf index, where 0 is the innermost leaf."""
        nodes = np.zeros(len(points), np.intp)
        for _ in range(self.depth):
            nodes = (
                2 * nodes
                + 1
                + (hamming_distance(points, self.vantages[nodes]) > self.limits[nodes])
            )
        return nodes - len(self.vantages)

    def visits(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate leaf with the indexes of the queries not pruned by the triangle inequality."""
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, indexes = stack.pop()
            if node >= len(self.vantages):
                yield node - len(self.vantages), indexes
                continue
            distances = hamming_distance(queries[indexes], self.vantages[node])
            limit = int(self.limits[node])
            branches = (2 * node + 2, distances > limit - radius), (
                2 * node + 1,
                distances <= limit + radius,
            )
            stack += [
                (child, child_indexes)
                for child, mask in branches
                if len(child_indexes := indexes.compress(mask))
            ]


def min_tree_depth(n_points: int, leaf_size: int) -> int:
    """Return the minimum depth at which a balanced tree has at most ``leaf_size`` points per leaf."""
    return (max(n_points - 1, 0) // leaf_size).bit_length()


class VantagePointIndex:
    """An index for exact range queries that stores points in the leaves of a vantage-point tree."""

    LEAF_SIZE = 128
    MAX_COMPARISONS = 1 << 17

    def __init__(self, points: np.ndarray):
        self._tree = VantageTree.fit(
            points, min_tree_depth(len(points), self.LEAF_SIZE)
        )
        leaf_ids = self._tree.homes(points)
        leaf_sizes = np.bincount(leaf_ids, minlength=2**self._tree.depth)
        self._leaves = np.split(points[leaf_ids.argsort()], leaf_sizes.cumsum()[:-1])

    def pairs(self, queries: np.ndarray, radius: int) -> Iterator[np.ndarray]:
        """Yield all (query, indexed point) pairs within ``radius``, as two-row arrays of bounded size."""
        for leaf, indexes in self._tree.visits(queries, radius):
            points = self._leaves[leaf]
            batch_size = self.MAX_COMPARISONS // (len(points) + 1) + 1
            for start in range(0, len(indexes), batch_size):
                query_batch = queries[indexes[start : start + batch_size]]
                matches = np.flatnonzero(
                    hamming_distance(points[:, None], query_batch) <= radius
                )
                if len(matches):
                    yield np.stack(
                        [
                            query_batch[matches % len(query_batch)],
                            points[matches // len(query_batch)],
                        ]
                    )
