"""A k-d tree with vectorised queries, used within nearest-neighbour search tasks."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle the class by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAF_POINTS = 16
# An expanded search collects this multiple of k candidates, to cover every direction around the leaf.
_SEARCH_EXPANSION_FACTOR = 8
_QUERY_BLOCK = 1024
_VISIT_BLOCK = 2**16
_ROUNDING_MARGIN = 1e-12

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


class KdTree:
    """A balanced k-d tree over points labelled by owner. Queries exclude points with the same owner.

    Node 1 is the root, node n has children 2n and 2n + 1, and each covers a contiguous range of the sorted points.
    """

    def __init__(
        self, points: np.ndarray, owners: np.ndarray, depth: int | None = None
    ):
        self.depth = (
            max(len(points) // _LEAF_POINTS, 1).bit_length() - 1
            if depth is None
            else depth
        )
        self.axes, self.cuts = np.zeros(1 << self.depth, int), np.zeros(1 << self.depth)
        self.order = np.arange(len(points))
        for node in range(1, 1 << self.depth):
            level = node.bit_length() - 1
            indices = self.order[slice(*self._run(node, level))]
            axis = self.axes[node] = np.ptp(points[indices], axis=0).argmax()
            indices[:] = indices[points[indices, axis].argsort()]
            self.cuts[node] = points[
                self.order[self._run(2 * node + 1, level + 1)[0]], axis
            ]
        self.points, self.owners = points[self.order], owners[self.order]

    def leaf_of(self, queries: np.ndarray) -> np.ndarray:
        node = np.ones(len(queries), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (
                queries[np.arange(len(queries)), self.axes[node]] >= self.cuts[node]
            )
        return node

    def leaves_within(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query index, leaf) pairs where the leaf may contain a point within the query's radius."""
        query_idx = np.arange(len(queries))
        node = np.ones(len(queries), np.int64)
        for _ in range(self.depth):
            split_offset = queries[query_idx, self.axes[node]] - self.cuts[node]
            padded_radius = radius[query_idx] + _ROUNDING_MARGIN
            left = split_offset <= padded_radius
            right = split_offset >= -padded_radius
            query_idx = np.r_[query_idx[left], query_idx[right]]
            node = np.r_[2 * node[left], 2 * node[right] + 1]
        return query_idx, node

    def reach(self, queries: np.ndarray, owners: np.ndarray, k: int) -> np.ndarray:
        """Return a radius per query guaranteed to contain k eligible points, or infinity if the tree has fewer.

        The radius comes from the query's leaf, falling back to successive ancestors until one has enough points.
        """
        radius = np.full(len(queries), np.inf)
        leaf = self.leaf_of(queries)
        min_leaf_size = len(self.order) >> self.depth
        for query_idx in (
            _split_into_blocks(np.arange(len(queries)), _QUERY_BLOCK)
            if min_leaf_size >= k
            else ()
        ):
            candidates = self._run(leaf[query_idx, None], self.depth)[0] + np.arange(
                min_leaf_size
            )
            radius[query_idx] = self._kth_distance(
                queries[query_idx], owners[query_idx], candidates, k
            )

        unbounded = np.flatnonzero(np.isinf(radius))
        for node, owner in set(
            zip(leaf[unbounded].tolist(), owners[unbounded].tolist())
        ):
            if len(candidates := self._eligible_around(node, owner, k)) >= k:
                for query_idx in _split_into_blocks(
                    unbounded[(leaf[unbounded] == node) & (owners[unbounded] == owner)],
                    _QUERY_BLOCK,
                ):
                    radius[query_idx] = self._kth_distance(
                        queries[query_idx], owners[query_idx], candidates, k
                    )
        return radius

    def _eligible_around(self, leaf: int, owner: int, k: int) -> np.ndarray:
        """Return indices of points near a leaf that have a different owner: at least k, if available."""
        for level in range(self.depth, -1, -1):
            start, end = self._run(leaf >> (self.depth - level), level)
            eligible = start + np.flatnonzero(self.owners[start:end] != owner)
            if len(eligible) >= _SEARCH_EXPANSION_FACTOR * k:
                break
        centre = self.points[slice(*self._run(leaf, self.depth))].mean(axis=0)
        return eligible[
            self._distances(centre, owner, eligible).argsort()[
                : _SEARCH_EXPANSION_FACTOR * k
            ]
        ]

    def _kth_distance(
        self, queries: np.ndarray, owners: np.ndarray, candidates: np.ndarray, k: int
    ) -> np.ndarray:
        return np.partition(
            self._distances(queries[:, None], owners[:, None], candidates), k - 1
        )[:, k - 1]

    def nearest(
        self, queries: np.ndarray, owners: np.ndarray, radius: np.ndarray, k: int
    ) -> Matches:
        """Find up to k nearest eligible points within each query's radius.

        Returns (query index, point index, distance) arrays, sorted by query and then distance.
        """
        radius = np.minimum(radius, self.reach(queries, owners, k)) + _ROUNDING_MARGIN
        matches = []
        for block in _split_into_blocks(np.arange(len(queries)), _QUERY_BLOCK):
            query_offset, leaf = self.leaves_within(queries[block], radius[block])
            for pair_idx in _split_into_blocks(np.arange(len(leaf)), _VISIT_BLOCK):
                start, end = self._run(leaf[pair_idx], self.depth)
                query_idx = np.repeat(block[query_offset[pair_idx]], end - start)
                point_idx = np.arange(len(query_idx)) + np.repeat(
                    end - (end - start).cumsum(), end - start
                )
                distance = self._distances(
                    queries[query_idx], owners[query_idx], point_idx
                )
                in_radius = np.isfinite(distance) & (distance <= radius[query_idx])
                matches.append(
                    _top_k_matches(
                        query_idx[in_radius],
                        self.order[point_idx[in_radius]],
                        distance[in_radius],
                        k,
                    )
                )
        return _top_k_matches(*map(np.concatenate, zip(*matches)), k)

    def _run(self, node: int | np.ndarray, level: int) -> tuple:
        position = node - (1 << level)
        return (
            position * len(self.order) >> level,
            (position + 1) * len(self.order) >> level,
        )

    def _distances(
        self, queries: np.ndarray, owners: np.ndarray, point_idx: np.ndarray
    ) -> np.ndarray:
        distances = np.sqrt(np.square(queries - self.points[point_idx]).sum(axis=-1))
        return np.where(owners == self.owners[point_idx], np.inf, distances)


def _split_into_blocks(indices: np.ndarray, size: int) -> list[np.ndarray]:
    return [indices[start : start + size] for start in range(0, len(indices), size)]


def _top_k_matches(
    query_idx: np.ndarray, point_idx: np.ndarray, distance: np.ndarray, k: int
) -> Matches:
    order = np.lexsort((distance, query_idx))
    order = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return query_idx[order], point_idx[order], distance[order]
