"""An in-memory forest of random-projection trees over a single task's unit vectors."""

import heapq
import math
from collections.abc import Iterator
from itertools import islice

import numpy as np


class ProjectionForest:
    """Balanced random-projection trees for approximate nearest neighbour search.

    Each node projects its points onto the line through two random ones and splits at the median.
    The children of node `n` are `2n` and `2n + 1`, with the root at 1.
    """

    def __init__(
        self, points: np.ndarray, n_trees: int, leaf_size: int, rng: np.random.Generator
    ):
        self._points = points
        self._first_leaf = 1 << max(0, math.ceil(math.log2(len(points) / leaf_size)))
        self._normals = np.zeros(
            (n_trees, self._first_leaf, points.shape[1]), np.float32
        )
        self._cuts = np.zeros((n_trees, self._first_leaf), np.float32)
        self._leaves = [self._grow(tree, rng) for tree in range(n_trees)]

    def leaves_by_distance(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each leaf's point indices, nearest first, using one priority queue for all trees.

        A branch's priority is the sum of squared distances from the query to the hyperplanes that
        separate it from that branch.
        """
        margins = self._normals @ query.astype(np.float32) - self._cuts
        queue = [(0.0, tree, 1) for tree in range(len(self._leaves))]
        while queue:
            distance, tree, node = heapq.heappop(queue)
            while node < self._first_leaf:
                margin = margins.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
            yield self._leaves[tree][node - self._first_leaf]

    def candidates(
        self, query: np.ndarray, n_leaves: int, min_points: int
    ) -> np.ndarray:
        """Return point indices from the nearest `n_leaves` leaves, or more to reach `min_points`."""
        leaves = self.leaves_by_distance(query)
        is_candidate = np.zeros(len(self._points), bool)
        is_candidate[np.concatenate(list(islice(leaves, n_leaves)))] = True
        while np.count_nonzero(is_candidate) < min(min_points, len(is_candidate)):
            is_candidate[next(leaves)] = True
        return np.flatnonzero(is_candidate)

    def leaves_for_recall(self, recall: float, k: int, probes: np.ndarray) -> int:
        """Estimate how many leaves to search for the target recall@k, using `probes` as queries."""
        leaf_counts = [1]
        for probe in probes:
            query = self._points[probe]
            is_missing = np.zeros(len(self._points), bool)
            is_missing[np.argsort(self._points @ query)[-k - 1 :]] = True
            is_missing[probe] = False
            expected_len = len(leaf_counts) + np.count_nonzero(is_missing)
            for n_leaves, leaf in enumerate(self.leaves_by_distance(query), 1):
                if n_found := np.count_nonzero(is_missing[leaf]):
                    leaf_counts += [n_leaves] * n_found
                    is_missing[leaf] = False
                if len(leaf_counts) == expected_len:
                    break
        return int(np.quantile(leaf_counts, recall, method="higher"))

    def _grow(self, tree: int, rng: np.random.Generator) -> list[np.ndarray]:
        indices_by_node = {1: np.arange(len(self._points))}
        for node in range(1, self._first_leaf):
            indices = rng.permutation(indices_by_node.pop(node))
            normal = self._points[indices[0]] - self._points[indices[-1]]
            normal /= np.linalg.norm(normal) or 1
            projections = self._points[indices] @ normal
            order = np.argsort(projections)
            mid = len(indices) // 2
            self._normals[tree, node] = normal
            self._cuts[tree, node] = (
                projections[order[mid - 1]] + projections[order[mid]]
            ) / 2
            indices_by_node[2 * node], indices_by_node[2 * node + 1] = (
                indices[order[:mid]],
                indices[order[mid:]],
            )
        return list(indices_by_node.values())
