"""An R-tree over count vectors that generates candidates for set similarity search.

Elements are hashed into buckets, and each set is represented by its vector of bucket counts. The
overlap of two sets is at most the sum of their per-bucket minima. The same sum, computed against
a bounding box's upper corner, bounds the overlap with every set in the box (Zhang et al., 2017).
"""

from collections.abc import Sequence

import numpy as np

FAN_OUT = 8

# Caps a tree's memory at about 20 MB. Using fewer buckets only makes the filter less selective.
_MAX_COORDINATES = 1 << 22


class CountTree:
    """A packed R-tree in which the children of node `n` start at `n * FAN_OUT` in the next level.

    Each set is an array of distinct hashes. The bucket count is roughly the mean set size, because
    with far fewer buckets, sets of the same size have nearly identical count vectors.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        sizes = np.array([len(elements) for elements in sets])
        self._n_groups = max(16, min(int(sizes.mean()), _MAX_COORDINATES // len(sets)))
        points = np.stack([self._point(elements) for elements in sets])
        self._order = _order_by_locality(points, np.arange(len(sets)))
        self._levels = [(points[self._order], sizes[self._order])]
        while len(self._levels[0][1]) > FAN_OUT:
            max_counts, min_sizes = self._levels[0]
            starts = np.arange(0, len(min_sizes), FAN_OUT)
            nodes = np.maximum.reduceat(max_counts, starts), np.minimum.reduceat(
                min_sizes, starts
            )
            self._levels.insert(0, nodes)

    def candidates(
        self, elements: np.ndarray, percent: int, mask: np.ndarray
    ) -> np.ndarray:
        """Return indices of the sets in `mask` that may reach `percent`, most likely first."""
        point = self._point(elements)
        leaves = np.flatnonzero(mask[self._order])
        leaves_per_node = FAN_OUT ** len(self._levels)
        for max_counts, min_sizes in self._levels:
            leaves_per_node //= FAN_OUT
            nodes, leaf_to_node = np.unique(
                leaves // leaves_per_node, return_inverse=True
            )
            max_overlap = np.minimum(max_counts[nodes], point).sum(
                axis=1, dtype=np.int64
            )
            min_union = len(elements) + np.maximum(min_sizes[nodes] - max_overlap, 0)
            slack = (100 * max_overlap - percent * min_union)[leaf_to_node]
            leaves = leaves[slack >= 0]
            slack = slack[slack >= 0]
        return self._order[leaves[np.argsort(-slack, kind="stable")]]

    def _point(self, elements: np.ndarray) -> np.ndarray:
        return np.bincount(elements % self._n_groups, minlength=self._n_groups).astype(
            np.int32
        )


def _order_by_locality(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for bulk loading by recursively splitting the widest axis at a node boundary."""
    if len(indices) <= FAN_OUT:
        return indices
    widest_axis = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, widest_axis], kind="stable")]
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [_order_by_locality(points, half) for half in np.split(indices, [split])]
    )
