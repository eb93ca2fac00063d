"""An R-tree over the count vectors of sets, for Jaccard self-joins (Zhang et al., 2017).

Tokens are hashed into groups, and each set is represented by its per-group counts. The overlap of two
sets is at most the sum of their element-wise minima. A bounding box's upper corner bounds that sum
for every point inside it, so entire pairs of boxes can be pruned at once.
"""

from fractions import Fraction

import numpy as np

from demandcast.llm.shingles import counter_index

FANOUT = 8
# Too many tokens per group make unrelated sets look similar, so the group count scales with set size.
TOKENS_PER_GROUP, MIN_GROUPS = 8, 32
_MAX_CELLS_PER_BATCH = 2**21


def count_vector(tokens: np.ndarray) -> np.ndarray:
    """Count a set's tokens per hash group. The number of groups is a power of two."""
    num_groups = max(MIN_GROUPS, 1 << (len(tokens) // TOKENS_PER_GROUP).bit_length())
    return np.bincount(counter_index(tokens, num_groups), minlength=num_groups)


def as_points(vectors: list[np.ndarray]) -> np.ndarray:
    """Reduce all count vectors to the dimension of the shortest by merging groups."""
    num_groups = min(map(len, vectors))
    return np.array(
        [
            vector.reshape(-1, num_groups).sum(axis=0, dtype=np.int64)
            for vector in vectors
        ]
    )


def meets_jaccard_threshold(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    """Check whether the Jaccard similarity of two sets is at least `threshold`, using exact arithmetic."""
    return overlap * threshold.denominator >= threshold.numerator * (size_sum - overlap)


class CountRTree:
    """A bulk-loaded R-tree. Each level stores its boxes' upper corners and minimum and maximum set sizes."""

    def __init__(self, points: np.ndarray):
        self._order = _spatial_order(points, np.arange(len(points)))
        sizes = points.sum(axis=1, dtype=np.int64)[self._order]
        self._levels = [(points[self._order].astype(np.int32), sizes, sizes)]
        while len(self._levels[0][0]) > FANOUT:
            corners, min_sizes, max_sizes = self._levels[0]
            offsets = np.arange(0, len(corners), FANOUT)
            reductions = (
                (np.maximum, corners),
                (np.minimum, min_sizes),
                (np.maximum, max_sizes),
            )
            self._levels.insert(
                0,
                tuple(ufunc.reduceat(values, offsets) for ufunc, values in reductions),
            )

    def possible_pairs(self, threshold: Fraction) -> np.ndarray:
        """Return candidate pairs of point indices, pruning node pairs top-down by the overlap bound."""
        left = right = np.zeros(1, np.int64)
        left_child, right_child = np.divmod(np.arange(FANOUT**2), FANOUT)
        for corners, min_sizes, max_sizes in self._levels:
            left, right = (
                FANOUT * left[:, None] + left_child,
                FANOUT * right[:, None] + right_child,
            )
            is_valid = (left <= right) & (right < len(corners))
            left, right = left[is_valid], right[is_valid]
            batches = np.array_split(
                np.arange(len(left)),
                len(left) * corners.shape[1] // _MAX_CELLS_PER_BATCH + 1,
            )
            overlap = np.concatenate(
                [
                    np.minimum(corners[left[batch]], corners[right[batch]]).sum(axis=1)
                    for batch in batches
                ]
            )
            overlap = overlap.clip(max=np.minimum(max_sizes[left], max_sizes[right]))
            is_candidate = meets_jaccard_threshold(
                overlap, min_sizes[left] + min_sizes[right], threshold
            )
            left, right = left[is_candidate], right[is_candidate]
        return self._order[np.column_stack([left, right])[left < right]]


def _spatial_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points into compact blocks sized in powers of `FANOUT` by recursively splitting on the widest axis."""
    if len(indices) <= FANOUT:
        return indices
    subset = points[indices]
    indices = indices[
        np.argsort(subset[:, np.ptp(subset, axis=0).argmax()], kind="stable")
    ]
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(indices):
        subtree_size *= FANOUT
    split = subtree_size * max(1, len(indices) // subtree_size // 2)
    return np.concatenate(
        [
            _spatial_order(points, indices[:split]),
            _spatial_order(points, indices[split:]),
        ]
    )
