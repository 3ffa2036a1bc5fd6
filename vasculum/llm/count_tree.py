"""An R-tree over the count vectors of sets.

Tokens are hashed into buckets, and each set is represented by a vector of its token counts per bucket. The sum of
the element-wise minima of two vectors is an upper bound on the sets' overlap. Using the upper corner of a bounding
box in the same sum bounds the overlap with every set in that box (Zhang, Wu, Wang and Xing, "A transformation-based
framework for KNN set similarity search", 2020).
"""

from collections.abc import Sequence

import numpy as np

_FANOUT = 16
_MIN_GROUPS = 16
_MAX_GROUPS = 1024


def is_similar(overlap, size, other_size, threshold_pct: int):
    """Check whether Jaccard similarity is at least ``threshold_pct`` percent. Accepts scalars, arrays or columns."""
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


class CountTree:
    """A bulk-loaded R-tree over ``sets``.

    Tokens unique to one set may be omitted from ``sets``, but must still be counted in ``sizes``.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray) -> None:
        self._points = _build_count_vectors(sets)
        self._sizes = sizes
        self._members = _compute_packing_order(self._points, np.arange(len(sets)))
        # Levels run from the points up to the root's children, storing each box's upper corner and minimum set size.
        self._levels = [(self._points[self._members], sizes[self._members])]
        while len(self._levels[-1][0]) > _FANOUT:
            corners, min_sizes = self._levels[-1]
            offsets = np.arange(0, len(corners), _FANOUT)
            self._levels.append(
                (
                    np.maximum.reduceat(corners, offsets),
                    np.minimum.reduceat(min_sizes, offsets),
                )
            )

    def candidates(
        self, query_index: int, threshold_pct: int, mask: np.ndarray
    ) -> np.ndarray:
        """Return the indices of sets in ``mask`` whose similarity to the query set could reach ``threshold_pct``.

        Results are sorted by similarity upper bound in descending order.
        """
        query_size = self._sizes[query_index]
        nodes = np.zeros(1, np.int64)
        for height, (corners, min_sizes) in reversed(list(enumerate(self._levels))):
            children = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            children = children[children < len(corners)]
            if height == 0:
                children = children[mask[self._members[children]]]
            overlaps = np.minimum(corners[children], self._points[query_index]).sum(
                axis=1
            )
            other_sizes = np.maximum(min_sizes[children], overlaps)
            is_candidate = is_similar(overlaps, query_size, other_sizes, threshold_pct)
            nodes = children[is_candidate]
        return self._members[
            nodes[np.argsort(-(overlaps / (query_size + other_sizes))[is_candidate])]
        ]


def _build_count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Count each set's tokens per hash bucket.

    The overlap bound is tight only with about one token per bucket, so the bucket count scales with mean set size.
    """
    lengths = [len(tokens) for tokens in sets]
    num_buckets = min(max(sum(lengths) // len(sets), _MIN_GROUPS), _MAX_GROUPS)
    flat_indices = (
        np.repeat(np.arange(len(sets)) * num_buckets, lengths)
        + np.concatenate(sets) % num_buckets
    )
    return (
        np.bincount(flat_indices, minlength=len(sets) * num_buckets)
        .astype(np.int32)
        .reshape(len(sets), num_buckets)
    )


def _compute_packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order indices so nearby points share a node, by recursively splitting on the highest-variance dimension."""
    if len(indices) <= _FANOUT:
        return indices
    indices = indices[
        np.argsort(points[indices, points[indices].var(axis=0).argmax()], kind="stable")
    ]
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [
            _compute_packing_order(points, indices[:split]),
            _compute_packing_order(points, indices[split:]),
        ]
    )
