"""A hierarchical index for finding 64-bit fingerprints within a small Hamming distance.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). Adjacent fingerprints in Gray code order share their leading bits, so a tree over that order can
store those bits once, in an ancestor node. The search accumulates the Hamming distance as it descends, and prunes
a node pair as soon as the distance exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Number of node pairs compared per batch. The search holds at most four times as many per tree level.
PAIRS_PER_STEP = 1 << 15


class _TreeLevel(NamedTuple):
    """One tree level. Node ``i`` has children ``2i`` and ``2i + 1``; its leaves match ``pattern`` under ``mask``."""

    pattern: np.ndarray
    mask: np.ndarray
    first_bucket: np.ndarray
    last_bucket: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each code in the reflected binary Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> shift
    return codes


class GrayIndex:
    """An index over one or more unsigned fingerprints. Only fingerprints in the same bucket are compared."""

    def __init__(self, fingerprints: np.ndarray, buckets: np.ndarray):
        order = np.lexsort((gray_rank(fingerprints), buckets))
        self.fingerprints = fingerprints[order]
        self._levels = [
            _TreeLevel(
                self.fingerprints,
                ~np.zeros_like(fingerprints),
                buckets[order],
                buckets[order],
            )
        ]
        while len((children := self._levels[-1]).mask) > 1:
            left = np.arange(0, len(children.mask), 2)
            right = np.minimum(left + 1, len(children.mask) - 1)
            mask = (
                children.mask[left]
                & children.mask[right]
                & ~(children.pattern[left] ^ children.pattern[right])
            )
            pattern = children.pattern[left] & mask
            self._levels.append(
                _TreeLevel(
                    pattern,
                    mask,
                    children.first_bucket[left],
                    children.last_bucket[right],
                )
            )

    def components(self, max_distance: int) -> np.ndarray:
        """Label each of ``fingerprints`` with the smallest index in its connected component of near pairs."""
        parents = np.arange(len(self.fingerprints))
        for left, right in self.near_pairs(max_distance):
            while len(left):
                left = _find_roots(parents, left)
                right = _find_roots(parents, right)
                roots_differ = left != right
                left, right = (
                    np.minimum(left, right)[roots_differ],
                    np.maximum(left, right)[roots_differ],
                )
                np.minimum.at(parents, right, left)
        return _find_roots(parents, np.arange(len(parents)))

    def near_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of all pairs within Hamming distance ``max_distance``, in bounded batches."""
        root = np.zeros(1, np.int64)
        stack = [
            (
                len(self._levels) - 1,
                root,
                root,
                np.zeros(1, np.uint8),
                np.zeros(1, np.uint64),
            )
        ]
        while stack:
            height, left, right, distance, parent_mask = stack.pop()
            level = self._levels[height]
            mask = level.mask[left] & level.mask[right]
            distance = distance + np.bitwise_count(
                (level.pattern[left] ^ level.pattern[right]) & mask & ~parent_mask
            )
            active = np.flatnonzero(
                (distance <= max_distance)
                & (level.last_bucket[left] >= level.first_bucket[right])
            )
            if height == 0:
                active = active[left[active] != right[active]]
                yield left[active], right[active]
                continue
            child_left = (2 * left[active, None] + [0, 0, 1, 1]).ravel()
            child_right = (2 * right[active, None] + [0, 1, 0, 1]).ravel()
            child_pairs = np.flatnonzero(
                (child_left <= child_right)
                & (child_right < len(self._levels[height - 1].mask))
            )
            for start in range(0, len(child_pairs), PAIRS_PER_STEP):
                batch = child_pairs[start : start + PAIRS_PER_STEP]
                parent_idx = active[batch // 4]
                stack.append(
                    (
                        height - 1,
                        child_left[batch],
                        child_right[batch],
                        distance[parent_idx],
                        mask[parent_idx],
                    )
                )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find root of each node, applying path halving to ``parents`` in place."""
    while (parents[nodes] != nodes).any():
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes
