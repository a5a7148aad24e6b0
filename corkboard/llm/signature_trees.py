"""Signature trees over token sets, and a set similarity join using dual-tree traversal."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

# The traversal compares node pairs in batches, capped by pair count and by 64-bit word count.
_PAIRS_PER_STEP = 2**10
_WORDS_PER_STEP = 2**19


def can_reach_threshold(threshold: Fraction, overlap, left_sizes, right_sizes):
    """Check whether sets in two size ranges can reach the Jaccard threshold.

    ``overlap`` is an upper bound on the intersection size. Values may be arrays or Spark columns.
    The check is exact when each range is a single size and ``overlap`` is the true overlap.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    (left_min, left_max), (right_min, right_max) = left_sizes, right_sizes
    return (
        (overlap * (numerator + denominator) >= (left_min + right_min) * numerator)
        & (left_max * denominator >= right_min * numerator)
        & (right_max * denominator >= left_min * numerator)
    )


def token_bitmaps(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap per set from the sets' concatenated tokens.

    Each shared token gets its own bit, so the popcount of two ANDed bitmaps is the exact overlap.
    """
    _, token_ids, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    shared_positions = np.flatnonzero(is_shared[token_ids])
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[shared_positions]
    word, bit = np.divmod((np.cumsum(is_shared) - 1)[token_ids[shared_positions]], 64)
    bitmaps = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(bitmaps, (set_ids, word), np.uint64(1) << bit.astype(np.uint64))
    return bitmaps


class _TreeLevel(NamedTuple):
    bitmaps: np.ndarray
    least: np.ndarray
    most: np.ndarray


class SignatureTree:
    """Binary tree over ``members``, sorted by set size.

    Each node stores the bitwise OR of its sets' bitmaps and their minimum and maximum sizes.
    """

    def __init__(
        self, members: np.ndarray, bitmaps: np.ndarray, sizes: np.ndarray, height: int
    ) -> None:
        self.members = members[np.argsort(sizes[members], kind="stable")]
        self.levels = [
            _TreeLevel(bitmaps[self.members], sizes[self.members], sizes[self.members])
        ]
        for _ in range(height):
            child_level = self.levels[-1]
            starts = np.arange(0, len(child_level.least), 2)
            reductions = zip((np.bitwise_or, np.minimum, np.maximum), child_level)
            self.levels.append(
                _TreeLevel(
                    *(ufunc.reduceat(values, starts) for ufunc, values in reductions)
                )
            )

    def common_class(self, cluster_ids: np.ndarray, level: int) -> np.ndarray:
        """Return the cluster ID shared by each node's sets at ``level``, or -1 if they differ."""
        member_clusters = cluster_ids[self.members]
        starts = np.arange(0, len(member_clusters), 1 << level)
        min_ids = np.minimum.reduceat(member_clusters, starts)
        return np.where(
            min_ids == np.maximum.reduceat(member_clusters, starts), min_ids, -1
        )


def find_similar_sets(
    left: SignatureTree,
    right: SignatureTree,
    threshold: Fraction,
    cluster_ids: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Yield member pairs from different clusters with Jaccard similarity of at least ``threshold``.

    The trees must have the same height; pass one tree twice for a self-join. A node pair is pruned
    if its bitmap overlap is too small for its set sizes, or if all its sets are in one cluster.
    The caller may merge clusters by updating ``cluster_ids`` during iteration.
    """
    batch_size = max(
        1, min(_PAIRS_PER_STEP, _WORDS_PER_STEP // left.levels[0].bitmaps.shape[1])
    )
    stack = [(len(left.levels) - 1, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        level, a, b = stack.pop()
        left_level = left.levels[level]
        right_level = right.levels[level]
        left_clusters = left.common_class(cluster_ids, level)[a]
        is_unmerged = (left_clusters < 0) | (
            left_clusters != right.common_class(cluster_ids, level)[b]
        )
        a, b = a[is_unmerged], b[is_unmerged]
        overlap = np.bitwise_count(left_level.bitmaps[a] & right_level.bitmaps[b]).sum(
            axis=1, dtype=int
        )
        size_ranges = (left_level.least[a], left_level.most[a]), (
            right_level.least[b],
            right_level.most[b],
        )
        is_candidate = can_reach_threshold(threshold, overlap, *size_ranges)
        a, b = a[is_candidate], b[is_candidate]
        if level == 0:
            for left_id, right_id in zip(
                left.members[a].tolist(), right.members[b].tolist()
            ):
                if cluster_ids[left_id] != cluster_ids[right_id]:
                    yield left_id, right_id
            continue
        a = (2 * a[:, None] + [0, 0, 1, 1]).ravel()
        b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
        is_valid = (a < len(left.levels[level - 1].least)) & (
            b < len(right.levels[level - 1].least)
        )
        if left is right:
            is_valid &= a <= b
        a, b = a[is_valid], b[is_valid]
        for start in reversed(range(0, len(a), batch_size)):
            stack.append(
                (
                    level - 1,
                    a[start : start + batch_size],
                    b[start : start + batch_size],
                )
            )
