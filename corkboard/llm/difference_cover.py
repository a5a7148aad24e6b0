"""Fixed-depth suffix sorting using the difference cover {1, 2} modulo 3 (DC3).

Implements the algorithm of Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array
Construction" (2006). The reduced strings aren't materialised: at each recursion level, a rank is
stored at the offset of the bytes it represents, and the next symbol is ``stride`` offsets later.
"""

from collections.abc import Iterable

import numpy as np

# Recursion base case: prefixes of up to this many symbols are sorted directly.
_DIRECT_DEPTH = 6


def _dense_ranks(keys: np.ndarray, upper_bound: int) -> np.ndarray:
    """Return the zero-based dense rank of each key. All keys must be below ``upper_bound``."""
    index_bits = len(keys).bit_length()
    if upper_bound << index_bits >= 2**63:
        return np.unique(keys, return_inverse=True)[1]
    # Sorting keys with their index packed into the low bits is several times faster than argsort.
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    sorted_keys = packed >> index_bits
    ranks = np.zeros(len(keys), np.int64)
    ranks[packed[1:] & (1 << index_bits) - 1] = np.cumsum(
        sorted_keys[1:] != sorted_keys[:-1]
    )
    return ranks


def _rank_tuples(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return the dense lexicographic ranks of tuples given as columns."""
    keys, upper_bound = np.int64(0), 1
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if (
            upper_bound > len(column)
            and (upper_bound * radix) << len(column).bit_length() >= 2**63
        ):
            keys = _dense_ranks(keys, upper_bound)
            upper_bound = len(column)
        keys = keys * radix + column
        upper_bound = upper_bound * radix
    return _dense_ranks(keys, upper_bound)


def _scatter_by_offset(
    values: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    by_offset = np.zeros(size, np.int32)
    by_offset[offsets] = values
    return by_offset


def _count_smaller(ranks: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """For each dense rank, count the entries selected by ``mask`` that have a smaller rank."""
    counts = np.bincount(ranks[mask], minlength=len(ranks))
    return (np.cumsum(counts) - counts)[ranks]


def _rank_suffixes(
    symbols: np.ndarray,
    offsets: np.ndarray,
    suffix_lengths: np.ndarray,
    stride: int,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``offsets`` with at least ``depth`` symbols left, and ranks of those prefixes."""
    suffixes = offsets[suffix_lengths[offsets] >= depth * stride]
    if depth <= _DIRECT_DEPTH:
        return suffixes, _rank_tuples(
            symbols[suffixes + step * stride] for step in range(depth)
        )

    sample = offsets[
        (offsets // stride % 3 != 0) & (suffix_lengths[offsets] >= 3 * stride)
    ]
    triple_ranks = _rank_tuples(symbols[sample + step * stride] for step in range(3))
    triple_ranks = _scatter_by_offset(triple_ranks, sample, len(suffix_lengths))
    sample_depth = (depth - 2) // 3
    sample, sample_ranks = _rank_suffixes(
        triple_ranks, sample, suffix_lengths, 3 * stride, sample_depth
    )
    sample_ranks = _scatter_by_offset(sample_ranks, sample, len(suffix_lengths))

    # Each shift maps two of the three residue classes into the sample, where one rank covers most
    # of the prefix. A suffix's rank is the number of smaller suffixes across all three classes.
    residues = suffixes // stride % 3
    ranks = np.zeros(len(suffixes), np.int64)
    for shift in range(3):
        shifted_residues = (residues + shift) % 3
        indices = np.flatnonzero(shifted_residues)
        starts, is_residue_one = suffixes[indices], shifted_residues[indices] == 1
        head = [symbols[starts + step * stride] for step in range(shift)]
        tail = [
            symbols[starts + step * stride]
            for step in range(shift + 3 * sample_depth, depth)
        ]
        tuple_ranks = _rank_tuples(
            [*head, sample_ranks[starts + shift * stride], *tail]
        )
        ranks[indices] += (
            _count_smaller(tuple_ranks, is_residue_one)
            + _count_smaller(tuple_ranks, ~is_residue_one) * is_residue_one
        )
    return suffixes, ranks


def sort_suffixes(
    text: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array sorted by the first ``depth`` bytes, and each entry's prefix rank.

    ``suffix_lengths`` gives the number of bytes from each offset to the end of its string. Suffixes
    shorter than ``depth`` are excluded. Two entries have the same rank if and only if their
    prefixes are equal.
    """
    suffixes, ranks = _rank_suffixes(
        text, np.arange(len(text), dtype=np.int32), suffix_lengths, 1, depth
    )
    entries = np.sort(ranks << 32 | suffixes)
    return entries & 0xFFFFFFFF, entries >> 32
