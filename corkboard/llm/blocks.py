"""Byte buffers of text, with vectorised word splitting and hashing for use on executors."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in blocks of about this size to keep the working arrays CPU cache-friendly.
BLOCK_BYTES = 2**18

# The increment and the two multipliers of the SplitMix64 generator: odd, with well-mixed bits.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), HASH_MULTIPLIERS[1:]):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of entries that are equal in all ``columns``."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's group id and index within the group, given contiguous group sizes."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def to_list_array(values: np.ndarray | pa.Array, starts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from ``values`` and the start offset of each list."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def split_batch(
    batch: pa.RecordBatch, target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``target_bytes`` of ``text`` each. Longer texts are not split."""
    end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
    for start, end in pairwise(
        [*find_run_starts(end_offsets // target_bytes), len(batch)]
    ):
        yield batch.slice(start, end - start)


def polynomial_hashes(
    tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int
) -> np.ndarray:
    """Return the Rabin-Karp hash of each ``tokens[start:end]`` modulo 2**64. ``base`` must be odd.

    Instead of rolling the hash, this takes differences of prefix sums and divides out the power of
    ``base`` at the start of each window.
    """
    powers = np.cumprod(np.full(len(tokens), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(tokens), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * powers, out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]


class TextBlock:
    """Space-delimited texts in one buffer, with byte offsets ``starts`` and lengths ``sizes``."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8])
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.cumsum(self.sizes + 1) - self.sizes

    def bytes(self) -> np.ndarray:
        """Return a uint8 view of the buffer."""
        return np.frombuffer(self.data, np.uint8)

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each offset as a little-endian uint64."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of words delimited by ASCII whitespace."""
        values = self.bytes()
        is_whitespace = (values == 0x20) | ((values >= 0x09) & (values <= 0x0D))
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        return boundaries[0::2], boundaries[1::2]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of every word and the word count of each text."""
        starts, ends = self.word_spans()
        word_idx, chunk_idx = expand_group_indices((ends - starts + 7) // 8)
        offsets = starts[word_idx] + 8 * chunk_idx
        remaining_bytes = (ends[word_idx] - offsets).astype(np.uint64)
        chunks = self.octets()[offsets] << (64 - 8 * np.minimum(remaining_bytes, 8))
        chunk_hashes = mix64(chunks + remaining_bytes * np.uint64(HASH_MULTIPLIERS[0]))
        word_hashes = np.add.reduceat(chunk_hashes, np.flatnonzero(chunk_idx == 0))
        return word_hashes, np.diff(
            np.searchsorted(starts, self.starts), append=len(starts)
        )
