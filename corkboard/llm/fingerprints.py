"""Find duplicate fingerprints in a corpus.

There can be one fingerprint per word, too many to store as individual Spark rows. They are shuffled
as binary payloads, one per task and bucket, at about 11 bytes per fingerprint. Map-side
deduplication limits skew: even the most frequent value reaches its bucket only once per batch of
about a million fingerprints.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from corkboard.llm.blocks import to_list_array, mix64, find_run_starts
from corkboard.session import get_shuffle_partitions

# Number of fingerprints a task holds in memory at a time.
BUCKET_SIZE = 2**20

_ENTRY = np.dtype([("value", "<u8"), ("row", "<i8"), ("place", "<i4"), ("state", "u1")])
_ALONE, _FIRST_COPY, _LATER_COPY = range(3)
_PARCELS = "bucket long, entries binary"


class Fingerprints(NamedTuple):
    """Two independent 64-bit hashes of the content at position ``place`` in document ``row``.

    ``route`` selects the bucket in which ``value`` is compared, so the collision probability is
    ``BUCKET_SIZE / 2**64`` per fingerprint, regardless of corpus size.
    """

    row: np.ndarray
    place: np.ndarray
    value: np.ndarray
    route: np.ndarray


def _serialize_buckets(
    entries: np.ndarray, bucket_hashes: np.ndarray, n_buckets: int
) -> pa.Table:
    """Serialise one payload per bucket, transposed into byte planes for shuffle compression."""
    bucket_ids = ((bucket_hashes >> np.uint64(24)) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    entry_bytes = (
        entries.view(np.uint8).reshape(-1, _ENTRY.itemsize).take(order, axis=0)
    )
    starts = find_run_starts(bucket_ids)
    payloads = [
        entry_bytes[start:end].T.tobytes()
        for start, end in pairwise([*starts, len(entry_bytes)])
    ]
    return pa.table(
        {
            "bucket": bucket_ids[starts].astype(np.int64),
            "entries": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_buckets(parcels: pa.Table) -> np.ndarray:
    byte_arrays = [
        np.frombuffer(payload.as_buffer(), np.uint8).reshape(_ENTRY.itemsize, -1).T
        for payload in parcels["entries"]
    ]
    entry_bytes = np.empty((sum(map(len, byte_arrays)), _ENTRY.itemsize), np.uint8)
    return np.concatenate(byte_arrays, out=entry_bytes).view(_ENTRY).ravel()


def _mark_duplicates(entries: np.ndarray) -> None:
    """Mark duplicates in place, choosing one ``_FIRST_COPY`` to represent each repeated value."""
    candidate_indices = np.flatnonzero(entries["state"] != _LATER_COPY)
    values = entries["value"][candidate_indices]
    order = np.argsort(values)
    duplicate_indices = np.flatnonzero(np.diff(values[order]) == 0)
    entries["state"][candidate_indices[order[duplicate_indices]]] = _FIRST_COPY
    entries["state"][candidate_indices[order[duplicate_indices + 1]]] = _LATER_COPY


def _batch_fingerprints(chunks: Iterable[Fingerprints]) -> Iterator[list[Fingerprints]]:
    pending, size = [], 0
    for chunk in chunks:
        pending.append(chunk)
        size += len(chunk.row)
        if size >= BUCKET_SIZE:
            yield pending
            pending, size = [], 0
    if size:
        yield pending


def _partition_fingerprints(chunks: list[Fingerprints], n_buckets: int) -> pa.Table:
    bucket_hashes = np.concatenate([chunk.route for chunk in chunks])
    entries = np.zeros(len(bucket_hashes), _ENTRY)
    for field in ("value", "row", "place"):
        entries[field] = np.concatenate([getattr(chunk, field) for chunk in chunks])
    _mark_duplicates(entries)
    is_later_copy = entries["state"] == _LATER_COPY
    entries["value"][is_later_copy] = 0
    bucket_hashes[is_later_copy] = mix64(entries["row"][is_later_copy])
    return _serialize_buckets(entries, bucket_hashes, n_buckets)


def _group_duplicates_by_document(parcels: pa.Table) -> pa.Table:
    entries = _deserialize_buckets(parcels)
    row_ids, doc_indices = np.unique(entries["row"], return_inverse=True)
    packed_keys = np.sort(doc_indices << 32 | entries["place"])
    positions = to_list_array(
        (packed_keys & 0xFFFFFFFF).astype(np.int32), find_run_starts(packed_keys >> 32)
    )
    return pa.table({"row": row_ids, "places": positions})


def find_duplicate_positions(
    df: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], Iterable[Fingerprints]],
    estimated_count: int,
) -> DataFrame:
    """Return the sorted positions (``places``) of duplicate fingerprints per ``row`` that has any.

    ``estimated_count`` is the approximate number of fingerprints. It only sets the bucket count.
    """
    n_buckets = max(
        get_shuffle_partitions(df.sparkSession), estimated_count // BUCKET_SIZE
    )

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks in _batch_fingerprints(
            chunk for batch in batches for chunk in fingerprint_fn(batch)
        ):
            yield from _partition_fingerprints(chunks, n_buckets).to_batches()

    def find_bucket_duplicates(parcels: pa.Table) -> pa.Table:
        entries = _deserialize_buckets(parcels)
        _mark_duplicates(entries)
        duplicates = entries[entries["state"] != _ALONE]
        duplicates["value"] = 0
        return _serialize_buckets(duplicates, mix64(duplicates["row"]), n_buckets)

    # Sort for determinism: a retried task must mark the same duplicates regardless of input order.
    return (
        df.sortWithinPartitions("row")
        .mapInArrow(partition_batches, _PARCELS)
        .groupBy("bucket")
        .applyInArrow(find_bucket_duplicates, _PARCELS)
        .groupBy("bucket")
        .applyInArrow(_group_duplicates_by_document, "row long, places array<int>")
    )
