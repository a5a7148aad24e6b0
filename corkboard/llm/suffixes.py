"""Remove repeated byte strings using a partitioned suffix array.

Only suffixes with equal prefixes need to be compared. Suffixes are therefore partitioned by their
*anchor* (minimizer), the minimum hash over shorter substrings of the prefix. Consecutive suffixes
usually share an anchor and are shuffled together as one *segment* of text. Each partition is sorted
with the difference-cover algorithm, and adjacent entries with equal prefixes are duplicates.

Hashes only determine partitioning; every match is verified on the actual bytes. A segment whose
anchor occurs nowhere else cannot match, so it is not shuffled. Two steps bound partition size: each
task deduplicates its segments before the shuffle, and the segments of any anchor that is still
skewed are repartitioned with longer anchors.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    struct,
    substr,
    zeroifnull,
    zip_with,
)

from corkboard.llm.blocks import (
    HASH_MULTIPLIERS,
    TextBlock,
    mix64,
    split_batch,
    find_run_starts,
    expand_group_indices,
)
from corkboard.llm.corpus import Corpus, let, text_or_empty, total_bytes
from corkboard.llm.difference_cover import sort_suffixes
from corkboard.llm.fingerprints import Fingerprints, find_duplicate_positions
from corkboard.llm.workspace import Workspace, keep
from corkboard.session import get_shuffle_partitions

# Sorting takes about 50 bytes of memory per byte of text.
PARTITION_BYTES = 2**19
SKEW_THRESHOLD_BYTES = 2**22

# Maximum suffixes per segment, and the approximate bytes of segments deduplicated at a time.
_MAX_SUFFIXES = 1024
_MERGED_BYTES = 2**25
# Each repartitioning of a skewed anchor divides slack (prefix bytes outside the anchor) by this.
_REFINEMENT = 12
_SEGMENT_SCHEMA = (
    "row long, start long, end long, anchor long, copied boolean, text binary"
)
_SPAN_SCHEMA = "row long, start long, end long"


class _Segments(NamedTuple):
    """The segments of a text block, as parallel arrays.

    ``number`` is a segment's index within its ``document``. ``periodic`` is true if the anchor
    occurs more than once in the segment.
    """

    document: np.ndarray
    number: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def _substring_hashes(block: TextBlock, size: int) -> np.ndarray:
    hashes, window_size = (
        (mix64(block.octets()), 8) if size >= 8 else (mix64(block.bytes()), 1)
    )
    while window_size < size:
        step = min(window_size, size - window_size)
        hashes = (
            hashes[:-step] * np.uint64(HASH_MULTIPLIERS[0] + 2 * window_size)
            + hashes[step:]
        )
        window_size += step
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = np.minimum(values[:-step], values[step:])
        window_size += step
    return values


def _split_into_segments(block: TextBlock, length: int, slack: int) -> _Segments:
    """Split texts into segments wherever the anchor changes.

    Texts must have at least ``length`` bytes. Each anchor hashes ``length - slack`` bytes.
    """
    hashes = _substring_hashes(block, length - slack)
    anchors = _sliding_minima(hashes, slack + 1)
    limits = block.starts + block.sizes - length + 1
    boundaries = np.sort(
        np.concatenate([find_run_starts(anchors)[1:], block.starts, limits])
    )
    doc_idx = np.searchsorted(block.starts, boundaries[:-1], "right") - 1
    suffix_counts = np.where(boundaries[:-1] < limits[doc_idx], np.diff(boundaries), 0)

    run_idx, chunk_idx = expand_group_indices(-(-suffix_counts // _MAX_SUFFIXES))
    first = boundaries[run_idx] + chunk_idx * _MAX_SUFFIXES
    last = np.minimum(first + _MAX_SUFFIXES, boundaries[run_idx + 1]) - 1
    recurrences = np.flatnonzero(hashes[: len(anchors) - 1] == anchors[1:])
    periodic = np.searchsorted(recurrences, last) > np.searchsorted(recurrences, first)
    doc_idx, segment_idx = expand_group_indices(np.bincount(doc_idx[run_idx]))
    return _Segments(
        doc_idx, segment_idx, first, last + length, mix64(anchors[first]), periodic
    )


def _anchor_fingerprints(
    batch: pa.RecordBatch, length: int, slack: int
) -> Iterator[Fingerprints]:
    """Yield each segment's anchor fingerprint, twice if the anchor recurs within the segment."""
    for chunk in split_batch(batch):
        segments = _split_into_segments(
            TextBlock(chunk["text"].to_pylist()), length, slack
        )
        row_ids = chunk["row"].to_numpy()[segments.document]
        fingerprints = Fingerprints(
            row_ids, segments.number, segments.anchor, segments.anchor
        )
        yield fingerprints
        yield Fingerprints(*(column[segments.periodic] for column in fingerprints))


def _select_marked_segments(
    chunk: pa.RecordBatch, length: int, slack: int
) -> pa.RecordBatch:
    """Return the segments whose indices are listed in their document's ``places`` column."""
    block = TextBlock(chunk["text"].to_pylist())
    segments = _split_into_segments(block, length, slack)
    parent_idx, _ = expand_group_indices(chunk["places"].value_lengths().to_numpy())
    marked = np.unique(
        find_run_starts(segments.document)[parent_idx]
        + chunk["places"].flatten().to_numpy()
    )
    doc_idx = segments.document[marked]
    start = segments.start[marked]
    end = segments.end[marked]
    texts = [block.data[low:high] for low, high in zip(start.tolist(), end.tolist())]
    return pa.record_batch(
        {
            "row": chunk["row"].take(doc_idx),
            "start": start - block.starts[doc_idx],
            "end": end - block.starts[doc_idx],
            "anchor": segments.anchor[marked].view(np.int64),
            "text": pa.array(texts, pa.binary()),
        }
    )


def _deduplicate_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Flag identical segments as ``copied`` and set the text to null in all but the first."""
    codes = segments["text"].dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    indices = np.arange(len(codes))
    texts = segments["text"].take(
        pa.array(indices, mask=first_indices[codes] != indices)
    )
    flagged = segments.drop_columns("text").append_column(
        "copied", pa.array(counts[codes] > 1)
    )
    return flagged.append_column("text", texts)


def _find_repeats_in_partition(segments: pa.Table, length: int) -> pa.Table:
    """Sort a partition's suffixes and return the spans of repeated ``length``-byte prefixes."""
    block = TextBlock(segments["text"].to_pylist())
    ends = np.append(block.starts + block.sizes, 0).astype(np.int32)
    suffix_lengths = np.repeat(
        ends, np.diff(block.starts - 1, append=[ends[-2], len(block.data)])
    )
    suffix_lengths -= np.arange(len(suffix_lengths), dtype=np.int32)
    suffix_lengths[block.starts - 1] = 0

    suffixes, prefixes = sort_suffixes(block.bytes(), suffix_lengths, length)
    matches = np.flatnonzero(prefixes[1:] == prefixes[:-1])
    is_repeated = np.zeros(len(suffix_lengths), bool)
    is_repeated[suffixes[matches]] = is_repeated[suffixes[matches + 1]] = True

    boundaries = np.flatnonzero(is_repeated[1:] != is_repeated[:-1])
    first = boundaries[0::2] + 1
    last = boundaries[1::2]
    segment_idx = np.searchsorted(block.starts, first, "right") - 1
    offset = (segments["start"].to_numpy() - block.starts)[segment_idx]
    row_ids = segments["row"].take(segment_idx)
    return pa.table(
        {"row": row_ids, "start": first + offset, "end": last + offset + length}
    )


def _find_repeated_spans(
    workspace: Workspace, texts: DataFrame, length: int, slack: int, crowded_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans that cover the repeated substrings of each ``row``."""
    suffixes_per_segment = slack // 2 + 1
    sub_batch_bytes = 1 + _MERGED_BYTES * suffixes_per_segment // (
        suffixes_per_segment + length
    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            part for batch in batches for part in split_batch(batch, sub_batch_bytes)
        ):
            marked = [
                _select_marked_segments(chunk, length, slack)
                for chunk in split_batch(sub_batch)
            ]
            yield _deduplicate_segments(pa.concat_batches(marked))

    def find_repeats(partition: pa.Table) -> pa.Table:
        return _find_repeats_in_partition(partition, length)

    estimated_segments = total_bytes(texts) // suffixes_per_segment
    positions = find_duplicate_positions(
        texts,
        partial(_anchor_fingerprints, length=length, slack=slack),
        estimated_segments,
    )
    segments = texts.join(workspace.save(positions, "marks"), "row").mapInArrow(
        extract_segments, _SEGMENT_SCHEMA
    )
    segments = workspace.save(
        segments.withColumn("id", monotonically_increasing_id()), "stretches"
    )
    spans = segments.filter("copied").select("row", "start", "end")

    deduped = segments.filter(col("text").isNotNull())
    anchor_sizes = deduped.groupBy("anchor").agg(
        F.sum(octet_length("text")).alias("load")
    )
    total_size, max_size = anchor_sizes.agg(
        zeroifnull(F.sum("load")), zeroifnull(F.max("load"))
    ).first()
    if slack and max_size > crowded_bytes:
        anchor_sizes = anchor_sizes.filter(col("load") > crowded_bytes)
        with_sizes = workspace.look_up(
            deduped, anchor_sizes, ["anchor"], "left", max_size // length
        )
        deduped = with_sizes.filter("load IS NULL")
        skewed = with_sizes.filter("load IS NOT NULL")
        skewed_texts = skewed.select(col("id").alias("row"), "text")
        relative_spans = _find_repeated_spans(
            workspace, skewed_texts, length, slack // _REFINEMENT, crowded_bytes
        )
        joined = relative_spans.toDF("id", "low", "high").join(skewed, "id")
        start = col("start")
        spans = spans.union(
            joined.select("row", start + col("low"), start + col("high"))
        )

    num_partitions = max(
        get_shuffle_partitions(workspace.spark), total_size // PARTITION_BYTES
    )
    partitioned = deduped.select(
        pmod("anchor", num_partitions).alias("partition"), "row", "start", "text"
    )
    return spans.union(
        partitioned.groupBy("partition").applyInArrow(find_repeats, _SPAN_SCHEMA)
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``removed`` array per ``row``."""
    window = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", col("start") > coalesce(prev_max_end, lit(-1)))
        .withColumn("run", count_if("opens").over(window))
        .groupBy("row", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("removed"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(data).cast("long"))
    parts = zip_with(
        starts, ends, lambda a, b: substr(data, a + 1, b - a).cast("string")
    )
    return array_join(parts, "").cast("binary")


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, crowded_bytes: int = SKEW_THRESHOLD_BYTES
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries and are found on the original input. Adds the columns:

    - ``removed``: the maximal removed byte ranges, from ``start`` (inclusive) to ``end``
      (exclusive);
    - ``kept_bytes``: the remaining bytes. This is binary because a range may split a character.

    ``crowded_bytes`` is the skew threshold, limiting the text one anchor sends to a task. It does
    not affect the result. Nothing is removed from null or empty texts, or those shorter than
    ``length``; null text produces empty ``kept_bytes``. Duplicate rows count as repeats of each
    other. See :mod:`corkboard.llm.corpus` for other input edge cases.
    """
    if length < 1:
        raise ValueError("a repeated string needs at least one byte")
    corpus = Corpus.of(docs)
    encoded = text_or_empty().cast("binary")
    texts = corpus.select(encoded.alias("text")).filter(F.length("text") >= length)
    with Workspace(docs.sparkSession) as workspace:
        spans = _find_repeated_spans(
            workspace, texts, length, 2 * length // 3, crowded_bytes
        )
        merged_spans = keep(_merge_spans(spans), "repeated-spans")

    def build_output_columns(result: Column) -> dict[str, Column]:
        removed = coalesce(result["removed"], array())
        kept_bytes = let(encoded, lambda data: _remove_spans(data, removed))
        return {"removed": removed, "kept_bytes": kept_bytes}

    return corpus.attach(merged_spans, build_output_columns)
