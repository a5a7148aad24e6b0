"""Pack tokenised documents into fixed-capacity sequences with bounded-space best-fit packing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from corkboard.llm.blocks import split_batch, expand_group_indices
from corkboard.llm.corpus import text_or_empty
from corkboard.llm.tokenizing import (
    ID_TYPE,
    SLICE_BYTES,
    Encoder,
    read_tokenizer_definition,
)
from corkboard.llm.workspace import SMALL_ARROW_BATCH_CONF, keep
from corkboard.session import default_settings

# Each task packs a group of about this many chunks. A sequence never spans groups.
CHUNKS_PER_GROUP = 2**14


class BestFitPacker:
    """Online best-fit bin packer that keeps at most ``max_open`` bins open.

    A bitmask tracks free space: bit ``n`` is set if an open bin has exactly ``n`` free slots. The
    best fit for a chunk is the lowest set bit at or above its length, and the fullest bin is the
    lowest set bit overall.
    """

    def __init__(self, capacity: int, max_open: int) -> None:
        self.capacity, self.max_open = capacity, max_open
        self.open = 0
        self._free_spaces = 0
        self._bins: dict[int, list[int]] = {}

    def place(self, length: int, new_bin_id: int) -> tuple[int, int]:
        """Place a chunk and return its bin id and offset, opening ``new_bin_id`` if no bin fits."""
        if self._free_spaces >> length:
            bin_id, free_space = self._take(at_least=length)
        else:
            if self.open == self.max_open:
                self._take(at_least=0)
            bin_id, free_space = new_bin_id, self.capacity
        if free_space > length:
            self._bins.setdefault(free_space - length, []).append(bin_id)
            self._free_spaces |= 1 << (free_space - length)
            self.open += 1
        return bin_id, self.capacity - free_space

    def _take(self, at_least: int) -> tuple[int, int]:
        """Pop the fullest bin with ``at_least`` or more free slots; return its id and free space."""
        candidate_mask = self._free_spaces >> at_least
        free_space = at_least + (candidate_mask & -candidate_mask).bit_length() - 1
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._free_spaces ^= 1 << free_space
        self.open -= 1
        return bin_id, free_space


def _split_into_chunks(
    doc_ids: pa.Array, encoded_docs: list[bytes], capacity: int
) -> pa.RecordBatch:
    """Split each document into chunks of ``capacity`` tokens. The first chunk may be shorter."""
    token_counts = np.array([len(ids) // ID_TYPE.itemsize for ids in encoded_docs])
    chunk_counts = -(-token_counts // capacity)
    doc_indices, chunk_indices = expand_group_indices(chunk_counts)
    ends = (token_counts - (chunk_counts - 1) * capacity)[
        doc_indices
    ] + chunk_indices * capacity
    starts = np.maximum(ends - capacity, 0)
    byte_ranges = zip(doc_indices, starts * ID_TYPE.itemsize, ends * ID_TYPE.itemsize)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pa.array(
                [encoded_docs[index][start:end] for index, start, end in byte_ranges],
                pa.binary(),
            ),
        }
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    open_bins: int = 4096,
    tokenizer_path: str | None = None,
    lane_pieces: int = CHUNKS_PER_GROUP,
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each, and pack them into sequences of ``capacity``.

    Only documents longer than ``capacity`` are split, and only their first chunk may be partial.
    Each full chunk becomes its own sequence. Partial chunks are packed in batches of
    ``2 * open_bins``, longest first within each batch, so short chunks can fill the remaining gaps.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token
    offset in the document), ``length``, ``ids`` (little-endian uint32 token ids), ``sequence_id``
    and ``offset`` (position in the sequence, contiguous from 0). Other columns of ``docs`` are
    ignored, regardless of name. A null or empty text yields only ``end_id``. Every row is packed,
    even if its id is null or duplicated, and chunks of equal length are ordered by a hash of their
    id. Empty input returns no rows.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("packing needs a capacity and an open bin")
    tokenizer_definition = read_tokenizer_definition(tokenizer_path)
    eos_bytes = np.array([end_id], ID_TYPE).tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for sub_batch in (
            sub_batch
            for batch in batches
            for sub_batch in split_batch(batch, SLICE_BYTES)
        ):
            encoder = encoder or Encoder(tokenizer_definition)
            for encoded_batch in split_batch(
                sub_batch.append_column("ids", encoder.encode(sub_batch["text"]))
            ):
                encoded_docs = [
                    ids + eos_bytes for ids in encoded_batch["ids"].to_pylist()
                ]
                yield _split_into_chunks(
                    encoded_batch["doc_id"], encoded_docs, capacity
                )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("draw", "ascending"), ("number", "ascending")])
        batch_ids = np.arange(len(group)) // (2 * open_bins)
        group = group.take(np.lexsort((-group["length"].to_numpy(), batch_ids)))
        packer = BestFitPacker(capacity, open_bins)
        placements = map(
            packer.place, group["length"].to_pylist(), group["number"].to_pylist()
        )
        sequence_ids, offsets = zip(*placements)
        return pa.table(
            {"number": group["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    schema = f"doc_id {texts_df.dtypes[0][1]}, piece int, start long, length long, ids binary"
    chunks_df = texts_df.mapInArrow(tokenize, schema)
    output_cols = [*chunks_df.columns, "sequence_id", "offset"]
    with default_settings(docs.sparkSession, SMALL_ARROW_BATCH_CONF):
        chunks_df = keep(
            chunks_df.withColumn("number", monotonically_increasing_id()), "pieces"
        )

    full_df = chunks_df.filter(col("length") == capacity)
    full_df = full_df.withColumns(
        {"sequence_id": col("number"), "offset": lit(0).cast("long")}
    )
    partial_df = chunks_df.filter(col("length") < capacity)
    n_groups = 1 + partial_df.count() // lane_pieces
    chunk_hash = xxhash64("doc_id", "number")
    assignments_df = partial_df.select(
        pmod(chunk_hash, n_groups).alias("lane"),
        chunk_hash.alias("draw"),
        "number",
        "length",
    )
    placements_df = assignments_df.groupBy("lane").applyInArrow(
        pack_group, "number long, sequence_id long, offset long"
    )
    return (
        partial_df.join(placements_df, "number")
        .select(output_cols)
        .union(full_df.select(output_cols))
    )


def assemble_sequences(chunks_df: DataFrame) -> DataFrame:
    """Concatenate chunks into one row per ``sequence_id``, with ``ids`` and chunk ``offsets``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", col("ids").cast("string")))
    )
    return (
        chunks_df.groupBy("sequence_id")
        .agg(
            sorted_chunks.cast("array<struct<offset: long, ids: string>>").alias(
                "parts"
            )
        )
        .select(
            "sequence_id",
            array_join("parts.ids", "").cast("binary").alias("ids"),
            col("parts.offset").alias("offsets"),
        )
    )
