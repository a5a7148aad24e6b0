"""Topic offset lookups, and filtering, numbering and counting of messages by offset.

Offsets can start at any value and have gaps, so all counts are based on actual messages. Offsets are
unique within a partition, which bounds the size of an offset block regardless of partition skew.
"""

from collections.abc import Mapping
from itertools import accumulate
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    expr,
    lit,
    map_from_entries,
    shiftleft,
    struct,
    try_element_at,
    when,
)

from corkboard.functions.json_text import array_literal
from corkboard.operators.ranking import exact_percentiles
from corkboard.operators.running import (
    BLOCK_BITS,
    RunningAggregate,
    compute_block_totals,
    integer_block_id,
    with_running_aggregates,
)
from corkboard.schema import OFFSET_COLUMNS
from corkboard.scratch import materialize
from corkboard.session import get_shuffle_partitions

# Maps each partition to the next offset to read.
PartitionOffsets = Mapping[int, int]

MAX_PARTITIONS = 200_000
_MAX_COMPARISONS = 64


def collect_by_partition(df: DataFrame) -> dict[int, Any]:
    """Collect a (partition, value) DataFrame with one row per partition into a dictionary."""
    rows = df.limit(MAX_PARTITIONS + 1).collect()
    if len(rows) > MAX_PARTITIONS:
        raise ValueError(f"a topic can't have more than {MAX_PARTITIONS} partitions")
    return dict(rows)


def build_offsets_map(offsets: PartitionOffsets) -> Column:
    """Build a literal map column from partition to offset."""
    entries = [
        {"key": partition, "value": offset} for partition, offset in offsets.items()
    ]
    return map_from_entries(
        array_literal(entries, "array<struct<key: bigint, value: bigint>>")
    )


def is_unread(offsets: PartitionOffsets) -> Column:
    """Return whether a message is at or after its partition's offset, or no such offset is given.

    Simple comparisons let the scan skip row groups. If there are too many partitions for one each,
    partitions with similar offsets share a lower bound, and a map lookup filters the remaining rows.
    """
    partitions = sorted(offsets, key=offsets.get)
    group_size = max(1, ceil(len(partitions) / _MAX_COMPARISONS))
    predicate = lit(True)
    for start in range(0, len(partitions), group_size):
        partition_list = ", ".join(map(str, partitions[start : start + group_size]))
        min_offset = offsets[partitions[start]]
        predicate &= expr(f"msg_partition NOT IN ({partition_list})") | (
            col("msg_offset") >= min_offset
        )
    if group_size > 1:
        next_offset = try_element_at(build_offsets_map(offsets), col("msg_partition"))
        predicate &= coalesce(col("msg_offset") >= next_offset, lit(True))
    return predicate


def get_end_offsets(messages: DataFrame) -> dict[int, int]:
    """Return each partition's end offset: its last message's offset plus one."""
    return collect_by_partition(
        messages.groupBy("msg_partition").agg(F.max("msg_offset") + 1)
    )


def get_offsets_at_time(messages: DataFrame, timestamp: Column) -> dict[int, int]:
    """Return each partition's first offset at or after ``timestamp``, or its end offset if none."""
    first_offset = F.min(when(col("msg_ts") >= timestamp, col("msg_offset")))
    offset = coalesce(first_offset, F.max("msg_offset") + 1)
    return collect_by_partition(messages.groupBy("msg_partition").agg(offset))


def get_midpoint_offsets(messages: DataFrame) -> dict[int, int]:
    """Return the offset just after the first half (rounded up) of each partition's messages."""
    counts = messages.select(*OFFSET_COLUMNS, lit(1).alias("count"))
    medians = exact_percentiles(counts, "msg_partition", "msg_offset", {"median": 50})
    return collect_by_partition(medians.select("msg_partition", col("median") + 1))


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer group and partition, even if it rewinds the offset."""
    latest = F.max(struct("committed_at", "next_offset")).alias("latest")
    grouped = commits.groupBy("group_id", "msg_partition").agg(latest)
    return grouped.select(
        "group_id", "msg_partition", "latest.next_offset", "latest.committed_at"
    )


def limit_messages(messages: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` messages, ordered by partition and then offset.

    End offsets are derived from per-block counts and the offsets in the last block. They are applied
    as a filter that is pushed down to the scan, so payloads are neither sorted nor shuffled.
    """
    partition = col("msg_partition")
    block = integer_block_id("msg_offset")
    blocks = messages.groupBy(partition, block.alias("block"))
    blocks = blocks.agg(F.count("*"), F.max("msg_offset")).orderBy(partition, "block")
    end_offsets, remaining = {}, limit
    for partition_id, block_id, count, last_offset in blocks.limit(limit).collect():
        if count > remaining:
            block_messages = messages.filter(
                (partition == partition_id) & (block == block_id)
            )
            first_offsets = (
                block_messages.select("msg_offset")
                .orderBy("msg_offset")
                .limit(remaining)
            )
            (last_offset,) = first_offsets.agg(F.max("msg_offset")).first()
        end_offsets[partition_id], remaining = last_offset + 1, remaining - count
        if remaining <= 0:
            break
    return messages.filter(~is_unread(end_offsets))


def sort_by_offset_block(messages: DataFrame) -> DataFrame:
    """Repartition and sort by offset block so :func:`add_sequence_numbers` needn't do so again."""
    block_key = "msg_partition", integer_block_id("msg_offset")
    repartitioned = messages.repartition(
        get_shuffle_partitions(messages.sparkSession), *block_key
    )
    return repartitioned.sortWithinPartitions(*block_key, "msg_offset")


def count_blocks(messages: DataFrame, should_number: Column) -> DataFrame:
    """For each offset block, count the partition's preceding messages that match ``should_number``.

    ``earlier_overall`` is that count for the whole partition, and ``last_overall`` is its last offset.
    """
    count = RunningAggregate.sum(should_number.cast("int"))
    max_offset = RunningAggregate.max(col("msg_offset"))
    block = integer_block_id("msg_offset")
    return compute_block_totals(
        messages, ["msg_partition"], block, earlier=count, last=max_offset
    )


def add_sequence_numbers(
    messages: DataFrame,
    counts: Mapping[int, int],
    first_seq: int = 0,
    block_totals: DataFrame | None = None,
) -> DataFrame:
    """Add a consecutive ``seq`` starting at ``first_seq``, ordered by partition and then offset.

    ``counts`` is the number of input messages in each partition. Pass ``block_totals`` from
    :func:`count_blocks` to avoid an extra scan.
    """
    partitions = sorted(counts)
    partition_starts = dict(
        zip(partitions, accumulate(map(counts.get, partitions), initial=first_seq))
    )
    running_counts = with_running_aggregates(
        messages,
        group=["msg_partition"],
        order=["msg_offset"],
        block=integer_block_id("msg_offset"),
        totals=block_totals,
        earlier=RunningAggregate.sum(lit(1)),
    )
    seq = build_offsets_map(partition_starts)[col("msg_partition")] + col("earlier")
    return running_counts.select(seq.alias("seq"), *messages.columns)


def with_backlog(probes: DataFrame, messages: DataFrame) -> DataFrame:
    """Add the backlog of messages at or after each probe's ``msg_offset`` in its ``msg_partition``.

    ``backlog`` is the message count and ``oldest`` is the earliest timestamp. Probes are never joined
    to individual messages. Offset blocks without a probe are aggregated to one row before the shuffle,
    then unioned with the probes for a running count from the end of the partition.
    """
    block = integer_block_id("msg_offset").alias("block")
    probes = materialize(probes.withColumn("_is_probe", lit(True)), "probes")
    probe_blocks = probes.select("msg_partition", block, "_is_probe").distinct()
    messages_with_block = messages.select(*OFFSET_COLUMNS, "msg_ts", block)
    flagged = messages_with_block.join(probe_blocks, ["msg_partition", "block"], "left")
    block_start = shiftleft("block", BLOCK_BITS)
    group_offset = when(col("_is_probe"), col("msg_offset")).otherwise(block_start)
    totals = flagged.groupBy("msg_partition", group_offset.alias("msg_offset")).agg(
        F.count("*").alias("_messages"), F.min("msg_ts").alias("_oldest")
    )
    reverse_offset = bitwise_not("msg_offset")
    merged = with_running_aggregates(
        probes.unionByName(materialize(totals, "totals"), allowMissingColumns=True),
        group=["msg_partition"],
        order=[reverse_offset, col("_is_probe").asc_nulls_first()],
        block=integer_block_id(reverse_offset),
        backlog=RunningAggregate.sum(col("_messages")),
        oldest=RunningAggregate.min(col("_oldest")),
    )
    return (
        merged.filter("_is_probe")
        .select(*probes.columns, "backlog", "oldest")
        .drop("_is_probe")
    )
