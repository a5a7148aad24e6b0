"""Archive raw messages exactly once, preserving them beyond the topic's retention period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    lit,
    schema_of_variant,
    struct,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import VariantType

from corkboard.functions.json_text import is_json, to_single_line, opening, payload_text
from corkboard.functions.times import utc_date
from corkboard.operators.decoding import dead_letters
from corkboard.operators.offsets import (
    collect_by_partition,
    count_blocks,
    limit_messages,
    is_unread,
    add_sequence_numbers,
    sort_by_offset_block,
)
from corkboard.operators.parsing import with_computed_column, with_parsed_records
from corkboard.schema import (
    DOCUMENT_SCHEMA,
    DRAINED_SCHEMA,
    MESSAGE_SCHEMA,
    OFFSET_COLUMNS,
    record_schema,
)
from corkboard.scratch import cached, materialize
from corkboard.sources.archive import Archive, checksum, object_key
from corkboard.sources.consumers import ConsumerGroup, CompletedRun, RunLog
from corkboard.sources.tables import Table
from corkboard.sources.topics import Topic

DRAIN_LIMIT = 202


class CompactionError(RuntimeError):
    """Raised when the compacted archive doesn't match the original documents."""


def _progress(
    taken: DataFrame, numbered: Column
) -> tuple[dict[int, int], dict[int, int], DataFrame]:
    """Return each partition's exclusive end offset and count of messages matching ``numbered``.

    Both are derived from per-block counts, which are returned third so that sequence numbering
    can reuse them.
    """
    block_counts = materialize(count_blocks(taken, numbered), "blocks")
    summary = struct(F.max("last_overall") + 1, F.max("earlier_overall"))
    partition_stats = collect_by_partition(
        block_counts.groupBy("msg_partition").agg(summary)
    )
    end_offsets = {
        partition: end_offset for partition, (end_offset, _) in partition_stats.items()
    }
    return (
        end_offsets,
        {partition: count for partition, (_, count) in partition_stats.items()},
        block_counts,
    )


def _validate_messages(messages: DataFrame) -> DataFrame:
    """Return each message's position with its body and pin ID, or a ``reject`` if it's invalid."""
    text = try_validate_utf8(payload_text(col("msg_value")))
    schema = record_schema(["unique_id"], unique_id=VariantType())
    parsed = with_parsed_records(
        messages.withColumn("text", text), "records", col("text"), schema
    )
    parsed = with_computed_column(
        parsed, "kept", isnotnull("records") | is_json(col("text"))
    )
    unique_id = get("records", 0)["unique_id"]
    has_pin_id = (opening(col("text")) == "{") & (
        schema_of_variant(unique_id) == "STRING"
    )
    return parsed.select(
        *OFFSET_COLUMNS,
        "kept",
        when(has_pin_id, unique_id.cast("string")).alias("unique_id"),
        when(col("kept"), to_single_line(col("text"))).alias("body"),
        when(~col("kept"), struct(*MESSAGE_SCHEMA.names)).alias("reject"),
    )


def archive_topic(
    topic: Topic,
    archive: Archive,
    group: ConsumerGroup | None = None,
    limit: int | None = None,
    first_seq: int = 0,
) -> CompletedRun | None:
    """Archive unread messages, up to ``limit`` if given. Return None if there are none.

    A payload that is a single JSON value in UTF-8 becomes a document; the rest go to the archive's
    rejects. Sequence numbers continue from the archive's last run and are at least ``first_seq``.
    The topic is read and parsed once, and a single shuffle by offset block sorts the documents.
    """
    attempt = archive.begin(group, first_seq)
    unread = topic.read(attempt.bookmark.positions)
    batch = unread if limit is None else limit_messages(unread, limit)
    ordered = sort_by_offset_block(_validate_messages(batch))
    with cached(ordered.withColumn("checksum", checksum(col("body")))) as validated:
        end_offsets, counts, block_counts = _progress(validated, col("kept"))
        if not end_offsets:
            return None
        # Cap at the end offsets: a lost cache block is reread, and a live topic may have grown.
        bounded = validated.filter(~is_unread(end_offsets))
        accepted = bounded.filter("kept").drop("reject")
        entries = add_sequence_numbers(
            accepted, counts, attempt.first_seq, block_counts
        )
        archive.store(
            entries.withColumn("object_key", object_key(col("seq"))), attempt.folder
        )
        rejects = bounded.filter(~col("kept")).select("reject.*")
        rejects.write.parquet(f"{attempt.folder}/rejects")
    return attempt.finish(end_offsets, sum(counts.values()))


def drain_topic(
    topic: Topic,
    run_log: RunLog,
    group: ConsumerGroup | None = None,
    limit: int = DRAIN_LIMIT,
) -> CompletedRun | None:
    """Copy up to ``limit`` unread messages unchanged, without waiting for more to arrive."""
    attempt = run_log.begin(group)
    batch = limit_messages(topic.read(attempt.bookmark.positions), limit)
    end_offsets, counts, block_counts = _progress(batch, lit(True))
    if not end_offsets:
        return None
    numbered = add_sequence_numbers(batch, counts, attempt.first_seq, block_counts)
    numbered.withColumn("run_no", lit(attempt.run_no)).write.parquet(
        f"{attempt.folder}/messages"
    )
    return attempt.finish(end_offsets, sum(counts.values()))


def read_drained_messages(run_log: RunLog) -> DataFrame:
    """Read the messages from completed :func:`drain_topic` runs, with ``seq`` and ``run_no``."""
    return run_log.table("messages", DRAINED_SCHEMA)


def save_dead_letters(topic: Topic, target: Table) -> None:
    """Overwrite ``target`` with the messages that yield no record, including their raw payloads."""
    target.replace(dead_letters(topic.read()))


def _daily_digests(documents: DataFrame) -> DataFrame:
    digest = xxhash64(*DOCUMENT_SCHEMA.names).cast("decimal(28)")
    return documents.groupBy("archive_date").agg(
        F.count("*").alias("documents"), F.sum(digest).alias("digest")
    )


def compact_archive(documents: DataFrame, target: str) -> DataFrame:
    """Compact documents into a few large Parquet files per ``archive_date``, in a new directory.

    Adaptive query execution sizes the files, splitting oversized date partitions. The output is
    then read back, verified against the originals by row count and checksum, and returned.
    """
    archive_date = utc_date(col("written_at")).alias("archive_date")
    dated = documents.select(*DOCUMENT_SCHEMA.names, archive_date)
    rebalanced = dated.hint("rebalance", "archive_date")
    rebalanced.write.partitionBy("archive_date").parquet(target, compression="zstd")
    compacted = documents.sparkSession.read.schema(dated.schema).parquet(target)
    digests = _daily_digests(dated).union(_daily_digests(compacted))
    mismatch = (
        digests.groupBy(*digests.columns).count().filter(col("count") != 2).first()
    )
    if mismatch:
        raise CompactionError(
            f"{target} differs from the archive on {mismatch.archive_date}"
        )
    return compacted
