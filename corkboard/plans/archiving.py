"""Queries that write the topic to the raw archive and maintain that archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5, octet_length

from corkboard.jobs.archiving import (
    archive_topic,
    compact_archive,
    drain_topic,
    read_drained_messages,
)
from corkboard.operators.inference import infer_schema
from corkboard.plans.staging import (
    restore_archive_folder,
    new_archive,
    new_table,
    new_table_from,
)
from corkboard.schema import OFFSET_COLUMNS
from corkboard.scratch import scratch_path
from corkboard.sources.archive import next_sequence_number
from corkboard.sources.consumers import ConsumerGroup, RunLog
from corkboard.sources.snapshot import Snapshot

ARCHIVER = "archiver"


def archive_topic_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole topic and return the stored documents with their pin IDs."""
    archive = new_archive(spark)
    archive_topic(Snapshot(spark, data_dir).topic, archive)
    return archive.entries().select(
        "seq", "object_key", *OFFSET_COLUMNS, "unique_id", "body"
    )


def archive_daily_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the archiver group's unread messages, continuing the existing archive's sequence."""
    snapshot = Snapshot(spark, data_dir)
    archive = new_archive(spark)
    group = ConsumerGroup(
        spark, new_table_from(snapshot.commits(), "commits"), ARCHIVER
    )
    archive_topic(
        snapshot.topic,
        archive,
        group,
        first_seq=next_sequence_number(snapshot.documents()),
    )
    return archive.entries().select("seq", "object_key", *OFFSET_COLUMNS, "body")


def archive_bounded_drain(
    spark: SparkSession, data_dir: str, runs: int = 3
) -> DataFrame:
    """Drain the topic in bounded runs, each resuming from the previous run's committed offsets."""
    topic = Snapshot(spark, data_dir).topic
    spool = RunLog(spark, scratch_path(spark, "spool"))
    group = ConsumerGroup(spark, new_table(spark, "commits"), ARCHIVER)
    for _ in range(runs):
        drain_topic(topic, spool, group)
    size_bytes = octet_length("msg_value").cast("bigint").alias("size_bytes")
    return read_drained_messages(spool).select(
        "seq", "run_no", *OFFSET_COLUMNS, size_bytes
    )


def archive_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the merged schema of all archived files and report drift from the pin schema."""
    return infer_schema(restore_archive_folder(Snapshot(spark, data_dir)).read())


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into large daily files and return each compacted document's size and MD5."""
    compacted = compact_archive(
        Snapshot(spark, data_dir).documents(), scratch_path(spark, "packed")
    )
    return compacted.select(
        "object_key",
        "archive_date",
        octet_length("body").cast("bigint").alias("size_bytes"),
        md5("body").alias("body_md5"),
    )
