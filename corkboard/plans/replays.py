"""Streaming jobs replayed over multiple runs, with snapshot rows delivered incrementally.

These demonstrate on real data that checkpointed offsets and state are restored between runs.
"""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from corkboard import files
from corkboard.functions.times import DAY, period_number
from corkboard.operators.offsets import is_unread, get_midpoint_offsets
from corkboard.plans.staging import new_runner, new_table
from corkboard.schema import APPENDED_COLUMNS
from corkboard.scratch import scratch_path
from corkboard.sources.archive import JsonLinesFolder
from corkboard.sources.snapshot import Snapshot
from corkboard.sources.tables import Table
from corkboard.sources.topics import FolderTopic
from corkboard.streaming.cleaning import (
    clean_new_files,
    clean_topic,
    clean_topic_with_expiry,
)

FIRST_RUN = datetime(2024, 3, 10, tzinfo=UTC)
_PLANNED_STOP = "stopped on purpose, between writing a batch and recording it as done"


@dataclass(frozen=True)
class _CrashInjectingTable:
    """Table wrapper that writes the run number to ``column`` and can fail after an append."""

    table: Table
    column: str
    number: int
    stop_after_write: bool = False

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        was_appended = self.table.append(
            df.withColumn(self.column, lit(self.number)), label
        )
        if self.stop_after_write:
            raise InterruptedError(_PLANNED_STOP)
        return was_appended


def _new_unthrottled_topic(spark: SparkSession) -> FolderTopic:
    """Create an empty topic that delivers all available messages in a single micro-batch."""
    return FolderTopic(spark, scratch_path(spark, "topic"), batch_bytes=None)


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the streaming job halfway through the topic, then restart it from its checkpoint.

    The first attempt writes its micro-batch but fails before committing it, so the second
    replays it. Returns the target table, with ``sitting`` set to the attempt that wrote each row.
    """
    messages = Snapshot(spark, data_dir).messages()
    in_second_half = is_unread(get_midpoint_offsets(messages))
    topic = _new_unthrottled_topic(spark)
    target = new_table(spark, "appended")
    runner = new_runner(spark)

    topic.mirror(messages.filter(~in_second_half))
    try:
        clean_topic(
            topic,
            _CrashInjectingTable(target, "sitting", 1, stop_after_write=True),
            runner,
        )
    except StreamingQueryException as error:
        if _PLANNED_STOP not in str(error):
            raise
    topic.mirror(messages.filter(in_second_half))
    clean_topic(topic, _CrashInjectingTable(target, "sitting", 2), runner)
    return target.read()


def stream_archive_files_clean(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN
) -> DataFrame:
    """Incrementally clean an archive folder in two runs, tagging each row with its ``run_no``."""
    documents = Snapshot(spark, data_dir).documents()
    folder = JsonLinesFolder(spark, scratch_path(spark, "documents"))
    target = new_table(spark, "appended")
    runner = new_runner(spark)
    in_first_run = col("written_at") < first_run_at
    for run_no, is_new in enumerate((in_first_run, ~in_first_run), start=1):
        folder.add(documents.filter(is_new))
        clean_new_files(folder, _CrashInjectingTable(target, "run_no", run_no), runner)
    return target.read()


def replay_in_time_order(messages: DataFrame, interval: timedelta) -> FolderTopic:
    """Build a topic that replays messages in time order, about one ``interval`` per micro-batch."""
    spark = messages.sparkSession
    path = scratch_path(messages.sparkSession, "slices")
    sliced = messages.withColumn("slice", period_number(col("msg_ts"), interval))
    sliced.hint("rebalance", "slice").write.partitionBy("slice").parquet(path)
    partition_dirs = list(files.last_first(spark, f"{path}/slice=*"))
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    mean_bytes = file_system.getContentSummary(hadoop_path).getLength() // max(
        len(partition_dirs), 1
    )

    topic = FolderTopic(spark, scratch_path(spark, "topic"), batch_bytes=mean_bytes)
    for partition_dir in sorted(
        partition_dirs, key=lambda name: int(name.rpartition("=")[2])
    ) or [path]:
        topic.mirror(spark.read.schema(messages.schema).parquet(partition_dir))
    return topic


def stream_dedupe_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic in time order with a one-day state TTL and count ``copies`` per row."""
    topic = replay_in_time_order(Snapshot(spark, data_dir).messages(), DAY)
    target = new_table(spark, "appended")
    clean_topic_with_expiry(topic, target, new_runner(spark), DAY)
    return target.read().groupBy(*APPENDED_COLUMNS).agg(count("*").alias("copies"))
