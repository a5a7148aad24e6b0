"""Temporary sources and sinks for running a job against a snapshot without modifying it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from corkboard.scratch import scratch_path
from corkboard.sources.archive import Archive, JsonLinesFolder
from corkboard.sources.snapshot import Snapshot
from corkboard.sources.tables import KeyedTable, ParquetTable
from corkboard.sources.topics import FolderTopic
from corkboard.streaming.runner import StreamRunner


def new_table(spark: SparkSession, name: str) -> ParquetTable:
    """Create an empty Parquet table."""
    return ParquetTable(spark, scratch_path(spark, name))


def new_keyed_table(
    spark: SparkSession, name: str, key_columns: Sequence[str]
) -> KeyedTable:
    """Create an empty table with ``key_columns`` as its primary key."""
    return KeyedTable(spark, scratch_path(spark, name), key_columns)


def new_table_from(df: DataFrame, name: str) -> ParquetTable:
    """Create a Parquet table populated with the rows of ``df``."""
    table = new_table(df.sparkSession, name)
    table.replace(df)
    return table


def new_topic(spark: SparkSession) -> FolderTopic:
    """Create an empty topic."""
    return FolderTopic(spark, f"{scratch_path(spark, 'topic')}/pins")


def new_archive(spark: SparkSession) -> Archive:
    """Create an empty archive."""
    return Archive(spark, scratch_path(spark, "archive"))


def new_runner(spark: SparkSession) -> StreamRunner:
    """Create a runner with a fresh checkpoint that stops after processing all available data."""
    return StreamRunner(scratch_path(spark, "checkpoint"))


def restore_archive_folder(snapshot: Snapshot) -> JsonLinesFolder:
    """Restore the exported archive to a folder of JSON Lines files."""
    folder = JsonLinesFolder(snapshot.spark, scratch_path(snapshot.spark, "documents"))
    folder.add(snapshot.documents())
    return folder
