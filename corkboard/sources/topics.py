"""Topics backed by Kafka, a directory of Parquet files, or a read-only export.

All implementations return messages with the columns of ``MESSAGE_SCHEMA``.
"""

import json
from collections.abc import Mapping
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    lit,
    map_entries,
    map_from_arrays,
    monotonically_increasing_id,
    spark_partition_id,
)

from corkboard import files
from corkboard.operators.offsets import PartitionOffsets, get_end_offsets, is_unread
from corkboard.schema import MESSAGE_SCHEMA
from corkboard.session import get_shuffle_partitions
from corkboard.sources.tables import ParquetTable

# Offsets to start reading from. None means the earliest retained message.
StartingOffsets = PartitionOffsets | Literal["latest"] | None

# Cap the micro-batch size on a backlog to limit how much is reprocessed after a failure.
MESSAGES_PER_BATCH = 200_000_000


class Topic(Protocol):
    """A partitioned log of messages."""

    spark: SparkSession

    def read(self, start: PartitionOffsets | None = None) -> DataFrame:
        """Read the currently available messages from the ``start`` offsets."""

    def stream(self, start: StartingOffsets = None) -> DataFrame:
        """Stream messages from the ``start`` offsets."""

    def latest(self) -> StartingOffsets:
        """Return the starting offsets for a stream that reads only new messages."""

    def publish(self, payloads_df: DataFrame, label: str | None = None) -> None:
        """Publish each ``msg_value`` as an unkeyed message, with other columns as metadata."""


def _filter_from_offsets(
    messages_df: DataFrame, start: PartitionOffsets | None
) -> DataFrame:
    return messages_df.filter(is_unread(start)) if start else messages_df


class ExportedTopic:
    """A read-only topic backed by an exported Parquet file or directory."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        batch_bytes: int | None = files.BYTES_PER_BATCH,
    ) -> None:
        self.spark = spark
        self.path = path
        self.batch_bytes = batch_bytes

    def read(self, start: PartitionOffsets | None = None) -> DataFrame:
        """Read messages from the ``start`` offsets."""
        return _filter_from_offsets(
            self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path), start
        )

    def stream(self, start: StartingOffsets = None) -> DataFrame:
        """Stream messages from the ``start`` offsets, oldest files first."""
        pattern = files.path_to_glob(self.spark, self.path)
        messages_df = files.stream_parquet(
            self.spark, pattern, MESSAGE_SCHEMA, self.batch_bytes
        )
        return _filter_from_offsets(
            messages_df, self.latest() if start == "latest" else start
        )

    def latest(self) -> PartitionOffsets:
        """Return the exclusive end offset of each partition."""
        return get_end_offsets(self.read())

    def publish(self, payloads_df: DataFrame, label: str | None = None) -> None:
        """Raise ``PermissionError`` because exports are read-only."""
        raise PermissionError(f"{self.path} is a read-only export")


class FolderTopic:
    """A file-based topic for environments without a broker, with one subdirectory per batch."""

    # Readers split files at row group boundaries, and parsing even a few MB keeps a task busy.
    _ROW_GROUP_BYTES = 2 * 2**20
    _FIRST_OFFSET = "_first_offset.json"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: int = 64,
        batch_bytes: int | None = files.BYTES_PER_BATCH,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partitions = partitions
        self.batch_bytes = batch_bytes
        self._log = ParquetTable(
            spark, path, options={"parquet.block.size": self._ROW_GROUP_BYTES}
        )

    def read(self, start: PartitionOffsets | None = None) -> DataFrame:
        """Read the currently available messages from the ``start`` offsets."""
        if not self._log.exists():
            return self.spark.createDataFrame([], MESSAGE_SCHEMA)
        return _filter_from_offsets(self._log.read(), start)

    def stream(self, start: StartingOffsets = None) -> DataFrame:
        """Stream messages from the ``start`` offsets, oldest batches first.

        As with a broker, a producer that fails mid-commit may cause duplicates.
        """
        pattern = f"{self.path}/*.append"
        messages_df = files.stream_parquet(
            self.spark, pattern, MESSAGE_SCHEMA, self.batch_bytes
        )
        return _filter_from_offsets(
            messages_df, self.latest() if start == "latest" else start
        )

    def latest(self) -> PartitionOffsets:
        """Return the exclusive end offset of each partition."""
        return get_end_offsets(self.read()) if self._log.exists() else {}

    def mirror(self, messages_df: DataFrame, label: str | None = None) -> None:
        """Append another topic's messages, preserving their partitions, offsets and timestamps."""
        self._log.append(messages_df, label)

    def publish(self, payloads_df: DataFrame, label: str | None = None) -> None:
        """Append messages to the end of the log, unless ``label`` was already published."""
        base_offset = self._free_offset()
        messages_df = payloads_df.select(
            lit(None).cast("binary").alias("msg_key"),
            "msg_value",
            lit(self.path.rpartition("/")[2]).alias("topic"),
            (spark_partition_id() % self.partitions)
            .cast("bigint")
            .alias("msg_partition"),
            (monotonically_increasing_id() + base_offset).alias("msg_offset"),
            current_timestamp().alias("msg_ts"),
            lit(0).alias("ts_type"),
            *(name for name in payloads_df.columns if name != "msg_value"),
        )
        if self._log.append(messages_df, label):
            files.write_marker(
                self.spark, f"{self._log.parts()[0]}/{self._FIRST_OFFSET}", base_offset
            )

    def _free_offset(self) -> int:
        """Return an offset past all messages. After a publish, only that batch is scanned."""
        if not self._log.exists():
            return 0
        latest_part = self._log.parts()[0]
        base_offset = files.read_marker(
            self.spark, f"{latest_part}/{self._FIRST_OFFSET}"
        )
        reader = self.spark.read.schema(MESSAGE_SCHEMA)
        messages_df = (
            self.read() if base_offset is None else reader.parquet(latest_part)
        )
        return max([base_offset or 0, *get_end_offsets(messages_df).values()])


class KafkaTopic:
    """A Kafka topic accessed through Spark's connector, which must be on the classpath.

    ``options`` are passed to the connector, e.g. ``kafka.sasl.jaas.config``. To seek, it needs an
    offset for every partition and rejects reads that omit any. The partition count is inferred from
    the starting offsets, so set ``partitions`` if the highest-numbered ones have no offset yet.
    """

    connector = "kafka"
    _EARLIEST = -2

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
        partitions: int | None = None,
    ) -> None:
        self.spark = spark
        self.name = name
        self.partitions = partitions
        self._options = {
            **(options or {}),
            "kafka.bootstrap.servers": bootstrap_servers,
        }

    def _read_options(self, start: StartingOffsets) -> dict[str, str]:
        if start == "latest":
            offsets = "latest"
        elif start:
            partition_ids = range(self.partitions or max(start) + 1)
            partition_offsets = {p: start.get(p, self._EARLIEST) for p in partition_ids}
            offsets = json.dumps({self.name: partition_offsets})
        else:
            offsets = "earliest"
        # The connector splits partitions by message count, so a hot partition gets many tasks.
        defaults = {"minPartitions": str(get_shuffle_partitions(self.spark))}
        return {
            **defaults,
            **self._options,
            "subscribe": self.name,
            "startingOffsets": offsets,
        }

    @staticmethod
    def _as_messages(kafka_df: DataFrame) -> DataFrame:
        columns = (
            "key",
            "value",
            "topic",
            "partition",
            "offset",
            "timestamp",
            "timestampType",
        )
        return kafka_df.select(
            *(
                col(column).cast(field.dataType).alias(field.name)
                for column, field in zip(columns, MESSAGE_SCHEMA, strict=True)
            )
        )

    def read(self, start: PartitionOffsets | None = None) -> DataFrame:
        """Read the currently available messages from the ``start`` offsets."""
        kafka_df = self.spark.read.format(self.connector).load(
            **self._read_options(start)
        )
        return _filter_from_offsets(self._as_messages(kafka_df), start)

    def stream(self, start: StartingOffsets = None) -> DataFrame:
        """Stream messages from ``start``. On restart, checkpointed offsets take precedence."""
        options = {
            "maxOffsetsPerTrigger": MESSAGES_PER_BATCH,
            **self._read_options(start),
        }
        messages_df = self._as_messages(
            self.spark.readStream.format(self.connector).load(**options)
        )
        return _filter_from_offsets(messages_df, None if start == "latest" else start)

    def latest(self) -> StartingOffsets:
        """Return ``"latest"``, which the broker resolves when the stream first starts."""
        return "latest"

    def publish(self, payloads_df: DataFrame, label: str | None = None) -> None:
        """Publish each payload at least once, with the other columns as headers."""
        columns = [col("msg_value").alias("value")]
        if header_cols := payloads_df.drop("msg_value").columns:
            values = array(
                *(col(name).cast("string").cast("binary") for name in header_cols)
            )
            columns.append(
                map_entries(map_from_arrays(lit(header_cols), values)).alias("headers")
            )
        writer = payloads_df.select(*columns).write.format(self.connector)
        writer.save(mode="append", topic=self.name, **self._options)
