"""Run streaming queries that can recover from a stop or failure at any point."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from corkboard import files
from corkboard.session import (
    SHUFFLE_PARTITIONS,
    default_settings,
    get_shuffle_partitions,
)
from corkboard.sources.topics import StartingOffsets, Topic

# A sink takes a micro-batch and a label that is stable across retries of that batch.
# It returns False if the label was already processed and the batch was skipped without being read.
Sink = Callable[[DataFrame, str], bool | None]

# Keep state on disk rather than on the heap, and checkpoint only each batch's changes.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query with a given checkpoint location and trigger.

    By default it processes all available data and returns, which suits a scheduled task. If
    ``every`` is set to a trigger interval, such as ``"30 seconds"``, it runs until stopped.
    """

    checkpoint: str
    every: str | None = None

    def run(
        self, stream_df: DataFrame, sink: Sink, output_mode: str = "append"
    ) -> StreamingQuery:
        """Pass each micro-batch to ``sink``. A batch is committed only after ``sink`` returns."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query id is tied to the checkpoint, so labels never collide across streams.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if sink(batch_df, f"{query_id}-{batch_id}") is False:
                # Force evaluation of the skipped batch, since state is updated only when it is read.
                batch_df.write.format("noop").mode("overwrite").save()

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        spark = stream_df.sparkSession
        with default_settings(
            spark,
            {
                **STATE_STORE_CONFIG,
                SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark)),
            },
        ):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query

    def watermark(self, spark: SparkSession, batch_label: str) -> Column:
        """Return the given batch's watermark. Stateful operators never drop rows newer than it."""
        offset_log = files.read_bytes(
            spark, f"{self.checkpoint}/offsets/{batch_label.rpartition('-')[2]}"
        )
        return timestamp_millis(
            lit(json.loads(offset_log.splitlines()[1])["batchWatermarkMs"])
        )

    def subscribe(
        self, topic: Topic, starting_offsets: StartingOffsets = None
    ) -> DataFrame:
        """Read the topic as a stream. ``"latest"`` is resolved once and reused on restarts."""
        if starting_offsets != "latest":
            return topic.stream(starting_offsets)
        marker_path = f"{self.checkpoint}/_start.json"
        if files.read_marker(topic.spark, marker_path) is None:
            files.write_marker(topic.spark, marker_path, topic.latest())
        resolved_offsets = files.read_marker(topic.spark, marker_path)
        if isinstance(resolved_offsets, dict):
            resolved_offsets = {
                int(partition): offset for partition, offset in resolved_offsets.items()
            }
        return topic.stream(resolved_offsets)
