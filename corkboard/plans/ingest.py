"""Ingest queries: publish source rows and requests to the topic, and decode its messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, octet_length

from corkboard.functions.json_text import payload_text
from corkboard.jobs.archiving import save_dead_letters
from corkboard.jobs.ingest import (
    ingest_requests,
    ingest_rows,
    ingest_sample,
    number_source_rows,
)
from corkboard.operators.decoding import decode_messages
from corkboard.plans.staging import new_table, new_topic
from corkboard.reports.quality import get_validation_errors
from corkboard.schema import FIELDS, OFFSET_COLUMNS, WIRE_SCHEMA
from corkboard.sources.snapshot import Snapshot, with_export_names
from corkboard.sources.topics import Topic

# Highest row position that the posting client requests from the source table.
LAST_POSTED_POSITION = 11_000


def read_published_records(topic: Topic, *extra_columns: str) -> DataFrame:
    """Read a topic's validated records as ``extra_columns``, the parsed fields and ``payload``."""
    messages = topic.read().withColumn("payload", payload_text(col("msg_value")))
    fields = inline(array(from_json("payload", WIRE_SCHEMA)))
    return messages.select(*extra_columns, fields, "payload")


def ingest_source_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish source rows with no null fields and return the topic's messages."""
    topic = new_topic(spark)
    ingest_rows(
        Snapshot(spark, data_dir).source(), topic, new_table(spark, "quarantine")
    )
    return read_published_records(topic)


def ingest_sample_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a seeded sample the same size as the source and return the topic's records."""
    topic = new_topic(spark)
    ingest_sample(
        Snapshot(spark, data_dir).source(), topic, new_table(spark, "quarantine")
    )
    return read_published_records(topic).select(*FIELDS)


def ingest_requests_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid requests and return the topic's messages with their ``request_id``."""
    topic = new_topic(spark)
    ingest_requests(
        Snapshot(spark, data_dir).requests(), topic, new_table(spark, "quarantine")
    )
    return read_published_records(topic, "request_id")


def request_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-field validation errors for rejected requests; ``$`` denotes the whole body."""
    return get_validation_errors(Snapshot(spark, data_dir).requests())


def source_rows_at_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first, middle and last source rows, plus the row at ``LAST_POSTED_POSITION``."""
    source = number_source_rows(Snapshot(spark, data_dir).source())
    count = source.count
    return with_export_names(
        source.at([0, LAST_POSTED_POSITION, count // 2, count - 1, count])
    )


def source_sample_with_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a seeded uniform sample with replacement, the same size as the source."""
    return with_export_names(
        number_source_rows(Snapshot(spark, data_dir).source()).sample()
    )


def topic_decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic record into a flat, uncleaned row with its message metadata."""
    return decode_messages(Snapshot(spark, data_dir).messages())


def topic_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter messages that yield no records; return partition, offset, reason and size."""
    target = new_table(spark, "dead-letters")
    save_dead_letters(Snapshot(spark, data_dir).topic, target)
    size = octet_length("msg_value").cast("bigint").alias("size_bytes")
    return target.read().select(*OFFSET_COLUMNS, "reason", size)
