"""Streaming jobs run against a snapshot until all available data is processed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from corkboard.operators.offsets import get_offsets_at_time
from corkboard.plans.ingest import read_published_records
from corkboard.plans.staging import (
    new_keyed_table,
    new_runner,
    new_table,
    new_topic,
    new_table_from,
)
from corkboard.scratch import scratch_path
from corkboard.sources.snapshot import Snapshot
from corkboard.sources.tables import DailyTable
from corkboard.streaming import aggregates
from corkboard.streaming.cleaning import clean_topic, route_requests
from corkboard.streaming.lookups import append_serving_status, track_unpublished

FIRST_START = datetime(2024, 3, 11, tzinfo=UTC)


def stream_validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each incoming request to the topic or quarantine table and return its destination."""
    topic = new_topic(spark)
    quarantine = new_table(spark, "quarantine")
    route_requests(
        Snapshot(spark, data_dir).request_stream(), topic, quarantine, new_runner(spark)
    )
    published = read_published_records(topic, "request_id").select(
        "request_id",
        lit("topic").alias("destination"),
        lit(0).alias("error_count"),
        "unique_id",
    )
    quarantined = quarantine.read().select(
        "request_id", lit("quarantine"), size("errors"), lit(None)
    )
    return published.union(quarantined)


def stream_clean_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the topic's pins, streaming them into an append-only table."""
    target = new_table(spark, "appended")
    clean_topic(Snapshot(spark, data_dir).topic, target, new_runner(spark))
    return target.read()


def stream_start_at_latest(
    spark: SparkSession, data_dir: str, started_at: datetime = FIRST_START
) -> DataFrame:
    """Append cleaned pins to the existing table from the latest offsets as of ``started_at``."""
    snapshot = Snapshot(spark, data_dir)
    target = new_table_from(snapshot.appended(), "appended")
    starting_offsets = get_offsets_at_time(snapshot.messages(), lit(started_at))
    clean_topic(snapshot.topic, target, new_runner(spark), starting_offsets)
    return target.read()


def stream_latest_pin_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each pin from the stream into a keyed table."""
    target = new_keyed_table(spark, "latest-pins", aggregates.LATEST_PIN_KEY)
    aggregates.track_latest_pins(
        Snapshot(spark, data_dir).topic, target, new_runner(spark)
    )
    return target.read()


def stream_hourly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stream's records by category and hour of the message timestamp."""
    target = new_keyed_table(spark, "hourly-counts", aggregates.HOURLY_COUNTS_KEY)
    aggregates.track_hourly_counts(
        Snapshot(spark, data_dir).topic, target, new_runner(spark)
    )
    return target.read()


def stream_sliding_dead_letter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of undecodable messages in one-hour windows sliding every 15 minutes."""
    target = new_keyed_table(spark, "dead-letter-rate", aggregates.DEAD_LETTER_RATE_KEY)
    aggregates.track_dead_letter_rate(
        Snapshot(spark, data_dir).topic, target, new_runner(spark)
    )
    return target.read()


def stream_resend_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions in which a pin was sent repeatedly, with gaps of at most ten minutes."""
    activity = new_keyed_table(spark, "activity", aggregates.ACTIVITY_KEY)
    aggregates.track_activity(
        Snapshot(spark, data_dir).topic, activity, new_runner(spark)
    )
    return aggregates.find_bursts(activity.read())


def stream_daily_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each day's top ten tags by pin count from the stream."""
    target = new_table(spark, "top-tags")
    aggregates.track_top_tags(
        Snapshot(spark, data_dir).topic, target, new_runner(spark)
    )
    return target.read()


def stream_match_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming record as new, unchanged or changed against the serving table."""
    snapshot = Snapshot(spark, data_dir)
    target = new_table(spark, "marked")
    append_serving_status(snapshot.topic, snapshot.serving(), target, new_runner(spark))
    return target.read()


def stream_unpublished_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted requests whose pin was not published to the topic within one minute."""
    snapshot = Snapshot(spark, data_dir)
    target = DailyTable(spark, scratch_path(spark, "unpublished"))
    track_unpublished(
        snapshot.request_stream(), snapshot.topic, target, new_runner(spark)
    )
    return target.read().drop("load_date")
