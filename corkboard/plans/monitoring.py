"""Monitoring queries for topic and consumer health, and reconciliation between stores."""

from pyspark.sql import DataFrame, SparkSession

from corkboard.operators.cleaning import clean
from corkboard.operators.decoding import decode_documents
from corkboard.reports import monitoring, reconciliation
from corkboard.sources.snapshot import Snapshot


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per group and partition."""
    snapshot = Snapshot(spark, data_dir)
    return monitoring.compute_consumer_lag(snapshot.commits(), snapshot.messages())


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumer group offset rewinds and count the messages each would replay."""
    snapshot = Snapshot(spark, data_dir)
    return monitoring.find_rewinds(snapshot.commits(), snapshot.messages())


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, offset gaps and late messages per partition."""
    return monitoring.compute_partition_health(Snapshot(spark, data_dir).messages())


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly message counts with the hour-of-day baseline to detect outages and spikes."""
    return monitoring.detect_volume_anomalies(Snapshot(spark, data_dir).messages())


def publish_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily count and latency of accepted requests published within one minute."""
    snapshot = Snapshot(spark, data_dir)
    return monitoring.compute_daily_publish_latency(
        snapshot.requests(), snapshot.messages()
    )


def archive_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pins that are missing from the archive, partially archived or have extra copies."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.find_archive_gaps(snapshot.messages(), snapshot.documents())


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between the batch and streaming tables per category."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.compare_stores(snapshot.serving(), snapshot.appended())


def serving_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pins that reloading the serving table from the archive would add, remove or change."""
    snapshot = Snapshot(spark, data_dir)
    reloaded = clean(decode_documents(snapshot.documents()))
    return reconciliation.compute_reload_diff(snapshot.serving(), reloaded)


def pin_delivery_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source pins that reached the topic, the archive and each table, per category."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.compute_delivery_funnel(
        snapshot.source(),
        snapshot.messages(),
        snapshot.documents(),
        snapshot.serving(),
        snapshot.appended(),
    )
