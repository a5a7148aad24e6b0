"""Sketch-based approximate queries over the full topic."""

from pyspark.sql import DataFrame, SparkSession

from corkboard.operators.sketches import BloomFilter
from corkboard.plans.staging import new_table_from
from corkboard.reports import estimates
from corkboard.sources.snapshot import Snapshot


def approx_distinct_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per day and category, then use them to estimate distinct pins and totals."""
    sketches = new_table_from(
        estimates.build_pin_sketches(Snapshot(spark, data_dir).messages()), "sketches"
    )
    return estimates.estimate_distinct_pins(sketches.read())


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of follower counts per category."""
    return estimates.estimate_follower_quantiles(Snapshot(spark, data_dir).messages())


def approx_most_resent_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: pins that account for at least 0.1% of the topic's records."""
    return estimates.find_most_resent_pins(Snapshot(spark, data_dir).messages())


def approx_already_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the serving table's ids and test the topic's pins for membership."""
    snapshot = Snapshot(spark, data_dir)
    bloom_table = new_table_from(
        BloomFilter.of(snapshot.serving(), "unique_id").table, "served-ids"
    )
    return estimates.maybe_served(snapshot.messages(), BloomFilter(bloom_table.read()))
