"""Data quality checks on raw and cleaned data."""

from pyspark.sql import DataFrame, SparkSession

from corkboard.operators.decoding import decode_messages, decode_pins_with_id
from corkboard.reports import quality
from corkboard.sources.snapshot import Snapshot, export_name, with_export_names

KEY_CANDIDATES = (
    ("unique_id",),
    ("pin_index",),
    ("image_src",),
    ("category", "pin_index"),
)


def cleaning_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values each cleaning rule sets to null, per source column."""
    impact = quality.compute_rule_impact(Snapshot(spark, data_dir).source())
    return impact.replace("index", export_name("index"), "field_name")


def dedupe_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count topic duplicates per category: exact, exposed by cleaning, and remaining after it."""
    return quality.count_dedupe_stages(
        decode_messages(Snapshot(spark, data_dir).messages())
    )


def follower_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw follower count string in the source with its stored and corrected values."""
    return quality.audit_follower_counts(Snapshot(spark, data_dir).source())


def missed_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder values in the source that the exact-match cleaning rules miss."""
    return quality.find_missed_placeholders(Snapshot(spark, data_dir).source())


def serving_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each serving column: nulls, distinct values, lengths and most frequent value."""
    return quality.profile_columns(
        with_export_names(Snapshot(spark, data_dir).serving())
    )


def key_candidate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the serving rows that would be overwritten under each candidate primary key."""
    serving = with_export_names(Snapshot(spark, data_dir).serving())
    return quality.check_candidate_keys(serving, KEY_CANDIDATES)


def pin_field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields with conflicting values across topic records for the same pin."""
    return quality.find_field_conflicts(
        decode_pins_with_id(Snapshot(spark, data_dir).messages())
    )


def serving_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report serving rows with a missing id or inconsistent fields, per category."""
    return quality.check_consistency(Snapshot(spark, data_dir).serving())
