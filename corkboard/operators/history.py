"""Per-pin views of the topic's records: latest record, latest non-null values and version history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from corkboard.functions.text import fingerprint
from corkboard.operators.decoding import decode_pins_with_id
from corkboard.operators.ranking import max_row_per_key
from corkboard.schema import (
    APPENDED_COLUMNS,
    ATTRIBUTE_COLUMNS,
    OFFSET_COLUMNS,
    RECENCY_COLUMNS,
    SERVING_COLUMNS,
)
from corkboard.scratch import materialize
from corkboard.session import get_shuffle_partitions

_RECORD_KEY = (*OFFSET_COLUMNS, "element")


def get_latest_records(pins: DataFrame) -> DataFrame:
    """Return the latest record for each pin, with ``updated_at`` and ``record_count``."""
    latest = max_row_per_key(
        pins, ["unique_id"], RECENCY_COLUMNS, count_as="record_count"
    )
    return latest.select(
        *APPENDED_COLUMNS, col("msg_ts").alias("updated_at"), "record_count"
    )


def get_latest_non_null_values(pins: DataFrame) -> DataFrame:
    """Return each pin's latest non-null value per field, so placeholders never overwrite data."""
    recency = struct(*RECENCY_COLUMNS)
    latest_values = pins.groupBy("unique_id").agg(
        *(
            max_by(name, when(isnotnull(name), recency)).alias(name)
            for name in ATTRIBUTE_COLUMNS
        ),
        F.min("msg_ts").alias("first_seen"),
        F.max("msg_ts").alias("last_seen"),
        count("*").alias("record_count"),
    )
    return latest_values.select(
        *SERVING_COLUMNS, "first_seen", "last_seen", "record_count"
    )


def _state_runs_by_slice(records: DataFrame) -> DataFrame:
    """Find each pin's runs of unchanged ``state`` within time slices of similar row count."""
    num_slices = get_shuffle_partitions(records.sparkSession)
    sliced = records.select("unique_id", *RECENCY_COLUMNS, "state").repartitionByRange(
        num_slices, *RECENCY_COLUMNS
    )
    pins = sliced.withColumn("slice", spark_partition_id())

    slice_window = Window.partitionBy("unique_id", "slice").orderBy(*RECENCY_COLUMNS)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = col("state")
    numbered = pins.withColumns(
        {
            "is_repeat": state.eqNullSafe(lag(state).over(slice_window)),
            "position": row_number().over(slice_window),
            "end": count("*").over(full_slice_window) + 1,
        }
    )
    next_position = coalesce(lead("position").over(slice_window), "end")
    return numbered.filter(~col("is_repeat")).select(
        "unique_id",
        "slice",
        row_number().over(slice_window).alias("run_no"),
        col("msg_ts").alias("valid_from"),
        lead("msg_ts").over(slice_window).alias("valid_to"),
        (next_position - col("position")).alias("record_count"),
        state,
        struct(*_RECORD_KEY).alias("first_record"),
    )


def _slice_boundaries(runs: DataFrame) -> DataFrame:
    """Return the run-to-version number shift and the next slice's start time, per pin and slice."""
    slice_stats = runs.groupBy("unique_id", "slice").agg(
        count("*").alias("runs"),
        F.min("valid_from").alias("begins"),
        min_by("state", "run_no").alias("first_state"),
        max_by("state", "run_no").alias("last_state"),
    )
    pin_window = Window.partitionBy("unique_id").orderBy("slice")
    continues_previous = col("first_state").eqNullSafe(
        lag("last_state").over(pin_window)
    )
    version_counts = slice_stats.withColumn(
        "new_versions", col("runs") - continues_previous.cast("int")
    )
    return version_counts.select(
        "unique_id",
        "slice",
        (F.sum("new_versions").over(pin_window) - col("runs")).alias("shift"),
        lead("begins").over(pin_window).alias("next_begins"),
    )


def build_version_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per pin version, with its validity interval.

    A new version starts when a record differs from the previous one. A single pin may account for
    a third of all messages, so no window spans all of a pin's records. Versions are detected within
    time slices, then merged across slice boundaries (at most one per pin and slice). These steps use
    only fingerprints; the attributes are shuffled once, to join each version to its first record.
    """
    records = decode_pins_with_id(messages).withColumn(
        "state", fingerprint(ATTRIBUTE_COLUMNS)
    )
    records = materialize(records, "records")
    runs = materialize(_state_runs_by_slice(records), "runs")
    runs_with_boundaries = runs.join(_slice_boundaries(runs), ["unique_id", "slice"])
    version_no = (col("run_no") + col("shift")).alias("version_no")
    versions = runs_with_boundaries.groupBy("unique_id", version_no).agg(
        F.min("valid_from").alias("valid_from"),
        max_by(coalesce("valid_to", "next_begins"), "slice").alias("valid_to"),
        F.sum("record_count").alias("record_count"),
        min_by("first_record", "slice").alias("first_record"),
    )
    attributes = records.select(*_RECORD_KEY, *ATTRIBUTE_COLUMNS)
    return (
        versions.select("*", "first_record.*")
        .join(attributes, list(_RECORD_KEY))
        .select(
            "unique_id",
            "version_no",
            "valid_from",
            "valid_to",
            "record_count",
            *ATTRIBUTE_COLUMNS,
        )
    )
