"""Queries that load and maintain the cleaned tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.functions.times import utc_date
from corkboard.jobs.loading import (
    load_archive,
    load_archive_by_key,
    load_archive_inferred,
    load_dates,
    load_source,
)
from corkboard.jobs.maintenance import (
    append_missing,
    upsert_latest,
    remove_repeats,
    save_version_history,
)
from corkboard.jobs.purging import purge_deleted
from corkboard.jobs.workflows import Targets, run_batch_then_stream, run_end_to_end
from corkboard.operators.cleaning import clean_corrected
from corkboard.operators.decoding import decode_pins_with_id
from corkboard.operators.history import get_latest_non_null_values
from corkboard.plans.staging import (
    restore_archive_folder,
    new_archive,
    new_runner,
    new_table,
    new_topic,
    new_table_from,
)
from corkboard.schema import SERVING_COLUMNS
from corkboard.scratch import scratch_path
from corkboard.sources.snapshot import Snapshot, with_export_names
from corkboard.sources.tables import DailyTable


def _new_targets(spark: SparkSession) -> Targets:
    return Targets(
        *(new_table(spark, name) for name in ("serving", "appended", "unreadable"))
    )


def batch_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and batch-load the archive's JSON files into the serving table, then query it."""
    archive = restore_archive_folder(Snapshot(spark, data_dir))
    return load_archive(
        archive, new_table(spark, "serving"), new_table(spark, "quarantine")
    )


def batch_keyed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-load a serving table keyed by ``unique_id``, with one row per pin."""
    archive = restore_archive_folder(Snapshot(spark, data_dir))
    return load_archive_by_key(
        archive, new_table(spark, "serving"), new_table(spark, "quarantine")
    )


def batch_clean_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job without a schema, so stray keys and corrupt files affect deduplication."""
    archive = restore_archive_folder(Snapshot(spark, data_dir))
    return load_archive_inferred(archive, new_table(spark, "serving"))


def source_clean_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the serving table directly from the source, using the same cleaning rules."""
    return load_source(Snapshot(spark, data_dir).source(), new_table(spark, "serving"))


def source_clean_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the source, parsing abbreviated follower counts correctly."""
    return clean_corrected(Snapshot(spark, data_dir).source().select(*SERVING_COLUMNS))


def daily_partition_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive into daily partitions, then reload the latest one to simulate a retry."""
    documents = Snapshot(spark, data_dir).documents()
    target = DailyTable(spark, scratch_path(spark, "daily"))
    load_dates(documents, target)
    (latest_date,) = documents.agg(utc_date(F.max("written_at"))).first()
    if latest_date:
        load_dates(documents, target, [latest_date])
    return target.read()


def serving_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each pin's latest record into the serving table; ``action`` records the outcome."""
    snapshot = Snapshot(spark, data_dir)
    serving = new_table_from(snapshot.serving(), "serving")
    upsert_latest(
        snapshot.topic, serving, new_table(spark, "quarantine"), mark_action=True
    )
    return serving.read()


def appended_table_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the append-only table in place; return each row with its original copy count."""
    appended = new_table_from(Snapshot(spark, data_dir).appended(), "appended")
    return with_export_names(remove_repeats(appended))


def append_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the topic rows that are missing from the append-only table."""
    snapshot = Snapshot(spark, data_dir)
    return append_missing(
        snapshot.topic, new_table_from(snapshot.appended(), "appended")
    )


def purge_deleted_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge pins absent from both source and topic; count records per id before and after."""
    snapshot = Snapshot(spark, data_dir)
    return purge_deleted(
        snapshot.source(),
        snapshot.topic,
        archive=new_table_from(snapshot.documents(), "archive"),
        serving=new_table_from(snapshot.serving(), "serving"),
        appended=new_table_from(snapshot.appended(), "appended"),
    )


def pin_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each pin's version history with validity intervals (SCD Type 2)."""
    history = new_table(spark, "history")
    save_version_history(Snapshot(spark, data_dir).topic, history)
    return history.read()


def pin_best_known_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per pin with the latest non-null value of each field."""
    return get_latest_non_null_values(
        decode_pins_with_id(Snapshot(spark, data_dir).messages())
    )


def batch_then_stream_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job, its query and the stream in order; aggregate both stores by category."""
    snapshot = Snapshot(spark, data_dir)
    archive = restore_archive_folder(snapshot)
    return run_batch_then_stream(
        archive, snapshot.topic, _new_targets(spark), new_runner(spark)
    )


def end_to_end_both_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run requests through the batch and streaming paths; count each row's copies per table."""
    return run_end_to_end(
        Snapshot(spark, data_dir).requests(),
        new_topic(spark),
        new_table(spark, "quarantine"),
        new_archive(spark),
        _new_targets(spark),
        new_runner(spark),
    )
