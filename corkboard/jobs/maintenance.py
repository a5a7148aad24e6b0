"""Maintenance jobs that update or repair existing tables without a full reload."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from corkboard.functions.text import fingerprint
from corkboard.operators.cleaning import clean_without_dedup
from corkboard.operators.decoding import decode_messages
from corkboard.operators.history import build_version_history
from corkboard.operators.joins import salted_join
from corkboard.operators.ranking import max_row_per_key
from corkboard.schema import APPENDED_COLUMNS, FIELDS, RECENCY_COLUMNS, SERVING_COLUMNS
from corkboard.scratch import materialize
from corkboard.sources.tables import Table
from corkboard.sources.topics import Topic


def upsert_latest(
    topic: Topic, serving: Table, quarantine: Table, mark_action: bool = False
) -> None:
    """Upsert each pin's latest record into ``serving``, replacing all existing rows for that pin.

    Other rows are unchanged, and ``quarantine`` is overwritten with the records that have no id.
    ``mark_action`` adds an ``action`` column set to ``updated``, ``inserted`` or ``kept``.
    """
    existing = serving.read().select(*SERVING_COLUMNS)
    records = clean_without_dedup(decode_messages(topic.read()))
    # Give records with a null id a surrogate key, so one pass finds both upserts and rejects.
    keyed = records.withColumn(
        "alone", when(isnull("unique_id"), struct(*RECENCY_COLUMNS))
    )
    latest = max_row_per_key(keyed, ["unique_id", "alone"], RECENCY_COLUMNS)
    latest = materialize(latest.drop("alone"), "latest")
    quarantine.replace(latest.filter(isnull("unique_id")))

    valid = latest.filter(isnotnull("unique_id")).select(*SERVING_COLUMNS)
    existing_ids = (
        existing.select("unique_id").distinct().withColumn("action", lit("updated"))
    )
    upserts = valid.join(existing_ids, "unique_id", "left").fillna(
        {"action": "inserted"}
    )
    unchanged = salted_join(
        existing, valid.select("unique_id"), ["unique_id"], "left_anti"
    )
    merged = unchanged.withColumn("action", lit("kept")).unionByName(upserts)
    serving.replace(
        merged.select(*SERVING_COLUMNS, *(["action"] if mark_action else []))
    )


def remove_repeats(table: Table) -> DataFrame:
    """Deduplicate a table in place and return its rows with their original counts in ``copies``."""
    df = table.read()
    row_counts = materialize(
        df.groupBy(*df.columns).agg(count("*").alias("copies")), "counted"
    )
    table.replace(row_counts.drop("copies"))
    return row_counts


def append_missing(topic: Topic, table: Table) -> DataFrame:
    """Append and return the topic's distinct cleaned rows that are not yet in the table.

    There is a single shuffle. Existing rows contribute only their fingerprints to it, and partial
    aggregation collapses duplicates on both sides beforehand.
    """
    incoming = clean_without_dedup(decode_messages(topic.read())).select(
        fingerprint(FIELDS).alias("fingerprint"), struct(*APPENDED_COLUMNS).alias("row")
    )
    existing = table.read().select(fingerprint(FIELDS).alias("fingerprint"))
    grouped = (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy("fingerprint")
        .agg(first("row").alias("row"), bool_or(isnull("row")).alias("is_stored"))
    )
    missing = materialize(grouped.filter(~col("is_stored")).select("row.*"), "missing")
    table.append(missing)
    return missing


def save_version_history(topic: Topic, target: Table) -> None:
    """Overwrite ``target`` with the full version history of every pin in the topic."""
    target.replace(build_version_history(topic.read()))
