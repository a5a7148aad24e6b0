"""Propagate deletes downstream by purging pins that are in neither the source nor the topic.

Ids are matched exactly, and records with a null or empty id are never removed. Only data belonging
to deleted pins is changed, so the job is idempotent.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    concat,
    lit,
    posexplode,
    size,
    when,
    zeroifnull,
)

from corkboard.functions.json_text import array_elements
from corkboard.functions.text import blank_to_null
from corkboard.operators.decoding import decode_documents, decode_records_with_id
from corkboard.operators.joins import salted_join
from corkboard.operators.parsing import with_parsed_records
from corkboard.schema import record_schema
from corkboard.scratch import materialize
from corkboard.sources.tables import ReplaceableDataset
from corkboard.sources.topics import Topic

_ID_FIELDS = ("unique_id",)


def _count_records_per_pin(records_by_store: Mapping[str, DataFrame]) -> DataFrame:
    """Count records by ``store`` and ``unique_id``, grouping null and empty ids under null."""
    unique_id = blank_to_null(col("unique_id")).alias("unique_id")
    tagged = [
        df.select(lit(name).alias("store"), unique_id)
        for name, df in records_by_store.items()
    ]
    return reduce(DataFrame.union, tagged).groupBy("store", "unique_id").count()


def _extract_archived_ids(documents: DataFrame) -> DataFrame:
    """Return the ``object_key`` and ``unique_id`` of each archived record.

    ``element`` is the record's index in its document; ``elements`` is the document's record count.
    """
    parsed = with_parsed_records(
        documents, "records", col("body"), record_schema(_ID_FIELDS), nulls=False
    )
    with_counts = parsed.select(
        "object_key", size("records").alias("elements"), "records"
    )
    exploded_ids = posexplode("records.unique_id").alias("element", "unique_id")
    return with_counts.select("object_key", "elements", exploded_ids)


def _remove_records(documents: DataFrame, to_delete: DataFrame) -> DataFrame:
    """Remove the records in ``to_delete`` from their documents.

    A document is dropped if all its records are deleted, and rewritten if only some are.
    """
    deletions = to_delete.groupBy("object_key", "elements").agg(
        collect_list("element").alias("lost")
    )
    body = col("body")
    deleted_indices = col("lost")
    remaining = F.filter(
        array_elements(body), lambda _, i: ~array_contains(deleted_indices, i)
    )
    new_body = concat(lit("["), array_join(remaining, ","), lit("]"))
    return (
        documents.join(deletions, "object_key", "left")
        .filter(deleted_indices.isNull() | (size(deleted_indices) < col("elements")))
        .withColumn("body", when(deleted_indices.isNull(), body).otherwise(new_body))
        .select(*documents.columns)
    )


def purge_deleted(
    source: DataFrame,
    topic: Topic,
    archive: ReplaceableDataset,
    serving: ReplaceableDataset,
    appended: ReplaceableDataset,
) -> DataFrame:
    """Purge deleted pins from the archive (``object_key``, ``body``) and from both tables.

    Return ``records_before`` and ``records_after`` for each ``store`` and each ``unique_id`` it
    contained. ``records_after`` is computed by re-reading the store after the purge.
    """
    tables = {"serving": serving, "appended": appended}
    documents = archive.read()
    existing_dfs = {name: table.read() for name, table in tables.items()}
    archived_ids = materialize(_extract_archived_ids(documents), "archived-ids")
    counts_before = materialize(
        _count_records_per_pin({**existing_dfs, "archive": archived_ids}), "before"
    )

    # The stores are counted first so that a pin arriving mid-run is not mistaken for a deleted one.
    live_ids = (
        source.select(*_ID_FIELDS)
        .union(decode_records_with_id(topic.read()).select(*_ID_FIELDS))
        .distinct()
    )
    stored_ids = counts_before.select(*_ID_FIELDS).dropna().distinct()
    deleted_ids = materialize(
        stored_ids.join(live_ids, "unique_id", "left_anti"), "deleted"
    )

    for name, df in existing_dfs.items():
        tables[name].replace(
            salted_join(df, deleted_ids, _ID_FIELDS, "left_anti").select(*df.columns)
        )
    archive.replace(
        _remove_records(
            documents, salted_join(archived_ids, deleted_ids, _ID_FIELDS, "left_semi")
        )
    )

    purged_dfs = {name: table.read() for name, table in tables.items()}
    counts_after = _count_records_per_pin(
        {**purged_dfs, "archive": decode_documents(archive.read(), _ID_FIELDS)}
    )
    counts = counts_before.withColumnRenamed("count", "before").unionByName(
        counts_after, allowMissingColumns=True
    )
    return counts.groupBy("store", "unique_id").agg(
        zeroifnull(F.sum("before")).alias("records_before"),
        zeroifnull(F.sum("count")).alias("records_after"),
    )
