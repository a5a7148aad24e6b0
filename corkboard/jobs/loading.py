"""Batch jobs that clean raw pins and load them into a serving table.

The target is written last, in a single write. Errors propagate to the caller and leave the existing
table readable.
"""

import sys
from collections.abc import Sequence
from contextlib import redirect_stdout
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from corkboard.functions.times import DAY, start_of_day, utc_date
from corkboard.operators.cleaning import clean, clean_without_dedup
from corkboard.operators.decoding import decode_documents, decode_documents_with_errors
from corkboard.operators.inference import clean_with_inferred_schema
from corkboard.operators.ranking import max_row_per_key
from corkboard.schema import SERVING_COLUMNS
from corkboard.scratch import cached
from corkboard.sources.archive import DocumentStore
from corkboard.sources.tables import DailyTable, Table


def show(df: DataFrame, count: int = 20) -> None:
    """Print the schema and the first ``count`` rows, untruncated, to stderr (the job log)."""
    with redirect_stdout(sys.stderr):
        df.printSchema()
        if count:
            df.show(count, truncate=False, vertical=True)


def _overwrite_target_and_quarantine(
    df: DataFrame, target: Table, quarantine: Table
) -> None:
    """Write rows with a non-null ``reject`` to ``quarantine`` and the rest to ``target``.

    The input is cached across both writes so the archive is listed, read and parsed only once.
    """
    with cached(df):
        quarantine.replace(df.filter(isnotnull("reject")).select("reject.*"))
        target.replace(df.filter(isnull("reject")).select(*SERVING_COLUMNS))


def load_archive(archive: DocumentStore, target: Table, quarantine: Table) -> DataFrame:
    """Overwrite ``target`` with the archive's cleaned pins, then preview and return its contents.

    ``quarantine`` is overwritten with the ``file`` and ``body`` of each unreadable document.
    """
    records = decode_documents_with_errors(archive.read()).withColumnRenamed(
        "unreadable", "reject"
    )
    _overwrite_target_and_quarantine(clean(records), target, quarantine)
    loaded = target.read()
    show(loaded)
    return loaded


def load_archive_by_key(
    archive: DocumentStore,
    target: Table,
    quarantine: Table,
    key: Sequence[str] = ("unique_id",),
) -> DataFrame:
    """Load the archive like :func:`load_archive`, but into a target with a primary key.

    A keyed store is last-write-wins, so its contents would depend on write order. Keeping the
    maximum row per key makes the load deterministic and avoids a separate deduplication step.
    Distinct rows with a null key column and ``unreadable`` documents go to ``quarantine``.
    """
    pins = clean_without_dedup(
        decode_documents_with_errors(archive.read(), SERVING_COLUMNS)
    )
    reject = when(reduce(or_, map(isnull, key)), struct(*pins.columns)).alias("reject")
    deduplicated = max_row_per_key(
        pins.select(*SERVING_COLUMNS, reject), [*key, "reject"]
    )
    _overwrite_target_and_quarantine(deduplicated, target, quarantine)
    return target.read()


def load_archive_inferred(archive: DocumentStore, target: Table) -> DataFrame:
    """Overwrite ``target`` with the archive's pins, cleaned using an inferred schema."""
    target.replace(clean_with_inferred_schema(archive.read()).select(*SERVING_COLUMNS))
    return target.read()


def load_source(source: DataFrame, target: Table) -> DataFrame:
    """Overwrite ``target`` with the cleaned source rows, bypassing the topic and the archive."""
    target.replace(clean(source.select(*SERVING_COLUMNS)))
    return target.read()


def load_dates(
    documents: DataFrame, target: DailyTable, dates: Sequence[date] | None = None
) -> None:
    """Load documents into daily partitions by UTC write date, for ``dates`` or for all dates."""
    if dates:
        start = start_of_day(min(dates))
        end = start_of_day(max(dates) + DAY)
        documents = documents.filter(
            (col("written_at") >= start) & (col("written_at") < end)
        )
    with_load_date = documents.withColumn("load_date", utc_date(col("written_at")))
    target.replace_dates(
        clean(decode_documents(with_load_date, SERVING_COLUMNS, keep=["load_date"])),
        dates,
    )
