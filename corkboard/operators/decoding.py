"""Decode topic messages and archived documents into flat pin records.

All functions are stateless and shuffle-free, so they accept batch or streaming DataFrames. Callers
specify the fields they need, and the parser skips the rest.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    posexplode,
    schema_of_variant,
    struct,
    when,
)
from pyspark.sql.types import VariantType

from corkboard.functions.json_text import is_json, opening, payload_text
from corkboard.operators.cleaning import clean_without_dedup
from corkboard.operators.parsing import with_parsed_records
from corkboard.schema import FIELDS, OFFSET_COLUMNS, record_schema

_EMPTY_RECORD_SCHEMA = record_schema(())


def decode_messages(messages: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Return one raw row per record, preceded by its offset columns, ``element`` and timestamp.

    A JSON object yields one record, and an array of objects and nulls yields one per element. Other
    payloads yield no rows; :func:`dead_letters` returns those. ``index`` is null unless it is
    encoded as a 32-bit integer. All other fields are strings.
    """
    schema = record_schema(fields, index=VariantType())
    parsed = with_parsed_records(
        messages, "records", payload_text(col("msg_value")), schema
    )
    exploded = parsed.select(
        *OFFSET_COLUMNS, "msg_ts", posexplode("records").alias("element", "record")
    )
    raw_index = col("record.index")
    int_index = when(
        schema_of_variant(raw_index) == "BIGINT", raw_index.try_cast("int")
    ).alias("index")
    field_cols = [int_index if name == "index" else f"record.{name}" for name in fields]
    return exploded.select(*OFFSET_COLUMNS, "element", "msg_ts", *field_cols)


def decode_records_with_id(
    messages: DataFrame, fields: Sequence[str] = ("unique_id",)
) -> DataFrame:
    """Return the raw records that have a non-empty ``unique_id``."""
    return decode_messages(messages, fields).filter(col("unique_id") != "")


def decode_pins_with_id(
    messages: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return the cleaned records that have a non-empty ``unique_id``, including duplicates."""
    return clean_without_dedup(decode_records_with_id(messages, fields))


def with_record_count(messages: DataFrame) -> DataFrame:
    """Add ``record_count``, the number of rows that :func:`decode_messages` yields per message."""
    parsed = with_parsed_records(
        messages, "records", payload_text(col("msg_value")), _EMPTY_RECORD_SCHEMA
    )
    count = coalesce(array_size("records"), lit(0))
    return parsed.select(*messages.columns, count.alias("record_count"))


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return the messages that yield no records, with all original columns and a ``reason``."""
    payload = payload_text(col("msg_value"))
    reason = (
        when(payload.isNull(), "missing")
        .when(opening(payload) == "", "blank")
        .when(~is_json(payload), "not_json")
        .when(opening(payload) != "[", "scalar")
        .when(payload.rlike(r"\A\s*+\[\s*+\]"), "empty_array")
        .otherwise("bad_element")
    )
    dropped = with_record_count(messages).filter(col("record_count") == 0)
    return dropped.select(*messages.columns, reason.alias("reason"))


def decode_documents(
    documents: DataFrame, fields: Sequence[str] = FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row of raw strings per record in each ``body``, preceded by the ``keep`` columns.

    A body must be a JSON object or an array of objects. Other documents are skipped; use
    :func:`decode_documents_with_errors` to include them.
    """
    parsed = with_parsed_records(
        documents, "records", col("body"), record_schema(fields), nulls=False
    )
    return parsed.select(*keep, inline("records")).select(*keep, *fields)


def decode_documents_with_errors(
    documents: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Decode like :func:`decode_documents`, adding a row of nulls for each malformed document.

    In those rows, ``unreadable`` is a struct of the document's columns. Elsewhere it is null.
    """
    parsed = with_parsed_records(
        documents, "records", col("body"), record_schema(fields), nulls=False
    )
    unreadable = when(isnull("records"), struct(*documents.columns)).alias("unreadable")
    records = coalesce("records", array(lit(None)))
    return parsed.select(unreadable, inline(records)).select(*fields, "unreadable")
