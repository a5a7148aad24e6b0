"""Schema validation before publishing to the topic: a pin must have all fields, with compatible types.

Both validators return their input with two extra columns: ``record``, a struct in the wire schema,
and ``errors``, an array of ``(field_name, reason)`` that is empty for a valid row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    exists,
    from_json,
    get,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import LongType, StructType

from corkboard.functions.json_text import (
    STRING_MARKER,
    is_json,
    is_nested,
    mark_strings,
    opening,
)
from corkboard.functions.numbers import to_bigint
from corkboard.operators.parsing import with_computed_column, with_parsed_records
from corkboard.schema import WIRE_SCHEMA, record_schema

ROOT_PATH = "$"


def _error_struct(field_name: Column, reason: Column) -> Column:
    return struct(field_name.alias("field_name"), reason.alias("reason"))


def _filter_errors(errors: Column) -> Column:
    return F.filter(errors, lambda error: error["reason"].isNotNull())


def _field_errors(field_names: Sequence[str]) -> Column:
    """Return field errors for the valid JSON object in ``body``, given its cast values in ``record``."""
    keys = [STRING_MARKER + name for name in field_names]
    cast_succeeded = array(*(isnotnull(f"record.{name}") for name in field_names))

    def check_record(marked_record: Column) -> Column:
        return _filter_errors(
            transform(array(*(marked_record[key] for key in keys)), check_field)
        )

    def check_field(value: Column, index: Column) -> Column:
        name = lit(list(field_names))[index]
        has_key = array_contains(json_object_keys("body"), name)
        reason = (
            when(value.isNull(), when(has_key, "null_value").otherwise("missing"))
            .when(is_nested(value), "nested")
            .when(~cast_succeeded[index], "not_integer")
        )
        return _error_struct(name, reason)

    marked_record = from_json(mark_strings(col("body")), record_schema(keys))
    return transform(array(marked_record), check_record)[0]


def validate_bodies(requests: DataFrame, schema: StructType = WIRE_SCHEMA) -> DataFrame:
    """Validate the JSON in the ``body`` column of a batch or streaming DataFrame.

    String fields accept any string, number or boolean. Integer fields accept quoted or unquoted
    integers. Unknown keys are dropped. Most bodies are parsed once. Those with a field that is missing
    or looks nested are reparsed, for example to distinguish an array from a title starting with ``[``.
    """
    body = col("body")
    parsed = with_parsed_records(requests, "_object", body, record_schema(schema.names))
    parsed = parsed.withColumn("_object", when(opening(body) == "{", get("_object", 0)))
    values = []
    for field in schema:
        text = col("_object")[field.name]
        values.append(
            (to_bigint(text) if field.dataType == LongType() else text).alias(
                field.name
            )
        )

    string_values = array(
        *(col(f"record.{name}").cast("string") for name in schema.names)
    )
    needs_reparse = exists(string_values, lambda text: text.isNull() | is_nested(text))
    root_error = _error_struct(
        lit(ROOT_PATH), when(is_json(body), "not_object").otherwise("not_json")
    )
    errors = (
        when(isnull("_object"), array(root_error))
        .when(needs_reparse, _field_errors(schema.names))
        .otherwise(array())
    )
    converted = parsed.withColumn("record", struct(*values))
    return with_computed_column(converted, "errors", errors).drop("_object")


def validate_rows(df: DataFrame, schema: StructType = WIRE_SCHEMA) -> DataFrame:
    """Validate rows against the schema. Nulls are rejected; empty strings and placeholders pass."""
    values = {field.name: col(field.name).try_cast(field.dataType) for field in schema}
    errors = []
    for name, value in values.items():
        reason = when(isnull(name), "null_value").when(value.isNull(), "not_integer")
        errors.append(_error_struct(lit(name), reason))
    record = struct(*(value.alias(name) for name, value in values.items()))
    return df.withColumns({"record": record, "errors": _filter_errors(array(*errors))})


def is_accepted() -> Column:
    """Return whether a validated row has no errors."""
    return size("errors") == 0


def get_accepted_requests_with_id(requests: DataFrame) -> DataFrame:
    """Return ``request_id``, ``received_at`` and ``unique_id`` of accepted requests with a pin ID."""
    accepted = validate_bodies(requests).filter(
        is_accepted() & (col("record.unique_id") != "")
    )
    return accepted.select("request_id", "received_at", "record.unique_id")
