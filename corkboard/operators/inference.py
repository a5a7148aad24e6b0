"""Schema inference and cleaning for documents without a declared schema.

Keys are represented as rows rather than columns. The schema is therefore a distributed table that
scales to any number of keys, and keys that differ only in case don't collide.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    create_map,
    explode,
    get,
    inline,
    isnull,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    reverse,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    try_parse_json,
    when,
)
from pyspark.sql.types import MapType, StringType

from corkboard.functions.json_text import (
    STRING_MARKER,
    infer_value_type,
    mark_strings,
    opening,
    unmark_strings,
)
from corkboard.functions.text import fingerprint
from corkboard.operators.cleaning import blanks_to_nulls, standardize
from corkboard.operators.joins import salted_join
from corkboard.operators.parsing import with_parsed_records
from corkboard.schema import FIELDS, WIRE_SCHEMA
from corkboard.scratch import materialize

_RECORD_MAP_TYPE = MapType(StringType(), StringType())


def _parse_marked_records(documents: DataFrame) -> DataFrame:
    return with_parsed_records(
        documents, "records", mark_strings(col("body")), _RECORD_MAP_TYPE, nulls=False
    )


def _dedupe_map_keys(record: Column) -> Column:
    """Deduplicate the record's keys, keeping the last value of each."""
    keys = map_keys(record)
    last_entries = F.filter(
        reverse(map_entries(record)),
        lambda entry, index: array_position(reverse(keys), entry["key"]) == index + 1,
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, map_from_entries(last_entries)).otherwise(record)


def _common_type(value_type: Column) -> Column:
    """Return an aggregate expression that widens the value types to a common type."""
    distinct_types = sort_array(collect_set(value_type))
    return (
        when(size(distinct_types) == 1, get(distinct_types, 0))
        .when(distinct_types == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )


def infer_schema(documents: DataFrame) -> DataFrame:
    """Infer the schema of the records in ``body`` and compare it with the pin schema.

    Returns one row per top-level key. ``off_type`` counts type mismatches in expected fields.
    """
    records = _parse_marked_records(documents).select(
        explode("records").alias("record")
    )
    entries = records.select(explode(_dedupe_map_keys(col("record"))))
    counts = entries.groupBy(
        "key", infer_value_type(col("value")).alias("kind")
    ).count()

    field_name = col("field_name")
    value_type = col("kind")
    declared_types = [field.dataType.simpleString() for field in WIRE_SCHEMA]
    declared_type = try_element_at(
        map_from_arrays(lit(list(FIELDS)), lit(declared_types)), field_name
    )

    def count_values(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        counts.withColumn("field_name", unmark_strings(col("key")))
        .groupBy("field_name")
        .agg(
            _common_type(value_type).alias("inferred_type"),
            F.sum("count").alias("present"),
            count_values(value_type.isNull()).alias("null_values"),
            declared_type.isNotNull().alias("expected"),
            when(
                declared_type.isNotNull(), count_values(value_type != declared_type)
            ).alias("off_type"),
        )
    )


def _distinct_by_unknown_keys(df: DataFrame) -> DataFrame:
    """Deduplicate rows, comparing ``unknown`` values by inferred type, and return the pin fields."""
    entries = df.select(*FIELDS, "unknown", inline("unknown"))
    value = unmark_strings(col("value"))
    inferred_type = col("inferred_type")
    key_types = entries.groupBy("key").agg(
        _common_type(infer_value_type(col("value"))).alias("inferred_type")
    )
    normalized_number = when(
        inferred_type == "double", (value.try_cast("double") + 0.0).cast("string")
    )
    normalized = normalized_number.when(
        inferred_type.isin("array", "struct"), to_json(try_parse_json(value))
    )
    typed_entry = struct("key", coalesce(normalized, value))
    typed = (
        salted_join(entries, key_types, ["key"])
        .groupBy(*FIELDS, "unknown")
        .agg(sort_array(collect_list(typed_entry)).alias("typed"))
    )
    return typed.drop("unknown").distinct().select(*FIELDS)


def clean_with_inferred_schema(documents: DataFrame) -> DataFrame:
    """Clean documents, treating every inferred key as a column until the final projection.

    Records that differ only in an unknown key are both kept, and each distinct corrupt document
    produces one all-null row. Only records with unknown keys need a second deduplication pass.
    """
    is_corrupt = isnull("records") & (opening(col("body")) != "")
    record_array = when(is_corrupt, array(create_map())).otherwise(col("records"))
    records = _parse_marked_records(documents).select(
        when(is_corrupt, fingerprint(["body"])).alias("corrupt"),
        explode(record_array).alias("raw"),
    )
    record = col("record")
    known_keys = [STRING_MARKER + name for name in FIELDS]
    unknown_fields = map_filter(
        record, lambda key, value: ~key.isin(known_keys) & value.isNotNull()
    )
    flattened = records.withColumn("record", _dedupe_map_keys(col("raw"))).select(
        *(unmark_strings(record[STRING_MARKER + name]).alias(name) for name in FIELDS),
        map_entries(unknown_fields).alias("unknown"),
        "corrupt",
    )
    deduplicated = materialize(standardize(flattened).distinct(), "inferred")
    without_unknown_keys = deduplicated.filter(size("unknown") == 0).select(*FIELDS)
    with_unknown_keys = _distinct_by_unknown_keys(
        deduplicated.filter(size("unknown") > 0)
    )
    return blanks_to_nulls(without_unknown_keys.unionByName(with_unknown_keys))
