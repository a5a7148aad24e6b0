"""Schemas and column lists for pin records at each stage, from API request to table."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eleven fields of a pin, in message payload order.
FIELDS = (
    "category",
    "index",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
)

# Column order of the serving table: index first, then the rest alphabetically.
SERVING_COLUMNS = ("index", *sorted(set(FIELDS) - {"index"}))

# Column order of the append-only table written by the streaming job.
APPENDED_COLUMNS = (
    "index",
    "unique_id",
    "category",
    "title",
    "description",
    "tag_list",
    "downloaded",
    "follower_count",
    "is_image_or_video",
    "image_src",
    "save_location",
)

# All non-key columns of a pin.
ATTRIBUTE_COLUMNS = tuple(name for name in SERVING_COLUMNS if name != "unique_id")

# A message's position in the topic, and the sort key that orders records by recency.
OFFSET_COLUMNS = ("msg_partition", "msg_offset")
RECENCY_COLUMNS = ("msg_ts", *OFFSET_COLUMNS, "element")


def record_schema(names: Iterable[str], **types: DataType) -> StructType:
    """Build a schema of nullable fields in order. Fields missing from ``types`` default to string."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


def schema_of(**types: DataType) -> StructType:
    """Build a schema of nullable fields with the given names and types."""
    return record_schema(types, **types)


WIRE_SCHEMA = record_schema(FIELDS, index=LongType(), downloaded=LongType())

MESSAGE_SCHEMA = schema_of(
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    topic=StringType(),
    msg_partition=LongType(),
    msg_offset=LongType(),
    msg_ts=TimestampType(),
    ts_type=IntegerType(),
)

REQUEST_SCHEMA = schema_of(
    request_id=LongType(), received_at=TimestampType(), body=StringType()
)

MANIFEST_SCHEMA = schema_of(
    seq=LongType(),
    object_key=StringType(),
    msg_partition=LongType(),
    msg_offset=LongType(),
    unique_id=StringType(),
    checksum=BinaryType(),
)

DRAINED_SCHEMA = StructType(
    [*schema_of(seq=LongType(), run_no=IntegerType()), *MESSAGE_SCHEMA]
)

DOCUMENT_SCHEMA = schema_of(
    object_key=StringType(), written_at=TimestampType(), body=StringType()
)

COMMIT_SCHEMA = schema_of(
    group_id=StringType(),
    msg_partition=LongType(),
    next_offset=LongType(),
    committed_at=TimestampType(),
)
