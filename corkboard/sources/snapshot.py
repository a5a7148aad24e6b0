"""A snapshot directory with one ``<table>.parquet`` export per pipeline data store.

Exports store the ``index`` field as ``pin_index``. The readers here rename it to ``index``, and
:func:`with_export_names` restores the export name for results that mirror an export.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from corkboard import files
from corkboard.schema import (
    APPENDED_COLUMNS,
    COMMIT_SCHEMA,
    DOCUMENT_SCHEMA,
    REQUEST_SCHEMA,
    SERVING_COLUMNS,
    WIRE_SCHEMA,
    record_schema,
)
from corkboard.sources.topics import ExportedTopic

_STORED_TYPES = {
    "index": LongType(),
    "downloaded": IntegerType(),
    "follower_count": IntegerType(),
}


def export_name(field: str) -> str:
    """Return the export column name for a pin field."""
    return "pin_index" if field == "index" else field


def with_export_names(df: DataFrame) -> DataFrame:
    """Rename columns to their export names."""
    return df.toDF(*map(export_name, df.columns))


class Snapshot:
    """Read-only access to the exports in a snapshot directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = str(path).rstrip("/")
        self.topic = ExportedTopic(spark, self._path("pin_topic"))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))

    def _read_pins(self, table: str, schema: StructType) -> DataFrame:
        export_fields = [
            StructField(export_name(field.name), field.dataType) for field in schema
        ]
        return self._read(table, StructType(export_fields)).toDF(*schema.names)

    def source(self) -> DataFrame:
        """Read the source database's raw pins table."""
        return self._read_pins("pin_source", WIRE_SCHEMA)

    def requests(self) -> DataFrame:
        """Read the raw requests received by the ingest server."""
        return self._read("pin_requests", REQUEST_SCHEMA)

    def request_stream(self) -> DataFrame:
        """Read the ingest requests as a stream."""
        pattern = files.path_to_glob(self.spark, self._path("pin_requests"))
        return files.stream_parquet(self.spark, pattern, REQUEST_SCHEMA)

    def messages(self) -> DataFrame:
        """Read the topic's retained messages."""
        return self.topic.read()

    def commits(self) -> DataFrame:
        """Read the offsets committed by the topic's consumer groups."""
        return self._read("offset_commits", COMMIT_SCHEMA)

    def documents(self) -> DataFrame:
        """Read the raw archive, one row per file."""
        return self._read("pin_archive", DOCUMENT_SCHEMA)

    def serving(self) -> DataFrame:
        """Read the serving table that the batch pipeline loads and analysts query."""
        return self._read_pins(
            "pin_serving", record_schema(SERVING_COLUMNS, **_STORED_TYPES)
        )

    def appended(self) -> DataFrame:
        """Read the table that the streaming pipeline appends to."""
        return self._read_pins(
            "pin_appended", record_schema(APPENDED_COLUMNS, **_STORED_TYPES)
        )
