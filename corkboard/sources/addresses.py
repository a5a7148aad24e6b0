"""Resolve command-line addresses to data stores.

=========================================  ===============================================
``jdbc:<url>#<table>[:<column>]``          a JDBC table, with reads partitioned by column
``cassandra://<host>[:<port>]/<ks>/<t>``   a Cassandra table
``kafka://<servers>/<topic>[#<n>]``        a Kafka topic, with n partitions
a path that ends in ``.parquet``           a read-only export
any other path                             a directory managed by this library
=========================================  ===============================================

Don't put credentials in an address. Pass them in the ``options`` for each store type:
``jdbc``, ``cassandra``, ``kafka`` and, for file systems and object stores, ``hadoop``. In addition
to Spark's own options, ``jdbc`` accepts ``connections`` and ``direct``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from corkboard.schema import DOCUMENT_SCHEMA
from corkboard.sources.archive import (
    Archive,
    DocumentStore,
    JsonFolder,
    JsonLinesFolder,
    read_objects,
)
from corkboard.sources.databases import DEFAULT_CONNECTIONS, CassandraTable, JdbcTable
from corkboard.sources.snapshot import export_name
from corkboard.sources.tables import DailyTable, KeyedTable, ParquetTable, Table
from corkboard.sources.topics import ExportedTopic, FolderTopic, KafkaTopic, Topic


def _is_export(address: str) -> bool:
    return address.rstrip("/").endswith(".parquet")


@dataclass(frozen=True)
class StoreFactory:
    """Creates stores configured with ``options``. The ``hadoop`` options apply session-wide."""

    spark: SparkSession
    options: Mapping[str, Mapping[str, str]] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        for name, value in self.options.get("hadoop", {}).items():
            self.spark._jsc.hadoopConfiguration().set(name, str(value))

    def table(self, address: str, key: Sequence[str] = ()) -> Table:
        """Open a writable table. ``key`` is the primary key for a table in a new directory."""
        if address.startswith("jdbc:"):
            url, _, table_spec = address.rpartition("#")
            if not url:
                raise ValueError("a JDBC address ends in #<table>")
            if key:
                raise ValueError("a JDBC table can't be updated by key")
            table, _, partition_column = table_spec.partition(":")
            options = {
                name: str(value) for name, value in self.options.get("jdbc", {}).items()
            }
            connections = int(options.pop("connections", DEFAULT_CONNECTIONS))
            direct = options.pop("direct", "false").lower() == "true"
            return JdbcTable(
                self.spark,
                url,
                table,
                options,
                partition_column or None,
                connections,
                direct,
            )
        if address.startswith("cassandra://"):
            parsed_url = urlsplit(address)
            keyspace, table = parsed_url.path.strip("/").split("/")
            options = {"spark.cassandra.connection.host": parsed_url.hostname}
            if parsed_url.port:
                options["spark.cassandra.connection.port"] = str(parsed_url.port)
            options.update(self.options.get("cassandra", {}))
            return CassandraTable(self.spark, keyspace, table, options)
        if _is_export(address):
            raise ValueError(f"{address} names an export, which can't be written to")
        if key := key or KeyedTable.key_of(self.spark, address):
            return KeyedTable(self.spark, address, key)
        return ParquetTable(self.spark, address)

    def rows(self, address: str) -> DataFrame:
        """Read a table or an export, using the column names of the pin schema."""
        is_folder = not address.startswith(("jdbc:", "cassandra:"))
        if _is_export(address):
            df = self.spark.read.parquet(address)
        elif is_folder and DailyTable(self.spark, address).exists():
            df = DailyTable(self.spark, address).read()
        else:
            df = self.table(address).read()
        return df.withColumnRenamed(export_name("index"), "index")

    def topic(self, address: str) -> Topic:
        """Open a topic backed by Kafka, an export or a directory."""
        if address.startswith("kafka://"):
            parsed_url = urlsplit(address)
            num_partitions = int(parsed_url.fragment) if parsed_url.fragment else None
            name = parsed_url.path.strip("/")
            options = self.options.get("kafka")
            return KafkaTopic(
                self.spark, parsed_url.netloc, name, options, num_partitions
            )
        return (ExportedTopic if _is_export(address) else FolderTopic)(
            self.spark, address
        )

    def objects(self, address: str) -> DataFrame:
        """Read documents with their keys and timestamps from an archive, export or individual files."""
        if _is_export(address):
            return self.rows(address)
        if (archive := Archive(self.spark, address)).last_run():
            return archive.entries().select(*DOCUMENT_SCHEMA.names)
        return read_objects(self.spark, address)

    def documents(self, address: str, lines: bool = False) -> DocumentStore:
        """Open the archive job's output, falling back to a directory or glob of JSON files."""
        if (archive := Archive(self.spark, address)).last_run():
            return archive
        return (JsonLinesFolder if lines else JsonFolder)(self.spark, address)
