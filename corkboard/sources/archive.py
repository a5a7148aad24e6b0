"""Raw JSON document storage on any Hadoop-compatible file system, including object stores.

Documents are read as text, one per row in ``body``. The pin schema is applied later, in
``operators.decoding``, to preserve malformed records that Spark's JSON source would partially parse.
"""

from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Protocol

import pyarrow as pa
from pyarrow.fs import FileSystem, S3FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    current_timestamp,
    from_json,
    inline,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    struct,
    substr,
    substring_index,
    to_json,
    unhex,
    url_decode,
    when,
)

from corkboard import files
from corkboard.functions.json_text import to_single_line
from corkboard.schema import MANIFEST_SCHEMA, MESSAGE_SCHEMA
from corkboard.session import is_local
from corkboard.sources.consumers import RunLog

# Archived documents have object keys of the form api_data/<n>.json.
KEY_PREFIX = "api_data/"
KEY_SUFFIX = ".json"

# Quotes in JSON strings are escaped, so the first match in a line marks the start of the payload.
_DOCUMENT_KEY = ',"document":'
_WRITES_IN_FLIGHT = 16

# Maps Arrow's S3 options to the equivalent Hadoop configuration keys.
_S3_SETTINGS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
}


class DocumentStore(Protocol):
    """A store that exposes JSON documents as ``file`` and ``body`` columns."""

    def read(self) -> DataFrame:
        """Read the current documents as a batch."""

    def stream(self) -> DataFrame:
        """Read the documents as a stream that picks up new files."""


def object_key(seq: Column) -> Column:
    """Build a document's object key from its sequence number."""
    return concat(lit(KEY_PREFIX), seq.cast("string"), lit(KEY_SUFFIX))


def next_sequence_number(inventory_df: DataFrame) -> int:
    """Return the highest sequence number in ``object_key`` plus one, or 0 if there is none."""
    pattern = rf"\A\Q{KEY_PREFIX}\E([0-9]{{1,18}})\Q{KEY_SUFFIX}\E\z"
    seq = regexp_extract("object_key", pattern, 1).try_cast("bigint")
    return inventory_df.agg(coalesce(F.max(seq) + 1, lit(0))).first()[0]


def checksum(body: Column) -> Column:
    """Compute the SHA-256 checksum used to detect modified documents."""
    return unhex(sha2(body, 256))


def read_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder``, even empty ones, as ``object_key``, ``written_at``, ``body``."""
    (root,) = files.last_first(spark, files.path_to_glob(spark, folder))
    non_empty_df = spark.read.format("binaryFile").load(root, recursiveFileLookup=True)
    objects_df = non_empty_df.select(
        col("_metadata.file_path").alias("file"),
        col("modificationTime").alias("written_at"),
        col("content").cast("string").alias("body"),
    ).union(files.list_empty_files(spark, root).withColumn("body", lit("")))
    path = url_decode(F.replace("file", lit("+"), lit("%2B")))
    key = substr(path, lit(len(root) + 2))
    return objects_df.select(key.alias("object_key"), "written_at", "body")


def resolve_arrow_path(spark: SparkSession, folder: str) -> tuple[FileSystem, str]:
    """Resolve ``folder`` to an Arrow file system and path, using the session's credentials for S3."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    if folder.startswith("s3a://"):
        options = {
            name: hadoop_conf.get(conf_key) for name, conf_key in _S3_SETTINGS.items()
        }
        return S3FileSystem(**options), folder.removeprefix("s3a://").rstrip("/")
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    uri = file_system.makeQualified(hadoop_path).toUri().toASCIIString()
    if uri.startswith("file:") and not is_local(spark):
        raise ValueError(f"{folder} would be a different folder on each executor")
    return FileSystem.from_uri(uri)


def write_objects(documents: DataFrame, folder: str) -> None:
    """Write each ``body`` to a file named by its ``object_key``. ``folder`` must not exist yet.

    This supports consumers that expect one file per document. Spark can't control output file names,
    so tasks write the files concurrently through Arrow. Task retries are idempotent.
    """
    spark = documents.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    file_system, root = resolve_arrow_path(spark, folder)
    file_system.create_dir(root)

    def put_object(key: str, body: bytes) -> None:
        with file_system.open_output_stream(f"{root}/{key}", compression=None) as file:
            file.write(body)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(_WRITES_IN_FLIGHT) as pool:
            for batch in batches:
                keys, bodies = (column.to_pylist() for column in batch.columns)
                if invalid_keys := [
                    key for key in keys if {"", ".", ".."} & set(key.split("/"))
                ]:
                    raise ValueError(
                        f"{invalid_keys[0]!r} doesn't name a file within the folder"
                    )
                for parent in {f"{root}/{key}".rpartition("/")[0] for key in keys}:
                    file_system.create_dir(parent)
                yield pa.record_batch(
                    {"files": [len(list(pool.map(put_object, keys, bodies)))]}
                )

    encoded_df = documents.select("object_key", col("body").cast("binary"))
    encoded_df.mapInArrow(write_batches, "files long").write.format("noop").mode(
        "append"
    ).save()


class ObjectExport:
    """A document set that writes its replacement to a new ``folder``, one file per document."""

    def __init__(self, documents: DataFrame, folder: str) -> None:
        self._documents = documents
        self.folder = folder

    def read(self) -> DataFrame:
        """Return the initial documents, or the exported ones once ``replace`` has been called."""
        return self._documents

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` to the new directory. The old files must be cleaned up separately."""
        write_objects(df, self.folder)
        self._documents = read_objects(df.sparkSession, self.folder)


def _as_documents(text: DataFrame) -> DataFrame:
    return text.select(
        col("_metadata.file_path").alias("file"), col("value").alias("body")
    )


class JsonFolder:
    """A directory or glob of JSON files, with one document per file, possibly multiline."""

    _WHOLE_FILES = True

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        """Read the current documents as a batch."""
        text_df = self.spark.read.text(
            self.path, self._WHOLE_FILES, recursiveFileLookup=True
        )
        if not self._WHOLE_FILES:
            return _as_documents(text_df)
        empty_files_df = files.list_empty_files(self.spark, self.path)
        return _as_documents(text_df).union(empty_files_df.select("file", lit("")))

    def stream(self) -> DataFrame:
        """Read the documents as a stream that picks up new files, skipping empty ones."""
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", files.BYTES_PER_BATCH
        )
        return _as_documents(
            reader.text(self.path, self._WHOLE_FILES, recursiveFileLookup=True)
        )


class JsonLinesFolder(JsonFolder):
    """A directory or glob of JSON Lines files, with one document per line."""

    _WHOLE_FILES = False

    def add(self, documents: DataFrame) -> None:
        """Append each ``body``, even if malformed, as a single line in a new file."""
        documents.select(to_single_line(col("body"))).write.mode("append").text(
            self.path
        )


def _split_archive_lines(lines: DataFrame) -> DataFrame:
    """Split each archive line in ``body`` into its JSON manifest ``entry`` and its payload."""
    prefix = substring_index("body", _DOCUMENT_KEY, 1)
    line_bytes = col("body").cast("binary")
    start = octet_length(prefix) + len(_DOCUMENT_KEY) + 1
    body = substr(line_bytes, start, length(line_bytes) - start).cast("string")
    return lines.withColumns({"entry": concat(prefix, lit("}")), "body": body})


class Archive(RunLog):
    """The output of the archive job. Each run writes three directories.

    ``documents`` contains JSON Lines with each message's object key, partition, offset, pin ID and
    checksum, plus its raw payload under ``document``. ``manifest`` contains the same metadata without
    payloads, as Parquet. ``rejects`` contains messages that weren't valid JSON. ``options`` are writer
    options for the documents, such as ``compression`` or ``maxRecordsPerFile``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: Mapping[str, str | int] | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.options = dict(options or {})

    def store(self, entries: DataFrame, run_folder: str) -> None:
        """Write a run's documents, then its manifest.

        ``entries`` is evaluated twice, so it must be deterministic.
        """
        entry_json = to_json(struct(*MANIFEST_SCHEMA.names))
        prefix = left(entry_json, length(entry_json) - 1)
        lines_df = entries.select(concat(prefix, lit(_DOCUMENT_KEY), "body", lit("}")))
        lines_df.write.options(**self.options).text(f"{run_folder}/documents")
        manifest_df = entries.select(
            *MANIFEST_SCHEMA.names, current_timestamp().alias("written_at")
        )
        manifest_df.write.parquet(f"{run_folder}/manifest")

    def _entries(self, folders: list[str]) -> DataFrame:
        written_at = col("_metadata.file_modification_time").alias("written_at")
        lines_df = self.spark.read.text(folders).select(
            written_at, col("value").alias("body")
        )
        entry = inline(array(from_json("entry", MANIFEST_SCHEMA)))
        return _split_archive_lines(lines_df).select(entry, "written_at", "body")

    def read(self) -> DataFrame:
        """Read the documents from all completed runs."""
        return _split_archive_lines(
            _as_documents(self.spark.read.text(self.outputs("documents")))
        ).drop("entry")

    def stream(self) -> DataFrame:
        """Stream documents as they are written. A failed run's documents are redelivered on retry."""
        lines_df = JsonLinesFolder(self.spark, f"{self.path}/*/documents").stream()
        return _split_archive_lines(lines_df).drop("entry")

    def manifest(self) -> DataFrame:
        """Read the manifest, which has one row per archived message."""
        return self.table("manifest", MANIFEST_SCHEMA)

    def rejects(self) -> DataFrame:
        """Read the messages that couldn't be archived, with their original bytes."""
        return self.table("rejects", MESSAGE_SCHEMA)

    def entries(self) -> DataFrame:
        """Read manifest columns and ``body`` in one scan. ``body`` is null on a checksum mismatch."""
        body = col("body")
        verified_body = when(checksum(body) == col("checksum"), body)
        return (
            self._entries(self.outputs("documents"))
            .withColumn("body", verified_body)
            .drop("checksum")
        )
