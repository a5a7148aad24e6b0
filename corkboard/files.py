"""File listing, file streams and marker files on any Hadoop-compatible file system."""

import json
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Caps the size of a micro-batch, which limits how much of a backlog is reprocessed on failure.
BYTES_PER_BATCH = 64 * 2**30


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def last_first(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the paths that match a glob, in descending order of name."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or []
    for index in reversed(range(len(statuses))):
        yield statuses[index].getPath().toString()


def path_to_glob(spark: SparkSession, path: str) -> str:
    """Convert an existing path to a glob, which a file stream needs to read a single file."""
    if not exists(spark, path):
        raise FileNotFoundError(path)
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def stream_parquet(
    spark: SparkSession,
    pattern: str,
    schema: StructType,
    batch_bytes: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that match a glob, oldest first, ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(schema)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(pattern)


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """List zero-byte files under a directory or glob, as URL-encoded ``file`` and ``written_at``.

    Spark scans list empty files but return no rows for them. The executors subtract the scanned
    files from the listing without opening any, so timestamps are only fetched for the empty ones.
    """
    scan = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    jvm = spark._jvm
    # Fetch the listing as a single string to avoid one JVM call per file.
    listing = jvm.org.apache.hadoop.util.StringUtils.join(" ", scan._jdf.inputFiles())
    paths = pa.array(
        filter(None, listing.replace(":///", ":/").split(" ")), pa.string()
    )
    listed_files = spark.createDataFrame(pa.table({"file": paths}))
    empty_uris, modification_times = [], []
    for (uri,) in listed_files.exceptAll(
        scan.select("_metadata.file_path")
    ).toLocalIterator():
        hadoop_path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        status = hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        ).getFileStatus(hadoop_path)
        if status.getLen():
            raise OSError(f"{uri} changed while its folder was being read")
        empty_uris.append(uri)
        modification_times.append(status.getModificationTime() * 1000)
    columns = pa.array(empty_uris, pa.string()), pa.array(
        modification_times, pa.timestamp("us", "UTC")
    )
    return spark.createDataFrame(pa.table(columns, ["file", "written_at"]))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    input_stream = file_system.open(hadoop_path)
    try:
        return bytes(input_stream.readAllBytes())
    finally:
        input_stream.close()


def read_marker(spark: SparkSession, path: str) -> Any:
    """Return the JSON value in a marker file, or None if the file doesn't exist."""
    return json.loads(read_bytes(spark, path)) if exists(spark, path) else None


def write_marker(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically write ``value`` as JSON to a new file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    output_stream = file_system.create(temp_path)
    try:
        output_stream.write(json.dumps(value).encode())
    finally:
        output_stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another run")


class NumberedDirectoryStore:
    """A store of numbered subdirectories, each committed by writing a ``marker`` file.

    Every store relies on this to tolerate failed writes: nothing is modified or deleted, each
    attempt gets its own subdirectory, and readers skip uncommitted ones. Concurrent writers are
    not supported.

    Each attempt first claims its number in ``_claimed``. Checking for the next claim is therefore
    enough to detect a stale cached listing, so a running stream never relists the directory.
    """

    _DIGITS = 10

    def __init__(self, spark: SparkSession, path: str, marker: str) -> None:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        self.spark = spark
        self.path = file_system.makeQualified(hadoop_path).toString()
        self.marker = marker
        self._next: int | None = None
        self._folders: list[str] = []
        self._by_suffix: dict[str, list[str]] = {}
        self._finished: set[str] = set()

    @classmethod
    def number_of(cls, directory: str) -> int:
        """Parse the sequence number from a subdirectory's name."""
        return int(directory.rpartition("/")[2][: cls._DIGITS])

    def _claim(self) -> str:
        return f"{self.path}/_claimed/{self._next}"

    def _remember(self, directory: str) -> None:
        self._folders.append(directory)
        self._by_suffix.setdefault(
            directory.rpartition("/")[2][self._DIGITS :], []
        ).append(directory)
        self._next = self.number_of(directory) + 1

    def _catch_up(self) -> None:
        if self._next is not None and not exists(self.spark, self._claim()):
            return
        self._next, self._folders, self._by_suffix = 0, [], {}
        for directory in sorted(
            last_first(self.spark, f"{self.path}/{'[0-9]' * self._DIGITS}*")
        ):
            self._remember(directory)
        while exists(self.spark, self._claim()):
            self._next += 1

    def attempted(self, suffix: str = "") -> Iterator[str]:
        """Return all subdirectories, or those with ``suffix`` after their number, newest first."""
        self._catch_up()
        return reversed(self._by_suffix.get(suffix, []) if suffix else self._folders)

    def is_finished(self, directory: str) -> bool:
        """Return whether a subdirectory is committed."""
        if directory not in self._finished and exists(
            self.spark, f"{directory}/{self.marker}"
        ):
            self._finished.add(directory)
        return directory in self._finished

    def finished(self, suffix: str = "") -> Iterator[str]:
        """Return only the committed subdirectories from :meth:`attempted`."""
        return filter(self.is_finished, self.attempted(suffix))

    def unused(self, suffix: str = "") -> str:
        """Claim the subdirectory for the next attempt and return its path."""
        self._catch_up()
        file_system, claim_path = resolve_hadoop_path(self.spark, self._claim())
        file_system.create(claim_path, False).close()
        self._remember(f"{self.path}/{self._next:0{self._DIGITS}d}{suffix}")
        return self._folders[-1]

    def finish(self, directory: str, metadata: Any) -> None:
        """Commit a subdirectory by writing ``metadata`` to its marker file."""
        write_marker(self.spark, f"{directory}/{self.marker}", metadata)

    def note(self, directory: str) -> Any:
        """Return the metadata that :meth:`finish` wrote to a subdirectory's marker file."""
        return read_marker(self.spark, f"{directory}/{self.marker}")
