"""Table interfaces used by jobs, and their Parquet-backed implementations.

Spark's overwrite mode clears a directory before writing, so a failed load would lose the table.
These tables write each batch to a new subdirectory instead, and never modify or delete a file.
"""

import math
import re
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import islice
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StructType

from corkboard import files
from corkboard.operators.ranking import max_row_per_key

_ROLLUP = re.compile(r"\.(?P<first>[0-9]+)-(?P<level>[0-9]+)\.rollup$")


class ReplaceableDataset(Protocol):
    """A dataset that can be read and overwritten."""

    def read(self) -> DataFrame:
        """Read all rows."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the dataset with ``df``. On failure, the existing data stays readable."""


class Table(ReplaceableDataset, Protocol):
    """A dataset that also supports appends."""

    def exists(self) -> bool:
        """Return whether the table exists."""

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        """Append ``df``, or return False if a batch with this ``label`` was already committed."""


def _first_write_number(part: str) -> int:
    """Return the sequence number of the earliest write contained in a part."""
    match = _ROLLUP.search(part)
    return (
        int(match["first"]) if match else files.NumberedDirectoryStore.number_of(part)
    )


def _rollup_level(part: str) -> int | None:
    """Return a part's compaction level, or None for an overwrite."""
    if match := _ROLLUP.search(part):
        return int(match["level"])
    return 0 if part.endswith(".append") else None


class ParquetTable:
    """A directory-backed table made up of the last committed overwrite and any later appends.

    Every ``fan_in`` appends are compacted into one part, and so on at each higher level. Both the
    number of parts to read and write amplification grow logarithmically with the append count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: Mapping[str, str | int] | None = None,
        fan_in: int = 64,
    ) -> None:
        self.spark = spark
        self.path = path
        self.fan_in = fan_in
        self.options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
            **(options or {}),
        }
        self._writes = files.NumberedDirectoryStore(spark, path, "_SUCCESS")
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(self._writes.finished())

    def parts(self) -> list[str]:
        """Return the subdirectories that make up the current table, newest first."""
        parts, min_covered_write = [], math.inf
        for part in self._writes.attempted():
            if files.NumberedDirectoryStore.number_of(
                part
            ) < min_covered_write and self._writes.is_finished(part):
                parts.append(part)
                min_covered_write = _first_write_number(part)
                if part.endswith(".replace") or not min_covered_write:
                    break
        return parts

    def superseded(self) -> list[str]:
        """Return the subdirectories that new readers no longer need, as cleanup candidates."""
        parts = self.parts()
        older_paths = (
            path for path in self._writes.attempted() if parts and path < parts[0]
        )
        return [path for path in older_paths if path not in parts]

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later writes don't affect the returned DataFrame."""
        return self._read(self.parts())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write(df, ".replace")
        self._schema = df.schema

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        """Append ``df``, cast to the table's schema, unless ``label`` was already committed."""
        suffix = f".{label}.append" if label else ".append"
        if label and not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        if label and any(self._writes.finished(suffix)):
            return False
        if self._schema is None:
            self._schema = self.read().schema if self.exists() else df.schema
        if set(df.columns) != set(self._schema.names):
            raise ValueError(
                f"{self.path} has columns {self._schema.names}, not {df.columns}"
            )
        self._roll_up()
        self._write(df.to(self._schema.toNullable()), suffix)
        return True

    def _roll_up(self) -> None:
        """Compact parts before an append, so the latest label always has its own directory."""
        parts, level = list(islice(self._writes.finished(), self.fan_in)), 0
        while len(parts) == self.fan_in and all(
            _rollup_level(part) == level for part in parts
        ):
            level += 1
            suffix = f".{_first_write_number(parts[-1])}-{level}.rollup"
            self._write(self._read(parts).hint("rebalance"), suffix)
            parts = self.parts()[: self.fan_in]

    def _read(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*parts)

    def _write(self, df: DataFrame, suffix: str) -> None:
        df.write.options(**self.options).parquet(self._writes.unused(suffix))


class KeyedTable(ParquetTable):
    """A merge-on-read table whose appends upsert by primary key.

    An append writes only its own rows, which must have unique keys. Reads select the latest row per
    key, and the table is rewritten once it exceeds ``max_parts`` parts to keep reads cheap.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], max_parts: int = 64
    ) -> None:
        super().__init__(spark, path)
        self.key = tuple(key)
        self.max_parts = max_parts

    @staticmethod
    def key_of(spark: SparkSession, path: str) -> list[str] | None:
        """Return the primary key columns of the table at ``path``, or None if it has no key."""
        return files.read_marker(spark, f"{path}/_key.json")

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        """Upsert ``df``, unless ``label`` was already committed."""
        if self.key_of(self.spark, self.path) is None:
            files.write_marker(self.spark, f"{self.path}/_key.json", self.key)
        appended = super().append(df, label)
        if len(self.parts()) > self.max_parts:
            self.replace(self.read())
        return appended

    def _read(self, parts: Sequence[str]) -> DataFrame:
        df = super()._read(parts)
        if len(parts) == 1:
            return df
        part_no = regexp_extract("_metadata.file_path", r"/([0-9]+)\.[^/]+/[^/]+\z", 1)
        return max_row_per_key(
            df.withColumn("_part", part_no), self.key, ["_part"]
        ).drop("_part")


class DailyTable:
    """A table partitioned by ``load_date`` whose partitions can be overwritten independently.

    Each load writes a manifest of the current partition paths, so read cost doesn't depend on the
    number of loads.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._loads = files.NumberedDirectoryStore(spark, path, "_load.json")

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return any(self._loads.finished(".load"))

    def _last_load(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return self._loads.note(next(self._loads.finished(".load")))

    def replace_dates(self, df: DataFrame, dates: Sequence[date] | None = None) -> None:
        """Overwrite the partitions for ``dates`` (all by default) with matching rows of ``df``."""
        partition_dirs = {}
        if dates is not None:
            df = df.filter(col("load_date").isin(list(dates)))
            partition_dirs = self._last_load()["folders"] if self.exists() else {}
            for day in dates:
                partition_dirs.pop(day.isoformat(), None)
        self._write(df, partition_dirs)

    def _write(self, df: DataFrame, partition_dirs: dict[str, str]) -> None:
        load_dir = self._loads.unused(".load")
        # Without the hint, every task would write a small file for every date.
        rebalanced_df = df.hint("rebalance", "load_date").withColumn(
            "day", col("load_date")
        )
        rebalanced_df.write.partitionBy("day").parquet(load_dir)
        for path in files.last_first(self.spark, f"{load_dir}/day=*"):
            partition_dirs[path.rpartition("=")[2]] = "/".join(path.split("/")[-2:])
        self._loads.finish(
            load_dir, {"folders": partition_dirs, "schema": df.schema.jsonValue()}
        )

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the partitions for ``dates`` (all by default)."""
        manifest = self._last_load()
        days = (
            manifest["folders"] if dates is None else {day.isoformat() for day in dates}
        )
        paths = [
            f"{self.path}/{path}"
            for day, path in manifest["folders"].items()
            if day in days
        ]
        return self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *paths
        )


def query_table(df: DataFrame, view_name: str, sql: str | None = None) -> DataFrame:
    """Register ``df`` as a temp view and run ``sql``, or return all rows if no query is given."""
    df.createOrReplaceTempView(view_name)
    spark = df.sparkSession
    return spark.sql(sql) if sql else spark.table(view_name)
