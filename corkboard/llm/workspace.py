"""Materialize intermediate tables in shared storage and delete them when no longer needed."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from corkboard import files
from corkboard.operators.joins import find_hot_keys, salted_join
from corkboard.scratch import scratch_path
from corkboard.session import default_settings

# Once a table is written, its upstream shuffle files are no longer needed.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Keep text batches small: the JVM and Python hold each one at the same time, in off-heap memory.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**22)}


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    with default_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Eagerly materialize ``df`` in scratch storage for the lifetime of the session."""
    return _write_and_read(df, scratch_path(df.sparkSession, name))


class Workspace:
    """Context manager for temporary tables that survive executor loss and are deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard(*(table for table, _ in self._tables))

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Eagerly materialize ``df`` and return it with its lineage truncated."""
        path = scratch_path(self.spark, name)
        table = _write_and_read(df, path)
        self._tables.append((table, path))
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete the directories that :meth:`save` created for these tables."""
        ids_to_delete = set(map(id, tables))
        for table, path in self._tables:
            if id(table) in ids_to_delete:
                file_system, hadoop_path = files.resolve_hadoop_path(self.spark, path)
                file_system.delete(hadoop_path, True)
        self._tables = [
            entry for entry in self._tables if id(entry[0]) not in ids_to_delete
        ]

    def look_up(
        self,
        df: DataFrame,
        summary: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        at_most: int | None = None,
    ) -> DataFrame:
        """Join a skewed ``df`` to a per-key ``summary``, salting the hottest join keys.

        ``at_most`` is an upper bound on the rows per key in ``df``. The summary is materialized
        first so that Spark knows its size and can split any join partitions that are still skewed.
        """
        hot_keys = find_hot_keys(df, keys, at_most)
        return salted_join(df, self.save(summary, "summary"), keys, how, hot_keys)
