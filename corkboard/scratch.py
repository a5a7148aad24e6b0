"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results that a job reuses are written there as Parquet. Unlike blocks cached on
executors, they survive node failures and give Spark accurate size statistics for planning the
next step. Each session has its own directory, which is deleted when the session's JVM exits.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from corkboard import files
from corkboard.session import default_settings, is_local

_CACHE_SETTINGS = {
    # Columnar cache compression costs time and doesn't shrink payloads.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="corkboard-"))
    return sc.getCheckpointDir()


@cache
def _session_folder(spark: SparkSession, shared_folder: str) -> str:
    folder = f"{shared_folder.rstrip('/')}/corkboard-{uuid4().hex}"
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the session's scratch directory."""
    return f"{_session_folder(spark, _checkpoint_dir(spark))}/{name}-{uuid4().hex}"


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating their lineage."""
    return _write_and_read(rows, scratch_path(rows.sparkSession, name))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on executor disks within a ``with`` block. Lost partitions are recomputed."""
    with default_settings(rows.sparkSession, _CACHE_SETTINGS):
        try:
            yield rows.persist(StorageLevel.DISK_ONLY)
        finally:
            rows.unpersist()


class RollingCheckpoint:
    """A checkpoint for iterative or streaming jobs that retains only the latest state."""

    def __init__(self, name: str) -> None:
        self._name = name
        self._path: str | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete this instance's previous checkpoint."""
        path = scratch_path(rows.sparkSession, self._name)
        checkpointed_df = _write_and_read(rows, path)
        if self._path:
            file_system, previous_path = files.resolve_hadoop_path(
                rows.sparkSession, self._path
            )
            file_system.delete(previous_path, True)
        self._path = path
        return checkpointed_df
