"""Committed offsets and a run log that let a batch consumer resume where it stopped."""

import time
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from corkboard import files
from corkboard.operators.offsets import (
    PartitionOffsets,
    collect_by_partition,
    get_latest_commits,
    build_offsets_map,
)
from corkboard.schema import COMMIT_SCHEMA
from corkboard.sources.tables import Table


@dataclass(frozen=True)
class OffsetCheckpoint:
    """A consumer group's offsets and its latest commit time in epoch microseconds."""

    positions: PartitionOffsets = field(default_factory=dict)
    saved_at: int = 0


class ConsumerGroup:
    """A named topic consumer that stores its offsets in a commits table."""

    def __init__(self, spark: SparkSession, commits: Table, group_id: str) -> None:
        self.spark = spark
        self.commits = commits
        self.group_id = group_id

    def bookmark(self) -> OffsetCheckpoint:
        """Return the group's latest committed offsets."""
        if not self.commits.exists():
            return OffsetCheckpoint()
        latest_df = get_latest_commits(
            self.commits.read().filter(col("group_id") == self.group_id)
        )
        commit_col = struct(
            "next_offset", unix_micros("committed_at").alias("saved_at")
        )
        commits = collect_by_partition(latest_df.select("msg_partition", commit_col))
        return OffsetCheckpoint(
            {partition: commit.next_offset for partition, commit in commits.items()},
            max((commit.saved_at for commit in commits.values()), default=0),
        )

    def advance(
        self, checkpoint: OffsetCheckpoint, offsets: PartitionOffsets
    ) -> OffsetCheckpoint:
        """Commit the given offsets with a timestamp after ``checkpoint``, even under clock skew."""
        saved_at = max(time.time_ns() // 1000, checkpoint.saved_at + 1)
        commits_df = self.spark.range(0, 1, 1, 1).select(
            lit(self.group_id).alias("group_id"),
            explode(build_offsets_map(offsets)).alias("msg_partition", "next_offset"),
            timestamp_micros(lit(saved_at)).alias("committed_at"),
        )
        self.commits.append(commits_df.select(*COMMIT_SCHEMA.names))
        return OffsetCheckpoint({**checkpoint.positions, **offsets}, saved_at)


@dataclass(frozen=True)
class CompletedRun:
    """A completed run's number, starting checkpoint time, end offsets and next sequence number."""

    run_no: int
    began_at: int
    positions: PartitionOffsets
    next_seq: int


@dataclass(frozen=True)
class RunAttempt:
    """An in-progress run with its starting offsets, output directory and first sequence number."""

    runs: files.NumberedDirectoryStore
    folder: str
    group: ConsumerGroup | None
    bookmark: OffsetCheckpoint
    run_no: int
    first_seq: int

    def finish(self, end_offsets: PartitionOffsets, seq_count: int) -> CompletedRun:
        """Commit the run's output first, then commit ``end_offsets`` for the consumer group."""
        offsets = {**self.bookmark.positions, **end_offsets}
        run = CompletedRun(
            self.run_no, self.bookmark.saved_at, offsets, self.first_seq + seq_count
        )
        self.runs.finish(self.folder, asdict(run))
        if self.group:
            self.group.advance(self.bookmark, end_offsets)
        return run


class RunLog:
    """A directory with one output subdirectory per run.

    A run is committed once its marker is written, and the group's offsets are committed afterwards.
    If a run fails in between, the next run commits its offsets, so no data is lost or duplicated.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._runs = files.NumberedDirectoryStore(spark, path, "_run.json")

    def last_run(self) -> CompletedRun | None:
        """Return the latest completed run, or None if there is none."""
        run_dir = next(self._runs.finished(".run"), None)
        if run_dir is None:
            return None
        metadata = self._runs.note(run_dir)
        offsets = {
            int(partition): offset
            for partition, offset in metadata["positions"].items()
        }
        return CompletedRun(**{**metadata, "positions": offsets})

    def outputs(self, name: str) -> list[str]:
        """Return the path of the ``name`` output for each completed run."""
        return [f"{run_dir}/{name}" for run_dir in self._runs.finished(".run")]

    def table(self, name: str, schema: StructType) -> DataFrame:
        """Read the ``name`` Parquet output of all completed runs."""
        return self.spark.read.schema(schema).parquet(*self.outputs(name))

    def begin(self, group: ConsumerGroup | None, first_seq: int = 0) -> RunAttempt:
        """Start a run from the group's offsets or, without a group, the last run's end offsets."""
        last_run = self.last_run() or CompletedRun(
            run_no=0, began_at=-1, positions={}, next_seq=0
        )
        checkpoint = group.bookmark() if group else OffsetCheckpoint(last_run.positions)
        if group and checkpoint.saved_at == last_run.began_at:
            checkpoint = group.advance(checkpoint, last_run.positions)
        run_dir = self._runs.unused(".run")
        first_seq = max(first_seq, last_run.next_seq)
        return RunAttempt(
            self._runs, run_dir, group, checkpoint, last_run.run_no + 1, first_seq
        )
