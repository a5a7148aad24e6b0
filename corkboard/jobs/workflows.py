"""Workflows that run jobs in sequence. Scheduling is left to an external scheduler."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from corkboard.jobs.archiving import archive_topic
from corkboard.jobs.ingest import ingest_requests
from corkboard.jobs.loading import load_archive
from corkboard.reports.reconciliation import count_copies_per_store, summarize_store
from corkboard.scratch import materialize
from corkboard.sources.archive import Archive, DocumentStore
from corkboard.sources.tables import Table
from corkboard.sources.topics import Topic
from corkboard.streaming.cleaning import clean_topic
from corkboard.streaming.runner import StreamRunner

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a stage fails, chained from the original error. Later stages do not run."""


@dataclass(frozen=True)
class Targets:
    """Output tables of the batch and streaming pipelines, plus the batch quarantine table."""

    serving: Table
    appended: Table
    unreadable: Table


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Log a stage's start and outcome, and raise ``StageFailed`` with its name on error."""
    log.info("%s started", name)
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        log.exception("%s failed", name)
        raise StageFailed(f"{name} failed") from error
    log.info("%s took %.1f s", name, time.monotonic() - start_time)


def run_batch_then_stream(
    archive: DocumentStore, topic: Topic, targets: Targets, runner: StreamRunner
) -> DataFrame:
    """Run the batch load, serving query and stream, and summarise both stores by category."""
    with stage("batch load"):
        serving = load_archive(archive, targets.serving, targets.unreadable)
    with stage("serving query"):
        batch_summary = materialize(summarize_store(serving, "batch"), "summary")
    with stage("stream"):
        clean_topic(topic, targets.appended, runner)
    return batch_summary.unionByName(summarize_store(targets.appended.read(), "stream"))


def run_end_to_end(
    requests: DataFrame,
    topic: Topic,
    quarantine: Table,
    archive: Archive,
    targets: Targets,
    runner: StreamRunner,
) -> DataFrame:
    """Ingest requests, run both pipelines, and count each row's occurrences per output table."""
    with stage("ingest"):
        ingest_requests(requests, topic, quarantine)
    with stage("archive"):
        archive_topic(topic, archive)
    with stage("batch load"):
        serving = load_archive(archive, targets.serving, targets.unreadable)
    with stage("stream"):
        clean_topic(topic, targets.appended, runner)
    return count_copies_per_store(serving, targets.appended.read())
