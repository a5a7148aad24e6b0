"""Streaming jobs that apply the batch pipeline's cleaning rules to pins as they arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from corkboard.functions.times import DAY
from corkboard.jobs.ingest import ingest_requests
from corkboard.operators.cleaning import clean, clean_without_dedup
from corkboard.operators.decoding import decode_documents, decode_messages
from corkboard.schema import APPENDED_COLUMNS, SERVING_COLUMNS
from corkboard.sources.archive import DocumentStore
from corkboard.sources.tables import Table
from corkboard.sources.topics import StartingOffsets, Topic
from corkboard.streaming.dedupe import dedupe_unbounded, dedupe_within_watermark
from corkboard.streaming.runner import StreamRunner


def route_requests(
    requests_df: DataFrame, topic: Topic, quarantine: Table, runner: StreamRunner
) -> None:
    """Route each streamed request once, to either the topic or the quarantine table."""
    runner.run(
        requests_df, lambda df, label: ingest_requests(df, topic, quarantine, label)
    )


def clean_topic(
    topic: Topic, target: Table, runner: StreamRunner, start: StartingOffsets = None
) -> None:
    """Clean and deduplicate the topic's pin records and append them to ``target``."""
    records_df = decode_messages(runner.subscribe(topic, start)).select(
        *APPENDED_COLUMNS
    )
    runner.run(clean(records_df, dedupe=dedupe_unbounded), target.append)


def clean_topic_with_expiry(
    topic: Topic, target: Table, runner: StreamRunner, watermark_delay: timedelta = DAY
) -> StreamingQuery:
    """Like :func:`clean_topic`, with bounded state. Duplicates past ``watermark_delay`` may remain.

    State holds the distinct rows for about twice that span of ``msg_ts``. Rows behind the watermark
    can't be checked against it, and Spark would drop them. To keep them, a second branch bypasses
    the state, at the cost of reading the source twice, and its late rows are appended without
    cross-batch deduplication.
    """
    records_df = clean_without_dedup(
        decode_messages(topic.stream()).select(*APPENDED_COLUMNS, "msg_ts")
    )
    deduped_df = dedupe_within_watermark(records_df, "msg_ts", watermark_delay).drop(
        "msg_ts"
    )

    def append_batch(batch_df: DataFrame, label: str) -> bool:
        is_late = col("msg_ts") <= runner.watermark(topic.spark, label)
        output_df = batch_df.filter(isnull("msg_ts") | is_late).drop("msg_ts")
        return target.append(output_df.distinct(), label)

    return runner.run(
        deduped_df.unionByName(records_df, allowMissingColumns=True), append_batch
    )


def clean_new_files(
    archive: DocumentStore, target: Table, runner: StreamRunner
) -> None:
    """Clean pins from new archive files, deduplicate across files and append to ``target``."""
    records_df = decode_documents(archive.stream(), SERVING_COLUMNS)
    runner.run(clean(records_df, dedupe=dedupe_unbounded), target.append)
