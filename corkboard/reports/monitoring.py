"""Monitoring reports for topic health, publish latency and consumer lag."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    median,
    octet_length,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from corkboard.functions.times import (
    DAY,
    HOUR,
    to_microseconds,
    period_number,
    period_start,
    utc_date,
)
from corkboard.operators.decoding import decode_records_with_id
from corkboard.operators.matching import MATCH_TIMEOUT, compute_match_latencies
from corkboard.operators.offsets import (
    get_end_offsets,
    get_latest_commits,
    build_offsets_map,
    with_backlog,
)
from corkboard.operators.ranking import exact_percentiles
from corkboard.operators.running import (
    RunningAggregate,
    integer_block_id,
    with_running_aggregates,
)
from corkboard.operators.validation import get_accepted_requests_with_id
from corkboard.schema import OFFSET_COLUMNS
from corkboard.scratch import materialize

_MIN_OFFSET = -(2**63)
_HOURS_PER_DAY = DAY // HOUR


def compute_consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Report the lag and the oldest unread message for each consumer group and partition."""
    partitions = explode(build_offsets_map(get_end_offsets(messages)))
    assignments = (
        commits.select("group_id")
        .distinct()
        .select("group_id", partitions.alias("msg_partition", "end_offset"))
    )
    committed_offsets = assignments.join(
        get_latest_commits(commits), ["group_id", "msg_partition"], "left"
    )
    lookup_offsets = committed_offsets.withColumn(
        "msg_offset", coalesce("next_offset", lit(_MIN_OFFSET))
    )
    return with_backlog(lookup_offsets, messages).select(
        "group_id",
        "msg_partition",
        col("next_offset").alias("saved_offset"),
        "end_offset",
        col("backlog").alias("unread"),
        col("oldest").alias("oldest_unread"),
    )


def find_rewinds(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Find commits that rewind a consumer's offset and count the messages each one replays."""
    commit = struct("committed_at", "next_offset")
    with_previous = with_running_aggregates(
        commits.distinct(),
        group=["group_id", "msg_partition"],
        order=["committed_at", "next_offset"],
        block=period_number(col("committed_at"), HOUR),
        previous=RunningAggregate.max(commit),
    )
    offset_changes = with_previous.select(
        "group_id",
        "msg_partition",
        "committed_at",
        col("previous.next_offset").alias("from_offset"),
        col("next_offset").alias("to_offset"),
    )
    rewinds = offset_changes.filter(col("to_offset") < col("from_offset"))
    lookup_offsets = rewinds.withColumn(
        "msg_offset", explode(array("from_offset", "to_offset"))
    )
    replayed = F.max("backlog") - F.min("backlog")
    return (
        with_backlog(lookup_offsets, messages)
        .groupBy(*rewinds.columns)
        .agg(replayed.alias("replayed"))
    )


def compute_partition_health(
    messages: DataFrame, late_threshold: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Summarize the size, offset gaps and out-of-order messages of each partition.

    Lateness is how far a message's timestamp trails the maximum timestamp at any earlier offset.
    """
    offset = col("msg_offset")
    sent_at_us = col("sent")
    message_metadata = messages.select(
        *OFFSET_COLUMNS,
        unix_micros("msg_ts").alias("sent"),
        octet_length("msg_value").alias("size"),
    )
    with_previous = with_running_aggregates(
        message_metadata,
        group=["msg_partition"],
        order=[offset],
        block=integer_block_id(offset),
        previous_offset=RunningAggregate.max(offset),
        newest=RunningAggregate.max(sent_at_us),
    )
    lateness = greatest(col("newest") - sent_at_us, lit(0))
    return with_previous.groupBy("msg_partition").agg(
        count("*").alias("messages"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        count_if(offset > col("previous_offset") + 1).alias("gaps"),
        (F.max(offset) - F.min(offset) - (count("*") - 1)).alias("missing_offsets"),
        F.sum(zeroifnull("size")).alias("total_bytes"),
        count_if(lateness > to_microseconds(late_threshold)).alias("late_messages"),
        F.max(lateness).alias("max_lateness_us"),
    )


def detect_volume_anomalies(messages: DataFrame, factor: float = 2.0) -> DataFrame:
    """Classify hourly volume on each date with traffic against the median for that hour of day."""
    hour = col("hour")
    counts = messages.groupBy(
        period_number(col("msg_ts"), HOUR).alias("sent_in")
    ).count()
    # Zero-fill the other hours of each date so that hours without messages still get a row.
    day_start = col("sent_in") - pmod("sent_in", lit(_HOURS_PER_DAY))
    hourly_counts = (
        counts.withColumn(
            "hour", explode(sequence(day_start, day_start + _HOURS_PER_DAY - 1))
        )
        .groupBy(hour)
        .agg(
            F.sum(when(hour == col("sent_in"), col("count")).otherwise(0)).alias(
                "messages"
            )
        )
    )

    hour_of_day_window = Window.partitionBy(pmod(hour, lit(_HOURS_PER_DAY)))
    with_baseline = hourly_counts.withColumn(
        "usual", median("messages").over(hour_of_day_window)
    )
    volume = col("messages")
    baseline = col("usual")
    status = when(volume > baseline * factor, "high").when(
        volume < baseline / factor, "low"
    )
    return with_baseline.select(
        period_start(hour, HOUR).alias("hour_start"),
        "messages",
        "usual",
        status.otherwise("normal").alias("verdict"),
    )


def compute_daily_publish_latency(
    requests: DataFrame, messages: DataFrame, timeout: timedelta = MATCH_TIMEOUT
) -> DataFrame:
    """Count accepted requests published within ``timeout`` per UTC date, with latency percentiles."""
    accepted_requests = get_accepted_requests_with_id(requests)
    records = decode_records_with_id(messages)
    latencies = compute_match_latencies(accepted_requests, records, timeout)
    request_date = utc_date(col("received_at")).alias("request_date")
    counts = latencies.groupBy(request_date, "latency_us").agg(
        F.sum("requests").alias("count")
    )
    percentiles = {"median_us": 50, "p99_us": 99, "max_us": 100}
    counts = materialize(counts, "latencies")
    daily_stats = exact_percentiles(counts, "request_date", "latency_us", percentiles)
    return daily_stats.select(
        "request_date",
        (col("known") + col("unknown")).alias("requests"),
        col("known").alias("matched"),
        *percentiles,
    )
