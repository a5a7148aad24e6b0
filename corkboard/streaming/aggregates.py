"""Streaming aggregations that incrementally maintain result tables.

None of these jobs uses a watermark, so late data is never dropped. They aggregate in update mode:
each task pre-aggregates its rows before the shuffle, and a micro-batch writes only the keys it
changed. The target must upsert by key, as a ``KeyedTable`` or a Cassandra table does. Writes contain
full values rather than increments, so replaying a batch is idempotent.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode, lag, unix_micros

from corkboard.functions.text import parse_tags
from corkboard.functions.times import (
    HOUR,
    to_interval_string,
    to_microseconds,
    period_number,
    period_start,
    utc_date,
)
from corkboard.operators.cleaning import clean_without_dedup
from corkboard.operators.decoding import (
    decode_messages,
    decode_pins_with_id,
    decode_records_with_id,
    with_record_count,
)
from corkboard.operators.history import get_latest_records
from corkboard.operators.ranking import top_n_per_group
from corkboard.sources.tables import Table
from corkboard.sources.topics import Topic
from corkboard.streaming.dedupe import dedupe_unbounded
from corkboard.streaming.runner import StreamRunner

LATEST_PIN_KEY = ("unique_id",)
HOURLY_COUNTS_KEY = ("hour_start", "category")
DEAD_LETTER_RATE_KEY = ("window_start",)
ACTIVITY_KEY = ("unique_id", "slot")

BURST_GAP = timedelta(minutes=10)


def track_latest_pins(topic: Topic, target: Table, runner: StreamRunner) -> None:
    """Upsert the latest record for each pin. Late arrivals never overwrite newer records."""
    runner.run(
        get_latest_records(decode_pins_with_id(topic.stream())), target.append, "update"
    )


def track_hourly_counts(topic: Topic, target: Table, runner: StreamRunner) -> None:
    """Count records per UTC hour and category, based on message timestamp."""
    fields = ("category", "is_image_or_video", "follower_count")
    pins_df = clean_without_dedup(decode_messages(topic.stream(), fields))
    hour_start = period_start(period_number(col("msg_ts"), HOUR), HOUR)
    counts_df = pins_df.groupBy(hour_start.alias("hour_start"), "category").agg(
        F.count("*").alias("record_count"),
        count_if(col("is_image_or_video") == "video").alias("video_records"),
        F.max("follower_count").alias("max_followers"),
    )
    runner.run(counts_df, target.append, "update")


def track_dead_letter_rate(
    topic: Topic,
    target: Table,
    runner: StreamRunner,
    length: timedelta = HOUR,
    step: timedelta = timedelta(minutes=15),
) -> None:
    """Track the fraction of messages that decode to no records, per sliding ``msg_ts`` window."""
    window = F.window("msg_ts", to_interval_string(length), to_interval_string(step))
    counts_df = (
        with_record_count(topic.stream())
        .groupBy(window)
        .agg(
            F.count("*").alias("messages"),
            count_if(col("record_count") == 0).alias("dead_letters"),
        )
    )
    rates_df = counts_df.select(
        col("window.start").alias("window_start"),
        "messages",
        "dead_letters",
        (col("dead_letters") / col("messages")).alias("dead_share"),
    )
    runner.run(rates_df, target.append, "update")


def track_activity(
    topic: Topic, target: Table, runner: StreamRunner, gap: timedelta = BURST_GAP
) -> None:
    """Aggregate each pin's records into time buckets of length ``gap`` for :func:`find_bursts`.

    Records in a bucket always belong to the same burst, so even a high-volume pin needs few rows.
    A session window would either need a watermark or rewrite all sessions on every micro-batch.
    """
    time_bucket = period_number(col("msg_ts"), gap).alias("slot")
    activity_df = (
        decode_records_with_id(topic.stream())
        .groupBy("unique_id", time_bucket)
        .agg(
            F.min("msg_ts").alias("first_ts"),
            F.max("msg_ts").alias("last_ts"),
            F.count("*").alias("record_count"),
        )
    )
    runner.run(activity_df, target.append, "update")


def find_bursts(
    activity_df: DataFrame, gap: timedelta = BURST_GAP, min_records: int = 2
) -> DataFrame:
    """Sessionize each pin's activity into bursts separated by more than ``gap`` of inactivity."""
    pin_window = Window.partitionBy("unique_id").orderBy("slot")
    idle_micros = unix_micros("first_ts") - unix_micros(lag("last_ts").over(pin_window))
    flagged_df = activity_df.withColumn(
        "after_pause", idle_micros > to_microseconds(gap)
    )
    sessionized_df = flagged_df.withColumn(
        "burst_no", count_if("after_pause").over(pin_window)
    )
    bursts_df = sessionized_df.groupBy("unique_id", "burst_no").agg(
        F.min("first_ts").alias("burst_start"),
        F.max("last_ts").alias("burst_end"),
        F.sum("record_count").alias("record_count"),
    )
    return bursts_df.filter(col("record_count") >= min_records).drop("burst_no")


def track_top_tags(
    topic: Topic, target: Table, runner: StreamRunner, count: int = 10
) -> None:
    """Track the top ``count`` tags per UTC date by distinct pin count. ``target`` needs no key.

    Counts only increase, so only the previous top tags and those updated in a batch need reranking.
    """
    pins_df = decode_pins_with_id(topic.stream(), ("unique_id", "tag_list"))
    tags_df = pins_df.select(
        utc_date(col("msg_ts")).alias("post_date"),
        explode(parse_tags(col("tag_list"))).alias("tag"),
        "unique_id",
    )
    counts_df = (
        dedupe_unbounded(tags_df)
        .groupBy("post_date", "tag")
        .agg(F.count("*").alias("pin_count"))
    )

    def update_top_tags(updates_df: DataFrame, label: str) -> None:
        if target.exists():
            candidates_df = updates_df.unionByName(target.read().drop("place"))
            latest_count = F.max("pin_count").alias("pin_count")
            updates_df = candidates_df.groupBy("post_date", "tag").agg(latest_count)
        top_tags_df = top_n_per_group(
            updates_df, ["post_date"], [desc("pin_count"), "tag"], count
        )
        target.replace(top_tags_df.select("post_date", "place", "tag", "pin_count"))

    runner.run(counts_df, update_top_tags, "update")
