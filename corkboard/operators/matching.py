"""Match accepted requests to the records they produced on the topic.

A request matches a record of the same pin that follows it within a timeout. Joining on the pin alone
would produce a Cartesian product of a hot pin's requests and records. Instead, time is split into
buckets (``slot``) as long as the timeout, so any match is in the request's bucket or the next one.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    desc,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from corkboard.functions.times import to_microseconds, period_number
from corkboard.operators.joins import salted_join

MATCH_TIMEOUT = timedelta(seconds=60)


def _explode_candidate_buckets(timeout: timedelta) -> Column:
    """Explode a record into the two time buckets that may contain matching requests."""
    bucket = period_number(col("msg_ts"), timeout)
    return explode(array(bucket - 1, bucket)).alias("slot")


def compute_match_latencies(
    requests: DataFrame, records: DataFrame, timeout: timedelta = MATCH_TIMEOUT
) -> DataFrame:
    """Return the count of ``requests`` and their ``latency_us`` per ``unique_id`` and ``received_at``.

    Latency is the time to the earliest matching record, or null if there is none within the timeout.
    """
    request_events = requests.select(
        "unique_id",
        period_number(col("received_at"), timeout).alias("slot"),
        unix_micros("received_at").alias("instant"),
        lit(True).alias("is_request"),
    )
    record_events = records.select(
        "unique_id",
        _explode_candidate_buckets(timeout),
        unix_micros("msg_ts"),
        lit(False),
    )
    events = (
        request_events.union(record_events)
        .groupBy("unique_id", "slot", "instant")
        .agg(
            count_if("is_request").alias("requests"),
            F.min("is_request").alias("no_record"),
        )
    )
    lookahead_window = Window.partitionBy("unique_id", "slot").orderBy(desc("instant"))
    next_record_us = F.min(when(~col("no_record"), col("instant"))).over(
        lookahead_window
    )
    latencies = events.withColumn("wait", next_record_us - col("instant")).filter(
        col("requests") > 0
    )
    return latencies.select(
        "unique_id",
        timestamp_micros("instant").alias("received_at"),
        "requests",
        when(col("wait") <= to_microseconds(timeout), col("wait")).alias("latency_us"),
    )


def get_bucket_boundary_records(
    records: DataFrame, timeout: timedelta = MATCH_TIMEOUT
) -> DataFrame:
    """Return ``unique_id`` and ``msg_ts`` of each pin's first and last record per time bucket.

    This subset matches exactly the same requests as the full set of records.
    """
    bucket = period_number(col("msg_ts"), timeout)
    boundaries = array_distinct(array(F.min("msg_ts"), F.max("msg_ts")))
    buckets = records.groupBy("unique_id", bucket).agg(boundaries.alias("ends"))
    return buckets.select("unique_id", explode("ends").alias("msg_ts"))


def find_unmatched_requests(
    requests: DataFrame, records: DataFrame, timeout: timedelta = MATCH_TIMEOUT
) -> DataFrame:
    """Return the requests that have no matching record within the timeout."""
    record_us = unix_micros("msg_ts")
    in_same_bucket = period_number(col("msg_ts"), timeout) == col("slot")
    bucket_bounds = (
        records.select("unique_id", "msg_ts", _explode_candidate_buckets(timeout))
        .groupBy("unique_id", "slot")
        .agg(
            F.max(when(in_same_bucket, record_us)).alias("last_in_slot"),
            F.min(when(~in_same_bucket, record_us)).alias("first_in_next"),
        )
    )
    bucketed_requests = requests.withColumn(
        "slot", period_number(col("received_at"), timeout)
    )
    received_us = unix_micros("received_at")
    is_matched = (col("last_in_slot") >= received_us) | (
        col("first_in_next") <= received_us + to_microseconds(timeout)
    )
    joined = salted_join(
        bucketed_requests, bucket_bounds, ["unique_id", "slot"], "left"
    )
    return joined.filter(~is_matched.eqNullSafe(True)).select(*requests.columns)
