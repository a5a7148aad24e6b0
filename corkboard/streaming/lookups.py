"""Streaming jobs that match a stream against a static table or another stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from corkboard.functions.text import fingerprint
from corkboard.functions.times import to_microseconds, utc_date
from corkboard.operators.cleaning import clean_without_dedup
from corkboard.operators.decoding import decode_messages, decode_records_with_id
from corkboard.operators.joins import find_hot_keys, salted_join
from corkboard.operators.matching import (
    MATCH_TIMEOUT,
    get_bucket_boundary_records,
    find_unmatched_requests,
)
from corkboard.operators.validation import get_accepted_requests_with_id
from corkboard.schema import FIELDS, OFFSET_COLUMNS
from corkboard.scratch import RollingCheckpoint, scratch_path
from corkboard.sources.tables import DailyTable, ParquetTable, Table
from corkboard.sources.topics import Topic
from corkboard.streaming.runner import StreamRunner

_MAX_BUCKETS = 20_000
# Maximum batch size for which record ids are broadcast (as 8-byte hashes).
_MAX_BROADCAST_RECORDS = 2_000_000


class ServingLookup:
    """A summary of the serving table, computed once and partitioned by ``unique_id`` hash bucket.

    Each pin has one row per distinct ``fingerprint``, plus a row with a null fingerprint that
    holds the pin's maximum follower count as ``stored_followers``.
    """

    def __init__(self, serving: DataFrame, bucket_rows: int = 100_000) -> None:
        spark = serving.sparkSession
        path = scratch_path(serving.sparkSession, "served-pins")
        num_buckets = min(1 + serving.count() // bucket_rows, _MAX_BUCKETS)
        self._bucket = pmod(xxhash64("unique_id"), num_buckets).alias("bucket")
        group_keys = ["unique_id", "fingerprint"]
        summary_df = (
            serving.filter(isnotnull("unique_id"))
            .withColumn("fingerprint", fingerprint(FIELDS))
            .groupingSets([group_keys, group_keys[:1]], *group_keys)
            .agg(F.max("follower_count").alias("stored_followers"))
            .select("*", self._bucket)
        )
        summary_df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        self._stored = spark.read.schema(summary_df.schema).parquet(path)

    def around(self, records_df: DataFrame) -> DataFrame:
        """Return a superset of the rows for the pins in ``records_df``, pruning other buckets."""
        bucket_counts = dict(records_df.groupBy(self._bucket).count().collect())
        pruned_df = self._stored.filter(
            f"bucket IN ({', '.join(map(str, [-1, *bucket_counts]))})"
        )
        if sum(bucket_counts.values()) > _MAX_BROADCAST_RECORDS:
            return pruned_df
        id_hashes_df = broadcast(
            records_df.select(xxhash64("unique_id").alias("wanted"))
        )
        return pruned_df.join(
            id_hashes_df, xxhash64("unique_id") == col("wanted"), "left_semi"
        )


def append_serving_status(
    topic: Topic, serving: DataFrame, target: Table, runner: StreamRunner
) -> None:
    """Append each record's ``status`` relative to a snapshot of the serving table at job start.

    The status is ``no_id``, ``new``, ``same`` or ``changed``. The table is aggregated once to one
    row per id and one per distinct fingerprint, so the joins never fan out.
    """
    comparison_columns = (
        "unique_id",
        "follower_count",
        fingerprint(FIELDS).alias("fingerprint"),
    )
    lookup = ServingLookup(serving)
    status = (
        when(isnull("unique_id"), "no_id")
        .when(col("is_same"), "same")
        .when(col("is_known"), "changed")
        .otherwise("new")
    )
    follower_change = col("follower_count").cast("bigint") - col("stored_followers")
    batch_checkpoint = RollingCheckpoint("arriving")

    def append_batch_status(batch_df: DataFrame, batch_label: str) -> None:
        records_df = batch_checkpoint.save(batch_df)
        lookup_df = lookup.around(records_df)
        known_pins_df = lookup_df.filter(isnull("fingerprint")).select(
            "unique_id", "stored_followers", lit(True).alias("is_known")
        )
        known_fingerprints_df = lookup_df.select(
            "fingerprint", lit(True).alias("is_same")
        )
        hot_ids = find_hot_keys(records_df, ["unique_id"])
        hot_fingerprints = find_hot_keys(records_df, ["fingerprint"]) if hot_ids else []
        joined_df = salted_join(
            records_df, known_pins_df, ["unique_id"], "left", hot_ids
        )
        joined_df = salted_join(
            joined_df, known_fingerprints_df, ["fingerprint"], "left", hot_fingerprints
        )
        status_df = joined_df.select(
            *OFFSET_COLUMNS,
            "element",
            "unique_id",
            status.alias("status"),
            follower_change.alias("follower_change"),
        )
        target.append(status_df, batch_label)

    pins_df = clean_without_dedup(decode_messages(topic.stream()))
    runner.run(
        pins_df.select(*OFFSET_COLUMNS, "element", *comparison_columns),
        append_batch_status,
    )


def track_unpublished(
    requests_df: DataFrame,
    topic: Topic,
    target: DailyTable,
    runner: StreamRunner,
    timeout: timedelta = MATCH_TIMEOUT,
) -> None:
    """Maintain in ``target`` the accepted requests with no matching record within ``timeout``.

    A stream-stream outer join would require a watermark and therefore drop late rows. Instead, a
    request stays in ``target`` until a match arrives, however late. ``target`` is partitioned by
    the date received. Each micro-batch matches its records against the pending requests in the
    affected date partitions only. It matches its new requests against the record history for
    their time range, which is stored alongside the checkpoint.
    """
    record_history = ParquetTable(topic.spark, f"{runner.checkpoint}/sightings")
    batch_checkpoint = RollingCheckpoint("arriving")
    earliest_request_ts = timestamp_micros(
        unix_micros("msg_ts") - to_microseconds(timeout)
    )

    def reconcile_batch(batch_df: DataFrame, batch_label: str) -> None:
        events_df = batch_checkpoint.save(batch_df)
        records_df = events_df.filter(isnull("request_id"))
        new_requests_df = events_df.filter(isnotnull("request_id")).drop("msg_ts")
        record_history.append(
            get_bucket_boundary_records(records_df, timeout), batch_label
        )

        received_micros = unix_micros("received_at")
        time_range = new_requests_df.agg(
            F.min(received_micros), F.max(received_micros) + to_microseconds(timeout)
        ).first()
        in_time_range = col("msg_ts").between(
            *(timestamp_micros(lit(bound)) for bound in time_range)
        )
        unmatched_df = find_unmatched_requests(
            new_requests_df, record_history.read().filter(in_time_range), timeout
        )
        timestamps = array("received_at", "msg_ts", earliest_request_ts)
        dates_df = events_df.select(
            explode(transform(array_compact(timestamps), utc_date))
        )
        affected_dates = [day for (day,) in dates_df.distinct().collect()]
        if target.exists():
            pending_df = target.read(affected_dates).drop("load_date")
            unmatched_df = unmatched_df.union(
                find_unmatched_requests(pending_df, records_df, timeout)
            ).distinct()
        target.replace_dates(
            unmatched_df.withColumn("load_date", utc_date(col("received_at"))),
            affected_dates,
        )

    records_df = decode_records_with_id(topic.stream()).select("unique_id", "msg_ts")
    combined_df = get_accepted_requests_with_id(requests_df).unionByName(
        records_df, allowMissingColumns=True
    )
    runner.run(combined_df, reconcile_batch)
