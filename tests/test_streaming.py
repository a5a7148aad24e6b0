"""Test that streaming results are independent of batch boundaries, arrival order and restarts."""

import json
import random
import re
from concurrent.futures import ThreadPoolExecutor
from queue import Queue

import pytest
from pyspark.errors import StreamingQueryException

from corkboard.functions.times import DAY
from corkboard.plans import streams_sql
from corkboard.plans.replays import replay_in_time_order
from corkboard.plans.staging import new_keyed_table, new_runner, new_table, new_topic
from corkboard.schema import REQUEST_SCHEMA
from corkboard.sources.archive import JsonLinesFolder
from corkboard.sources.snapshot import Snapshot
from corkboard.sources.tables import DailyTable
from corkboard.streaming import aggregates, cleaning, lookups
from corkboard.streaming.dedupe import dedupe_unbounded
from corkboard.streaming.runner import STATE_STORE_CONFIG, StreamRunner
from tests.snapshots import generate_edge_case_tables, write_snapshot
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    documents,
    fail_once,
    make_df,
    make_message,
    messages,
    make_pin,
    collect_sorted_rows,
    served,
    session_settings,
    make_topic_df,
)

TABLES = generate_edge_case_tables(seed=2)

JOBS = {
    "STREAM_CLEAN_APPEND": (cleaning.clean_topic, ()),
    "STREAM_DAILY_TOP_TAGS": (aggregates.track_top_tags, ()),
    "STREAM_LATEST_PIN_UPSERT": (
        aggregates.track_latest_pins,
        aggregates.LATEST_PIN_KEY,
    ),
    "STREAM_HOURLY_CATEGORY_COUNTS": (
        aggregates.track_hourly_counts,
        aggregates.HOURLY_COUNTS_KEY,
    ),
    "STREAM_SLIDING_DEAD_LETTER_RATE": (
        aggregates.track_dead_letter_rate,
        aggregates.DEAD_LETTER_RATE_KEY,
    ),
}


class CrashRecoveryHarness:
    """Run a job on three out-of-order batches, injecting a failure just after its second write."""

    def __init__(self, spark, base_dir, monkeypatch):
        self.spark, self.monkeypatch = spark, monkeypatch
        self.snapshot = write_snapshot(base_dir, **TABLES)
        self.topic = new_topic(spark)
        self.runner = new_runner(spark)
        self.inbox = base_dir / "inbox"
        self.inbox.mkdir()
        self.requests = spark.readStream.schema(REQUEST_SCHEMA).parquet(str(self.inbox))

    def run(self, job, target):
        rng = random.Random(0)
        message_rows, request_rows = (
            rng.sample(TABLES[n], len(TABLES[n])) for n in ("pin_topic", "pin_requests")
        )
        for batch_index in range(3):
            self.topic.mirror(make_topic_df(self.spark, message_rows[batch_index::3]))
            requests_df = make_df(
                self.spark, request_rows[batch_index::3], REQUEST_SCHEMA
            )
            requests_df.write.parquet(str(self.inbox), mode="append")
            if batch_index == 1:
                fail_once(self.monkeypatch, target, "_write", after=True)
                with pytest.raises(StreamingQueryException, match="made to fail"):
                    job(self.topic, target, self.runner)
            else:
                job(self.topic, target, self.runner)
        return target.read()


@pytest.fixture
def ride(spark, tmp_path, monkeypatch):
    return CrashRecoveryHarness(spark, tmp_path, monkeypatch)


@pytest.mark.parametrize("name", JOBS, ids=str.lower)
def test_topic_job_matches_sql_after_crash_recovery(spark, ride, name):
    job, key = JOBS[name]
    target = (
        new_keyed_table(spark, "target", key) if key else new_table(spark, "target")
    )
    assert_matches_sql(ride.run(job, target), getattr(streams_sql, name), ride.snapshot)


def test_late_messages_are_merged_into_bursts(spark, ride):
    target = new_keyed_table(spark, "activity", aggregates.ACTIVITY_KEY)
    bursts_df = aggregates.find_bursts(ride.run(aggregates.track_activity, target))
    assert_matches_sql(bursts_df, streams_sql.STREAM_RESEND_BURSTS, ride.snapshot)


def test_serving_status_lookup_matches_sql(spark, ride):
    serving_df = Snapshot(spark, ride.snapshot).serving()

    def run_job(topic, target, runner):
        lookups.append_serving_status(topic, serving_df, target, runner)

    status_df = ride.run(run_job, new_table(spark, "marked"))
    assert_matches_sql(status_df, streams_sql.STREAM_MATCH_SERVING, ride.snapshot)


def test_requests_match_messages_in_earlier_and_later_batches(spark, ride):
    def run_job(topic, target, runner):
        lookups.track_unpublished(ride.requests, topic, target, runner)

    unpublished_df = ride.run(
        run_job, DailyTable(spark, f"{ride.snapshot}/unpublished")
    ).drop("load_date")
    assert_matches_sql(
        unpublished_df, streams_sql.STREAM_UNPUBLISHED_REQUESTS, ride.snapshot
    )


def test_requests_are_routed_exactly_once(spark, ride):
    output_topic = new_topic(spark)

    def run_job(_, quarantine, runner):
        cleaning.route_requests(ride.requests, output_topic, quarantine, runner)

    quarantined_df = ride.run(run_job, new_table(spark, "quarantine"))
    routed_ids = collect_sorted_rows(
        quarantined_df, "request_id"
    ) + collect_sorted_rows(output_topic.read(), "request_id")
    assert_rows_equal(
        routed_ids, [(request["request_id"],) for request in TABLES["pin_requests"]]
    )


def test_lower_ranked_tag_can_enter_top_n_in_later_batch(spark):
    topic = new_topic(spark)
    target = new_table(spark, "top")
    runner = new_runner(spark)
    for batch in (["a", "a", "b"], ["b", "b"]):
        pins = [
            make_pin(f"{len(batch)}-{n}", tag_list=tag) for n, tag in enumerate(batch)
        ]
        topic.mirror(messages(spark, pins, first_offset=10 // len(batch) * 10))
        aggregates.track_top_tags(topic, target, runner, count=1)
    assert_rows_equal(target.read().select("place", "tag", "pin_count"), [(1, "b", 3)])


def test_latest_starting_offsets_are_resolved_only_on_first_run(spark):
    topic = new_topic(spark)
    target = new_table(spark, "appended")
    runner = new_runner(spark)
    for offset, pin_id in enumerate(["before the start", "while it was down"]):
        topic.mirror(messages(spark, [make_pin(pin_id)], first_offset=offset))
        cleaning.clean_topic(topic, target, runner, start="latest")
    assert_rows_equal(target.read().select("unique_id"), [("while it was down",)])


def test_run_without_new_files_appends_nothing(spark, tmp_path):
    folder = JsonLinesFolder(spark, str(tmp_path))
    target = new_table(spark, "appended")
    runner = new_runner(spark)
    folder.add(documents(spark, [make_pin()]))
    for _ in range(2):
        cleaning.clean_new_files(folder, target, runner)
        assert len(target.parts()) == 1


def test_deduplication_state_is_retained_for_one_day_then_expires(spark):
    topic = new_topic(spark)
    target = new_table(spark, "appended")
    runner = new_runner(spark)
    for hour, pin_id in [(0, "a"), (23, "a"), (100, "b"), (101, "a")]:
        topic.mirror(
            make_topic_df(
                spark, [make_message(make_pin(pin_id), hour, time=at(hours=hour))]
            )
        )
        cleaning.clean_topic_with_expiry(topic, target, runner)
    assert_rows_equal(target.read().groupBy("unique_id").count(), [("a", 2), ("b", 1)])

    topic.mirror(
        make_topic_df(
            spark,
            [make_message(make_pin("late"), n, time=at(hours=1)) for n in (102, 103)],
        )
    )
    cleaning.clean_topic_with_expiry(topic, target, runner)
    assert_rows_equal(
        target.read().groupBy("unique_id").count(), [("a", 2), ("b", 1), ("late", 1)]
    )


@pytest.mark.parametrize("days", [4, 14, pytest.param(56, marks=pytest.mark.thorough)])
def test_state_size_is_bounded_regardless_of_stream_age(spark, days):
    hourly_messages = [
        make_message(make_pin(str(hour)), -hour, time=at(hours=hour))
        for hour in range(24 * days)
    ]
    topic = replay_in_time_order(make_topic_df(spark, hourly_messages), DAY)
    target = new_table(spark, "appended")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        query = cleaning.clean_topic_with_expiry(topic, target, new_runner(spark))
    peak_state_rows = max(
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    )
    assert 3 * 24 <= peak_state_rows <= 4 * 24 and target.read().count() == len(
        hourly_messages
    )


def test_serving_lookup_prunes_buckets_by_batch_keys(spark):
    serving_df = served(spark, [{"unique_id": f"p{n}"} for n in range(200)])
    matched_df = lookups.ServingLookup(serving_df, bucket_rows=10).around(
        serving_df.filter("unique_id = 'p7'")
    )
    assert_rows_equal(matched_df.select("unique_id"), [("p7",)] * 2)
    plan = matched_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*bucket\S* IN \(-1,\d+\)", plan)


def test_track_unpublished_rewrites_only_affected_date_partitions(spark, ride):
    target = DailyTable(spark, f"{ride.snapshot}/unpublished")
    files_by_run = []
    request_rows = [
        (day, at(days=day, seconds=-1), json.dumps(make_pin())) for day in (1, 3)
    ]
    make_df(spark, request_rows, REQUEST_SCHEMA).write.parquet(
        str(ride.inbox), mode="append"
    )
    for offset, day in enumerate((9, 3)):
        ride.topic.mirror(
            make_topic_df(spark, [make_message(make_pin(), offset, time=at(days=day))])
        )
        lookups.track_unpublished(ride.requests, ride.topic, target, ride.runner)
        files_by_run.append(set(target.read().inputFiles()))
    assert files_by_run[1] < files_by_run[0] and collect_sorted_rows(
        target.read(), "request_id"
    ) == [(1,)]


def test_hot_key_is_deduplicated_before_state_store(spark, tmp_path):
    spark.range(0, 40_000, 1, 2).selectExpr("'hot' AS value").write.parquet(
        f"{tmp_path}/rows"
    )
    stream_df = spark.readStream.schema("value string").parquet(f"{tmp_path}/rows")
    query = new_runner(spark).run(
        dedupe_unbounded(stream_df), new_table(spark, "distinct").append
    )
    (state,) = query.lastProgress.stateOperators
    assert (
        state.numRowsTotal == 1 and state.customMetrics["numDroppedDuplicateRows"] < 10
    )
    assert any(name.startswith("rocksdb") for name in state.customMetrics)
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_CONFIG)


def test_long_running_stream_processes_new_messages_until_stopped(spark, tmp_path):
    topic, batch_sizes = new_topic(spark), Queue()
    runner = StreamRunner(str(tmp_path), every="100 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            runner.run, topic.stream(), lambda df, _: batch_sizes.put(df.count())
        )
        try:
            for offset in range(2):
                topic.mirror(messages(spark, [make_pin()], first_offset=offset))
                assert batch_sizes.get(timeout=120) == 1
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        assert not future.result(timeout=120).isActive
