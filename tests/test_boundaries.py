"""Boundary and tie-breaking tests for reports, using synthetic rows and hand-computed results."""

import json

from corkboard.plans.monitoring import consumer_rewinds, publish_latency
from corkboard.plans.streams import stream_resend_bursts
from corkboard.schema import COMMIT_SCHEMA
from tests.snapshots import write_snapshot
from tests.support import START_TIME, assert_rows_equal, at, make_message, make_pin


def test_gap_of_exactly_ten_minutes_does_not_end_burst(spark, tmp_path):
    after_timeout = at(minutes=30, microseconds=1)
    times = [
        START_TIME,
        at(minutes=10),
        at(minutes=20),
        after_timeout,
        after_timeout,
        at(hours=2),
    ]
    messages = [
        make_message(make_pin(), offset, time=time) for offset, time in enumerate(times)
    ]
    bursts_df = stream_resend_bursts(
        spark, write_snapshot(tmp_path, pin_topic=messages)
    )
    assert_rows_equal(
        bursts_df, [("p1", START_TIME, times[2], 3), ("p1", times[3], times[3], 2)]
    )


def test_publish_latency_of_exactly_one_minute_is_within_limit(spark, tmp_path):
    delays = [-1, 0, 60_000_000, 60_000_001]
    requests = [
        {
            "request_id": n,
            "received_at": START_TIME,
            "body": json.dumps(make_pin(str(n))),
        }
        for n in range(4)
    ]
    messages = [
        make_message(make_pin(str(n)), n, time=at(microseconds=delay))
        for n, delay in enumerate(delays)
    ]
    latency_df = publish_latency(
        spark, write_snapshot(tmp_path, pin_requests=requests, pin_topic=messages)
    )
    assert_rows_equal(
        latency_df, [(START_TIME.date(), 4, 2, 0, 60_000_000, 60_000_000)]
    )


def test_commits_with_same_timestamp_are_ordered_by_offset(spark, tmp_path):
    commit_log = [
        (9, START_TIME),
        (4, START_TIME),
        (7, at(hours=1)),
        (2, at(hours=1)),
        (2, at(hours=1)),
    ]
    commits = [
        dict(zip(COMMIT_SCHEMA.names, ("audit", 0, *commit))) for commit in commit_log
    ]
    messages = [make_message(make_pin(), offset) for offset in (1, 2, 5, 8, 9)]
    snapshot = write_snapshot(tmp_path, offset_commits=commits, pin_topic=messages)
    assert_rows_equal(
        consumer_rewinds(spark, snapshot), [("audit", 0, at(hours=1), 9, 2, 3)]
    )
