"""Tests for batch jobs: quarantining, idempotency and failure handling."""

import json
from hashlib import sha256

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from corkboard import files
from corkboard.jobs import archiving, ingest, loading, maintenance, purging, workflows
from corkboard.plans.staging import (
    new_archive,
    new_runner,
    new_table,
    new_topic,
    new_table_from,
)
from corkboard.schema import MANIFEST_SCHEMA, WIRE_SCHEMA
from corkboard.sources.archive import JsonFolder
from corkboard.sources.consumers import ConsumerGroup, RunLog
from tests.support import (
    assert_rows_equal,
    at,
    commits,
    documents,
    fail_once,
    make_df,
    make_message,
    messages,
    make_pin,
    requests,
    collect_sorted_rows,
    served,
    session_settings,
    make_topic_df,
)


@pytest.fixture
def topic(spark):
    return new_topic(spark)


@pytest.fixture
def quarantine(spark):
    return new_table(spark, "quarantine")


@pytest.fixture
def group(spark):
    return ConsumerGroup(spark, new_table(spark, "commits"), "archiver")


def make_json_folder(spark, path, bodies) -> JsonFolder:
    for index, body in enumerate(bodies):
        text = body if isinstance(body, str) else json.dumps(body, indent=1)
        (path / f"{index}.json").write_text(text)
    return JsonFolder(spark, str(path))


def test_labelled_ingest_is_idempotent_and_quarantines_incomplete_rows(
    spark, topic, quarantine
):
    source_df = make_df(
        spark,
        [make_pin(), make_pin(), make_pin("bad", title=None, index=None)],
        WIRE_SCHEMA,
    )
    for _ in range(2):
        ingest.ingest_rows(source_df, topic, quarantine, label="monday")
    assert [
        json.loads(value) for (value,) in collect_sorted_rows(topic.read(), "msg_value")
    ] == [make_pin(), make_pin()]
    assert_rows_equal(
        quarantine.read().select("unique_id", "errors.field_name"),
        [("bad", ["index", "title"])],
    )


def test_rejected_requests_are_quarantined_with_their_bodies(spark, topic, quarantine):
    ingest.ingest_requests(
        requests(spark, [make_pin(index="1", extra=0), "[]", None]), topic, quarantine
    )
    ((request_id, value),) = collect_sorted_rows(
        topic.read(), "request_id", "msg_value"
    )
    assert (request_id, json.loads(value)) == (0, make_pin())
    assert_rows_equal(
        quarantine.read().select("request_id", "body", "errors.reason"),
        [(1, "[]", ["not_object"]), (2, None, ["not_json"])],
    )


def test_archive_resumes_from_previous_run(spark, topic):
    archive = new_archive(spark)
    assert (
        archiving.archive_topic(topic, archive) is None
        and archive.entries().count() == 0
    )
    topic.mirror(
        messages(
            spark,
            [make_pin("a"), b'"\xff"', "null", None, make_pin("a"), {"unique_id": 7}],
        )
    )
    assert archiving.archive_topic(topic, archive, limit=3, first_seq=10).next_seq == 12
    assert archiving.archive_topic(topic, archive).next_seq == 14
    assert archiving.archive_topic(topic, archive) is None
    assert_rows_equal(
        archive.entries().select("object_key", "msg_offset", "unique_id", "body"),
        [
            ("api_data/10.json", 0, "a", json.dumps(make_pin("a"))),
            ("api_data/11.json", 2, None, "null"),
            ("api_data/12.json", 4, "a", json.dumps(make_pin("a"))),
            ("api_data/13.json", 5, None, '{"unique_id": 7}'),
        ],
    )
    assert_rows_equal(
        archive.rejects().select("msg_offset", "msg_value"), [(1, b'"\xff"'), (3, None)]
    )


@pytest.mark.parametrize("step", ["manifest", "marker", "positions"])
def test_failed_archive_run_recovers_without_loss_or_duplicates(
    spark, topic, group, monkeypatch, step
):
    archive = new_archive(spark)
    topic.mirror(messages(spark, ["0", "1"]))
    failure_points = {
        "manifest": (DataFrameWriter, "parquet"),
        "marker": (files, "write_marker"),
        "positions": (group.commits, "append"),
    }
    fail_once(monkeypatch, *failure_points[step])
    with pytest.raises(OSError, match="made to fail"):
        archiving.archive_topic(topic, archive, group)
    assert group.bookmark().positions == {}

    topic.mirror(messages(spark, ["2"], first_offset=2))
    archiving.archive_topic(topic, archive, group)
    assert archiving.archive_topic(topic, archive, group) is None
    assert_rows_equal(
        archive.manifest().select("seq", "msg_offset"), [(0, 0), (1, 1), (2, 2)]
    )
    assert_rows_equal(archive.read().select("body"), [("0",), ("1",), ("2",)])


def test_messages_arriving_during_archive_run_are_not_duplicated(
    spark, topic, monkeypatch
):
    topic.mirror(
        make_topic_df(
            spark, [make_message(n, n % 3, partition=n // 3) for n in range(6)]
        )
    )
    archive = new_archive(spark)
    original_progress = archiving._progress

    def get_stale_progress(messages_df, numbered):
        monkeypatch.undo()
        return original_progress(messages_df.filter("msg_offset < 2"), numbered)

    monkeypatch.setattr(archiving, "_progress", get_stale_progress)
    for _ in range(2):
        archiving.archive_topic(topic, archive)
    assert_rows_equal(archive.entries().select("seq", "body"), enumerate("013425"))


def test_manifest_matches_documents_across_offset_blocks(spark, topic):
    large_offset = 2**20
    # The synthetic malformed payloads fill one entire offset block and all of partition 1.
    input_messages = [
        *(
            make_message(make_pin("b"), 2 * large_offset),
            make_message("{", large_offset),
            make_message(None, 0),
            make_message(make_pin("a"), 1),
        ),
        make_message("", 5, partition=1),
        *[make_message(make_pin("a"), 7, partition=2)] * 2,
        make_message(make_pin(None), large_offset, partition=2),
    ]
    topic.mirror(make_topic_df(spark, input_messages))
    archive = new_archive(spark)
    run = archiving.archive_topic(topic, archive)
    assert (run.positions, run.next_seq) == (
        {0: 2 * large_offset + 1, 1: 6, 2: large_offset + 1},
        5,
    )

    columns = "seq", "msg_partition", "msg_offset", "unique_id"
    expected = [
        (0, 0, 1, "a"),
        (1, 0, 2 * large_offset, "b"),
        (2, 2, 7, "a"),
        (3, 2, 7, "a"),
        (4, 2, large_offset, None),
    ]
    bodies = {entry: json.dumps(make_pin(entry[-1])) for entry in expected}
    assert_rows_equal(
        archive.entries().select(*columns, "body"),
        [(*row, bodies[row]) for row in expected],
    )
    assert_rows_equal(
        archive.manifest().select(*columns, "checksum"),
        [(*row, sha256(bodies[row].encode()).digest()) for row in expected],
    )
    assert_rows_equal(
        archive.rejects().select(*columns[1:3]), [(0, 0), (0, large_offset), (1, 5)]
    )
    manifest_df = spark.read.parquet(*archive.outputs("manifest"))
    assert manifest_df.columns == [*MANIFEST_SCHEMA.names, "written_at"]


def test_archive_run_does_not_recount_or_reread_documents(spark, topic, monkeypatch):
    topic.mirror(messages(spark, [make_pin("a"), make_pin("b")]))
    archive, plans = new_archive(spark), []
    original_store = archive.store

    def capture_plan_and_store(entries_df, folder):
        plans.append(entries_df._jdf.queryExecution().executedPlan().toString())
        original_store(entries_df, folder)

    monkeypatch.setattr(archive, "store", capture_plan_and_store)
    monkeypatch.setattr(
        DataFrameReader, "text", lambda *_: pytest.fail("documents were read")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        archiving.archive_topic(topic, archive)
    downstream_plan, *cache_scans = plans[0].split("InMemoryTableScan")
    assert len(cache_scans) == 1 and "Exchange" not in downstream_plan


def test_purge_removes_only_records_of_deleted_pins(spark, topic):
    retained_json = '{"unique_id":"sent","x":[1.50,1e400,"2.0"],"y":{"z":null}}'
    unchanged_bodies = ['[ {"unique_id": "listed"},\n{} ]', '{"unique_id": "gone"', ""]
    unchanged_bodies.append([make_pin("gone"), None])
    bodies = [
        *unchanged_bodies,
        f'[{{"unique_id": "gone"}}, {retained_json}, {{"unique_id": ""}}]',
        [make_pin("SENT")],
    ]
    archive = new_table_from(documents(spark, bodies), "archive")
    pin_ids = ["gone", "gone", "sent", "sent", "", None]
    tables = [
        new_table_from(
            served(spark, [{"unique_id": pin_id} for pin_id in pin_ids]), "t"
        )
        for _ in "ab"
    ]
    topic.mirror(messages(spark, [make_pin("sent")]))
    source_df = make_df(spark, [make_pin("listed"), make_pin(None)], WIRE_SCHEMA)

    removed = [("serving", "gone", 2, 0), ("appended", "gone", 2, 0)]
    for expected in [
        *removed,
        ("archive", "gone", 1, 0),
        ("archive", "SENT", 1, 0),
    ], []:
        report_df = purging.purge_deleted(source_df, topic, archive, *tables)
        assert_rows_equal(report_df.filter("records_before != records_after"), expected)
        expected_archive_df = documents(
            spark, [*unchanged_bodies, f'[{retained_json},{{"unique_id":""}}]']
        )
        assert_rows_equal(archive.read(), collect_sorted_rows(expected_archive_df))
        assert_rows_equal(
            tables[1].read().select("unique_id"), [(pin_id,) for pin_id in pin_ids[2:]]
        )


def test_offset_reset_replays_messages_despite_future_commit_timestamp(
    spark, topic, group, tmp_path
):
    run_log = RunLog(spark, f"{tmp_path}/spool")
    topic.mirror(messages(spark, ["a", "b"]))
    archiving.drain_topic(topic, run_log, group)
    group.commits.append(commits(spark, [("archiver", 0, 1, at(days=365 * 100))]))
    assert archiving.drain_topic(topic, run_log, group).next_seq == 3
    assert archiving.drain_topic(topic, run_log, group) is None


def test_drain_consumes_entire_topic_in_bounded_batches(spark, topic, group, tmp_path):
    run_log = RunLog(spark, f"{tmp_path}/spool")
    topic.mirror(messages(spark, ["x"] * 500))
    while archiving.drain_topic(topic, run_log, group):
        pass
    drained_df = archiving.read_drained_messages(run_log).select(
        "seq", "run_no", "msg_offset"
    )
    assert_rows_equal(drained_df, [(n, n // 202 + 1, n) for n in range(500)])


def test_compaction_preserves_content_and_detects_data_loss(
    spark, tmp_path, monkeypatch
):
    archive_df = documents(spark, ["", "{\r\n}", "broken", "broken"])
    compacted_df = archiving.compact_archive(archive_df, f"{tmp_path}/packed")
    assert_rows_equal(
        compacted_df.drop("archive_date"), collect_sorted_rows(archive_df)
    )
    assert len(compacted_df.inputFiles()) == 1

    monkeypatch.setattr(type(archive_df), "hint", lambda df, *_: df.limit(3))
    with pytest.raises(archiving.CompactionError):
        archiving.compact_archive(archive_df, f"{tmp_path}/lossy")


def test_load_overwrites_table_and_prints_preview(spark, tmp_path, quarantine, capsys):
    target = new_table_from(served(spark, [{"unique_id": "old"}]), "serving")
    folder = make_json_folder(
        spark,
        tmp_path,
        [make_pin("a"), [make_pin("a"), make_pin("b")], "[]", "[null]", "{", ""],
    )
    assert_rows_equal(
        loading.load_archive(folder, target, quarantine).select("unique_id"),
        [("a",), ("b",)],
    )
    assert_rows_equal(quarantine.read().select("body"), [("[null]",), ("{",), ("",)])
    stderr = capsys.readouterr().err
    assert "follower_count: integer" in stderr and make_pin()["image_src"] in stderr


def test_load_by_key_keeps_whole_rows_and_quarantines_missing_keys(
    spark, tmp_path, quarantine
):
    bodies = [
        make_pin(index=10, title=""),
        make_pin(index=9, title="z"),
        [make_pin(""), make_pin("b")],
        "{",
    ]
    folder = make_json_folder(spark, tmp_path, bodies)
    target = new_table(spark, "serving")
    loaded_df = loading.load_archive_by_key(folder, target, quarantine)
    assert_rows_equal(
        loaded_df.select("unique_id", "index", "title"),
        [("p1", 10, None), ("b", 1, "A title")],
    )
    quarantined_df = quarantine.read().select("unique_id", "title", "unreadable.body")
    assert_rows_equal(quarantined_df, [(None, "A title", None), (None, None, "{")])


def test_upsert_is_idempotent(spark, topic, quarantine):
    serving = new_table_from(
        served(spark, [{"unique_id": "a"}] * 2 + [{}] * 2), "serving"
    )
    topic.mirror(
        messages(
            spark,
            [
                make_pin("a", title="old"),
                make_pin("a", title="new"),
                make_pin(""),
                make_pin(""),
            ],
        )
    )
    for _ in range(2):
        maintenance.upsert_latest(topic, serving, quarantine)
        assert_rows_equal(
            serving.read().select("unique_id", "title"),
            [("a", "new")] + [(None, None)] * 2,
        )
        assert_rows_equal(quarantine.read().select("msg_offset"), [(2,), (3,)])


def test_append_missing_and_deduplication_are_idempotent(spark, topic):
    table = new_table_from(served(spark, [{}, {}]), "appended")
    topic.mirror(messages(spark, [make_pin("a"), make_pin("a"), "{}"]))
    assert [maintenance.append_missing(topic, table).count() for _ in range(2)] == [
        1,
        0,
    ]
    for expected_copies in (2, 1):
        counts_df = maintenance.remove_repeats(table).select("unique_id", "copies")
        assert_rows_equal(counts_df, [(None, expected_copies), ("a", 1)])
        assert table.read().count() == 2


def test_failed_stage_is_reported_and_aborts_workflow(
    spark, topic, quarantine, tmp_path, caplog
):
    serving = new_table_from(served(spark, [{"unique_id": "old"}]), "serving")
    targets = workflows.Targets(serving, new_table(spark, "appended"), quarantine)
    topic.mirror(messages(spark, [make_pin()]))
    missing_folder = JsonFolder(spark, f"{tmp_path}/absent")
    with pytest.raises(workflows.StageFailed, match="batch load") as exc_info:
        workflows.run_batch_then_stream(
            missing_folder, topic, targets, new_runner(spark)
        )
    assert (
        "absent" in str(exc_info.value.__cause__) and "batch load failed" in caplog.text
    )
    assert serving.read().count() == 1 and not targets.appended.exists()
