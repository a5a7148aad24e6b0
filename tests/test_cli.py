"""End-to-end CLI tests in which commands read the output of earlier commands."""

import json
import shlex

import pytest

from corkboard.cli import main
from corkboard.plans.catalog import discover_queries
from corkboard.schema import SERVING_COLUMNS
from corkboard.sources.addresses import StoreFactory
from tests.snapshots import write_snapshot
from tests.support import assert_rows_equal, make_message, make_pin, collect_sorted_rows


@pytest.fixture
def run(spark, data_root, tmp_path):
    def run(command: str) -> int:
        command = command.replace("DATA", str(data_root / "sf0.001")).replace(
            "~", str(tmp_path)
        )
        return main(shlex.split(command))

    return run


def test_batch_streaming_and_backfill_outputs_are_consistent(spark, run, tmp_path):
    for command in [
        "ingest-source --source DATA/pin_source.parquet --topic ~/topic --quarantine ~/rejected",
        "archive --topic ~/topic --archive ~/archive --commits ~/commits --limit 100",
        "archive --topic ~/topic --archive ~/archive --commits ~/commits",
        "load --archive ~/archive --target ~/serving --quarantine ~/unreadable",
        "stream --topic ~/topic --target ~/appended --checkpoint ~/one",
        "stream-files --archive ~/archive --target ~/incremental --checkpoint ~/two",
        "backfill --source DATA/pin_source.parquet --target ~/backfilled",
        "sql --source ~/serving --statement 'SELECT count(*) AS n FROM pins' --output ~/count",
    ]:
        assert run(command) == 0, command

    def read_rows(table: str) -> list[tuple]:
        return collect_sorted_rows(
            StoreFactory(spark).rows(f"{tmp_path}/{table}"), *SERVING_COLUMNS
        )

    assert (
        read_rows("serving") == read_rows("appended") == read_rows("incremental") != []
    )
    assert set(read_rows("serving")) <= set(read_rows("backfilled"))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/count"), [(len(read_rows("serving")),)]
    )


def test_folder_with_one_document_per_file_is_read_in_full(spark, run, tmp_path):
    bodies = [
        json.dumps(make_pin("a")),
        json.dumps([make_pin("b"), make_pin("c")], indent=2),
        "",
        "{\nbroken",
    ]
    (tmp_path / "raw").mkdir()
    for index, body in enumerate(bodies):
        (tmp_path / "raw" / f"{index}.json").write_text(body)
    write_snapshot(tmp_path, pin_topic=[make_message(make_pin("c"), 0)])
    store_args = "--archive ~/raw --topic ~/pin_topic.parquet --serving ~/both --appended ~/appended"
    for command in [
        "load --archive ~/raw --target ~/serving --quarantine ~/unreadable",
        "compact --archive ~/raw --target ~/packed.parquet",
        f"run {store_args} --quarantine ~/held --checkpoint ~/progress",
        f"purge {store_args} --source ~/pin_source.parquet --purged-archive ~/purged"
        " --output ~/report.parquet",
    ]:
        assert run(command) == 0, command

    def read_column(table: str, column: str) -> list:
        return sorted(
            row[column]
            for row in StoreFactory(spark).rows(f"{tmp_path}/{table}").collect()
        )

    assert read_column("serving", "unique_id") == ["a", "b", "c"]
    assert read_column("both", "unique_id") == ["c"]
    assert (
        read_column("unreadable", "body") == read_column("held", "body") == bodies[2:]
    )
    assert read_column("packed.parquet", "body") == sorted(bodies)
    assert read_column("report.parquet", "records_after") == [0, 0, 0, 0, 1, 1, 1]
    purged_body, *other_bodies = (
        path.read_text() for path in sorted((tmp_path / "purged").iterdir())
    )
    assert json.loads(purged_body) == [make_pin("c")] and other_bodies == bodies[2:]


def test_remaining_commands_succeed(spark, run, tmp_path):
    topic_arg = "--topic DATA/pin_topic.parquet"
    requests_arg = "--requests DATA/pin_requests.parquet"
    for command in [
        f"ingest-requests {requests_arg} --topic ~/posted --quarantine ~/rejected",
        f"stream-requests {requests_arg} --topic ~/streamed --quarantine ~/held --checkpoint ~/c1",
        "ingest-source --source DATA/pin_source.parquet --topic ~/drawn"
        " --quarantine ~/incomplete --sample 9",
        f"drain {topic_arg} --target ~/spool --limit 5",
        f"dead-letters {topic_arg} --target ~/dead",
        f"history {topic_arg} --target ~/history",
        f"archive {topic_arg} --archive ~/archive --continues DATA/pin_archive.parquet",
        f"run {topic_arg} --archive ~/archive --serving ~/serving --appended ~/appended"
        " --quarantine ~/unreadable --checkpoint ~/c2",
        "load --archive ~/archive --target ~/keyed --quarantine ~/unreadable --key unique_id",
        "load-inferred --archive ~/archive --target ~/inferred",
        "compact --archive DATA/pin_archive.parquet --target ~/packed.parquet",
        "unpack --archive ~/archive --target ~/objects",
        "load --archive '~/objects/api_data/*.json' --target ~/loose --quarantine ~/unreadable",
        "compact --archive ~/objects --target ~/repacked.parquet",
        "load-dates --archive ~/packed.parquet --target ~/daily",
        "load-dates --archive ~/packed.parquet --target ~/daily --dates 2024-03-08",
        f"merge {topic_arg} --target ~/serving --quarantine ~/keyless",
        f"catch-up {topic_arg} --target ~/appended",
        "remove-repeats --target ~/appended",
        "superseded --target ~/appended",
        f"stream-expiring {topic_arg} --target ~/expiring --checkpoint ~/c3",
        f"track latest-pins {topic_arg} --target ~/latest --checkpoint ~/c4",
        f"track-unpublished {requests_arg} {topic_arg} --target ~/unpublished --checkpoint ~/c5",
        f"mark {topic_arg} --serving ~/latest --target ~/marked --checkpoint ~/c6",
        "query serving_preview DATA --output ~/preview.parquet",
    ]:
        assert run(command) == 0, command
    for (
        table
    ) in "posted streamed drawn history keyed loose daily expiring marked".split():
        assert StoreFactory(spark).rows(f"{tmp_path}/{table}").count() > 0, table


def test_failure_is_logged_and_returns_nonzero_exit_code(run, caplog):
    assert run("backfill --source ~/absent --target ~/serving") == 1
    assert "backfill failed" in caplog.text


def test_list_prints_every_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
