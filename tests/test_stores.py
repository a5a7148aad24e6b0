"""Tests for file-backed tables, topics, JSON folders and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from corkboard import files, scratch
from corkboard.sources import archive
from corkboard.sources.addresses import StoreFactory
from corkboard.sources.archive import JsonFolder, read_objects, write_objects
from corkboard.sources.tables import DailyTable, KeyedTable, ParquetTable, query_table
from corkboard.sources.topics import ExportedTopic, FolderTopic
from tests.support import (
    assert_rows_equal,
    make_failing_df,
    make_df,
    collect_sorted_rows,
)


def numbers(spark, *values):
    return make_df(spark, [(value,) for value in values], "n bigint")


def test_replace_supersedes_all_previous_writes(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    assert not table.exists()
    table.append(numbers(spark, 1))
    table.replace(numbers(spark, 2, 3))
    table.append(make_df(spark, [(4,)], "n int"))
    reopened_df = ParquetTable(spark, str(tmp_path)).read()
    assert_rows_equal(
        query_table(reopened_df, "numbers", "SELECT * FROM numbers"), [(2,), (3,), (4,)]
    )
    table.replace(numbers(spark))
    assert table.read().count() == 0 and reopened_df.count() == 3
    assert (len(table.parts()), len(table.superseded())) == (1, 3)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    table.replace(numbers(spark, 1))
    for write in (table.replace, lambda df: table.append(df, "batch-0")):
        with pytest.raises(Exception, match="made to fail"):
            write(make_failing_df(spark.range(9).toDF("n")))
    assert_rows_equal(table.read(), [(1,)])
    assert table.append(numbers(spark, 2), "batch-0")
    assert_rows_equal(table.read(), [(1,), (2,)])


def test_labelled_append_is_idempotent_across_replace(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    assert table.append(numbers(spark, 1), "batch-1")
    table.replace(table.read())
    assert not table.append(numbers(spark, 1), "batch-1")
    assert table.append(numbers(spark, 2), "batch-11")
    assert_rows_equal(table.read(), [(1,), (2,)])


def test_appends_are_compacted_without_relisting_directory(
    spark, tmp_path, monkeypatch
):
    table = ParquetTable(spark, str(tmp_path), fan_in=3)
    table.append(numbers(spark, 0), "batch-0")
    with monkeypatch.context() as patch:
        patch.delattr(files, "last_first")
        for batch_id in range(1, 11):
            assert table.append(numbers(spark, batch_id), f"batch-{batch_id}")
            assert len(table.parts()) <= 5
    reopened = ParquetTable(spark, str(tmp_path))
    assert (len(reopened.parts()), len(reopened.superseded())) == (3, 12)
    assert not reopened.append(numbers(spark, 4), "batch-4")
    assert reopened.append(numbers(spark, 11), "batch-11")
    assert not table.append(numbers(spark, 11), "batch-11")
    assert_rows_equal(table.read(), [(batch_id,) for batch_id in range(12)])


def test_rejects_missing_data_schema_mismatch_and_invalid_label(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(numbers(spark, 1))
    with pytest.raises(ValueError, match="columns"):
        table.append(spark.range(1))
    with pytest.raises(ValueError, match="label"):
        table.append(numbers(spark, 1), "../elsewhere")
    with pytest.raises(FileNotFoundError):
        ExportedTopic(spark, str(tmp_path / "absent.parquet")).stream()


def test_keyed_table_upserts_rows_and_compacts_parts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], max_parts=2)
    for rows in ([("a", 9), (None, 9)], [("a", None)], [("b", 1)], [(None, 0)]):
        table.append(make_df(spark, rows, "k string, v int"))
        assert len(table.parts()) <= 2
    assert_rows_equal(table.read(), [("a", None), ("b", 1), (None, 0)])


def test_daily_table_overwrites_only_specified_partitions(spark, tmp_path):
    day1, day2, day3 = (date(2024, 3, day) for day in (1, 2, 3))
    schema = "load_date date, n int"
    table = DailyTable(spark, str(tmp_path))
    table.replace_dates(make_df(spark, [(day1, 1), (day2, 2), (day3, 3)], schema))
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    for value in (10, 20):
        table.replace_dates(
            make_df(spark, [(day1, 0), (day2, value)], schema), [day2, day3]
        )
    assert_rows_equal(table.read(), [(day1, 1), (day2, 20)])
    assert_rows_equal(table.read([day2, day3]), [(day2, 20)])
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )


def test_folder_topic_appends_batches_at_increasing_offsets(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path), partitions=2)
    payloads_df = spark.range(0, 10, 1, 5).select(lit(b"{}").alias("msg_value"))
    assert topic.read().count() == 0
    topic.publish(payloads_df, "first")
    resume_offsets = topic.latest()
    topic.publish(payloads_df, "first")
    topic.publish(payloads_df.limit(3))
    assert topic.read().select("msg_partition", "msg_offset").distinct().count() == 13
    assert_rows_equal(
        topic.read(resume_offsets).select("msg_key", "msg_value"), [(None, b"{}")] * 3
    )


def test_publish_reads_only_previous_batch(spark, tmp_path, monkeypatch):
    payloads_df = spark.range(0, 3, 1, 1).select(lit(b"{}").alias("msg_value"))
    with monkeypatch.context() as patch:
        patch.delattr(FolderTopic, "read")
        for count in (3, 0, 2):
            FolderTopic(spark, str(tmp_path), partitions=1).publish(
                payloads_df.limit(count)
            )
    offsets_df = FolderTopic(spark, str(tmp_path)).read().select("msg_offset")
    assert_rows_equal(offsets_df, [(offset,) for offset in range(5)])


def test_object_store_credentials_propagate_to_hadoop_and_arrow(
    spark, monkeypatch, tmp_path
):
    # Dummy credentials for testing.
    settings = {"fs.s3a.access.key": "made-up", "fs.s3a.secret.key": "also-made-up"}
    StoreFactory(spark, {"hadoop": settings})
    assert {
        name: spark._jsc.hadoopConfiguration().get(name) for name in settings
    } == settings
    monkeypatch.setattr(archive, "S3FileSystem", dict)
    options, root = archive.resolve_arrow_path(spark, "s3a://lake/raw/")
    assert (options["access_key"], options["secret_key"], root) == (
        *settings.values(),
        "lake/raw",
    )

    monkeypatch.setattr(archive, "is_local", lambda _: False)
    with pytest.raises(ValueError, match="each executor"):
        archive.resolve_arrow_path(spark, str(tmp_path))


def test_single_document_files_round_trip(spark, tmp_path):
    bodies = {"api_data/0.json": '{"a": 1}', "api_data/1 é.json": '{\n"a": 2\n}'}
    bodies["api_data/2 + 50%.json"] = ""
    schema = "object_key string, body string"
    root = tmp_path / "raw files"
    write_objects(make_df(spark, bodies.items(), schema), str(root))
    assert {key: (root / key).read_text() for key in bodies} == bodies
    folder = JsonFolder(spark, f"{root}/api_data/*.json")
    assert sorted(
        body for (body,) in collect_sorted_rows(folder.read(), "body")
    ) == sorted(bodies.values())
    assert_rows_equal(
        read_objects(spark, str(root)).select("object_key", "body"), bodies.items()
    )

    path_traversal_df = make_df(spark, [("../outside.json", "{}")], schema)
    with pytest.raises(FileExistsError):
        write_objects(path_traversal_df, str(root))
    with pytest.raises(Exception, match="within the folder"):
        write_objects(path_traversal_df, f"{tmp_path}/other")


def test_marker_cannot_be_overwritten(spark, tmp_path):
    path = f"{tmp_path}/_marker.json"
    assert files.read_marker(spark, path) is None
    files.write_marker(spark, path, {"a": 1})
    with pytest.raises(FileExistsError):
        files.write_marker(spark, path, {"a": 2})
    assert files.read_marker(spark, path) == {"a": 1}


def test_scratch_path_is_under_checkpoint_dir(spark):
    path = scratch.scratch_path(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(checkpoint_dir)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_rolling_checkpoint_retains_only_latest_version(spark):
    checkpoint = scratch.RollingCheckpoint("test")
    first_df = checkpoint.save(spark.range(3))
    first_dir = Path(first_df.inputFiles()[0].removeprefix("file:")).parent
    second_df = checkpoint.save(first_df.select(col("id") + 1).toDF("id"))
    assert (
        collect_sorted_rows(second_df) == [(1,), (2,), (3,)] and not first_dir.exists()
    )
