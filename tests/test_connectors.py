"""Tests for the JDBC, Cassandra and Kafka connectors.

JDBC tests run in the test JVM against the in-memory Derby database bundled with Spark. Kafka and
Cassandra are stubbed with a data source that echoes its options, so these tests verify what is
passed to the connectors, not the services themselves. All hosts and credentials are fake.
"""

import json
from pathlib import Path
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from corkboard.jobs.archiving import archive_topic
from corkboard.jobs.loading import load_source
from corkboard.schema import MESSAGE_SCHEMA, WIRE_SCHEMA
from corkboard.sources.addresses import StoreFactory
from corkboard.sources.archive import Archive
from corkboard.sources.consumers import ConsumerGroup
from corkboard.sources.databases import CassandraTable, JdbcTable
from corkboard.sources.topics import FolderTopic, KafkaTopic
from corkboard.streaming.cleaning import clean_topic
from corkboard.streaming.runner import StreamRunner
from tests.support import (
    START_TIME,
    assert_rows_equal,
    fail_once,
    make_failing_df,
    make_df,
    messages,
    make_pin,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def url(spark, tmp_path_factory):
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_path))
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


def test_jdbc_source_is_read_in_parallel_and_loaded_into_target(spark, url):
    rows = [make_pin(f"p{n}", index=n) for n in range(20)] + [
        make_pin("no index", index=None)
    ]
    JdbcTable(spark, url, "source").replace(make_df(spark, rows * 2, WIRE_SCHEMA))
    source_df = StoreFactory(spark).rows(f"{url}#source:index")
    assert source_df.select(spark_partition_id()).distinct().count() > 1
    loaded_df = load_source(source_df, JdbcTable(spark, url, "serving"))
    assert_rows_equal(
        loaded_df.select("index", "follower_count"),
        [(row["index"], 7000) for row in rows],
    )


def test_jdbc_direct_append_and_balanced_partitions_with_outliers(
    spark, url, monkeypatch
):
    values = [*range(400), -(2**63), 2**63 - 1, 2**40, None]
    table = StoreFactory(spark, {"jdbc": {"connections": 4, "direct": True}}).table(
        f"{url}#spread:n"
    )
    monkeypatch.delattr(JdbcTable, "_staged")
    table.append(make_df(spark, [(value,) for value in values], "n bigint"), "batch-0")
    assert_rows_equal(table.read(), [(value,) for value in values])
    partition_sizes = collect_sorted_rows(
        table.read().groupBy(spark_partition_id()).count(), "count"
    )
    assert len(partition_sizes) <= 5 and max(partition_sizes)[0] < 150


def test_jdbc_replace_is_atomic(spark, url):
    table = JdbcTable(spark, url, "numbers")
    assert not table.exists()
    table.replace(spark.range(5).select(col("id").cast("int")))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(make_failing_df(spark.range(9)))
    with pytest.raises(Py4JJavaError, match="outside the range"):
        table.replace(spark.range(2**40, 2**40 + 1))
    assert table.read().count() == 5
    table.replace(spark.range(2))
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_jdbc_task_retry_does_not_duplicate_rows(spark, url, monkeypatch):
    table = JdbcTable(spark, url, "retried")
    original_save = table._save

    def save_with_duplicate(df, name, mode):
        if mode == "append":
            monkeypatch.undo()
            original_save(df.limit(1), name, mode)
        original_save(df, name, mode)

    monkeypatch.setattr(table, "_save", save_with_duplicate)
    table.append(spark.range(3))
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])


def test_stream_appends_to_jdbc_exactly_once_after_crash(
    spark, url, tmp_path, monkeypatch
):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    table = JdbcTable(spark, url, "appended")
    runner = StreamRunner(f"{tmp_path}/checkpoint")
    topic.mirror(messages(spark, [make_pin("a"), make_pin("b")]))
    fail_once(monkeypatch, table, "append", after=True)
    with pytest.raises(Exception, match="made to fail"):
        clean_topic(topic, table, runner)
    topic.mirror(messages(spark, [make_pin("b"), make_pin("c")], first_offset=2))
    clean_topic(topic, table, runner)
    assert_rows_equal(table.read().select("unique_id"), [("a",), ("b",), ("c",)])


def test_consumer_offsets_can_be_stored_in_jdbc_table(spark, url, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    archive = Archive(spark, f"{tmp_path}/archive")
    topic.mirror(messages(spark, [make_pin(), make_pin()]))
    commits = JdbcTable(spark, url, "commits", {"pushDownPredicate": "false"})
    group = ConsumerGroup(spark, commits, "archiver")
    archive_topic(topic, archive, group)
    assert group.bookmark().positions == {0: 2}


@pytest.fixture(scope="module")
def echo(spark):
    class Reader(DataSourceReader):
        def __init__(self, options):
            self.text = json.dumps(dict(options)).encode()

        def read(self, partition):
            yield from (
                (None, self.text, "pins", 0, offset, START_TIME, 0) for offset in (4, 5)
            )

    class StreamReader(Reader, DataSourceStreamReader):
        def initialOffset(self):
            return {"batch": 0}

        def latestOffset(self):
            return {"batch": 1}

        def partitions(self, start, end):
            return [InputPartition(0)]

    class Writer(DataSourceWriter):
        def __init__(self, options, overwrite):
            self.seen = {**options, "overwrite": overwrite}

        def write(self, rows):
            self.seen["rows"] = [row.asDict(recursive=True) for row in rows]
            Path(self.seen["report"]).write_text(
                json.dumps(self.seen, default=lambda b: b.decode())
            )
            return WriterCommitMessage()

    class Echo(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint,"
                " timestamp timestamp, timestampType int"
            )

        def reader(self, schema):
            return Reader(self.options)

        def streamReader(self, schema):
            return StreamReader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options, overwrite)

    spark.dataSource.register(Echo)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KafkaTopic, "connector", "Echo")
        patch.setattr(CassandraTable, "connector", "Echo")
        yield


def test_kafka_read_sets_starting_offsets_for_every_partition(spark, echo):
    stores = StoreFactory(spark, {"kafka": {"kafka.client.id": "test"}})
    unread_df = stores.topic("kafka://a.example:1,b.example:2/pins#2").read(
        {0: 5, 7: 1}
    )
    assert unread_df.schema == MESSAGE_SCHEMA
    (row,) = unread_df.collect()
    options = json.loads(row.msg_value)
    assert row.msg_offset == 5
    assert json.loads(options["startingoffsets"]) == {"pins": {"0": 5, "1": -2}}
    assert options["kafka.bootstrap.servers"] == "a.example:1,b.example:2"
    assert (options["subscribe"], options["kafka.client.id"]) == ("pins", "test")


@pytest.mark.parametrize(
    "start, seek, offsets",
    [
        ("latest", "latest", [4, 5]),
        ({0: 5, 2: 1}, '{"pins": {"0": 5, "1": -2, "2": 1}}', [5]),
    ],
)
def test_kafka_subscription_starts_at_requested_offsets(
    spark, echo, tmp_path, start, seek, offsets
):
    topic = KafkaTopic(spark, "a.example:1", "pins")
    runner = StreamRunner(str(tmp_path))
    rows = []
    runner.run(
        runner.subscribe(topic, start),
        lambda batch_df, _: rows.extend(batch_df.collect()),
    )
    options = json.loads(rows[0].msg_value)
    assert [row.msg_offset for row in rows] == offsets
    assert (options["subscribe"], options["startingoffsets"]) == ("pins", seek)
    assert (
        int(options["minpartitions"]) == 8 and int(options["maxoffsetspertrigger"]) > 0
    )


def test_kafka_publish_omits_key_and_sends_extra_columns_as_headers(
    spark, echo, tmp_path
):
    topic = KafkaTopic(spark, "a.example:1", "pins", {"report": f"{tmp_path}/report"})
    topic.publish(make_df(spark, [(b"{}", 7)], "msg_value binary, request_id bigint"))
    captured = json.loads((tmp_path / "report").read_text())
    assert captured["topic"] == "pins"
    assert captured["rows"] == [
        {"value": "{}", "headers": [{"key": "request_id", "value": "7"}]}
    ]


def test_cassandra_is_truncated_only_after_new_rows_are_computed(spark, echo, tmp_path):
    stores = StoreFactory(spark, {"cassandra": {"report": f"{tmp_path}/report"}})
    table = stores.table("cassandra://db.example:9/pins/serving")
    with pytest.raises(Exception, match="made to fail"):
        table.replace(make_failing_df(spark.range(9)))
    assert not (tmp_path / "report").exists()
    table.replace(spark.range(0, 1, 1, 1))
    captured = json.loads((tmp_path / "report").read_text())
    assert captured["overwrite"] and captured["confirm.truncate"] == "true"
    assert (captured["keyspace"], captured["table"], captured["rows"]) == (
        "pins",
        "serving",
        [{"id": 0}],
    )
    assert captured["spark.cassandra.connection.host"] == "db.example"
