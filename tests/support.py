"""Test data builders and assertion helpers. All pins, requests and payloads are synthetic."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, rand
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StructType

from corkboard.schema import (
    COMMIT_SCHEMA,
    DOCUMENT_SCHEMA,
    MESSAGE_SCHEMA,
    REQUEST_SCHEMA,
    SERVING_COLUMNS,
    record_schema,
)

START_TIME = datetime(2024, 3, 4, tzinfo=UTC)
STORED_TYPES = {
    "index": LongType(),
    "downloaded": IntegerType(),
    "follower_count": IntegerType(),
}


def at(**elapsed: float) -> datetime:
    """Return ``START_TIME`` plus the given elapsed time."""
    return START_TIME + timedelta(**elapsed)


def make_pin(unique_id="p1", **overrides) -> dict:
    """Build a valid raw pin, with optional field overrides."""
    return {
        "category": "art",
        "index": 1,
        "unique_id": unique_id,
        "title": "A title",
        "description": "Some words",
        "follower_count": "7k",
        "tag_list": "One,Two",
        "is_image_or_video": "image",
        "image_src": "https://img.example/1.jpg",
        "downloaded": 1,
        "save_location": "Local save in /data/art",
        **overrides,
    }


def make_df(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """Build a DataFrame from tuples or dictionaries. Missing keys become null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    if not records:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def as_text(value) -> str | None:
    """Serialise a value as JSON, returning strings and None unchanged."""
    return value if value is None or isinstance(value, str) else json.dumps(value)


def make_message(
    payload, offset: int, partition: int = 0, time: datetime = START_TIME
) -> dict:
    """Build a single Kafka message row."""
    if payload is not None and not isinstance(payload, bytes):
        payload = as_text(payload).encode()
    return dict(
        zip(MESSAGE_SCHEMA.names, (None, payload, "pins", partition, offset, time, 0))
    )


def make_topic_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from rows created by :func:`make_message`."""
    return make_df(spark, rows, MESSAGE_SCHEMA)


def messages(
    spark: SparkSession, payloads: Iterable, first_offset: int = 0
) -> DataFrame:
    """Build a DataFrame of messages in a single topic partition, one second apart."""
    offset_payloads = enumerate(payloads, first_offset)
    return make_topic_df(
        spark,
        [make_message(body, n, time=at(seconds=n)) for n, body in offset_payloads],
    )


def requests(spark: SparkSession, bodies: Iterable) -> DataFrame:
    """Build a DataFrame of POST requests with IDs starting at 0."""
    return make_df(
        spark,
        [(n, START_TIME, as_text(body)) for n, body in enumerate(bodies)],
        REQUEST_SCHEMA,
    )


def documents(spark: SparkSession, bodies: Iterable) -> DataFrame:
    """Build a DataFrame of archived files with object keys numbered from 0."""
    rows = [
        (f"api_data/{n}.json", START_TIME, as_text(body))
        for n, body in enumerate(bodies)
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def commits(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of offset commits from (group, partition, next offset, time) tuples."""
    return make_df(spark, rows, COMMIT_SCHEMA)


def served(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the serving table schema."""
    return make_df(spark, rows, record_schema(SERVING_COLUMNS, **STORED_TYPES))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    return sorted(rows, key=sort_key)


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    def to_utc(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    columns = [
        [to_utc(value) for value in column.to_pylist()] for column in table.columns
    ]
    return _sort_rows(zip(*columns))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by their non-float values."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def assert_rows_equal(
    result: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert rows match in any order, including duplicates. Floats use a 1e-9 relative tolerance."""
    actual = (
        collect_sorted_rows(result)
        if isinstance(result, DataFrame)
        else _sort_rows(result)
    )
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
    assert len(actual) == len(expected)


def run_sql(statement: str, snapshot: Path) -> pa.Table:
    """Run a query in DuckDB with the snapshot's tables registered as views."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in snapshot.glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(statement: str, snapshot: Path) -> list[tuple]:
    """Run a query in DuckDB and return the rows as sorted tuples."""
    return _to_sorted_tuples(run_sql(statement, snapshot))


def assert_matches_sql(df: DataFrame, statement: str, snapshot: Path) -> None:
    """Assert the DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(statement, snapshot)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(_to_sorted_tuples(actual), _to_sorted_tuples(expected))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that fails the task when any row is evaluated."""
    return df.where(assert_true(rand() < 0, "made to fail").isNull())


def fail_once(
    monkeypatch: pytest.MonkeyPatch, target: object, name: str, after: bool = False
) -> None:
    """Patch a method to raise on its next call. If ``after`` is set, run the original first."""
    original = getattr(target, name)

    def fail(*args, **kwargs):
        monkeypatch.setattr(target, name, original)
        if after:
            original(*args, **kwargs)
        raise OSError("made to fail")

    monkeypatch.setattr(target, name, fail)
