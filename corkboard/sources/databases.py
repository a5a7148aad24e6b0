"""Database-backed tables. Connection details and credentials always come from the caller."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise
from operator import itemgetter
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from corkboard.scratch import RollingCheckpoint

DEFAULT_CONNECTIONS = 16


class JdbcTable:
    """A table accessed over JDBC, for example in PostgreSQL or MySQL.

    ``options`` are passed to Spark's JDBC source: ``user``, ``password``, ``batchsize`` and so on.
    Set ``partition_column`` to an integer column to read over several ``connections`` in parallel.

    Tasks commit independently, so a failed load would leave partial data if written directly.
    Rows are therefore written to a staging table and copied to the target in one transaction. With
    ``direct``, appends skip staging: each row is written once, but a retry may create duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        options: Mapping[str, str] | None = None,
        partition_column: str | None = None,
        connections: int = DEFAULT_CONNECTIONS,
        direct: bool = False,
    ) -> None:
        self.spark = spark
        self.url = url
        self.table = table
        self.split_by = partition_column
        self.connections = connections
        self.direct = direct
        self._options = {"fetchsize": "10000", "batchsize": "10000", **(options or {})}
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        self._computed = RollingCheckpoint("jdbc")

    def _load(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options
        )

    def exists(self) -> bool:
        """Return whether the table exists. Errors other than a missing table are raised."""
        with self._transaction() as connection:
            try:
                _execute(connection, self._dialect.getTableExistsQuery(self.table))
            except Py4JJavaError as error:
                if not self._dialect.isObjectNotFoundException(error.java_exception):
                    raise
                connection.rollback()
                return False
        return True

    def read(self) -> DataFrame:
        """Read all rows, partitioned by range predicates that can use an index on ``split_by``."""
        if self.split_by is None:
            return self._load(self.table)
        column = self._dialect.quoteIdentifier(self.split_by)
        if not (bounds := self._cuts(column)):
            return self._load(self.table)
        inner_ranges = [
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
        ]
        outer_ranges = [
            f"{column} IS NULL",
            f"{column} < {bounds[0]}",
            f"{column} >= {bounds[-1]}",
        ]
        return self._load(self.table, inner_ranges + outer_ranges)

    def _cuts(self, column: str) -> list[int]:
        """Compute partition boundaries that split the rows roughly evenly despite outliers.

        Repeatedly bisects the range with the most rows and narrows each half to its min and max.
        """
        stats_sql = (
            f"SELECT COUNT({column}), MIN({column}), MAX({column}) FROM {self.table}"
        )
        with self._transaction() as connection:

            def get_range_stats(condition: str) -> tuple[int, ...]:
                statement = _execute(
                    connection, f"{stats_sql} WHERE {column} {condition}"
                )
                result = statement.getResultSet()
                result.next()
                return tuple(result.getLong(index) for index in (1, 2, 3))

            ranges = [get_range_stats("IS NOT NULL")]
            target_size = ranges[0][0] / self.connections
            while oversized := [
                r for r in ranges if r[0] > target_size and r[1] < r[2]
            ]:
                _, low, high = largest = max(oversized)
                ranges.remove(largest)
                halves = (low, (low + high) // 2), ((low + high) // 2 + 1, high)
                ranges += [
                    get_range_stats(f"BETWEEN {start} AND {end}")
                    for start, end in halves
                ]
        bounds, running_count = [], 0
        for count, low, _ in sorted(ranges, key=itemgetter(1)):
            if running_count and running_count + count / 2 > target_size * (
                len(bounds) + 1
            ):
                bounds.append(low)
            running_count += count
        return bounds

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table in one transaction, creating it if needed."""
        with self._staged(df) as insert_sql, self._transaction() as connection:
            _execute(connection, f"DELETE FROM {self.table}")
            _execute(connection, insert_sql)

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        """Append ``df`` and record ``label`` in ``<table>_labels`` in the same transaction."""
        if self.direct:
            self._save(df, self.table, "append")
            return True
        if label and self._has(label):
            return False
        with self._staged(df) as insert_sql, self._transaction() as connection:
            if label:
                _execute(
                    connection, f"INSERT INTO {self.table}_labels VALUES (?)", label
                )
            _execute(connection, insert_sql)
        return True

    def _has(self, label: str) -> bool:
        labels_table = f"{self.table}_labels"
        empty_df = self.spark.range(0).select(lit("").alias("label"))
        self._save(
            empty_df,
            labels_table,
            "ignore",
            createTableColumnTypes="label VARCHAR(200)",
        )
        query = f"SELECT 1 FROM {labels_table} WHERE {self._dialect.quoteIdentifier('label')} = ?"
        with self._transaction() as connection:
            return _execute(connection, query, label).getResultSet().next()

    def _save(self, df: DataFrame, table: str, mode: str, **options: Any) -> None:
        writer = df.write.format("jdbc").options(**{**self._options, **options})
        writer.save(
            mode=mode, url=self.url, dbtable=table, numPartitions=self.connections
        )

    def _fill(self, staging_table: str, df: DataFrame, max_attempts: int = 3) -> None:
        """Load the staging table, retrying on a row count mismatch.

        A task that is lost just after committing is rerun and writes its rows twice.
        """
        expected = df.count()
        for _ in range(max_attempts):
            self._save(df, staging_table, "append")
            (actual,) = self._load(
                f"(SELECT COUNT(*) AS total FROM {staging_table}) staged"
            ).first()
            if actual == expected:
                return
            with self._transaction() as connection:
                _execute(connection, f"DELETE FROM {staging_table}")
        raise RuntimeError(
            f"staged {actual} rows instead of {expected}; {self.table} is unchanged"
        )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a new staging table and yield the SQL that copies it to the target."""
        df = self._computed.save(df)
        staging_table = f"{self.table}_{uuid4().hex[:12]}"
        self._save(df.limit(0), self.table, "ignore")
        self._save(df.limit(0), staging_table, "errorifexists")
        try:
            self._fill(staging_table, df)
            columns = ", ".join(
                self._dialect.quoteIdentifier(name) for name in df.columns
            )
            yield f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {staging_table}"
        finally:
            with self._transaction() as connection:
                _execute(connection, f"DROP TABLE {staging_table}")

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        jvm = self.spark._jvm
        jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
        options = jdbc.JDBCOptions(
            self.url, self.table, jvm.PythonUtils.toScalaMap(self._options)
        )
        connection = self._dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _execute(connection: Any, sql: str, *parameters: str) -> Any:
    statement = connection.prepareStatement(sql)
    for index, value in enumerate(parameters, start=1):
        statement.setString(index, value)
    statement.execute()
    return statement


class CassandraTable:
    """A Cassandra table accessed through the Spark connector, which must be on the classpath.

    ``options`` are passed to the connector, e.g. ``spark.cassandra.connection.host``. Writes upsert
    by primary key, so replaying a batch is idempotent and needs no label.
    """

    connector = "org.apache.spark.sql.cassandra"

    def __init__(
        self,
        spark: SparkSession,
        keyspace: str,
        table: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self._options = {**(options or {}), "keyspace": keyspace, "table": table}
        self._computed = RollingCheckpoint("cassandra")

    def exists(self) -> bool:
        """Always return True: the table and its primary key must be created in advance."""
        return True

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.spark.read.format(self.connector).load(**self._options)

    def replace(self, df: DataFrame) -> None:
        """Truncate the table and load ``df``.

        ``df`` is materialized first, so bad input leaves the existing data intact. The overwrite
        is not atomic, though: an outage during the load leaves the table partially loaded.
        """
        writer = self._computed.save(df).write.format(self.connector)
        writer.option("confirm.truncate", "true").save(
            mode="overwrite", **self._options
        )

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        """Upsert ``df`` by primary key."""
        df.write.format(self.connector).save(mode="append", **self._options)
        return True
