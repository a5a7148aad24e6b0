"""Positional row operations: numbering, lookup, sampling and preview."""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    md5,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    substring,
)

from corkboard.functions.json_text import array_literal
from corkboard.functions.text import truncate_text
from corkboard.scratch import materialize
from corkboard.session import get_shuffle_partitions

# monotonically_increasing_id() puts the row index in this many low bits and the partition ID above.
_ROW_BITS = 33


def _range_partition_id() -> Column:
    return shiftright("_place", _ROW_BITS).cast("int")


@dataclass(frozen=True)
class NumberedRows:
    """A sorted, range-partitioned table. ``starts`` holds partition start positions, then the row count."""

    stored: DataFrame
    starts: Sequence[int]

    @property
    def count(self) -> int:
        """The number of rows."""
        return self.starts[-1]

    @property
    def rows(self) -> DataFrame:
        """All rows, with a leading ``row_position`` column from 0 to ``count - 1``."""
        return self._numbered(self.stored)

    def _shift(self, partition_id: int) -> int:
        """Return the offset that converts a row ID in this partition to a global position."""
        return self.starts[partition_id] - (partition_id << _ROW_BITS)

    def _numbered(self, df: DataFrame) -> DataFrame:
        shifts = array_literal(
            [self._shift(i) for i in range(len(self.starts))], "array<bigint>"
        )
        position = col("_place") + shifts[_range_partition_id()]
        return df.select(position.alias("row_position"), "*").drop("_place")

    def at(self, positions: Iterable[int]) -> DataFrame:
        """Look up rows by position using a pushed-down filter. Out-of-range positions are ignored."""
        valid_positions = [
            position for position in positions if 0 <= position < self.count
        ]
        row_ids = [
            position - self._shift(bisect_right(self.starts, position) - 1)
            for position in valid_positions
        ]
        return self._numbered(self.stored.filter(col("_place").isin(row_ids)))

    def sample(self, size: int | None = None, seed: int = 100) -> DataFrame:
        """Return a uniform sample with replacement. ``size`` defaults to the table's row count.

        Each position is a hash of the seed and ``draw_no``, so sampling runs in parallel and is
        deterministic across clusters.
        """
        num_draws = self.count if size is None else size
        draw_ids = self.rows.sparkSession.range(num_draws if self.count else 0).toDF(
            "draw_no"
        )
        digest = md5(concat(lit(f"{seed}:"), col("draw_no").cast("string")))
        hash_value = conv(substring(digest, 1, 15), 16, 10).cast("bigint")
        draws = draw_ids.withColumn("row_position", hash_value % max(self.count, 1))
        df = self.rows
        return draws.join(df, "row_position").select("draw_no", *df.columns)


def number_rows(df: DataFrame, order: Sequence[Column | str]) -> NumberedRows:
    """Number rows from 0 in ``order`` without moving them to a single partition.

    Rows are range-partitioned, sorted and materialized with a row ID, which per-partition counts
    convert to a global position. Ties are split by input partition, so even duplicates of a single
    row are spread over many partitions.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(num_partitions, *order, "_origin")
        .sortWithinPartitions(*order)
        .select(*df.columns, monotonically_increasing_id().alias("_place"))
    )
    stored = materialize(partitioned, "numbered")
    partition_sizes = dict(stored.groupBy(_range_partition_id()).count().collect())
    return NumberedRows(
        stored,
        [0, *accumulate(partition_sizes.get(i, 0) for i in range(num_partitions))],
    )


def preview(df: DataFrame, num_rows: int = 20, width: int | None = 20) -> DataFrame:
    """Return the first rows sorted by all columns (nulls last), with ``row_no`` and truncated strings."""
    order = [col(name).asc_nulls_last() for name in df.columns]
    display_columns = [
        (
            truncate_text(col(name), width).alias(name)
            if width and dtype == "string"
            else name
        )
        for name, dtype in df.dtypes
    ]
    first_rows = df.orderBy(*order).limit(num_rows)
    numbered = first_rows.withColumn(
        "row_no", row_number().over(Window.orderBy(*order))
    )
    return numbered.select("row_no", *display_columns)
