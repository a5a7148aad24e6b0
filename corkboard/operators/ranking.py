"""Max row, top-N rows, mode and exact percentiles per group, for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, when, zeroifnull

from corkboard.functions.numbers import ceil_div
from corkboard.operators.running import (
    RunningAggregate,
    integer_block_id,
    with_running_aggregates,
)


def max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Return the greatest row per key by ``order``, breaking ties on the remaining columns in turn.

    Nulls sort lowest. Using an aggregate rather than a window reduces hot keys before the shuffle
    and also works on streams. ``count_as`` names an optional column with the row count per key.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order)]
    count_exprs = [F.count("*").alias(count_as)] if count_as else []
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order, *other_columns)).alias("_winner"), *count_exprs
    )
    flattened = max_rows.select("*", "_winner.*")
    return flattened.select(*df.columns, *([count_as] if count_as else []))


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit within each task before the shuffle, so no task receives a whole group.
    This holds for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= n)


def most_frequent_value(value: Column, count: Column) -> Column:
    """Aggregate to the non-null value with the highest count, choosing the smallest value on ties."""
    candidate = struct((-count).alias("rank"), value.alias("value"))
    return F.min(when(value.isNotNull(), candidate))["value"]


def exact_percentiles(
    counts: DataFrame, group_col: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute percentiles of the integer ``value_col`` per group, at rank ``ceil(percent * n / 100)``.

    ``counts`` has one row per group and value, with its ``count``. Percentiles 0 and 100 are the
    minimum and maximum. ``known`` is the non-null count n, and ``unknown`` is the null count. A null
    group key is treated like any other.
    """
    non_null_count = when(col(value_col).isNotNull(), col("count")).otherwise(0)
    ranked = with_running_aggregates(
        counts.withColumn("_group", struct(group_col)),
        group=["_group"],
        order=[value_col],
        block=zeroifnull(integer_block_id(value_col)),
        below=RunningAggregate.sum(non_null_count),
    )

    def compute_percentile(percent: int) -> Column:
        reaches_rank = col("below") + non_null_count >= ceil_div(
            col("below_overall") * percent, 100
        )
        return F.min(when(reaches_rank, col(value_col)))

    return ranked.groupBy(group_col).agg(
        F.sum(non_null_count).alias("known"),
        F.sum(col("count") - non_null_count).alias("unknown"),
        *(
            compute_percentile(percent).alias(name)
            for name, percent in percentiles.items()
        ),
    )
