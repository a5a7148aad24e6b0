"""Running aggregates over groups that are too large for one task.

A window sorts each of its groups in a single task. Here a group is cut into blocks that follow the
sort order. Windows run within the blocks and over one total per block, and the two are combined.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, shiftright, zeroifnull

BLOCK_BITS = 16


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose results for two stretches of rows can be combined."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column) -> Self:
        """The sum, which is 0 over no rows."""
        return cls(
            value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
        )

    @classmethod
    def min(cls, value: Column) -> Self:
        """The least value, which is null over no rows."""
        return cls(value, F.min, least)

    @classmethod
    def max(cls, value: Column) -> Self:
        """The greatest value, which is null over no rows."""
        return cls(value, F.max, greatest)


def integer_block_id(number: Column | str) -> Column:
    """A block for rows ordered by an integer. It holds at most 65,536 different numbers."""
    return shiftright(number, BLOCK_BITS)


def compute_block_totals(
    rows: DataFrame, group: Sequence[str], block: Column, **running: RunningAggregate
) -> DataFrame:
    """Per block, each aggregate over the earlier blocks, and over all as ``<name>_overall``."""
    totals = rows.withColumn("_block", block).groupBy(*group, "_block")
    totals = totals.agg(
        *(item.aggregate(item.value).alias(name) for name, item in running.items())
    )
    blocks = Window.partitionBy(*group).orderBy("_block")
    earlier_blocks = blocks.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = blocks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    carried = []
    for name, item in running.items():
        total = item.aggregate(col(name))
        carried += [
            total.over(earlier_blocks).alias(f"_{name}_carried"),
            total.over(all_blocks).alias(f"{name}_overall"),
        ]
    return totals.select(*group, "_block", *carried)


def with_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    totals: DataFrame | None = None,
    **running: RunningAggregate,
) -> DataFrame:
    """Add each aggregate over the rows of the same ``group`` that come before, in ``order``.

    ``<name>_overall`` is the same aggregate over the whole group. ``block`` must never fall as
    ``order`` rises, and neither it nor ``group`` may be null. ``rows`` is read twice, unless the
    caller already has their :func:`block_totals`.
    """
    if totals is None:
        totals = compute_block_totals(rows, group, block, **running)
    earlier_rows = (
        Window.partitionBy(*group, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    results = []
    for name, item in running.items():
        in_block = item.aggregate(item.value).over(earlier_rows)
        preceding = item.combine(col(f"_{name}_carried"), in_block)
        results += [preceding.alias(name), f"{name}_overall"]
    joined = rows.withColumn("_block", block).join(totals, [*group, "_block"])
    return joined.select(*rows.columns, *results)
