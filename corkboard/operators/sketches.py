"""Probabilistic data structures for large sets of IDs: heavy-hitter sketches and Bloom filters."""

from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    count,
    inline,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)

_MERGE_GROUPS = 256

# A frequent-items sketch that tracks m items overcounts by at most this factor times rows / m.
_OVERCOUNT_FACTOR = 3.5


def find_heavy_hitters(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Find the values that occur in at least ``total / one_in`` rows, in a single pass.

    There are no false negatives. ``estimate`` overcounts by at most half that threshold, so values
    below half the threshold are never returned. Each task keeps a fixed-size sketch, and the
    sketches are merged in two stages so that no task receives them all.
    """
    max_items_tracked = lit(ceil(2 * _OVERCOUNT_FACTOR * one_in))
    partial_sketches = (
        df.select(column, (spark_partition_id() % _MERGE_GROUPS).alias("_group"))
        .groupBy("_group")
        .agg(
            call_function(
                "approx_top_k_accumulate", col(column), max_items_tracked
            ).alias("sketch"),
            count("*").alias("total"),
        )
    )
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(2 * one_in))
    estimates = merged.select(inline(top_items).alias(column, "estimate"), "total")
    return estimates.filter(col("estimate") * one_in >= col("total"))


_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
_BITS_PER_BLOCK = 64 * len(_WORD_COLUMNS)


def _bit_masks(value: Column) -> dict[str, Column]:
    """Build a mask per block word from two bits, each indexed by six bits of the value's hash."""
    digest = xxhash64(lit("bits"), value)

    def select_bit(index: int) -> Column:
        bit_position = shiftright(digest, 6 * index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), bit_position)

    return {
        name: select_bit(2 * i).bitwiseOR(select_bit(2 * i + 1))
        for i, name in enumerate(_WORD_COLUMNS)
    }


def _block(value: Column, num_blocks: int) -> Column:
    return pmod(xxhash64(value), lit(num_blocks)).alias("block")


@dataclass(frozen=True)
class BloomFilter:
    """A split-block Bloom filter stored as a table with one row per block.

    All bits of a value are in one block, so a membership test is one equi-join and the filter can
    scale beyond a single machine. At 24 bits per value, the false positive rate is about 0.04%.
    """

    table: DataFrame

    @classmethod
    def of(cls, df: DataFrame, column: str, bits_per_value: int = 24) -> Self:
        """Build a filter from a column's non-null values, sized by their approximate distinct count."""
        value = col(column)
        non_null = df.filter(value.isNotNull())
        (distinct_count,) = non_null.agg(approx_count_distinct(value)).first()
        num_blocks = max(ceil(distinct_count * bits_per_value / _BITS_PER_BLOCK), 1)
        words = [bit_or(mask).alias(name) for name, mask in _bit_masks(value).items()]
        return cls(
            non_null.groupBy(_block(value, num_blocks)).agg(
                *words, lit(num_blocks).alias("blocks")
            )
        )

    def screen(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is false only if the value is definitely not in the set."""
        first_block = self.table.select("blocks").first()
        if first_block is None:
            return df.withColumn(output_col, lit(False))
        value = col(column)
        joined = df.select("*", _block(value, first_block.blocks)).join(
            self.table, "block", "left"
        )
        masks = _bit_masks(value).items()
        has_bits = [col(name).bitwiseAND(mask).eqNullSafe(mask) for name, mask in masks]
        return joined.select(*df.columns, reduce(and_, has_bits).alias(output_col))
