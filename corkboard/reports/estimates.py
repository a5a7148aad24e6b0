"""Approximate aggregations over the entire topic that accept bounded error to reduce shuffling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from corkboard.functions.times import utc_date
from corkboard.operators.cleaning import clean_without_dedup
from corkboard.operators.decoding import (
    decode_messages,
    decode_pins_with_id,
    decode_records_with_id,
)
from corkboard.operators.sketches import BloomFilter, find_heavy_hitters

# 2**14 registers: at most 8 KB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14


def build_pin_sketches(messages: DataFrame) -> DataFrame:
    """Count records and build a HyperLogLog sketch of pin IDs per UTC date and category."""
    pins = decode_pins_with_id(messages, ("unique_id", "category"))
    return pins.groupBy(utc_date(col("msg_ts")).alias("post_date"), "category").agg(
        count("*").alias("record_count"),
        hll_sketch_agg("unique_id", _HLL_PRECISION).alias("sketch"),
    )


def estimate_distinct_pins(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct pins by date and category, with subtotals and a total."""
    grouped_by = get(
        lit(["both", "date", "category", "total"]), grouping_id().cast("int")
    )
    totals = sketches.cube("post_date", "category").agg(
        grouped_by.alias("grouped_by"),
        F.sum("record_count").alias("record_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("pin_estimate"),
    )
    return totals.select(
        "grouped_by", "post_date", "category", "record_count", "pin_estimate"
    )


def estimate_follower_quantiles(
    messages: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate follower count percentiles per category, to a rank error of ``1 / accuracy``."""
    pins = clean_without_dedup(
        decode_messages(messages, ("category", "follower_count"))
    )
    fractions = [percentile / 100 for percentile in percentiles]
    category_stats = pins.groupBy("category").agg(
        count("follower_count").alias("value_count"),
        percentile_approx("follower_count", fractions, accuracy).alias("values"),
    )
    quantiles = inline(arrays_zip(lit(list(percentiles)), "values")).alias(
        "pct", "followers"
    )
    return category_stats.select("*", quantiles).select(
        "category", "pct", "value_count", "followers"
    )


def find_most_resent_pins(
    messages: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find pins in at least ``1 / inverse_support`` of all records, without counting every pin."""
    heavy_hitters = find_heavy_hitters(
        decode_records_with_id(messages), "unique_id", inverse_support
    )
    return heavy_hitters.toDF("unique_id", "record_estimate", "total_records")


def maybe_served(messages: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    """Check each pin on the topic against a Bloom filter of served IDs, allowing false positives."""
    pin_counts = (
        decode_records_with_id(messages)
        .groupBy("unique_id")
        .agg(count("*").alias("record_count"))
    )
    return bloom_filter.screen(pin_counts, "unique_id", "maybe_served")
