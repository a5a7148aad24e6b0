"""Analytical queries on the cleaned pins. A null category is treated as its own group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    isnotnull,
    lit,
    lower,
    size,
    try_divide,
)

from corkboard.functions.text import url_host, words
from corkboard.operators.parsing import with_computed_column
from corkboard.operators.ranking import (
    exact_percentiles,
    max_row_per_key,
    top_n_per_group,
)


def compute_media_totals(pins_df: DataFrame) -> DataFrame:
    """Aggregate over a cube of category and media type, with the grouping level in ``grouped_by``."""
    grouped_by = get(
        lit(["both", "category", "media", "total"]), grouping_id().cast("int")
    )
    totals_df = pins_df.cube("category", "is_image_or_video").agg(
        grouped_by.alias("grouped_by"),
        count("*").alias("row_count"),
        count_distinct("unique_id").alias("pin_count"),
        count_if(col("downloaded") == 1).alias("downloaded_rows"),
        F.sum("follower_count").alias("follower_sum"),
        try_divide(F.sum("follower_count"), count("follower_count")).alias(
            "follower_mean"
        ),
    )
    return totals_df.select("grouped_by", *totals_df.drop("grouped_by").columns)


def get_most_followed_pins(pins_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top pins per category, ranking each pin once by its highest follower count."""
    non_null_df = pins_df.dropna(subset=["unique_id", "follower_count"])
    columns = ("unique_id", "follower_count", "title")
    deduplicated_df = max_row_per_key(
        non_null_df.select("category", *columns), ["category", "unique_id"]
    )
    top_pins_df = top_n_per_group(
        deduplicated_df, ["category"], [desc("follower_count"), "unique_id"], top_n
    )
    return top_pins_df.select("category", "place", *columns)


def compute_follower_percentiles(pins_df: DataFrame) -> DataFrame:
    """Compute exact follower count percentiles per category."""
    percentiles = {
        "min_followers": 0,
        "p25": 25,
        "p50": 50,
        "p75": 75,
        "p99": 99,
        "max_followers": 100,
    }
    counts_df = pins_df.groupBy("category", "follower_count").count()
    percentiles_df = exact_percentiles(
        counts_df, "category", "follower_count", percentiles
    )
    return percentiles_df.withColumnsRenamed(
        {"known": "known_rows", "unknown": "unknown_rows"}
    )


def summarize_downloads_by_host(pins_df: DataFrame) -> DataFrame:
    """Return each image host's download failure rate and number of images never fetched."""
    images_df = pins_df.groupBy("image_src").agg(
        count("*").alias("rows"),
        count_if(col("downloaded") == 1).alias("fetched"),
        count_if(col("downloaded") == 0).alias("failed"),
    )
    fetched_count = F.sum("fetched")
    failed_count = F.sum("failed")
    return images_df.groupBy(url_host(col("image_src")).alias("host")).agg(
        F.sum("rows").alias("row_count"),
        fetched_count.alias("fetched_rows"),
        failed_count.alias("failed_rows"),
        try_divide(failed_count, fetched_count + failed_count).alias("failure_rate"),
        count("image_src").alias("pictures"),
        count_if(isnotnull("image_src") & (col("fetched") == 0)).alias(
            "pending_pictures"
        ),
    )


def search_by_keywords(pins_df: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Find pins with a row whose combined title and description contain every keyword as a word."""
    search_terms = sorted({keyword.lower() for keyword in keywords})
    if not search_terms:
        raise ValueError("a search needs at least one keyword")
    text = concat_ws(" ", "title", "description")
    candidates_df = pins_df.filter(isnotnull("unique_id"))
    # Prefilter by substring to drop most rows before tokenizing.
    for keyword in filter(str.isascii, search_terms):
        candidates_df = candidates_df.filter(lower(text).contains(keyword))
    hits_df = with_computed_column(
        candidates_df,
        "hits",
        F.filter(words(text), lambda word: word.isin(search_terms)),
    )
    matched_df = hits_df.filter(size(array_distinct("hits")) == len(search_terms))
    return matched_df.groupBy("unique_id").agg(
        count("*").alias("matching_rows"),
        F.max(size("hits")).cast("bigint").alias("best_hits"),
    )
