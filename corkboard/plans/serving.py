"""Analytical queries that reference the serving table by name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from corkboard.jobs.loading import show
from corkboard.operators.selection import preview
from corkboard.reports import serving
from corkboard.sources.snapshot import Snapshot, with_export_names
from corkboard.sources.tables import query_table

SERVING_TABLE = "pin_serving"


def _query_serving_table(
    spark: SparkSession, data_dir: str, sql: str | None = None
) -> DataFrame:
    return query_table(
        with_export_names(Snapshot(spark, data_dir).serving()), SERVING_TABLE, sql
    )


def serving_table_query(
    spark: SparkSession, data_dir: str, sql: str = f"SELECT * FROM {SERVING_TABLE}"
) -> DataFrame:
    """Run a Spark SQL query on the serving table, selecting all rows and columns by default."""
    return _query_serving_table(spark, data_dir, sql)


def serving_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the table's schema and return its first 20 rows with long values truncated."""
    serving_df = _query_serving_table(spark, data_dir)
    show(serving_df, count=0)
    return preview(serving_df)


def category_media_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by category and media type, with subtotals for each and a grand total."""
    return serving.compute_media_totals(_query_serving_table(spark, data_dir))


def top_pins_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pins by follower count in each category."""
    return serving.get_most_followed_pins(_query_serving_table(spark, data_dir))


def follower_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact follower count percentiles for each category."""
    return serving.compute_follower_percentiles(_query_serving_table(spark, data_dir))


def image_host_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed and pending image downloads by host."""
    return serving.summarize_downloads_by_host(_query_serving_table(spark, data_dir))


def serving_keyword_search(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = ("easy", "handmade", "weekend"),
) -> DataFrame:
    """Return the pins that contain every keyword in their title or description."""
    return serving.search_by_keywords(_query_serving_table(spark, data_dir), keywords)
