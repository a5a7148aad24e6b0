"""Graph queries over tag co-occurrence and pins that share images."""

from pyspark.sql import DataFrame, SparkSession

from corkboard.reports import networks
from corkboard.sources.snapshot import Snapshot


def top_tags_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent tags per category in the serving table."""
    return networks.get_top_tags(Snapshot(spark, data_dir).serving())


def tag_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for tag pairs that co-occur on at least three pins."""
    return networks.compute_tag_affinities(Snapshot(spark, data_dir).serving())


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four tags."""
    return networks.find_frequent_tag_sets(Snapshot(spark, data_dir).serving())


def tag_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's PageRank in the tag co-occurrence graph."""
    return networks.compute_tag_pagerank(Snapshot(spark, data_dir).serving())


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tag to a community in the co-occurrence graph, for use as a sub-category."""
    return networks.detect_tag_communities(Snapshot(spark, data_dir).serving())


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group source pins into connected components linked by shared images."""
    return networks.cluster_by_shared_image(Snapshot(spark, data_dir).source())
