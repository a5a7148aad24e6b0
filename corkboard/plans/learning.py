"""ML models trained on the serving table. Each logs its metrics on a holdout set."""

from pyspark.sql import DataFrame, SparkSession

from corkboard.models.categories import impute_categories
from corkboard.models.regressions import impute_followers, predict_download_failures
from corkboard.models.themes import find_themes
from corkboard.sources.snapshot import Snapshot


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pin's category from its text and tags, and impute null categories."""
    return impute_categories(Snapshot(spark, data_dir).serving()).predictions


def follower_count_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pin's log-scale follower count from its other fields."""
    return impute_followers(Snapshot(spark, data_dir).serving()).predictions


def download_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each pin's image download fails, for planning retries."""
    return predict_download_failures(Snapshot(spark, data_dir).serving()).predictions


def pin_theme_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each category's pins into themes, labelled with their top terms and tags."""
    return find_themes(Snapshot(spark, data_dir).serving())
