"""Shared helpers for preparing training data and reporting evaluation metrics."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    col,
    concat,
    ifnull,
    isnotnull,
    lit,
    md5,
    substring,
    transform,
)

from corkboard.functions.text import parse_tags, words
from corkboard.operators.ranking import max_row_per_key
from corkboard.schema import SERVING_COLUMNS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    """Predictions for all pins, with evaluation metrics on the held-out set."""

    predictions: DataFrame
    metrics: Mapping[str, float | None]


def report_model_result(
    model_name: str, predictions: DataFrame, metrics: DataFrame
) -> ModelResult:
    """Log a model's single row of ``metrics`` and return them with its predictions."""
    metric_values = metrics.first().asDict()
    log.info("%s on held-out pins: %s", model_name, metric_values)
    return ModelResult(predictions, metric_values)


def deduplicate_and_split_pins(pins: DataFrame) -> DataFrame:
    """Deduplicate pins, keeping the maximum row per id, and flag about 3/16 as ``held_out``.

    The train/test split depends only on the id, so assignments are stable as the table changes.
    """
    pins_with_id = pins.filter(isnotnull("unique_id")).select(*SERVING_COLUMNS)
    held_out = substring(md5("unique_id"), 1, 1).isin("0", "1", "2")
    return max_row_per_key(pins_with_id, ["unique_id"]).withColumn("held_out", held_out)


def terms() -> Column:
    """Return a pin's distinct words and ``#``-prefixed tags, or an empty array if it has none."""
    tags = parse_tags(ifnull("tag_list", lit("")))
    prefixed_tags = transform(tags, lambda tag: concat(lit("#"), tag))
    return array_union(words(col("title"), col("description")), prefixed_tags)
