"""Query registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from corkboard.plans import (
    archiving,
    estimates,
    ingest,
    learning,
    loading,
    monitoring,
    networks,
    quality,
    replays,
    serving,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    archiving,
    loading,
    streams,
    replays,
    quality,
    monitoring,
    serving,
    networks,
    estimates,
    learning,
)


def discover_queries() -> dict[str, Query]:
    """Return this package's public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
