"""Stateful deduplication across micro-batches."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from corkboard.functions.text import fingerprint
from corkboard.functions.times import to_interval_string


def _dedupe_locally(stream: DataFrame, key_cols: list[str]) -> DataFrame:
    """Add a ``_fingerprint`` column and drop duplicates within each Arrow batch.

    Unlike a batch ``distinct``, the stateful operator does no partial aggregation before its
    shuffle, so all duplicates of a hot key would go to one task. Keeping one per Arrow batch limits
    that skew. Only the fingerprints are sent to Python.
    """

    @arrow_udf("boolean")
    def is_first(values: pa.Array) -> pa.Array:
        return pc.equal(
            pc.rank(values, tiebreaker="first"), pc.rank(values, tiebreaker="min")
        )

    keyed_df = stream.withColumn("_fingerprint", fingerprint(key_cols))
    return keyed_df.filter(is_first.asNondeterministic()("_fingerprint"))


def dedupe_unbounded(stream: DataFrame) -> DataFrame:
    """Drop duplicates however late they arrive. State holds a 32-byte key per distinct row."""
    return (
        _dedupe_locally(stream, stream.columns)
        .dropDuplicates(["_fingerprint"])
        .drop("_fingerprint")
    )


def dedupe_within_watermark(
    stream: DataFrame, event_time_col: str, watermark_delay: timedelta
) -> DataFrame:
    """Drop duplicates within ``watermark_delay`` of the first occurrence, evicting older state.

    Rows are compared on all columns except ``event_time_col``. Spark drops rows whose event time is
    more than ``watermark_delay`` behind that of an earlier batch, so the delay must cover the
    stream's maximum lateness.
    """
    key_cols = [name for name in stream.columns if name != event_time_col]
    watermarked_df = _dedupe_locally(stream, key_cols).withWatermark(
        event_time_col, to_interval_string(watermark_delay)
    )
    return watermarked_df.dropDuplicatesWithinWatermark(["_fingerprint"]).drop(
        "_fingerprint"
    )
