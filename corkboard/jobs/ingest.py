"""Publish pins to the topic. Records are never cleaned or silently dropped here.

Rerunning a job with the same ``label`` is idempotent for stores that track labels.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when

from corkboard.functions.json_text import to_ascii_json
from corkboard.operators.selection import NumberedRows, number_rows
from corkboard.operators.validation import validate_bodies, validate_rows, is_accepted
from corkboard.schema import FIELDS
from corkboard.scratch import cached
from corkboard.sources.tables import Table
from corkboard.sources.topics import Topic

_LEADING_SORT_COLUMNS = ("index", "unique_id")
SOURCE_ORDER = (
    *_LEADING_SORT_COLUMNS,
    *(name for name in FIELDS if name not in _LEADING_SORT_COLUMNS),
)


def number_source_rows(source: DataFrame) -> NumberedRows:
    """Number the source rows in a deterministic order, which a table without a key lacks."""
    return number_rows(source, SOURCE_ORDER)


def _publish_and_quarantine(
    validated: DataFrame,
    topic: Topic,
    quarantine: Table,
    label: str | None,
    keep: Sequence[str] = (),
) -> None:
    """Publish accepted rows and quarantine rejected ones, reading the input only once."""
    reject_record = struct(*validated.drop("record").columns)
    routed = validated.select(
        when(is_accepted(), to_ascii_json(col("record")).cast("binary")).alias(
            "msg_value"
        ),
        *keep,
        when(~is_accepted(), reject_record).alias("reject"),
    )
    with cached(routed):
        quarantine.append(routed.filter(isnotnull("reject")).select("reject.*"), label)
        topic.publish(routed.filter(isnotnull("msg_value")).drop("reject"), label)


def ingest_rows(
    source: DataFrame, topic: Topic, quarantine: Table, label: str | None = None
) -> None:
    """Publish each complete row of a source table; quarantine the others with their ``errors``."""
    _publish_and_quarantine(validate_rows(source), topic, quarantine, label)


def ingest_sample(
    source: DataFrame,
    topic: Topic,
    quarantine: Table,
    sample_size: int | None = None,
    seed: int = 100,
) -> None:
    """Publish rows sampled with replacement to load test the pipeline with realistic duplicates."""
    ingest_rows(
        number_source_rows(source).sample(sample_size, seed).select(*FIELDS),
        topic,
        quarantine,
    )


def ingest_requests(
    requests: DataFrame, topic: Topic, quarantine: Table, label: str | None = None
) -> None:
    """Publish each valid request with its ``request_id``; quarantine invalid requests in full."""
    _publish_and_quarantine(
        validate_bodies(requests), topic, quarantine, label, keep=["request_id"]
    )
