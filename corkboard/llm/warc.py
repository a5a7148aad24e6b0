"""Write WARC archives with deduplicated payloads, and read them back with revisits resolved.

The functions operate on DataFrames of *captures*: ``page_id``, ``url``, ``fetched_at``,
``http_header`` and ``payload``. Only digests and other headers are shuffled to find duplicates.
"""

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from uuid import UUID, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    isnull,
    length,
    lit,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from corkboard import files
from corkboard.llm.corpus import Corpus, text_or_empty
from corkboard.llm.warc_format import (
    build_gzip_record,
    parse_records,
    split_http_response,
)
from corkboard.llm.workspace import SHUFFLE_CLEANUP_CONF, Workspace, keep
from corkboard.operators.joins import salted_join
from corkboard.session import default_settings

CAPTURE_COLUMNS = ("page_id", "url", "fetched_at", "http_header", "payload")
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
NO_URL = "about:blank"

_RECORDS_PER_BATCH = 256
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "fetched_at": pa.string(),
        "http_header": pa.binary(),
        "payload": pa.binary(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "stated_digest": pa.string(),
        "refers_to_id": pa.string(),
    }
)


def pages_to_captures(
    pages: DataFrame, fetched_at: datetime | None = None
) -> DataFrame:
    """Convert rows of ``page_id``, ``url`` and ``html`` to captures.

    ``fetched_at`` defaults to the current time. The payload is the full HTML encoded as UTF-8, or
    empty if ``html`` is null. Other columns are ignored.
    """
    timestamp = (
        (fetched_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary")
    header = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        length(payload),
    )
    columns = "page_id", "url", lit(timestamp), header.cast("binary"), payload
    return pages.select(*columns).toDF(*CAPTURE_COLUMNS)


def _first_page(*columns: str) -> Column:
    """Aggregate to a struct of the lowest ``page_id`` (nulls last) and its ``columns``.

    The ``columns`` also act as tiebreakers.
    """
    return F.min(struct(isnull("page_id").alias("unnamed"), "page_id", *columns))


def _find_revisits(workspace: Workspace, captures: Corpus, min_bytes: int) -> DataFrame:
    """Return each ``row`` with a duplicate payload, its ``digest`` and the ``original`` capture."""
    headers = captures.select("page_id", "url", "fetched_at", "payload")
    headers = headers.where(length("payload") >= min_bytes)
    headers = headers.withColumn("digest", sha2("payload", 256)).drop("payload")
    headers = workspace.save(headers, "headers")
    first_capture = _first_page("fetched_at", "url", "row")
    originals = headers.groupBy("digest").agg(
        first_capture.alias("original"), count("*").alias("n")
    )
    duplicates = workspace.look_up(
        headers, originals.where("n > 1"), ["digest"], at_most=captures.count
    )
    return duplicates.where("row != original.row").select("row", "digest", "original")


def _serialize_capture(capture: dict, run_id: UUID) -> bytes:
    def make_record_id(row_id: int) -> str:
        return f"<{uuid5(run_id, str(row_id)).urn}>"

    original = capture["original"]
    payload = capture["payload"] or b""
    block = capture["http_header"] + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(capture["number"]),
        "WARC-Date": capture["fetched_at"],
        "WARC-Target-URI": capture["url"] or NO_URL,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Payload-Digest": f"sha256:{capture['digest'] or hashlib.sha256(payload).hexdigest()}",
        "Content-Type": (
            "application/http;msgtype=response" if capture["http_header"] else None
        ),
        "Page-ID": capture["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(original["row"]),
            "WARC-Refers-To-Target-URI": original["url"] or NO_URL,
            "WARC-Refers-To-Date": original["fetched_at"],
        }
    return build_gzip_record(fields, block)


def write_archives(
    captures: DataFrame, path: str, min_bytes: int = 100, records_per_file: int = 5000
) -> None:
    """Write one record per capture, with new ids and digests, to ``*.warc.gz`` in a new directory.

    Among captures sharing a payload of at least ``min_bytes``, the one with the lowest ``page_id``
    becomes a response record and the rest become revisit records. Null ids sort last, and ties are
    broken by fetch time, then URL. Every row gets a record, including duplicates. A null payload is
    written as empty and a null URL as ``about:blank``. Empty input produces a directory with no
    records.
    """
    spark, run_id = captures.sparkSession, uuid4()
    filled_columns = {
        name: coalesce(name, lit(b"")) for name in ("http_header", "payload")
    }
    corpus = Corpus.of(
        captures.select(*CAPTURE_COLUMNS).withColumns(filled_columns), "page_id"
    )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _RECORDS_PER_BATCH):
                rows = batch.slice(start, _RECORDS_PER_BATCH).to_pylist()
                yield pa.record_batch(
                    {"value": [_serialize_capture(row, run_id)[:-1] for row in rows]}
                )

    with Workspace(spark) as workspace, default_settings(spark, SHUFFLE_CLEANUP_CONF):
        annotated = corpus.attach(
            workspace.save(_find_revisits(workspace, corpus, min_bytes), "revisits"),
            lambda revisit: {
                "number": col(corpus.key),
                "digest": revisit["digest"],
                "original": revisit["original"],
                "payload": when(revisit.isNull(), col("payload")),
            },
        )
        # The text writer preserves raw bytes, supports any file system and is safe on task retries.
        # Its line separator restores the trailing zero byte stripped from each compressed record.
        records = annotated.mapInArrow(serialize_batches, "value binary").select(
            col("value").cast("string")
        )
        writer = records.write.option("maxRecordsPerFile", records_per_file)
        writer.text(path, compression="none", lineSep="\0")
    for part_file in files.last_first(spark, f"{path}/part-*.txt"):
        file_system, source = files.resolve_hadoop_path(spark, part_file)
        _, target = files.resolve_hadoop_path(
            spark, f"{part_file.removesuffix('.txt')}.warc.gz"
        )
        if not file_system.rename(source, target):
            raise OSError(f"{part_file} could not be given its extension")


def _parse_archive(archive: bytes) -> Iterator[dict]:
    for fields, block in parse_records(archive):
        if (record_type := fields.get("warc-type")) in ("response", "revisit"):
            http_header, payload = split_http_response(block)
            yield {
                "page_id": int(fields["page-id"]) if "page-id" in fields else None,
                "url": fields.get("warc-target-uri"),
                "fetched_at": fields.get("warc-date"),
                "http_header": http_header,
                "payload": payload if record_type == "response" else None,
                "record_type": record_type,
                "record_id": fields.get("warc-record-id"),
                "stated_digest": fields.get("warc-payload-digest"),
                "refers_to_id": fields.get("warc-refers-to"),
            }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records from the plain or gzipped WARC files at ``path``.

    The result has the capture columns plus ``record_type``, ``record_id``, ``stated_digest`` and
    ``refers_to_id``. A revisit's payload is null. Each task reads one file at a time and fails if
    the file is corrupt. Files must be under 2 GB.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = []
        for archive in (archive for batch in batches for archive in batch["content"]):
            for record in _parse_archive(archive.as_py()):
                records.append(record)
                if len(records) == _RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records = []
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    archives = spark.read.format("binaryFile").load(path).select("content")
    return archives.mapInArrow(parse_batches, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame, *content_columns: str) -> DataFrame:
    """Populate each revisit's ``content_columns`` from a response with the same ``stated_digest``.

    ``refers_to`` is that response's ``page_id`` (the lowest if several match), and is null for
    response records. Unmatched revisits get nulls. ``records`` is scanned more than once.
    """
    is_revisit = col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    revisits = records.where(is_revisit)
    revisit_digests = revisits.select("stated_digest").distinct()
    responses_by_digest = responses.join(
        revisit_digests, "stated_digest", "left_semi"
    ).groupBy("stated_digest")
    originals = keep(
        responses_by_digest.agg(_first_page(*content_columns).alias("_original")),
        "originals",
    )
    original = col("_original")
    resolved = salted_join(revisits, originals, ["stated_digest"], "left").withColumns(
        {
            "refers_to": original["page_id"],
            **{name: original[name] for name in content_columns},
        }
    )
    responses = responses.withColumn("refers_to", lit(None).cast("long"))
    return responses.unionByName(resolved.drop("_original"))


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_bytes: int = 100
) -> None:
    """Rewrite the captures at ``source`` to a new directory with their payloads deduplicated.

    Raises ``ValueError`` before writing any output if a revisit has no response in ``source``.
    """
    records = read_archives(spark, source)
    with Workspace(spark) as workspace:
        captures = resolve_revisits(workspace.save(records, "records"), "payload")
        if unresolved_count := captures.where(col("payload").isNull()).count():
            raise ValueError(
                f"{unresolved_count} revisits in {source} have no response there"
            )
        write_archives(captures, target, min_bytes)
