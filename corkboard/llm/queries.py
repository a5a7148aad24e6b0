"""Queries that run each operator on a full table with production settings and summarise the result.

The queries read a directory containing the ``documents``, ``labels``, ``benchmark``, ``pages`` and
``conversations`` tables, each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from corkboard.llm import warc
from corkboard.llm.chat import rotate_perspectives, tokenize_examples
from corkboard.llm.corpus import text_or_empty, words
from corkboard.llm.decontamination import find_contamination
from corkboard.llm.jaccard import cluster_near_duplicates
from corkboard.llm.packing import pack_documents
from corkboard.llm.privacy import IDENTIFIERS, sanitise
from corkboard.llm.quality import (
    REPORTED_COUNTS,
    apply_quality_rules,
    learn_quality_rules,
)
from corkboard.llm.sharding import assign_shards
from corkboard.llm.substrings import remove_repeated_passages
from corkboard.llm.suffixes import remove_repeated_bytes
from corkboard.llm.workspace import keep
from corkboard.scratch import scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def _total_span_length(spans_col: str) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        spans_col, zero, lambda acc, span: acc + span["end"] - span["start"]
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and report each document's counts and filter result."""
    docs = read_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    evaluated_docs = apply_quality_rules(docs, rules)
    return evaluated_docs.select(
        "doc_id", *REPORTED_COUNTS, "base_failed", "kept", "rejected_by"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts by kind, and the spans of PII and disclosive terms."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = "kind", "start", "end"
        entries = transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        )
        return array_join(entries, ",")

    kinds = [recognizer.kind for recognizer in IDENTIFIERS]
    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans("term")).cast("long").alias("n_terms"),
    )


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of eight shards of roughly equal byte size."""
    docs = read_table(spark, data_dir, "documents")
    return assign_shards(
        docs.withColumn("text_crc32", crc32(text_or_empty())), shards=8
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and matched token count."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        col("leaks.item_id").alias("item_ids"),
        aggregate("leaks.matched_tokens", lit(0), lambda acc, x: acc + x).alias(
            "matched_tokens"
        ),
        array_contains("leaks.reparameterised", True).alias("reparameterised"),
    )


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files with duplicate payloads as revisits, and report the stored records."""
    path = scratch_path(spark, "archives")
    warc.write_archives(
        warc.pages_to_captures(read_table(spark, data_dir, "pages")), path
    )
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = warc.read_archives(spark, path).withColumns(payload_cols)
    headers = keep(
        records.select("page_id", "record_type", "stated_digest", *payload_cols),
        "headers",
    )
    resolved = warc.resolve_revisits(headers, *payload_cols)
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows and hash the remaining words."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        sha2(array_join(words(col("kept_text")), " "), 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    clusters = cluster_near_duplicates(docs, width=4, threshold=0.85)
    return clusters.select("doc_id", "n_shingles", "component_id")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining bytes."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), length=200
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        _total_span_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packing_report(chunks: DataFrame) -> DataFrame:
    """Report packed chunks with their token IDs replaced by a checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and report the position of each chunk."""
    docs = read_table(spark, data_dir, "documents")
    return packing_report(pack_documents(docs, capacity=1024, end_id=2))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render and tokenize each conversation from every participant's perspective, with loss masks."""
    return tokenize_examples(
        rotate_perspectives(read_table(spark, data_dir, "conversations"))
    )
