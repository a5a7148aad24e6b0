"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage but the last preserves its input
columns, regardless of their names. Each row is treated as a document even if its id is null or
duplicated, text is never truncated, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, inline, length, size, struct, when

from corkboard.llm.decontamination import find_contamination
from corkboard.llm.jaccard import cluster_near_duplicates
from corkboard.llm.packing import pack_documents
from corkboard.llm.privacy import sanitise
from corkboard.llm.quality import apply_quality_rules, learn_quality_rules
from corkboard.llm.queries import read_table
from corkboard.llm.workspace import Workspace, keep


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the full row in ``given`` to avoid name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("given"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base check or learned rules, including all null or empty texts."""
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return (
        apply_quality_rules(_wrap_original_row(docs), rules)
        .filter("kept")
        .select("given.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster, and all texts with no words."""
    clustered_df = cluster_near_duplicates(
        _wrap_original_row(docs), width=5, threshold=0.8
    )
    return clustered_df.filter("NOT is_duplicate").select("given.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    flagged_df = find_contamination(
        _wrap_original_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("given.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and sensitive terms, and update ``n_chars``. Other rows are unchanged.

    Every term that occurs with an identifier is scored, so words unique to that text are masked too.
    """
    sanitised_text = col("sanitised_text")
    masked_row = col("given").withField("text", sanitised_text)
    if "n_chars" in docs.columns:
        masked_row = masked_row.withField(
            "n_chars", length(sanitised_text).cast(docs.schema["n_chars"].dataType)
        )
    output_row = when(size("spans") > 0, masked_row).otherwise(col("given"))
    return sanitise(_wrap_original_row(docs)).select(inline(array(output_row)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a 1,024-token sequence.

    A null or empty text produces a piece containing only the end-of-document token.
    """
    return pack_documents(docs, capacity=1024, end_id=2).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for name, stage in cleaning_stages:
            docs, previous_docs = workspace.save(stage(spark, docs, sf_dir), name), docs
            workspace.discard(previous_docs)
        return keep(last_stage(spark, docs, sf_dir), last_name)
