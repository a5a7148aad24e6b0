"""Reconciliation reports across the pipeline's data stores.

Stores are compared with a union and aggregation rather than a join. Duplicates of a hot key are then
pre-aggregated before the shuffle instead of fanning out, and nulls need no special handling.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_and,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from corkboard.functions.text import blank_to_null, fingerprint
from corkboard.operators.decoding import decode_documents, decode_messages
from corkboard.operators.joins import find_hot_keys
from corkboard.schema import ATTRIBUTE_COLUMNS, SERVING_COLUMNS
from corkboard.scratch import materialize

_FINGERPRINT_BYTES = 32


def count_by_side(partition_by: str | None = None, /, **sides: DataFrame) -> DataFrame:
    """Return each distinct row across ``sides``, with one occurrence count column per side.

    The result can be grouped by the ``partition_by`` column without another shuffle. All rows that
    share a value of that column go to one task, so it must not contain hot keys.
    """
    columns = next(iter(sides.values())).columns
    tagged_dfs = [
        df.select(*columns, lit(name).alias("_side")) for name, df in sides.items()
    ]
    count_exprs = [count_if(col("_side") == name).alias(name) for name in sides]
    union_df = reduce(DataFrame.unionByName, tagged_dfs)
    if partition_by:
        union_df = union_df.repartition(partition_by)
    return union_df.groupBy(*columns).agg(*count_exprs)


def summarize_store(pins_df: DataFrame, store_name: str) -> DataFrame:
    """Return row, distinct pin and follower totals per category, labeled with the store name."""
    summary_df = pins_df.groupBy("category").agg(
        count("*").alias("row_count"),
        count_distinct("unique_id").alias("pin_count"),
        F.sum("follower_count").alias("follower_sum"),
    )
    return summary_df.select(lit(store_name).alias("store"), "*")


def count_copies_per_store(serving_df: DataFrame, appended_df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in the batch and streaming tables."""
    return count_by_side(
        batch_copies=serving_df.select(*SERVING_COLUMNS), stream_copies=appended_df
    )


def compare_stores(serving_df: DataFrame, appended_df: DataFrame) -> DataFrame:
    """Count matched and unmatched rows per category between the batch and streaming tables."""
    columns = ("category", fingerprint(SERVING_COLUMNS).alias("fingerprint"))
    counts_df = count_by_side(
        serving=serving_df.select(*columns), appended=appended_df.select(*columns)
    )
    serving_count = col("serving")
    appended_count = col("appended")
    return counts_df.groupBy("category").agg(
        F.sum(serving_count).alias("serving_rows"),
        F.sum(appended_count).alias("appended_rows"),
        F.sum(least(serving_count, appended_count)).alias("matched_rows"),
        count_if(appended_count == 0).alias("only_serving"),
        count_if(serving_count == 0).alias("only_appended"),
        bool_and(serving_count == appended_count).alias("in_step"),
    )


def _comparison_key(name: str) -> Column:
    """Return a field's text as bytes if shorter than its fingerprint, otherwise the fingerprint."""
    value = col(name).cast("string").cast("binary")
    is_short = length(value) < _FINGERPRINT_BYTES
    return (
        when(value.isNull() | is_short, value)
        .otherwise(fingerprint([name]))
        .alias(name)
    )


def _diff_by_pin(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each pin's old and new row counts, whether its rows differ, and the changed ``fields``."""
    # array_except uses hashing for string arrays, but pairwise comparison for binary arrays.
    row_struct = struct(
        *(col(name).cast("string").alias(name) for name in ATTRIBUTE_COLUMNS)
    )
    counts_df = count_by_side("unique_id", old=old_df, new=new_df)
    pins_df = counts_df.groupBy("unique_id").agg(
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        bool_or(least("old", "new") == 0).alias("differs"),
        collect_list(when(col("old") > 0, row_struct)).alias("before"),
        collect_list(when(col("new") > 0, row_struct)).alias("after"),
    )

    def get_name_if_changed(name: str) -> Column:
        before = col("before")[name]
        after = col("after")[name]
        unmatched_count = size(array_except(before, after)) + size(
            array_except(after, before)
        )
        return when(unmatched_count > 0, name)

    changed_fields = concat_ws(
        ",", *map(get_name_if_changed, sorted(ATTRIBUTE_COLUMNS))
    )
    return pins_df.withColumn("fields", changed_fields).drop("before", "after")


def _diff_by_value(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute a skew-tolerant equivalent of ``_diff_by_pin`` by shuffling each value separately.

    The fingerprint of the whole row is compared as an additional field.
    """
    exploded = posexplode(
        array(*ATTRIBUTE_COLUMNS, fingerprint(ATTRIBUTE_COLUMNS))
    ).alias("field_no", "value")
    field_name = get(lit(list(ATTRIBUTE_COLUMNS)), col("field_no"))
    is_row_fingerprint = field_name.isNull()
    is_unmatched = least("old", "new") == 0
    return (
        count_by_side(
            old=old_df.select("unique_id", exploded),
            new=new_df.select("unique_id", exploded),
        )
        .filter(is_row_fingerprint | is_unmatched)
        .groupBy("unique_id")
        .agg(
            F.sum(when(is_row_fingerprint, col("old"))).alias("old_rows"),
            F.sum(when(is_row_fingerprint, col("new"))).alias("new_rows"),
            bool_or(is_unmatched).alias("differs"),
            array_join(sort_array(collect_set(field_name)), ",").alias("fields"),
        )
    )


def compute_reload_diff(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each pin's change type and changed fields if ``new_df`` were to replace ``old_df``.

    A pin is unchanged if both sides have the same set of rows for it. A field has changed if its
    sets of values differ. Rows are shuffled once, by pin. Hot keys that are too large for one task
    are partitioned by value instead; ``new_df`` is materialized so detecting them doesn't recompute it.
    """
    old_df, new_df = (
        df.filter(isnotnull("unique_id")).select(
            "unique_id", *map(_comparison_key, ATTRIBUTE_COLUMNS)
        )
        for df in (old_df, new_df)
    )
    new_df = materialize(new_df, "reloaded")
    # A task holds all of a pin's values at once, so detect hot keys by value count, not row count.
    values_df = old_df.unionByName(new_df).select(
        "unique_id", explode(lit(list(ATTRIBUTE_COLUMNS)))
    )
    hot_key_hashes = find_hot_keys(values_df, ["unique_id"])
    if hot_key_hashes:
        is_hot = xxhash64("unique_id").isin(hot_key_hashes)
        non_skewed_diff_df = _diff_by_pin(
            old_df.filter(~is_hot), new_df.filter(~is_hot)
        )
        diff_df = non_skewed_diff_df.unionByName(
            _diff_by_value(old_df.filter(is_hot), new_df.filter(is_hot))
        )
    else:
        diff_df = _diff_by_pin(old_df, new_df)
    change_kind = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .when(col("differs"), "changed")
        .otherwise("unchanged")
    )
    return diff_df.select(
        "unique_id",
        change_kind.alias("change_kind"),
        "old_rows",
        "new_rows",
        when(change_kind == "changed", col("fields")).alias("changed_fields"),
    )


def _topic_ids(messages_df: DataFrame) -> DataFrame:
    return decode_messages(messages_df, ["unique_id"]).select("unique_id")


def find_archive_gaps(messages_df: DataFrame, documents_df: DataFrame) -> DataFrame:
    """Find pins whose record counts differ between the topic and the archive."""
    counts_df = count_by_side(
        topic_records=_topic_ids(messages_df),
        archive_records=decode_documents(documents_df, ["unique_id"]),
    )
    topic_count = col("topic_records")
    archive_count = col("archive_records")
    status = (
        when(archive_count == 0, "not_archived")
        .when(topic_count == 0, "archive_only")
        .when(archive_count < topic_count, "partly_archived")
        .otherwise("extra_copies")
    )
    mismatched_df = counts_df.filter(
        (col("unique_id") != "") & (topic_count != archive_count)
    )
    return mismatched_df.withColumn("status", status)


def compute_delivery_funnel(
    source_df: DataFrame,
    messages_df: DataFrame,
    documents_df: DataFrame,
    serving_df: DataFrame,
    appended_df: DataFrame,
) -> DataFrame:
    """Count the source pins per category that have reached each downstream store."""
    stages = {
        "on_topic": _topic_ids(messages_df),
        "archived": decode_documents(documents_df, ["unique_id"]),
        "served": serving_df,
        "appended": appended_df,
    }
    category = blank_to_null(col("category")).alias("category")
    pins_df = (
        source_df.filter(col("unique_id") != "")
        .select(category, "unique_id")
        .distinct()
    )
    stage_counts_df = pins_df.join(count_by_side(**stages), "unique_id", "left")
    return stage_counts_df.groupBy("category").agg(
        count("*").alias("source_pins"),
        *(count_if(col(stage) > 0).alias(stage) for stage in stages),
        count_if(isnull("on_topic")).alias("nowhere"),
    )
