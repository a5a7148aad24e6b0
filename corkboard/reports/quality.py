"""Data quality reports: profiling, consistency checks and the impact of cleaning rules."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from corkboard.functions.numbers import parse_abbreviated_count
from corkboard.functions.text import blank_to_null, fingerprint, normalize_text
from corkboard.operators.cleaning import (
    PIN_CLEANING_RULES,
    CleaningRules,
    blanks_to_nulls,
    standardize,
)
from corkboard.operators.joins import salted_join
from corkboard.operators.ranking import most_frequent_value
from corkboard.operators.validation import validate_bodies
from corkboard.schema import ATTRIBUTE_COLUMNS, FIELDS
from corkboard.scratch import materialize

OUTCOMES = ("already_null", "placeholder", "blank", "bad_number", "kept")

# A pin's expected save location is this prefix followed by its category.
IMAGE_FOLDER = "/data/"


def _unpivot(
    df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``fields`` into ``field_name`` and a string ``value``, with ``keep`` as ID columns."""
    string_df = df.select(*keep, *(col(name).cast("string") for name in fields))
    return string_df.unpivot(list(keep), list(fields), "field_name", "value")


def _with_zero_counts(
    counts_df: DataFrame, column: str, names: Sequence[str]
) -> DataFrame:
    """Append a row with a ``count`` of 0 for each name, so empty input still produces a report."""
    single_row_df = counts_df.sparkSession.range(0, 1, 1, 1)
    zeros_df = single_row_df.select(
        explode(lit(list(names))).alias(column), lit(0).alias("count")
    )
    return counts_df.unionByName(zeros_df, allowMissingColumns=True)


def _count_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))


def get_validation_errors(requests_df: DataFrame) -> DataFrame:
    """Return the fields that failed validation in each rejected request, with the reasons."""
    return validate_bodies(requests_df).select("request_id", inline("errors"))


def compute_rule_impact(
    raw_df: DataFrame, rules: CleaningRules = PIN_CLEANING_RULES
) -> DataFrame:
    """Count the values per field that are already null, nulled by each cleaning rule, or kept."""

    def classify_outcome(name: str) -> Column:
        value = col(name)
        null_reason = (
            when(value != "", "bad_number") if name in rules.integers else lit(None)
        )
        return (
            when(value.isNull(), "already_null")
            .when(rules.cleaned(name).isNotNull(), "kept")
            .when(value == rules.placeholders.get(name), "placeholder")
            .otherwise(coalesce(null_reason, lit("blank")))
        )

    string_df = raw_df.select(*(col(name).cast("string") for name in raw_df.columns))
    outcomes_df = string_df.select(
        *(classify_outcome(name).alias(name) for name in raw_df.columns)
    )
    counts_df = (
        _unpivot(outcomes_df, raw_df.columns).groupBy("field_name", "value").count()
    )
    return (
        _with_zero_counts(counts_df, "field_name", raw_df.columns)
        .groupBy("field_name")
        .agg(*(_count_where(col("value") == name).alias(name) for name in OUTCOMES))
    )


def count_dedupe_stages(records_df: DataFrame) -> DataFrame:
    """Count distinct rows per category before cleaning, after deduplication and after cleaning."""
    raw_counts_df = records_df.groupBy(*FIELDS).count()
    standardized_df = standardize(raw_counts_df).withColumn(
        "standard", fingerprint(FIELDS)
    )
    cleaned_df = blanks_to_nulls(standardized_df).withColumn(
        "clean", fingerprint(FIELDS)
    )
    return cleaned_df.groupBy("category").agg(
        F.sum("count").alias("record_count"),
        F.count("*").alias("distinct_raw"),
        count_distinct("standard").alias("after_dedupe"),
        count_distinct("clean").alias("distinct_clean"),
    )


def audit_follower_counts(raw_df: DataFrame) -> DataFrame:
    """Compare the cleaned and intended values of each distinct raw follower count."""
    raw_text = col("raw_text")
    non_null_df = raw_df.select(col("follower_count").alias("raw_text")).filter(
        raw_text.isNotNull()
    )
    parsed_df = non_null_df.groupBy("raw_text").agg(
        F.count("*").alias("row_count"),
        PIN_CLEANING_RULES.cleaned("follower_count", raw_text).alias("stored_value"),
        parse_abbreviated_count(raw_text).alias("meant_value"),
    )
    return parsed_df.withColumn(
        "agrees", col("stored_value").eqNullSafe(col("meant_value"))
    )


def find_missed_placeholders(
    raw_df: DataFrame, rules: CleaningRules = PIN_CLEANING_RULES
) -> DataFrame:
    """Find placeholders that cleaning misses due to case, padding, a period or the wrong field."""
    fields = lit(list(rules.placeholders))
    placeholders = list(rules.placeholders.values())
    expected_placeholder = try_element_at(
        map_from_arrays(fields, lit(placeholders)), col("field_name")
    )
    field_by_placeholder = map_from_arrays(
        array(*(normalize_text(lit(text)) for text in placeholders)), fields
    )

    value = col("value")
    string_columns = [name for name, dtype in raw_df.dtypes if dtype == "string"]
    # Filter by length first to skip case conversion for nearly all values.
    lengths = [len(text.strip(" .")) for text in placeholders]
    candidates_df = _unpivot(raw_df, string_columns).filter(
        length(btrim(value, lit(" ."))).isin(lengths)
    )
    missed_df = candidates_df.filter(~value.eqNullSafe(expected_placeholder)).select(
        "field_name",
        value.alias("raw_value"),
        try_element_at(field_by_placeholder, normalize_text(value)).alias(
            "placeholder_of"
        ),
    )
    return (
        missed_df.dropna()
        .groupBy(*missed_df.columns)
        .agg(F.count("*").alias("row_count"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's exact null and distinct counts, length range and most frequent value."""
    value, count = col("value"), col("count")
    counts_df = _unpivot(df, df.columns).groupBy("field_name", "value").count()
    return (
        _with_zero_counts(counts_df, "field_name", df.columns)
        .groupBy("field_name")
        .agg(
            F.sum(count).alias("row_count"),
            _count_where(value.isNull()).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
            most_frequent_value(value, count).alias("top_value"),
            F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
        )
    )


def check_candidate_keys(
    df: DataFrame, candidate_keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Count the distinct rows that an upsert on each candidate primary key would overwrite."""
    key_exprs = {
        ",".join(columns): when(
            reduce(and_, map(isnotnull, columns)), fingerprint(columns)
        )
        for columns in candidate_keys
    }
    hashed_df = df.select(
        fingerprint(df.columns).alias("row"),
        *(key.alias(name) for name, key in key_exprs.items()),
    )
    keys_df = hashed_df.distinct().unpivot([], list(key_exprs), "candidate", "key")
    group_size = when(isnotnull("key"), col("count")).otherwise(0)
    return (
        _with_zero_counts(
            keys_df.groupBy("candidate", "key").count(), "candidate", list(key_exprs)
        )
        .groupBy("candidate")
        .agg(
            _count_where(isnull("key")).alias("null_key_rows"),
            F.count("key").alias("key_count"),
            count_if(group_size > 1).alias("conflicting_keys"),
            (F.sum(group_size) - F.count("key")).alias("rows_lost"),
            F.max(group_size).alias("largest_group"),
        )
    )


def find_field_conflicts(pins_df: DataFrame) -> DataFrame:
    """Find fields with conflicting values for the same pin, along with the most frequent value.

    Most pins are only resent as exact duplicates, so only pins with multiple variants are unpivoted.
    """
    value, count = col("value"), col("count")
    variants_df = materialize(pins_df.groupBy(*FIELDS).count(), "variants")
    conflicting_ids_df = (
        variants_df.groupBy("unique_id").count().filter(count > 1).drop("count")
    )
    conflicts_df = salted_join(
        variants_df, conflicting_ids_df, ["unique_id"], "left_semi"
    )
    unpivoted_df = _unpivot(
        conflicts_df, ATTRIBUTE_COLUMNS, keep=["unique_id", "count"]
    ).filter(value.isNotNull())
    counts_df = unpivoted_df.groupBy("unique_id", "field_name", "value").agg(
        F.sum(count).alias("count")
    )
    field_stats_df = counts_df.groupBy("unique_id", "field_name").agg(
        F.count("*").alias("distinct_values"),
        F.sum(count).alias("value_records"),
        most_frequent_value(value, count).alias("top_value"),
        F.max(count).alias("top_records"),
    )
    return field_stats_df.filter(col("distinct_values") > 1)


def check_consistency(pins_df: DataFrame) -> DataFrame:
    """Count the cleaned rows per category that have a missing ID or inconsistent values."""
    downloaded = col("downloaded")
    has_image_url = col("image_src").startswith("http").eqNullSafe(True)
    failure_conditions = {
        "missing_id": blank_to_null(col("unique_id")).isNull(),
        "bad_flag": downloaded.isNull() | ~downloaded.isin(0, 1),
        "no_picture": (downloaded == 1) & ~has_image_url,
        "negative_followers": col("follower_count") < 0,
        "wrong_folder": col("save_location") != concat(lit(IMAGE_FOLDER), "category"),
    }
    return pins_df.groupBy("category").agg(
        F.count("*").alias("row_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
        count_if(reduce(or_, failure_conditions.values())).alias("failing_rows"),
    )
