"""Cleaning rules shared by the batch and streaming pipelines.

The order of the steps affects the result:

1. Replace placeholder values with null.
2. Remove boilerplate and expand abbreviated counts.
3. Cast numeric fields to 32-bit integers, or null if invalid.
4. Deduplicate rows.
5. Replace empty strings with null.

As a result, ``7k`` and ``7000`` deduplicate to one row, whereas an empty title and a missing title
leave two rows that end up identical. Use :func:`clean_corrected` for tables that don't need to
match earlier loads. No step drops invalid rows.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from corkboard.functions.numbers import expand_suffix, parse_abbreviated_count, to_int
from corkboard.functions.text import blank_to_null, remove_phrase


@dataclass(frozen=True)
class CleaningRules:
    """Per-field configuration for standardization (steps 1 to 3)."""

    placeholders: Mapping[str, str]
    boilerplate: Mapping[str, str]
    abbreviated: tuple[str, ...]
    integers: tuple[str, ...]

    def standardized(self, field: str, raw: Column | None = None) -> Column:
        """Apply steps 1 to 3 to a field. ``raw`` defaults to the column named ``field``."""
        value = col(field) if raw is None else raw
        if field in self.placeholders:
            value = when(value != self.placeholders[field], value)
        if field in self.boilerplate:
            value = remove_phrase(value, self.boilerplate[field])
        if field in self.abbreviated:
            value = expand_suffix(value)
        if field in self.integers:
            value = to_int(value.cast("string"))
        return value

    def cleaned(self, field: str, raw: Column | None = None) -> Column:
        """Standardize a field and replace empty strings with null."""
        value = self.standardized(field, raw)
        return value if field in self.integers else blank_to_null(value)


PIN_CLEANING_RULES = CleaningRules(
    # Placeholders that the collector writes when it can't retrieve a field's value.
    placeholders={
        "title": "No Title Data Available",
        "description": "No description available Story format",
        "follower_count": "User Info Error",
        "tag_list": "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e",
        "image_src": "Image src error",
    },
    boilerplate={"save_location": "Local save in "},
    abbreviated=("follower_count",),
    integers=("index", "follower_count", "downloaded"),
)


def standardize(
    records: DataFrame, rules: CleaningRules = PIN_CLEANING_RULES
) -> DataFrame:
    """Apply steps 1 to 3. Columns without a rule pass through unchanged."""
    return records.select(
        *(rules.standardized(name).alias(name) for name in records.columns)
    )


def blanks_to_nulls(records: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column (step 5)."""
    string_cols = [name for name, dtype in records.dtypes if dtype == "string"]
    return records.withColumns({name: blank_to_null(col(name)) for name in string_cols})


def clean(
    records: DataFrame,
    rules: CleaningRules = PIN_CLEANING_RULES,
    dedupe: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply all five cleaning steps.

    Deduplication compares every column, so drop offsets and timestamps first. Streaming callers
    pass their own stateful ``dedupe``.
    """
    standardized = standardize(records, rules)
    return blanks_to_nulls(dedupe(standardized) if dedupe else standardized.distinct())


def clean_without_dedup(
    records: DataFrame, rules: CleaningRules = PIN_CLEANING_RULES
) -> DataFrame:
    """Apply every step except deduplication, returning one cleaned row per record."""
    return blanks_to_nulls(standardize(records, rules))


def clean_corrected(
    records: DataFrame, rules: CleaningRules = PIN_CLEANING_RULES
) -> DataFrame:
    """Clean without the legacy quirks: ``1.5k`` parses as 1500, not 1, and no duplicates remain."""

    def standardize_field(name: str) -> Column:
        return (
            parse_abbreviated_count(col(name))
            if name in rules.abbreviated
            else rules.standardized(name)
        )

    standardized = records.select(
        *(standardize_field(name).alias(name) for name in records.columns)
    )
    return blanks_to_nulls(standardized).distinct()
