"""Helpers that evaluate expensive columns, such as parsed JSON, only once.

Spark pushes a filter below a projection by inlining the projection's expressions, so a filter that
references a parsed column five times would parse five more times. These columns are produced by a
generator, which acts as a barrier to predicate pushdown.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exists, explode, isnull, when
from pyspark.sql.types import MapType, StructType

from corkboard.functions.json_text import parse_records, extract_parsed_records


def with_computed_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream operations."""
    return df.select("*", explode(array(value)).alias(name))


def with_parsed_records(
    df: DataFrame,
    name: str,
    text: Column,
    record_type: StructType | MapType,
    nulls: bool = True,
) -> DataFrame:
    """Add an array of records parsed from a JSON object or array, or null for any other text.

    If ``nulls`` is false, an array containing a null element also yields null.
    """
    records = extract_parsed_records(col(name))
    if not nulls:
        records = when(~exists(records, isnull), records)
    return with_computed_column(df, name, parse_records(text, record_type)).withColumn(
        name, records
    )
