"""Shared helpers that document operators use to read their input and join results back to it.

Input DataFrames have ``doc_id`` and ``text`` columns. All operators follow these conventions:

- Every row is a document, even if its id is null or duplicated. Repeated rows are exact duplicates.
- Null text is treated as empty. There is no length limit; each text is processed whole by one task.
- Other columns pass through, unless a result column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count_distinct,
    lit,
    monotonically_increasing_id,
    octet_length,
    split,
    struct,
    transform,
)
from pyspark.sql.types import IntegralType

from corkboard.llm.workspace import keep

WHITESPACE = r"[\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return array_remove(split(text, WHITESPACE), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def total_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


@dataclass(frozen=True)
class Corpus:
    """An input DataFrame of ``count`` rows, with a unique row id in the column named by ``key``."""

    rows: DataFrame
    key: str
    count: int

    @classmethod
    def of(cls, docs: DataFrame, id_column: str = "doc_id") -> Self:
        """Build a corpus, using ``id_column`` as the row id if it holds unique, non-null integers.

        Otherwise, generate surrogate ids and materialize the result.
        """
        key = unique_column_name(docs, "row")
        ids = docs.select(id_column)
        row_count, distinct_count = ids.agg(
            F.count("*"), count_distinct(id_column)
        ).first()
        if row_count == distinct_count and isinstance(
            ids.schema[0].dataType, IntegralType
        ):
            return cls(
                docs.withColumn(key, col(id_column).cast("long")), key, row_count
            )
        with_row_ids = keep(
            docs.withColumn(key, monotonically_increasing_id()), "numbered"
        )
        return cls(with_row_ids, key, row_count)

    def select(self, *columns: Column | str) -> DataFrame:
        """Select the row id as ``row``, followed by the given columns."""
        return self.rows.select(col(self.key).alias("row"), *columns)

    @property
    def texts(self) -> DataFrame:
        """The ``row`` and ``text`` columns, with null text replaced by an empty string."""
        return self.select(text_or_empty().alias("text"))

    def attach(
        self,
        annotations: DataFrame,
        derive_columns: Callable[[Column], Mapping[str, Column]],
    ) -> DataFrame:
        """Left-join ``annotations`` to the input rows and add the columns from ``derive_columns``.

        ``annotations`` must have at most one record per ``row``. ``derive_columns`` receives that
        record as a struct, or null if there is no match.
        """
        struct_name = unique_column_name(self.rows, "facts")
        nested = annotations.select(
            col("row").alias(self.key), struct("*").alias(struct_name)
        )
        joined = self.rows.join(nested, self.key, "left")
        return joined.withColumns(dict(derive_columns(col(struct_name)))).drop(
            self.key, struct_name
        )
