"""Parsing, normalization and hashing of a pin's text fields."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_substr,
    replace,
    sha2,
    split,
    substring,
    transform,
    translate,
    trim,
    unhex,
    when,
)


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null. Nothing is trimmed, so whitespace-only strings are kept."""
    return when(text != "", text)


def remove_phrase(text: Column, phrase: str) -> Column:
    """Remove every occurrence of ``phrase`` from the text."""
    return replace(text, lit(phrase), lit(""))


def parse_tags(tag_list: Column) -> Column:
    """Split a comma-separated list into distinct, trimmed, lowercase tags."""
    trimmed = transform(split(lower(tag_list), ","), lambda tag: trim(tag))
    return array_distinct(array_remove(trimmed, ""))


def words(*texts: Column) -> Column:
    """Tokenize the texts into lowercase alphanumeric words, keeping duplicates."""
    tokens = regexp_extract_all(concat_ws(" ", *texts), lit(r"[\p{L}\p{Nd}]+"), 0)
    return transform(tokens, lambda token: lower(token))


def url_host(url: Column) -> Column:
    """Extract the lowercase host of an ``http`` or ``https`` URL; null for any other text."""
    return lower(regexp_substr(url, lit(r"(?<=\Ahttp://|\Ahttps://)[^/:?#]+")))


def normalize_text(text: Column) -> Column:
    """Trim surrounding spaces and full stops, and lowercase ASCII letters."""
    return translate(btrim(text, lit(" .")), ascii_uppercase, ascii_lowercase)


def truncate_text(text: Column, width: int) -> Column:
    """Limit text to ``width`` characters for display, ending with an ellipsis if truncated."""
    truncated = concat(substring(text, 1, width - 3), lit("..."))
    return when(length(text) > width, truncated).otherwise(text)


def fingerprint(columns: Iterable[Column | str]) -> Column:
    """Return a 32-byte row hash for equality comparisons.

    This is the SHA-256 of the values as length-prefixed strings, which distinguishes null from
    the empty string and keeps column boundaries unambiguous.
    """
    parts = []
    for column in columns:
        value = (col(column) if isinstance(column, str) else column).cast("string")
        parts += [coalesce(octet_length(value), lit(-1)).cast("string"), value]
    return unhex(sha2(concat_ws(":", *parts), 256))
