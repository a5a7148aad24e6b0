"""Numeric string parsing and integer division."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    pmod,
    regexp_extract,
    replace,
    rpad,
    substring_index,
    when,
)

# Maps follower count suffixes to the zeros they abbreviate.
SUFFIX_ZEROS = {"M": "000000", "k": "000"}


def expand_suffix(count: Column) -> Column:
    """Expand suffixes by plain substitution: ``7k`` to ``7000``, and ``1.5k`` to ``1.5000``."""
    for suffix, zeros in SUFFIX_ZEROS.items():
        count = replace(count, lit(suffix), lit(zeros))
    return count


def to_int(text: Column) -> Column:
    """Truncate a decimal string to a 32-bit integer; null on invalid input or overflow.

    A sign and surrounding whitespace are allowed, and one or both sides of the decimal point may
    be empty.
    """
    integer_part = substring_index(text, ".", 1).try_cast("int")
    has_integer_part = text.rlike(r"\A\s*+[+-]?[0-9]++(\.[0-9]*+)?\s*+\z")
    is_fraction_only = text.rlike(r"\A\s*+[+-]?\.[0-9]*+\s*+\z")
    return when(has_integer_part, integer_part).when(is_fraction_only, 0)


def to_bigint(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer; null on invalid input or overflow."""
    return when(text.rlike(r"\A[+-]?[0-9]++\z"), text.try_cast("bigint"))


def parse_abbreviated_count(count: Column) -> Column:
    """Parse an abbreviated count: ``1.5k`` is 1500 and ``5K`` is 5000.

    The decimal point is shifted within the string, so the result is exact for any number of
    digits. Returns null for other formats and on 64-bit overflow.
    """
    pattern = r"\A *([0-9]++)(?:\.([0-9]++))?([kKmM]?) *\z"
    integer_part, fraction, suffix = (
        regexp_extract(count, pattern, group) for group in (1, 2, 3)
    )
    exponent = when(suffix == "", 0).when(suffix.isin("k", "K"), 3).otherwise(6)
    digits = concat(integer_part, rpad(fraction, exponent, "0"))
    return when(count.rlike(pattern), digits.try_cast("bigint"))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards positive infinity."""
    return floor_div(dividend + (divisor - 1), divisor)
