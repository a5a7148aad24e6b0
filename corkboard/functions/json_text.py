"""Strict JSON parsing and serialization.

Spark's parser is permissive: it ignores anything after the first value and returns partial
results for malformed input. To validate messages reliably, the text is parsed inside a wrapper,
``{"values": [<text>, <sentinel>]}``. The text is a single complete JSON value if and only if the
parser reports no error and the sentinel is the second and last element.
"""

import json
from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    lit,
    ltrim,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from corkboard.functions.numbers import to_bigint

WHITESPACE = " \t\r\n"
STRING_MARKER = " "

# Randomly generated per process so that a producer can't inject it into a message.
_FRACTION_SENTINEL = f"seal_{token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# Captures the text before the next numeric value with a fraction or exponent, then that value.
_NEXT_FRACTION_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)
# Matches a double as the parser formats it in a string field.
_DOUBLE_PATTERN = r'\A(?:-?[0-9]++\.[0-9]++(?:E-?[0-9]++)?|"?-?Infinity"?)\z'


def _wrapper_schema(value_type: DataType) -> StructType:
    return StructType().add("values", ArrayType(value_type)).add("broken", StringType())


def _is_fully_parsed(parsed: Column) -> Column:
    return parsed["broken"].isNull() & (size(parsed["values"]) == 2)


def _replace_if_present(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply replacements in order. Searching first is much cheaper, as most rows have no match."""
    replaced = text
    for old, new in replacements.items():
        replaced = replace(replaced, lit(old), lit(new))
    return when(reduce(or_, map(text.contains, replacements)), replaced).otherwise(text)


def _may_have_reformatted_number(value: Column) -> Column:
    """Return whether a parsed value may contain a number that Spark reformatted as a double."""
    # Digits, the minus sign and the quote all sort before the colon, so most values skip the regex.
    is_candidate = (value < ":") | is_nested(value)
    has_double_syntax = value.contains(".") | value.contains("Infinity")
    return (
        is_candidate
        & has_double_syntax
        & (is_nested(value) | value.rlike(_DOUBLE_PATTERN))
    )


def _quote_fractions(text: Column) -> Column:
    """Quote fractions with a sentinel prefix to preserve them. Malformed JSON stays malformed."""
    return regexp_replace(text, _NEXT_FRACTION_PATTERN, f'$1"{_FRACTION_SENTINEL}$2"')


def _unquote_fractions(value: Column) -> Column:
    return regexp_replace(
        value, f'^{_FRACTION_SENTINEL}|"{_FRACTION_SENTINEL}([^"]++)"', "$1"
    )


def _parse_preserving_numbers(
    parse: Callable[[Column], Column], wrapped: Column, schema: StructType
) -> Column:
    """Parse JSON, reparsing with fractions quoted for the few rows that may contain any."""
    string_fields = [field.name for field in schema if field.dataType == StringType()]

    def get_string_values(record: Column) -> Column:
        return array(*(record[name] for name in string_fields))

    def restore_numbers(record: Column) -> Column:
        fields = [
            _unquote_fractions(record[name]) if name in string_fields else record[name]
            for name in schema.names
        ]
        return when(record.isNotNull(), struct(*fields).cast(schema))

    def reparse_if_needed(parsed: Column) -> Column:
        records, sentinel = (get(parsed["values"], index) for index in (0, 1))
        needs_reparse = exists(
            records,
            lambda record: exists(
                get_string_values(record), _may_have_reformatted_number
            ),
        )
        reparsed = transform(
            get(parse(_quote_fractions(wrapped))["values"], 0), restore_numbers
        )
        corrected = struct(
            array(reparsed, sentinel).alias("values"), parsed["broken"].alias("broken")
        )
        return when(_is_fully_parsed(parsed) & needs_reparse, corrected).otherwise(
            parsed
        )

    return transform(array(parse(wrapped)), reparse_if_needed)[0]


def array_elements(text: Column) -> Column:
    """Split a valid JSON array into compact JSON objects, preserving number formatting."""
    return transform(
        from_json(_quote_fractions(text), "array<string>"), _unquote_fractions
    )


def payload_text(payload: Column) -> Column:
    """Cast a message payload to a string. The parser reads invalid UTF-8 bytes as U+FFFD."""
    return payload.cast("string")


def opening(text: Column) -> Column:
    """Return the first non-whitespace character, or an empty string for blank text."""
    trimmed = ltrim(text, lit(WHITESPACE))
    return when(text.startswith("{"), "{").otherwise(substring(trimmed, 1, 1))


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value of any type. Never null."""
    wrapped = concat(lit('{"values":['), text, lit(f',"{_FRACTION_SENTINEL}"]}}'))
    is_valid = exists(
        array(from_json(wrapped, _wrapper_schema(StringType()), _STRICT_JSON_OPTIONS)),
        lambda parsed: _is_fully_parsed(parsed)
        & (get(parsed["values"], 1) == _FRACTION_SENTINEL),
    )
    return coalesce(is_valid, lit(False))


def parse_records(text: Column, schema: StructType | MapType) -> Column:
    """Parse JSON records. This is the expensive step; :func:`extract_parsed_records` is cheap.

    String fields hold non-string values as compact JSON, and variant fields preserve the value's
    type. A struct keeps the last value of a duplicate key and preserves number formatting. A map
    keeps all values and is intended for the output of :func:`mark_strings`.
    """
    wrapped_object = concat(
        lit('{"values":[['), text, lit(f'],[{{"{_FRACTION_SENTINEL}":"one"}}]]}}')
    )
    wrapped_array = concat(
        lit('{"values":['), text, lit(f',[{{"{_FRACTION_SENTINEL}":"many"}}]]}}')
    )
    first_char = opening(text)
    wrapped = when(first_char == "{", wrapped_object).when(
        first_char == "[", wrapped_array
    )
    if isinstance(schema, MapType):
        return from_json(
            _quote_fractions(wrapped),
            _wrapper_schema(ArrayType(schema)),
            _STRICT_JSON_OPTIONS,
        )

    schema_with_sentinel = StructType(
        [*schema, StructField(_FRACTION_SENTINEL, StringType())]
    )
    wrapper_schema = _wrapper_schema(ArrayType(schema_with_sentinel))
    field_types = {field.dataType for field in schema}
    # Variants reject objects with duplicate keys, although these are valid JSON. On failure,
    # reparse with the variant fields renamed so that they match no key and are left null.
    fallback_fields = [
        (
            StructField(_FRACTION_SENTINEL + field.name, VariantType())
            if field.dataType == VariantType()
            else field
        )
        for field in schema_with_sentinel
    ]

    def parse(json_text: Column) -> Column:
        parsed = from_json(json_text, wrapper_schema, _STRICT_JSON_OPTIONS)
        if VariantType() not in field_types:
            return parsed
        valid_result = get(
            F.filter(array(parsed), lambda result: result["broken"].isNull()), 0
        )
        without_variants = from_json(
            json_text,
            _wrapper_schema(ArrayType(StructType(fallback_fields))),
            _STRICT_JSON_OPTIONS,
        )
        return coalesce(valid_result, without_variants.cast(wrapper_schema))

    if StringType() not in field_types:
        return parse(wrapped)
    return _parse_preserving_numbers(parse, wrapped, schema_with_sentinel)


def extract_parsed_records(parsed: Column) -> Column:
    """Return the records array; null unless the JSON was an object or array of objects/nulls."""
    records = get(parsed["values"], 0)
    sentinel = get(get(parsed["values"], 1), 0)[_FRACTION_SENTINEL]
    has_expected_shape = (sentinel == "many") | (
        (sentinel == "one") & (size(records) == 1)
    )
    return when(_is_fully_parsed(parsed) & has_expected_shape, records)


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string, including keys, with ``STRING_MARKER``.

    The marker distinguishes ``7`` from ``"7"`` when both are parsed into string fields. Escaped
    quotes are first rewritten as Unicode escapes, so every remaining quote opens or closes a
    string. The space added after a closing quote is harmless.
    """
    escaped = _replace_if_present(
        text, {f"\\{char}": f"\\u{ord(char):04x}" for char in '\\"'}
    )
    return replace(escaped, lit('"'), lit(f'"{STRING_MARKER}'))


def unmark_strings(value: Column) -> Column:
    """Remove the markers from a key or value parsed from marked text."""
    unmarked_nested = regexp_replace(
        value, rf'"{STRING_MARKER}((?:[^"\\]++|\\.)*+")', '"$1'
    )
    non_string = _unquote_fractions(
        when(is_nested(value), unmarked_nested).otherwise(value)
    )
    return when(value.startswith(STRING_MARKER), substr(value, lit(2))).otherwise(
        non_string
    )


def is_nested(value: Column) -> Column:
    """Return whether a value parsed from marked text is an array or an object."""
    return value.startswith("[") | value.startswith("{")


def infer_value_type(value: Column) -> Column:
    """Infer the narrowest Spark type for a value parsed from marked text; null for null input."""
    return (
        when(value.startswith(STRING_MARKER), "string")
        .when(to_bigint(value).isNotNull(), "bigint")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "struct")
        .when(value.isin("true", "false"), "boolean")
        .when(value.isNotNull(), "double")
    )


def to_single_line(text: Column) -> Column:
    """Replace line breaks so that the text can be written to a JSON Lines file.

    Tabs and line breaks are both whitespace between tokens and both illegal within strings. Each
    is replaced by a distinct sequence that starts with a tab, so valid JSON keeps its value,
    malformed JSON stays malformed and distinct inputs stay distinct.
    """
    return _replace_if_present(text, {"\t": "\t\t", "\n": "\t  ", "\r": "\t \t"})


def array_literal(value: list, data_type: str) -> Column:
    """Build a literal from a long list, avoiding the per-element JVM call that ``lit`` makes."""
    return from_json(lit(json.dumps(value)), data_type)


def to_ascii_json(record: Column) -> Column:
    """Serialize a struct to a JSON object in field order, escaping non-ASCII characters."""
    options = {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"}
    return to_json(record, options)
