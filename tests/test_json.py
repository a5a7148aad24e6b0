"""Tests comparing decoding and validation to Python's JSON parser on synthetic and malformed input."""

import json
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, inline, struct

from corkboard.functions.json_text import to_ascii_json, is_json, to_single_line
from corkboard.operators.cleaning import clean
from corkboard.operators.decoding import (
    dead_letters,
    decode_documents,
    decode_messages,
    decode_documents_with_errors,
)
from corkboard.operators.inference import clean_with_inferred_schema, infer_schema
from corkboard.operators.validation import validate_bodies, validate_rows
from corkboard.schema import FIELDS, record_schema
from tests.support import (
    assert_rows_equal,
    documents,
    make_df,
    messages,
    make_pin,
    requests,
    collect_sorted_rows,
)

INVALID_JSON = object()
VALID_PIN_JSON = json.dumps(make_pin())
JSON_EDGE_CASES = [
    *(
        "",
        " \t\r\n",
        "{}",
        " {} ",
        "[]",
        "[ ]",
        "[null]",
        "[1]",
        '[""]',
        "[[]]",
        "[[{}]]",
    ),
    *(
        "null",
        "7",
        '"{}"',
        "true",
        "NaN",
        "-Infinity",
        "01",
        "1.",
        "{'title': 'a'}",
        "[{},]",
    ),
    *(
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{}],[{}",
        "[{}]]}",
        "[{}],[{}]",
        '{}]],"x":[[1',
        "1,2",
    ),
    *(
        '{"title": "a\n}',
        '{"title": "a\\x"}',
        '{"other": "a\tb"}',
        '{"index": 1,}',
        "{title: 1}",
    ),
    *('{"index": "7"}', '{"index": 7.0}', '{"index": -0}', '{"index": 2147483648}'),
    *(
        '{"index": 1, "index": "x"}',
        '{"index": "x", "index": 1}',
        '{"Index": 1, "TITLE": "a"}',
    ),
    *(
        '{"title": "a", "title": null}',
        '{"title": {"b": [1, "é"], "a": null}}',
        chr(0xFEFF) + "{}",
    ),
    *(
        "{1.5: 2}",
        '{"a": 01.5}',
        '{"a": 1.5.2}',
        '{"a": 1.}',
        '{"a": -.5}',
        '{"a": 1e}',
    ),
    VALID_PIN_JSON[:-1] + ', "title": [1]}',
    '{"title": [1], ' + VALID_PIN_JSON[1:],
    VALID_PIN_JSON.replace("title", "\\u{:04x}itle".format(ord("t"))),
]
FIELD_VALUES = [
    *(
        "",
        "7",
        "+7",
        "-07",
        " 7",
        "7\n",
        "７",
        "[a]",
        "{b}",
        "true",
        'q" \\',
        "é🌿",
        "a\\",
        str(2**63),
    ),
    *(
        7,
        -7,
        2**31,
        2**63 - 1,
        2**63,
        7.5,
        True,
        None,
        [],
        {},
        ['x" y', 1],
        {"k": {"title": " z"}},
    ),
]


def _generate_json_texts() -> list[str]:
    rng = random.Random(0)
    texts = [
        json.dumps(make_pin(**{name: value}))
        for name in FIELDS
        for value in FIELD_VALUES
    ]
    for text in rng.sample(texts, 150):
        texts.append(
            json.dumps([json.loads(text), rng.choice([None, {}, 1])], indent=1)
        )
    for text in rng.choices(texts, k=1500):
        position = rng.randrange(len(text))
        replacement = rng.choice(["", *'{}[],:"\\\n 1'])
        texts.append(
            text[:position]
            + replacement
            + text[position + rng.choice([0, 1, 1, 9, 999]) :]
        )
    return JSON_EDGE_CASES + texts


def try_parse_json(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return INVALID_JSON


def to_field_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def elements(text: str, allowed_types: tuple[type, ...]) -> list | None:
    value = try_parse_json(text)
    if isinstance(value, list):
        return value if all(isinstance(item, allowed_types) for item in value) else None
    return [value] if isinstance(value, dict) else None


def is_encodable(text: str) -> bool:
    """Return False if a mutation left an unpaired surrogate, which UTF-8 cannot encode."""
    value = try_parse_json(text)
    return value is INVALID_JSON or not any(
        0xD800 <= ord(char) < 0xE000 for char in to_field_text([value])
    )


JSON_TEXTS = list(filter(is_encodable, _generate_json_texts()))


def test_is_json_matches_python_and_to_single_line_preserves_values(spark):
    body = col("body")
    result = collect_sorted_rows(
        requests(spark, JSON_TEXTS).select(body, is_json(body), to_single_line(body))
    )
    for text, is_valid, single_line in result:
        assert is_valid == (try_parse_json(text) is not INVALID_JSON), text
        assert try_parse_json(single_line) == try_parse_json(text) and not {
            "\n",
            "\r",
        } & set(single_line)
    assert len({single_line for *_, single_line in result}) == len(set(JSON_TEXTS))


def test_message_decoding_matches_python(spark):
    def get_expected_value(record: dict, name: str):
        value = record.get(name)
        if name != "index":
            return to_field_text(value)
        return value if type(value) is int and -(2**31) <= value < 2**31 else None

    expected = [
        (
            offset,
            element_index,
            *(get_expected_value(record or {}, name) for name in FIELDS),
        )
        for offset, text in enumerate(JSON_TEXTS)
        for element_index, record in enumerate(elements(text, (dict, type(None))) or [])
    ]
    decoded_df = decode_messages(messages(spark, JSON_TEXTS))
    assert_rows_equal(decoded_df.select("msg_offset", "element", *FIELDS), expected)


def test_messages_without_records_are_dead_lettered(spark):
    def get_expected_reason(text: str) -> str:
        value = try_parse_json(text)
        if value is INVALID_JSON:
            return "not_json" if text.strip(" \t\r\n") else "blank"
        return (
            "scalar"
            if not isinstance(value, list)
            else "bad_element" if value else "empty_array"
        )

    expected = [
        (offset, get_expected_reason(text))
        for offset, text in enumerate(JSON_TEXTS)
        if not elements(text, (dict, type(None)))
    ]
    dead_letters_df = dead_letters(messages(spark, [*JSON_TEXTS, None])).select(
        "msg_offset", "reason"
    )
    assert_rows_equal(dead_letters_df, [*expected, (len(JSON_TEXTS), "missing")])


def test_decoding_tolerates_invalid_utf8_and_duplicate_nested_keys(spark):
    payloads = [b'{"title": "a\xffb"}', '{"index": {"a": 1, "a": 2}, "title": "t"}']
    decoded_df = decode_messages(messages(spark, payloads)).select("index", "title")
    assert_rows_equal(decoded_df, [(None, "a\N{REPLACEMENT CHARACTER}b"), (None, "t")])


def test_numeric_literals_are_preserved_verbatim(spark):
    expected_counts = {
        "1.50": 1,
        "25000000.0": 25_000_000,
        "12345678.5": 12_345_678,
        "0.0001": 0,
    }
    expected_counts |= {
        "0.12345678901234567890": 0,
        "-0.0": 0,
        "1e400": None,
        "-2E+3": None,
        "1e-400": None,
    }
    bodies = [VALID_PIN_JSON.replace('"7k"', literal) for literal in expected_counts]
    validated_df = validate_bodies(requests(spark, bodies)).select(
        "record.follower_count", "errors"
    )
    assert_rows_equal(validated_df, [(literal, []) for literal in expected_counts])
    decoded_df = decode_messages(messages(spark, bodies)).select(
        "follower_count", "index"
    )
    assert_rows_equal(decoded_df, [(literal, 1) for literal in expected_counts])
    documents_df = documents(spark, bodies)
    for cleaned_df in clean(decode_documents(documents_df)), clean_with_inferred_schema(
        documents_df
    ):
        assert_rows_equal(
            cleaned_df.select("follower_count"),
            [(count,) for count in set(expected_counts.values())],
        )

    nested_json = r'[1.50,{"a 2.0":1e400},"\"3.10,"]'
    payload = f'[null, {{"index": 7.0, "title": {nested_json}, "category": "4.50]"}}]'
    decoded_df = decode_messages(messages(spark, [payload])).select(
        "index", "title", "category"
    )
    assert_rows_equal(decoded_df, [(None, None, None), (None, nested_json, "4.50]")])


def test_document_decoding_matches_python_and_reports_unreadable_documents(spark):
    records = [
        record for text in JSON_TEXTS for record in elements(text, (dict,)) or []
    ]
    documents_df = documents(spark, JSON_TEXTS)
    assert_rows_equal(
        decode_documents(documents_df),
        [tuple(to_field_text(r.get(f)) for f in FIELDS) for r in records],
    )
    unreadable = [(text,) for text in JSON_TEXTS if elements(text, (dict,)) is None]
    assert_rows_equal(
        decode_documents_with_errors(documents_df).select("unreadable.body").dropna(),
        unreadable,
    )


def _get_field_error(record: dict, name: str) -> str | None:
    value = record.get(name)
    if value is None:
        return "null_value" if name in record else "missing"
    if isinstance(value, dict | list):
        return "nested"
    is_integer = (
        re.fullmatch(r"[+-]?[0-9]+", to_field_text(value))
        and -(2**63) <= int(value) < 2**63
    )
    return "not_integer" if name in ("index", "downloaded") and not is_integer else None


def test_validation_matches_python(spark):
    for text, record, errors in collect_sorted_rows(
        validate_bodies(requests(spark, JSON_TEXTS)), "body", "record", "errors"
    ):
        value = try_parse_json(text)
        if isinstance(value, dict):
            expected = {
                name: reason
                for name in FIELDS
                if (reason := _get_field_error(value, name))
            }
        else:
            expected = {"$": "not_json" if value is INVALID_JSON else "not_object"}
        assert {
            error["field_name"]: error["reason"] for error in errors
        } == expected, text
        if not expected:
            integer_fields = {
                name: int(value[name]) for name in ("index", "downloaded")
            }
            assert (
                record
                == {name: to_field_text(value[name]) for name in FIELDS}
                | integer_fields
            )


def test_row_validation_reports_invalid_field_names(spark):
    valid_row = make_pin(index="1", downloaded="0", title="")
    rows = [
        valid_row,
        {**valid_row, "unique_id": "bad", "category": None, "index": "one"},
    ]
    validated_df = validate_rows(make_df(spark, rows, record_schema(FIELDS)))
    assert_rows_equal(
        validated_df.select("unique_id", inline("errors")),
        [("bad", "category", "null_value"), ("bad", "index", "not_integer")],
    )


def test_encoding_is_ascii_and_preserves_nulls_and_field_order(spark):
    df = make_df(spark, [('é"🌿\n', None)], "z string, a int")
    ((text,),) = collect_sorted_rows(df.select(to_ascii_json(struct("z", "a"))))
    assert text.isascii() and list(json.loads(text).items()) == [
        ("z", 'é"🌿\n'),
        ("a", None),
    ]


def test_inferred_key_counts_match_python(spark):
    entries = [
        e
        for text in JSON_TEXTS
        for record in elements(text, (dict,)) or []
        for e in record.items()
    ]
    key_counts = Counter(key for key, _ in entries)
    null_counts = Counter(key for key, value in entries if value is None)
    inferred_df = infer_schema(documents(spark, JSON_TEXTS)).select(
        "field_name", "present", "null_values"
    )
    assert_rows_equal(
        inferred_df,
        [(key, count, null_counts[key]) for key, count in key_counts.items()],
    )


def test_inferred_types(spark):
    bodies = [
        {
            "index": 1,
            "n": 1,
            "wide": 2**63,
            "mixed": 1,
            "flag": True,
            "list": [],
            "none": None,
        },
        {
            "index": "2",
            "n": 1.5,
            "mixed": "1",
            "Flag": {"a": 1},
            "title": "[x]",
            'q" \\': 0,
        },
        '[{"again": "x", "again": 3}]',
    ]
    assert_rows_equal(
        infer_schema(documents(spark, bodies)).select(
            "field_name", "inferred_type", "off_type"
        ),
        [
            ("index", "string", 1),
            ("title", "string", 0),
            *((name, "double", None) for name in ("n", "wide")),
            *((name, "string", None) for name in ("mixed", "none")),
            *((name, "bigint", None) for name in ("again", 'q" \\')),
            ("flag", "boolean", None),
            ("Flag", "struct", None),
            ("list", "array", None),
        ],
    )


@pytest.mark.parametrize(
    ("bodies", "rows"),
    [
        (['{"x": 1}', '{"x": 1.0}', '{"x": 1e0}', '{"x": 2}', '{"x": null}', "{}"], 3),
        (
            [
                '{"x": 1}',
                '{"x": "1"}',
                '{"x": 1.0}',
                '{"x": ["a"]}',
                '{"x": "[\\"a\\"]"}',
            ],
            3,
        ),
        (
            [
                '{"x": {"a": 1, "b": 2}, "y": 0}',
                '{"y": 0, "x": {"b": 2, "a": 1}}',
                '{"X": {}}',
            ],
            2,
        ),
        (["junk", "junk", "junk\n", "junk\t", "[null]", "7", "", " ", "[]"], 5),
    ],
    ids=[
        "numbers by value",
        "mixed kinds as text",
        "nested by content",
        "corrupt files",
    ],
)
def test_deduplication_includes_unknown_keys(spark, bodies, rows):
    assert_rows_equal(
        clean_with_inferred_schema(documents(spark, bodies)),
        [(None,) * len(FIELDS)] * rows,
    )
