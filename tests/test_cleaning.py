"""Tests for the cleaning rules and the column functions they use."""

import itertools
import re
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from corkboard.functions.numbers import parse_abbreviated_count, to_int
from corkboard.functions.text import (
    fingerprint,
    truncate_text,
    parse_tags,
    url_host,
    words,
)
from corkboard.functions.times import utc_date
from corkboard.operators.cleaning import (
    PIN_CLEANING_RULES,
    CleaningRules,
    clean,
    clean_corrected,
)
from corkboard.schema import WIRE_SCHEMA
from tests.support import (
    assert_rows_equal,
    make_df,
    make_pin,
    collect_sorted_rows,
    session_settings,
)

NUMERIC_STRING_CASES = [
    *(
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("07.-+ \nkMe", repeat=length)
    ),
    *(
        "2147483647.9",
        "2147483648",
        "-2147483648",
        "0" * 30 + "5",
        "１２",
        "1." + "9" * 50 + "M",
    ),
    *("9223372036854775807", "9223372036854775.808k"),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def assert_maps(spark, column_fn, expected: dict, input_type: str = "string"):
    input_df = make_df(spark, [(value,) for value in expected], f"value {input_type}")
    assert (
        dict(collect_sorted_rows(input_df.select("value", column_fn(col("value")))))
        == expected
    )


def test_cleans_follower_counts(spark, either_mode):
    valid_cases = {
        "25": 25,
        "7k": 7000,
        "2M": 2_000_000,
        "1.5k": 1,
        "1kk": 1_000_000,
        "k": 0,
        ".5k": 0,
    }
    valid_cases |= {"12.": 12, ".": 0, "-.": 0, " -3 ": -3, "2147M": 2_147_000_000}
    null_cases = dict.fromkeys(
        ["5K", "5m", "1,200", "3000M", "1e3", "User Info Error", "", None]
    )
    assert_maps(
        spark,
        lambda raw: PIN_CLEANING_RULES.cleaned("follower_count", raw),
        valid_cases | null_cases,
    )


def test_placeholders_require_exact_match_in_their_own_field(spark, either_mode):
    unchanged = [
        "no title data available",
        "No Title Data Available.",
        "Image src error",
        " ",
    ]
    expected = {text: text for text in unchanged} | {
        "No Title Data Available": None,
        "": None,
    }
    assert_maps(spark, lambda raw: PIN_CLEANING_RULES.cleaned("title", raw), expected)


def test_boilerplate_is_removed_at_any_position(spark):
    expected = {"Local save in /data/art": "/data/art", "x Local save in y": "x y"}
    expected |= {"Local save in ": None, "Local save in": "Local save in"}
    assert_maps(
        spark, lambda raw: PIN_CLEANING_RULES.cleaned("save_location", raw), expected
    )


def test_to_int_matches_non_ansi_cast(spark):
    input_df = make_df(
        spark, [(text,) for text in NUMERIC_STRING_CASES], "value string"
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        cast_results = dict(
            collect_sorted_rows(
                input_df.select("value", col("value").cast("int").alias("cast"))
            )
        )
    assert_maps(spark, to_int, dict.fromkeys(NUMERIC_STRING_CASES) | cast_results)


def test_parse_abbreviated_count_is_exact(spark, either_mode):
    def compute_expected_count(text: str) -> int | None:
        match = re.fullmatch(r" *([0-9]+(?:\.[0-9]+)?)([kKmM]?) *", text)
        value = match and int(
            Fraction(match[1]) * {"": 1, "k": 10**3, "m": 10**6}[match[2].lower()]
        )
        return value if match and value < 2**63 else None

    assert_maps(
        spark,
        parse_abbreviated_count,
        {text: compute_expected_count(text) for text in NUMERIC_STRING_CASES},
    )


def test_step_order_determines_which_rows_are_deduplicated(spark, either_mode):
    raw_pins = [
        *(make_pin("respelled", follower_count=count) for count in ("7k", "7000")),
        *(
            make_pin("placeholder", title=title)
            for title in ("No Title Data Available", None)
        ),
        *(make_pin("blank", title=title) for title in ("", None)),
        *(make_pin("edited", title=title) for title in ("one", "two")),
        *(make_pin("too wide", index=index) for index in (2**31, 2**32 + 1)),
    ]
    raw_df = make_df(spark, raw_pins, WIRE_SCHEMA)
    expected_counts = {
        "respelled": 1,
        "placeholder": 1,
        "blank": 2,
        "edited": 2,
        "too wide": 1,
    }
    assert_rows_equal(
        clean(raw_df).groupBy("unique_id").count(), expected_counts.items()
    )
    assert_rows_equal(
        clean_corrected(raw_df).groupBy("unique_id").count(),
        (expected_counts | {"blank": 1}).items(),
    )


def test_clean_accepts_custom_rules(spark):
    rules = CleaningRules(
        {"name": "?"}, {"name": "Mr "}, abbreviated=("views",), integers=("views",)
    )
    raw_df = make_df(
        spark,
        [("Mr X", "2k"), ("X", "2000"), ("?", "many")],
        "name string, views string",
    )
    assert_rows_equal(clean(raw_df, rules), [("X", 2000), (None, None)])


def test_text_functions(spark):
    assert_maps(
        spark,
        parse_tags,
        {" A,b ,,a,CRÈME,\tc": ["a", "b", "crème", "\tc"], "": [], None: None},
    )
    assert_maps(
        spark, words, {"Easy-2 é_X": ["easy", "2", "é", "x"], "…": [], None: []}
    )
    assert_maps(
        spark,
        lambda text: truncate_text(text, 5),
        {"🌿" * 5: "🌿" * 5, "🌿" * 6: "🌿🌿..."},
    )
    hosts = {"https://A.example:8/x": "a.example", "http://b?q": "b", "http://c#": "c"}
    assert_maps(
        spark,
        url_host,
        hosts | dict.fromkeys(["HTTP://a", "http:///a", " http://a", None]),
    )


def test_utc_date_ignores_session_time_zone_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2024, 3, 10, tzinfo=UTC),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Anchorage"}):
        expected = dict(zip(timestamps, [date(1969, 12, 31), date(2024, 3, 10)]))
        assert_maps(spark, utc_date, expected, "timestamp")


def test_fingerprints_differ_for_different_rows(spark):
    rows = list(itertools.product([None, "", ":", "-1", "0", "1:0", "0:"], repeat=3))
    df = make_df(spark, rows * 2, "a string, b string, c string")
    assert df.select(fingerprint(df.columns)).distinct().count() == len(rows)
