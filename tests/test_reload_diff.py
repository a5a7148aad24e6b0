"""Test the reload diff on synthetic pins with hand-computed expected results."""

import pytest

from corkboard.operators.joins import HOT_ROWS_SETTING
from corkboard.reports.reconciliation import compute_reload_diff
from corkboard.schema import SERVING_COLUMNS, record_schema
from tests.support import assert_rows_equal, make_df, session_settings

LONG_DESCRIPTION = "a description that is longer than a fingerprint"


def table(spark, *pins: tuple[str | None, dict]):
    rows = [{"unique_id": unique_id, **fields} for unique_id, fields in pins]
    values = [tuple(map(row.get, SERVING_COLUMNS)) for row in rows]
    return make_df(spark, values, record_schema(SERVING_COLUMNS))


def find_exchanges(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange" in line]


@pytest.mark.parametrize(
    "hot_values", [1, 40, 100_000], ids=["all hot", "some hot", "none hot"]
)
def test_handles_nulls_duplicates_and_swapped_values(spark, hot_values):
    old_df = table(
        spark,
        (None, {"title": "a"}),
        *[("repeated", {"description": LONG_DESCRIPTION})] * 3,
        ("", {}),
        ("blank", {"title": "", "index": "1"}),
        ("long", {"description": LONG_DESCRIPTION}),
        ("swapped", {"title": "a", "category": "x"}),
        ("swapped", {"title": "b"}),
        *(("middle", {"title": title}) for title in ("a", "b", "c")),
    )
    new_df = table(
        spark,
        (None, {"title": "b"}),
        ("repeated", {"description": LONG_DESCRIPTION}),
        *[("fresh", {})] * 2,
        ("blank", {"index": "2", "category": "x"}),
        ("long", {"description": f"{LONG_DESCRIPTION}."}),
        ("swapped", {"title": "a"}),
        ("swapped", {"title": "b", "category": "x"}),
        *(("middle", {"title": title}) for title in ("a", "c")),
    )
    with session_settings(spark, {HOT_ROWS_SETTING: str(hot_values)}):
        assert_rows_equal(
            compute_reload_diff(old_df, new_df),
            [
                ("repeated", "unchanged", 3, 1, None),
                ("", "removed", 1, 0, None),
                ("fresh", "added", 0, 2, None),
                ("blank", "changed", 1, 1, "category,index,title"),
                ("long", "changed", 1, 1, "description"),
                ("swapped", "changed", 2, 2, ""),
                ("middle", "changed", 3, 2, "title"),
            ],
        )


def test_empty_tables_have_no_changes(spark):
    assert_rows_equal(compute_reload_diff(table(spark), table(spark)), [])


def test_only_hot_keys_use_per_value_shuffle(spark):
    pins_df = table(spark, *(("p1", {"title": str(i)}) for i in range(5)))
    (exchange,) = find_exchanges(compute_reload_diff(pins_df, pins_df))
    assert "field_no" not in exchange
    with session_settings(spark, {HOT_ROWS_SETTING: "40"}):
        assert any(
            "field_no" in shuffle
            for shuffle in find_exchanges(compute_reload_diff(pins_df, pins_df))
        )
