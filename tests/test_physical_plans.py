"""Tests for the physical plan properties that determine query scalability."""

import io
import re
from contextlib import redirect_stdout

import pytest

from corkboard.operators.cleaning import clean
from corkboard.operators.decoding import (
    decode_records_with_id,
    decode_documents_with_errors,
)
from corkboard.operators.history import build_version_history
from corkboard.operators.offsets import limit_messages
from corkboard.operators.validation import get_accepted_requests_with_id
from corkboard.plans.catalog import discover_queries
from corkboard.sources.snapshot import Snapshot
from tests.support import session_settings


def get_physical_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def nodes(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture
def snapshot(spark, data_root):
    return Snapshot(spark, data_root / "sf0.1")


@pytest.fixture
def plan(snapshot):
    return lambda name: get_physical_plan(
        discover_queries()[name](snapshot.spark, snapshot.folder)
    )


def test_batch_clean_parses_once_and_deduplicates_before_single_shuffle(snapshot):
    plan = get_physical_plan(clean(decode_documents_with_errors(snapshot.documents())))
    operators = nodes(plan)
    first_parse, second_parse = plan.split("from_json(")[1:]
    assert "exists(" in first_parse and second_parse.count("regexp_replace(") > 0
    assert operators.count("Exchange") == 1
    assert (
        operators[operators.index("Exchange") - 1] == "HashAggregate"
        and "Python" not in plan
    )


def test_decoding_prunes_unused_columns_and_json_fields(snapshot):
    plan = get_physical_plan(
        decode_records_with_id(snapshot.messages()).select("unique_id")
    )
    assert "ReadSchema: struct<msg_value:binary>" in plan and "description" not in plan


def test_filters_do_not_reparse_json(snapshot):
    conditions = re.findall(
        r"^Condition : .*",
        get_physical_plan(get_accepted_requests_with_id(snapshot.requests())),
        re.M,
    )
    assert conditions and not any("from_json" in condition for condition in conditions)


def test_message_counts_do_not_read_payloads(plan):
    assert "msg_value" not in plan("hourly_volume_anomalies")


@pytest.mark.parametrize("name", ["top_pins_per_category", "top_tags_per_category"])
def test_top_n_applies_group_limit_before_shuffle(plan, name):
    operators = nodes(plan(name))
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"


def test_row_position_filter_is_pushed_down(plan):
    plan_text = plan("source_rows_at_positions")
    assert "PushedFilters: [In(_place" in plan_text and "from_json" not in plan_text


def test_preview_avoids_global_sort(plan):
    operators = nodes(plan("serving_preview"))
    assert "TakeOrderedAndProject" in operators and "Exchange" not in operators


@pytest.mark.parametrize(
    "name", ["store_reconciliation", "archive_completeness", "pin_best_known_record"]
)
def test_skew_prone_queries_avoid_joins_and_windows(plan, name):
    assert not [
        node for node in nodes(plan(name)) if "Join" in node or node == "Window"
    ]


@pytest.mark.parametrize("partitions", [3, 1000])
def test_offset_filters_are_pushed_down(snapshot, partitions):
    unread_df = snapshot.topic.read(
        {partition: 5000 + partition for partition in range(partitions)}
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(msg_offset,5000\)",
        get_physical_plan(unread_df),
    )


def test_limit_messages_pushes_down_filter_without_shuffling_payloads(snapshot):
    plan = get_physical_plan(limit_messages(snapshot.messages(), 202))
    assert re.search(r"PushedFilters: .*LessThan\(msg_offset", plan)
    assert set(nodes(plan)) <= {"Scan", "ColumnarToRow", "Filter"}


def test_archive_read_only_scans_and_projects(plan):
    assert set(nodes(plan("archive_topic_to_files"))) <= {"Scan", "Project", "Generate"}


def test_version_history_shuffles_record_fields_once(snapshot):
    with session_settings(
        snapshot.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        plan = get_physical_plan(build_version_history(snapshot.messages()))
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\n(Input.*)", plan, re.MULTILINE)
    assert sum("description" in columns for columns in shuffle_inputs) == 1
