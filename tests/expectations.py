"""Result checks for every named query, valid on any snapshot."""

import hashlib
import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from corkboard.plans import (
    archiving_sql,
    common_sql,
    estimates_sql,
    ingest_sql,
    replays_sql,
)
from corkboard.plans.catalog import discover_queries
from corkboard.schema import FIELDS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    fetch_sql_rows,
)


def _make_topic_check(reference_sql: str):
    def check(result: DataFrame, snapshot: Path) -> None:
        assert_matches_sql(result.drop("payload"), reference_sql, snapshot)
        for *values, payload in collect_sorted_rows(result, *FIELDS, "payload"):
            assert payload.isascii()
            assert list(json.loads(payload).items()) == list(zip(FIELDS, values))

    return check


def _make_archive_check(reference_sql: str):
    def normalize_json(rows: list[tuple]) -> list[tuple]:
        return [(*row[:-1], json.dumps(json.loads(row[-1]))) for row in rows]

    def check(result: DataFrame, snapshot: Path) -> None:
        rows = collect_sorted_rows(result)
        assert not any({"\n", "\r"} & set(row[-1]) for row in rows)
        assert_rows_equal(
            normalize_json(rows),
            normalize_json(fetch_sql_rows(reference_sql, snapshot)),
        )

    return check


def _check_duplicate_bounds(result: DataFrame, snapshot: Path) -> None:
    copy_counts = {row[:-1]: row[-1] for row in collect_sorted_rows(result)}
    max_copies = {
        row[:-1]: row[-1]
        for row in fetch_sql_rows(replays_sql.MAX_COPIES_WITH_EXPIRY, snapshot)
    }
    assert copy_counts.keys() == max_copies.keys()
    assert all(1 <= copy_counts[row] <= max_copies[row] for row in max_copies)


def _check_distinct_pin_estimates(result: DataFrame, snapshot: Path) -> None:
    estimates = {row[:-1]: row[-1] for row in collect_sorted_rows(result)}
    exact_counts = {
        row[:-1]: row[-1]
        for row in fetch_sql_rows(estimates_sql.DISTINCT_PINS, snapshot)
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(0.05 * count, 2)
        for key, count in exact_counts.items()
    )


def _check_follower_quantiles(result: DataFrame, snapshot: Path) -> None:
    follower_counts = dict(
        fetch_sql_rows(estimates_sql.SORTED_FOLLOWER_COUNTS, snapshot)
    )
    rows = collect_sorted_rows(result)
    expected = [
        (category, pct, len(values))
        for category, values in follower_counts.items()
        for pct in (50, 90, 99)
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    for category, pct, count, followers in rows:
        lower_rank, upper_rank = (
            bisect_fn(follower_counts[category], followers)
            for bisect_fn in (bisect_left, bisect_right)
        )
        assert lower_rank < upper_rank
        assert (
            lower_rank <= (pct + 0.5) / 100 * count
            and upper_rank >= (pct - 0.5) / 100 * count
        )


def _check_resend_heavy_hitters(result: DataFrame, snapshot: Path) -> None:
    counts = {
        row[0]: row[1]
        for row in fetch_sql_rows(estimates_sql.RECORDS_PER_PIN, snapshot)
    }
    total = sum(counts.values())
    rows = collect_sorted_rows(result)
    assert {pin for pin, count in counts.items() if count >= total / 1000} <= {
        row[0] for row in rows
    }
    for unique_id, estimate, total_records in rows:
        assert total_records == total
        assert abs(estimate - counts[unique_id]) <= total / 2000 <= counts[unique_id]


def _check_serving_membership(result: DataFrame, snapshot: Path) -> None:
    actual = {row[:2]: row[2] for row in collect_sorted_rows(result)}
    expected = {
        row[:2]: row[2]
        for row in fetch_sql_rows(estimates_sql.RECORDS_PER_PIN, snapshot)
    }
    assert actual.keys() == expected.keys()
    assert all(actual[pin] for pin, is_served in expected.items() if is_served)
    false_positive_flags = [
        actual[pin] for pin, is_served in expected.items() if not is_served
    ]
    assert sum(false_positive_flags) <= max(0.02 * len(false_positive_flags), 3)


def _get_labeled_pins(snapshot: Path, label_expr: str) -> list[tuple]:
    """Return each served pin's id, holdout flag and ``label_expr`` from its highest-sorting row."""
    labels_sql = f"""
        SELECT DISTINCT ON (unique_id) unique_id, {label_expr} FROM {common_sql.SERVING_ROWS}
        WHERE unique_id IS NOT NULL
        ORDER BY {common_sql.each("@ DESC NULLS LAST", common_sql.SERVING_COLUMNS)}"""
    return [
        (unique_id, hashlib.md5(unique_id.encode()).hexdigest()[0] in "012", label)
        for unique_id, label in fetch_sql_rows(labels_sql, snapshot)
    ]


def _check_category_imputation(result: DataFrame, snapshot: Path) -> None:
    rows = collect_sorted_rows(result)
    assert_rows_equal(
        [row[:3] for row in rows], _get_labeled_pins(snapshot, "category")
    )
    training_categories = {
        category for _, held_out, category, *_ in rows if not held_out
    } - {None}
    for _, _, category, predicted, imputed in rows:
        assert predicted in (training_categories or {None})
        assert imputed == (predicted if category is None else category)


def _check_follower_imputation(result: DataFrame, snapshot: Path) -> None:
    rows = collect_sorted_rows(result)
    assert_rows_equal(
        [row[:3] for row in rows], _get_labeled_pins(snapshot, "follower_count")
    )
    has_training_data = any(
        not held_out and count is not None and count >= 0
        for _, held_out, count, _ in rows
    )
    assert all(
        0 <= row[3] < math.inf if has_training_data else row[3] is None for row in rows
    )


def _check_risk_scores(result: DataFrame, snapshot: Path) -> None:
    rows = collect_sorted_rows(result)
    failure_expr = "CASE downloaded WHEN 0 THEN true WHEN 1 THEN false END"
    assert_rows_equal(
        [row[:3] for row in rows], _get_labeled_pins(snapshot, failure_expr)
    )
    has_training_data = any(
        not held_out and outcome is not None for _, held_out, outcome, _ in rows
    )
    assert all(
        0 <= row[3] <= 1 if has_training_data else row[3] is None for row in rows
    )


def _check_themes(result: DataFrame, snapshot: Path) -> None:
    rows = collect_sorted_rows(result)
    assert_rows_equal(
        [row[:2] for row in rows],
        [(pin[0], pin[2]) for pin in _get_labeled_pins(snapshot, "category")],
    )
    theme_sizes = Counter(row[2] for row in rows)
    assert len({row[2:5] for row in rows}) == len(theme_sizes)
    for _, _, theme_id, theme_size, top_terms, similarity in rows:
        assert theme_size == theme_sizes[theme_id]
        assert 0 <= similarity <= 1 and bool(top_terms) == (similarity > 0)


def _check_communities(result: DataFrame, snapshot: Path) -> None:
    rows = collect_sorted_rows(result)
    exploded_tags_sql = common_sql.explode_tags("pin_serving")
    tag_counts_sql = (
        f"SELECT tag, count(DISTINCT unique_id) FROM {exploded_tags_sql} GROUP BY tag"
    )
    assert_rows_equal(
        [row[:2] for row in rows], fetch_sql_rows(tag_counts_sql, snapshot)
    )
    community_sizes = Counter(row[2] for row in rows)
    community_by_tag = {row[0]: row[2] for row in rows}
    for _, _, community, size, _ in rows:
        assert (
            size == community_sizes[community]
            and community_by_tag[community] == community
        )


_CUSTOM_CHECKS = {
    "ingest_source_to_topic": _make_topic_check(ingest_sql.PUBLISHED_SOURCE_ROWS),
    "ingest_requests_to_topic": _make_topic_check(ingest_sql.PUBLISHED_REQUESTS),
    "archive_topic_to_files": _make_archive_check(archiving_sql.ARCHIVED_TOPIC),
    "archive_daily_increment": _make_archive_check(archiving_sql.ARCHIVED_INCREMENT),
    "stream_dedupe_with_expiry": _check_duplicate_bounds,
    "approx_distinct_pins": _check_distinct_pin_estimates,
    "approx_follower_quantiles": _check_follower_quantiles,
    "approx_most_resent_pins": _check_resend_heavy_hitters,
    "approx_already_served": _check_serving_membership,
    "category_imputation": _check_category_imputation,
    "follower_count_imputation": _check_follower_imputation,
    "download_failure_risk": _check_risk_scores,
    "pin_theme_clusters": _check_themes,
    "tag_communities": _check_communities,
}


def check_query(spark: SparkSession, name: str, snapshot: Path) -> None:
    """Run a query and validate it with its custom check or the reference SQL of the same name."""
    query = discover_queries()[name]
    result = query(spark, str(snapshot))
    if name in _CUSTOM_CHECKS:
        _CUSTOM_CHECKS[name](result, snapshot)
    else:
        reference_sql = getattr(import_module(f"{query.__module__}_sql"), name.upper())
        assert_matches_sql(result, reference_sql, snapshot)
