"""Validate every named query against its reference SQL or stated bounds."""

import pytest

from corkboard.operators.joins import HOT_ROWS_SETTING
from corkboard.plans.catalog import discover_queries
from tests.expectations import check_query
from tests.snapshots import generate_edge_case_tables, write_snapshot
from tests.support import assert_matches_sql, session_settings

# Disable auto-broadcast, salt even low-frequency keys, and use a time zone with a :45 UTC offset.
NON_DEFAULT_SPARK_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Chatham",
    HOT_ROWS_SETTING: "4",
}

parametrize_queries = pytest.mark.parametrize("name", discover_queries())


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@parametrize_queries
def test_query_on_realistic_snapshot(spark, data_root, name):
    """Use the ``odd`` snapshot, which adds nulls and duplicate rows, if it exists."""
    check_query(
        spark, name, data_root / ("odd" if (data_root / "odd").is_dir() else "sf0.01")
    )


@parametrize_queries
def test_query_on_edge_cases_with_non_default_config(spark, awkward, name):
    with session_settings(spark, NON_DEFAULT_SPARK_CONFIG):
        check_query(spark, name, awkward)


@pytest.mark.thorough
@parametrize_queries
def test_query_on_edge_cases_with_alternate_seed(spark, tmp_path, name):
    check_query(
        spark, name, write_snapshot(tmp_path, **generate_edge_case_tables(seed=1))
    )


@pytest.mark.thorough
@parametrize_queries
def test_query_on_empty_tables(spark, tmp_path, name):
    check_query(spark, name, write_snapshot(tmp_path))


@pytest.mark.thorough
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
@parametrize_queries
def test_query_across_scale_factors(spark, data_root, name, scale):
    check_query(spark, name, data_root / scale)


@pytest.mark.parametrize(
    "other", ["SELECT 2 AS n", "SELECT 1 AS m", "SELECT unnest([1, 1]) AS n"]
)
def test_assert_matches_sql_detects_mismatches(spark, tmp_path, other):
    assert_matches_sql(spark.sql("SELECT 1 AS n"), "SELECT 1 AS n", tmp_path)
    with pytest.raises(AssertionError):
        assert_matches_sql(spark.sql("SELECT 1 AS n"), other, tmp_path)
