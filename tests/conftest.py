"""Shared fixtures for the Spark session and data snapshots."""

import os
from pathlib import Path

import pytest

from corkboard.operators.joins import HOT_ROWS_SETTING
from corkboard.session import build_session
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` snapshots."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def salting(spark):
    """Lower the hot-key threshold so that small inputs exercise the salted code paths."""
    with session_settings(spark, {HOT_ROWS_SETTING: "4"}):
        yield
