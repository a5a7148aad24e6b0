"""Tests for the corkboard library."""

import pytest

pytest.register_assert_rewrite("tests.support", "tests.expectations")
