"""Test blockwise sparse vector scoring and the models that use it. All data is synthetic."""

import random
import re
from collections import Counter

import pytest

from corkboard import scratch
from corkboard.models import scoring
from corkboard.models.categories import impute_categories
from corkboard.models.themes import find_themes
from tests.support import assert_rows_equal, make_df, collect_sorted_rows, served
from tests.test_physical_plans import get_physical_plan

VECTORS_SCHEMA = "number long, features array<string>, weights array<int>"
MODEL_SCHEMA = "feature string, label string, weight long"


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the size limits so a few dozen rows span several blocks, each scored in chunks."""
    monkeypatch.setattr(scoring, "MIN_BLOCK_ENTRIES", 50)
    monkeypatch.setattr(scoring, "MAX_BLOCK_ENTRIES", 50)
    monkeypatch.setattr(scoring, "_STEP_CELLS", 20)


@pytest.fixture
def shuffle_keys(monkeypatch) -> list[set[str]]:
    """Capture the partition keys of each shuffle upstream of a materialized DataFrame."""
    captured_keys = []
    write_and_read = scratch._write_and_read

    def capture_shuffle_keys(df, path):
        for keys in re.findall(r"hashpartitioning\((.*)\)", get_physical_plan(df)):
            captured_keys.append(set(re.findall(r"(\w+)#\d+", keys)))
        return write_and_read(df, path)

    monkeypatch.setattr(scratch, "_write_and_read", capture_shuffle_keys)
    return captured_keys


def test_block_scoring_is_exact_and_breaks_ties_by_smallest_label(spark, small_blocks):
    rng = random.Random(0)
    labels = ["a", "B", "é", "￮", "😀"]
    model = [
        (f"f{n}", label, rng.randint(-1, 2))
        for n in range(9)
        for label in labels[n % 5 :]
    ]
    model += [("wide", "a", 2**55), ("wide", "é", 2**55 + 1), ("unused", "z", 9)]
    vectors = [
        {f"f{n}": rng.randint(0, 2) for n in rng.sample(range(12), rng.randint(0, 4))}
        for _ in range(80)
    ] + [{"wide": 3}]

    def predict(vector: dict[str, int]) -> tuple:
        scores = Counter()
        for feature, label, weight in model:
            if feature in vector:
                scores[label] += vector[feature] * weight
        return min(
            scores.items(), key=lambda item: (-item[1], item[0]), default=(None, None)
        )

    rows = [
        (n, list(vector), list(vector.values())) for n, vector in enumerate(vectors)
    ]
    with scoring.materialize_vector_blocks(
        make_df(spark, rows, VECTORS_SCHEMA), "number"
    ) as blocks:
        assert blocks.count > 1
        scored_df = blocks.best(make_df(spark, model, MODEL_SCHEMA), "number")
        assert_rows_equal(
            scored_df, [(n, *predict(vector)) for n, vector in enumerate(vectors)]
        )
        unscored_df = blocks.best(make_df(spark, [], MODEL_SCHEMA), "number")
        assert_rows_equal(unscored_df, [(n, None, None) for n in range(len(vectors))])


def test_find_themes_does_not_shuffle_pin_theme_pairs(spark, shuffle_keys):
    pins = [
        {"unique_id": f"{n:02}", "category": "art", "title": f"own{n % 3}"}
        for n in range(30)
    ]
    actual = collect_sorted_rows(
        find_themes(served(spark, pins)), "unique_id", "leading_terms", "theme_size"
    )
    assert actual == [(pin["unique_id"], pin["title"], 10) for pin in pins]
    assert shuffle_keys and not any(
        keys >= {"pin_no", "theme_no"} for keys in shuffle_keys
    )


def test_impute_categories_does_not_shuffle_pin_category_pairs(spark, shuffle_keys):
    pins = [
        {
            "unique_id": f"{n:02}",
            "category": f"c{n % 3}" if n < 57 else None,
            "title": f"w{n % 3}",
        }
        for n in range(60)
    ]
    predictions_df = impute_categories(served(spark, pins)).predictions
    actual = collect_sorted_rows(
        predictions_df, "unique_id", "predicted_category", "filled_category"
    )
    assert actual == [(f"{n:02}", f"c{n % 3}", f"c{n % 3}") for n in range(60)]
    assert [keys for keys in shuffle_keys if "unique_id" in keys] == [{"unique_id"}]
