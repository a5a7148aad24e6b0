"""Tests for model holdout accuracy, label leakage, and recovery of synthetic clusters."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from corkboard.models.categories import impute_categories
from corkboard.models.examples import deduplicate_and_split_pins
from corkboard.models.regressions import impute_followers, predict_download_failures
from corkboard.models.themes import find_themes
from corkboard.reports.networks import build_tag_baskets, detect_tag_communities
from corkboard.sources.snapshot import Snapshot
from tests.support import collect_sorted_rows, served

MODELS = {
    "category": (impute_categories, "predicted_category", "wrong"),
    "follower_count": (impute_followers, "predicted_log", 10**9),
    "downloaded": (predict_download_failures, "risk", 0),
}


@pytest.fixture
def serving(spark, data_root):
    return Snapshot(spark, data_root / "sf0.1").serving()


def test_category_accuracy_beats_majority_class_baseline(serving):
    result = impute_categories(serving)
    holdout_df = result.predictions.filter("held_out AND category IS NOT NULL")
    correct = [
        a == b
        for a, b in collect_sorted_rows(holdout_df, "category", "predicted_category")
    ]
    assert result.metrics["accuracy"] == pytest.approx(sum(correct) / len(correct))
    assert (
        result.metrics["accuracy"]
        > 0.75
        > 0.15
        > result.metrics["commonest_category_accuracy"]
    )


def test_follower_rmse_beats_mean_baseline(serving):
    result = impute_followers(serving)
    holdout_df = result.predictions.filter("held_out AND follower_count >= 0")
    errors = [
        math.log10(1 + n) - pred
        for n, pred in collect_sorted_rows(
            holdout_df, "follower_count", "predicted_log"
        )
    ]
    assert result.metrics["rmse"] == pytest.approx(
        math.hypot(*errors) / math.sqrt(len(errors))
    )
    assert result.metrics["rmse"] < 0.95 * result.metrics["training_mean_rmse"]


def test_failed_downloads_have_higher_risk_scores(serving):
    result = predict_download_failures(serving)
    holdout_df = result.predictions.filter("held_out")
    failed, succeeded = (
        collect_sorted_rows(holdout_df.filter(condition), "risk")
        for condition in ("failed", "NOT failed")
    )
    u_statistic = sum((a > b) + (a == b) / 2 for a in failed for b in succeeded)
    assert result.metrics["auc"] == pytest.approx(
        u_statistic / len(failed) / len(succeeded), abs=1e-3
    )
    assert result.metrics["auc"] > 0.78


@pytest.mark.parametrize("label", MODELS)
def test_holdout_labels_do_not_leak_into_predictions(spark, data_root, label):
    model, prediction_col, wrong_label = MODELS[label]
    pins_df = deduplicate_and_split_pins(
        Snapshot(spark, data_root / "sf0.01").serving()
    )
    corrupted_df = pins_df.withColumn(
        label, when(col("held_out"), wrong_label).otherwise(col(label))
    )
    before, after = (
        dict(collect_sorted_rows(model(df).predictions, "unique_id", prediction_col))
        for df in (pins_df, corrupted_df)
    )
    assert after == pytest.approx(before, abs=1e-6)


@pytest.mark.parametrize("label", MODELS)
def test_predictions_are_null_without_training_data(spark, label):
    model, prediction_col, _ = MODELS[label]
    pins_df = served(spark, [{"unique_id": "a"}, {"unique_id": "b"}, {}])
    assert collect_sorted_rows(model(pins_df).predictions, prediction_col) == [
        (None,),
        (None,),
    ]


@pytest.fixture
def planted(spark):
    """Build two categories of three clusters with distinct words and tags, plus one shared tag."""
    rng, pins = random.Random(0), []
    for i in range(360):
        cluster = i % 6
        pins.append(
            {
                "unique_id": f"{cluster}-{i}",
                "category": ("art", "food")[cluster // 3],
                "title": " ".join(
                    ["nice", *(f"w{cluster}x{n}" for n in rng.sample(range(8), 4))]
                ),
                "tag_list": ",".join(
                    ["common", *(f"{cluster}-{n}" for n in rng.sample(range(8), 3))]
                ),
            }
        )
    return served(
        spark, [*pins, {"unique_id": "bare"}, {"unique_id": "one", "tag_list": "alone"}]
    )


def test_themes_recover_synthetic_clusters_within_categories(planted):
    themes, terms_by_theme = defaultdict(Counter), {}
    for unique_id, theme, terms in collect_sorted_rows(
        find_themes(planted), "unique_id", "theme_id", "leading_terms"
    ):
        themes[theme][unique_id[0]] += 1
        terms_by_theme[theme] = terms
    assert themes.pop("/0").total() == 2
    assert sum(max(counts.values()) for counts in themes.values()) > 0.9 * 360
    for theme, counts in themes.items():
        assert (
            theme.endswith("/0")
            or f"w{counts.most_common(1)[0][0]}x" in terms_by_theme[theme]
        )


def test_communities_recover_synthetic_clusters_despite_shared_tag(planted):
    by_tag = {
        tag: rest
        for tag, *rest in collect_sorted_rows(
            detect_tag_communities(planted), "tag", "community", "category"
        )
    }
    assert by_tag.pop("alone") == ["alone", None]
    del by_tag["common"]
    assert len({(tag[0], community) for tag, (community, _) in by_tag.items()}) == 6
    assert len({community for community, _ in by_tag.values()}) == 6


def test_themes_use_all_terms_and_allow_many_per_category(spark):
    shared = " ".join(f"wide{n}" for n in range(150))
    titles = [f"{shared} faint", *[shared] * 29, "faint"] + [
        f"own{n % 9}" for n in range(180)
    ]
    pins = [
        {"unique_id": f"{n:03}", "category": "art", "title": t}
        for n, t in enumerate(titles)
    ]
    actual = collect_sorted_rows(
        find_themes(served(spark, pins)), "unique_id", "theme_id", "similarity"
    )
    assert len({theme for _, theme, _ in actual}) == 10
    assert actual[30][1] == actual[1][1] and actual[1][2] > 0.9


def test_co_occurring_tags_form_communities_regardless_of_tag_count(spark):
    tag_lists = [[f"{size}-{n}" for n in range(size)] for size in (16, 17, 150)] * 2
    tag_lists.append(["16-0", "17-0"])
    pins = [
        {"unique_id": str(n), "tag_list": ",".join(tags)}
        for n, tags in enumerate(tag_lists)
    ]
    actual = collect_sorted_rows(
        detect_tag_communities(served(spark, pins)), "tag", "community_size"
    )
    assert all(tag.startswith(f"{size}-") for tag, size in actual)


def test_community_modularity_beats_category_baseline(serving):
    community_by_tag = dict(
        collect_sorted_rows(detect_tag_communities(serving), "tag", "community")
    )
    counts_by_pin = defaultdict(Counter)
    volumes = Counter()
    internal_weight = 0.0
    for pin, tag in collect_sorted_rows(build_tag_baskets(serving).members):
        counts_by_pin[pin][community_by_tag[tag]] += 1
    for counts in counts_by_pin.values():
        if counts.total() > 1:
            volumes.update(counts)
            internal_weight += sum(count * (count - 1) for count in counts.values()) / (
                counts.total() - 1
            )
    total = volumes.total()
    # Baseline: labelling each tag with its most frequent category gives a modularity of 0.31.
    assert (
        internal_weight / total
        - sum((volume / total) ** 2 for volume in volumes.values())
        > 0.44
    )
