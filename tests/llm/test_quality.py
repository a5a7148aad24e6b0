"""Tests for text statistics (against a Python reference) and learned rules (on held-out data)."""

import random
from collections import Counter

import numpy as np
from pyspark.sql.functions import avg, col

from corkboard.llm.decision_lists import Condition, Rule, learn_rules
from corkboard.llm.quality import (
    REPORTED_COUNTS,
    apply_quality_rules,
    learn_quality_rules,
)
from corkboard.llm.queries import read_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_docs_df,
    records,
    text,
    make_df_with_conflicting_columns,
    uses_python_workers,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, quality int"


def counts(text: str) -> list[int]:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    ]


def test_counts_and_base_filter_match_reference(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "a a a",
            "a a a a",
            "a b c x a b c",
            "ab c d a bc d",
            "x\nx\r\nx\n \n \n\n#*$%&|<>!",
        ),
        *(text(1, 49), text(1, 50), text(2, 100_000) + " a b c" * 2),
        *("la " * 30 + text(3, size) for size in (29, 30)),
        *("".join(rng.choices("ab \n", k=200)) for _ in range(30)),
    ]
    result_df = apply_quality_rules(make_docs_df(spark, texts), [])
    for row, doc in zip(records(result_df), texts, strict=True):
        expected = counts(doc or "")
        failed = expected[0] < 50 or 2 * expected[4] > expected[0]
        assert [row[name] for name in REPORTED_COUNTS] == expected
        assert (row["base_failed"], row["kept"]) == (failed, not failed)
    assert not uses_python_workers(result_df)


def test_rejected_by_reports_first_matching_rule(spark):
    is_long = Condition("n_words", True, 60.0)
    is_uppercase = Condition("capitals_per_char", True, 0.5)
    texts = [text(1, 70).upper(), text(1, 55).upper(), text(1, 70)]
    actual = records(
        apply_quality_rules(
            make_docs_df(spark, texts),
            [Rule((is_long, is_uppercase)), Rule((is_uppercase,))],
        )
    )
    assert [(row["rejected_by"], row["kept"]) for row in actual] == [
        ("n_words > 60.0 AND capitals_per_char > 0.5", False),
        ("capitals_per_char > 0.5", False),
        (None, True),
    ]


def test_sequential_covering_learns_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(0)

    def sample(count):
        features = {name: rng.random(count) for name in "abcd"}
        return features, (features["a"] > 0.8) | (
            (features["b"] > 0.5) & (features["c"] <= 0.3)
        )

    (train_features, train_labels), (test_features, expected) = sample(6000), sample(
        4000
    )
    rules = learn_rules(
        train_features, train_labels ^ (rng.random(len(train_labels)) < 0.03)
    )
    predicted = np.any([rule.covers(test_features) for rule in rules], axis=0)
    assert (predicted == expected).mean() > 0.98
    assert sum(len(rule.conditions) for rule in rules) <= 12


def test_learned_rules_generalise_to_held_out_documents(spark, data_root):
    folder = data_root / "sf0.1"
    corpus_df, labels_df = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    is_train = col("doc_id") % 2 == 0
    rules = learn_quality_rules(
        corpus_df, labels_df.filter(is_train), max_examples=1500
    )
    result_df = apply_quality_rules(
        corpus_df.join(labels_df.filter(~is_train), "doc_id"), rules
    )
    pass_rate = avg(col("kept").cast("int"))
    rate_by_label = dict(
        result_df.filter("NOT base_failed").groupBy("quality").agg(pass_rate).collect()
    )
    assert rate_by_label[1] > 0.99 and rate_by_label[0] < 0.05


def test_handles_edge_case_rows_and_labels(spark):
    good_rows = [(n, text(n, 80)) for n in range(12)]
    bad_rows = [(n, text(n, 80).replace(" ", " ## ")) for n in range(12, 24)]
    corpus_df = make_df_with_conflicting_columns(
        spark,
        [*good_rows, *bad_rows, bad_rows[0], (None, good_rows[0][1]), (30, None)],
        "kept",
        "bad",
    )
    labels = [(n, int(n < 12)) for n in range(24)]
    labels += [(12, 1), (None, 0), (0, None), (99, 0), (30, 0)]
    rules = learn_quality_rules(corpus_df, make_df(spark, labels, LABELS_SCHEMA))
    actual = records(apply_quality_rules(corpus_df, rules))
    assert [row["doc_id"] for row in actual if row["kept"]] == [*range(12), None]
    assert len(actual) == 27
    assert_extra_columns_preserved(actual)

    assert learn_quality_rules(corpus_df, make_df(spark, [], LABELS_SCHEMA)) == ()
    assert (
        learn_quality_rules(
            make_docs_df(spark, []), make_df(spark, labels, LABELS_SCHEMA)
        )
        == ()
    )
    assert records(apply_quality_rules(make_docs_df(spark, []), rules)) == []
