"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corkboard.llm.jaccard import cluster_near_duplicates, find_similar_pairs
from corkboard.llm.signature_trees import (
    SignatureTree,
    find_similar_sets,
    token_bitmaps,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_docs_df,
    generate_words,
    records,
    text,
    make_df_with_conflicting_columns,
)


def shingles(doc_text: str | None, width: int) -> frozenset:
    words = (doc_text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def links(sets: list, threshold_pct: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    }


def components(num_nodes: int, edges: set[tuple[int, int]]) -> list[int]:
    labels = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return labels


def corpus() -> list[str | None]:
    rng = random.Random(0)

    def make_edited_text(seed: int, size: int, num_edits: int) -> str:
        words = generate_words(seed, size)
        for _ in range(num_edits):
            words[rng.randrange(size)] = rng.choice(["x", "y"])
        return " ".join(words)

    chain_words = generate_words(9, 200)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(make_edited_text(1, 120, rng.randrange(6)) for _ in range(90)),
        *(make_edited_text(2 + i % 3, 60, rng.randrange(3)) for i in range(20)),
        *(" ".join(chain_words[start : start + 80]) for start in range(0, 120, 5)),
        # These pairs share 17 and 16 of 20 shingles, so the first is exactly at the 0.85 threshold.
        *(text(7, size) for size in (23, 20)),
        *(text(8, size) for size in (23, 19)),
        *(f"{text(6, 100)} {text(100 + i, 12)}" for i in range(15)),
        *("Two Words", "two\twords", "É b", "é b"),
        *(f"{text(5, 20_000)} {suffix}" for suffix in "ab"),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("tree_shingles", [2**18, 500])
def test_clusters_match_brute_force_connected_components(spark, tree_shingles):
    shingle_sets = [shingles(doc_text, 4) for doc_text in corpus()]
    results = records(
        cluster_near_duplicates(make_docs_df(spark, corpus()), 4, 0.85, tree_shingles)
    )
    assert [row["n_shingles"] for row in results] == list(map(len, shingle_sets))
    assert [row["component_id"] for row in results] == components(
        len(shingle_sets), links(shingle_sets, 85)
    )
    assert all(
        row["is_duplicate"] == (row["doc_id"] != row["component_id"]) for row in results
    )


def test_similar_pairs_and_set_ids_match_brute_force(spark, salting):
    shingle_sets = [shingles(doc_text, 5) for doc_text in corpus()]
    docs_df, pairs_df = find_similar_pairs(
        make_docs_df(spark, corpus()), tree_shingles=2000
    )
    set_ids = [row["set_id"] for row in records(docs_df)]
    actual_pairs = list(map(tuple, pairs_df.collect()))
    expected_pairs = {
        tuple(sorted((set_ids[a], set_ids[b]))) for a, b in links(shingle_sets, 80)
    }
    assert sorted(actual_pairs) == sorted(
        pair for pair in expected_pairs if pair[0] != pair[1]
    )
    assert all(
        shingle_sets[set_id] == doc_shingles
        for set_id, doc_shingles in zip(set_ids, shingle_sets)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1),
    st.integers(1, 100),
)
def test_tree_traversal_finds_all_similar_pairs(sets, threshold_pct):
    sizes = np.array(list(map(len, sets)))
    set_ids = np.arange(len(sets))
    bitmaps = token_bitmaps(
        np.array([token for token_set in sets for token in token_set]), sizes
    )
    tree = SignatureTree(set_ids, bitmaps, sizes, len(sets).bit_length())
    actual_pairs = find_similar_sets(tree, tree, Fraction(threshold_pct, 100), set_ids)
    assert sorted(tuple(sorted(pair)) for pair in actual_pairs) == sorted(
        links(sets, threshold_pct)
    )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text_a, text_b = text(1, 30), text(2, 30)
    rows = [
        (None, text_a),
        (7, text_a),
        (7, text_a),
        (9, text_a),
        (None, text_b),
        (None, text_b),
        (9, None),
    ]
    results = records(
        cluster_near_duplicates(
            make_df_with_conflicting_columns(spark, rows, "component_id", "size", "set")
        )
    )
    deduplicated = {
        (row["doc_id"], row["text"]) for row in results if not row["is_duplicate"]
    }
    assert (
        deduplicated == {(7, text_a), (None, text_b), (9, None)}
        and sum(row["is_duplicate"] for row in results) == 4
    )
    assert {(row["component_id"], row["text"]) for row in results} == deduplicated
    assert_extra_columns_preserved(results)


def test_empty_input_returns_no_clusters(spark):
    assert records(cluster_near_duplicates(make_docs_df(spark, []))) == []
