"""Tests for word- and byte-level substring deduplication against brute-force window counts."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corkboard.llm import fingerprints
from corkboard.llm.blocks import TextBlock
from corkboard.llm.difference_cover import sort_suffixes
from corkboard.llm.substrings import remove_repeated_passages
from corkboard.llm.suffixes import remove_repeated_bytes
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_docs_df,
    records,
    text,
    make_df_with_conflicting_columns,
)


def mark_repeated_positions(sequences: list, width: int) -> list[list[bool]]:
    windows = [
        [tuple(s[i : i + width]) for i in range(len(s) - width + 1)] for s in sequences
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    masks = [[False] * len(sequence) for sequence in sequences]
    for mask, doc_windows in zip(masks, windows):
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                mask[i : i + width] = [True] * width
    return masks


def runs(mask: list[bool]) -> list[dict]:
    groups = [
        list(indices)
        for is_set, indices in groupby(range(len(mask)), mask.__getitem__)
        if is_set
    ]
    return [{"start": group[0], "end": group[-1] + 1} for group in groups]


def corpus(window: int) -> list[str | None]:
    exact = text(1, window)
    short = text(2, window - 1)
    long = text(3, 3 * window)
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"{text(10 + n, n * 7)} {exact}\n{text(20 + n, 9)} {short}"
            for n in range(3)
        ),
        exact.replace(" ", "\t \r"),
        exact.upper(),
        *[long] * 3,
        long[: len(long) // 2] + "!" + long[len(long) // 2 :],
        f"{text(4, window)} x {text(4, window)}",
        "la " * (window + 1),
        "lo " * window,
        text(5, window // 2),
        text(6, window // 2 + 1),
        f"{text(5, window // 2)} {text(6, window // 2 + 1)}",
    ]


@pytest.mark.parametrize("window", [1, 35])
def test_removed_passages_match_brute_force(spark, monkeypatch, window):
    monkeypatch.setattr(fingerprints, "BUCKET_SIZE", 4000)
    texts = [*corpus(window), f"{text(7, 60_000)} {text(1, window)}"]
    words = [(doc or "").encode().split() for doc in texts]
    actual = records(remove_repeated_passages(make_docs_df(spark, texts), window))
    for row, doc_words, mask in zip(
        actual, words, mark_repeated_positions(words, window), strict=True
    ):
        assert (row["n_words"], row["removed"]) == (len(doc_words), runs(mask))
        expected_words = [
            word for word, is_repeated in zip(doc_words, mask) if not is_repeated
        ]
        assert row["kept_text"].encode().split() == expected_words


def test_preserves_layout_around_removed_passage(spark):
    texts = ["A\n\nsame old\tsong  B\n", "same old song"]
    actual = records(remove_repeated_passages(make_docs_df(spark, texts), 3))
    assert [row["kept_text"] for row in actual] == ["A\n\nB\n", ""]


def test_word_hashes_avoid_polynomial_hash_collisions():
    parities = [bin(n).count("1") % 2 for n in range(2**14)]
    thue_morse_pair = [
        bytes(b"ab"[parity ^ flip] for parity in parities) for flip in (0, 1)
    ]
    hashes, counts = TextBlock([*thue_morse_pair, b"a a\0 a\0\0 a"]).words()
    assert counts.tolist() == [1, 1, 4] and len(set(hashes)) == 5


def assert_bytes_removed(spark, texts, length, **options):
    encoded = [(doc or "").encode() for doc in texts]
    actual = records(
        remove_repeated_bytes(make_docs_df(spark, texts), length, **options)
    )
    for row, doc_bytes, mask in zip(
        actual, encoded, mark_repeated_positions(encoded, length), strict=True
    ):
        assert row["removed"] == runs(mask)
        assert row["kept_bytes"] == bytes(
            byte for byte, is_repeated in zip(doc_bytes, mask) if not is_repeated
        )


def test_removed_bytes_match_brute_force(spark):
    rng = random.Random(0)
    exact, short = ("".join(rng.choices("abcdef", k=size)) for size in (200, 199))
    texts = [
        *corpus(35),
        *(f"{delimiter}{exact}{delimiter}{short}{delimiter}" for delimiter in "XY"),
        *(f"{prefix}{'ü' * 3}{short[::-1]}" for prefix in "éá"),
        "z" * 200,
        "y" * 201,
        "xw" * 3000,
        f"{text(7, 8000)}{exact}",
    ]
    assert_bytes_removed(spark, texts, 200)


@pytest.mark.parametrize("length", [1, 13])
def test_deduplicates_short_strings_over_binary_alphabet(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(40)]
    assert_bytes_removed(spark, [*texts, "q"], length)


def test_splits_skewed_anchor_without_missing_repeats(spark):
    rng, common = random.Random(1), text(1, 6)
    contexts = [["".join(rng.choices("abc", k=30)) for _ in "lr"] for _ in range(150)]
    texts = [f"{left}{common}{right}" for left, right in contexts]
    assert_bytes_removed(spark, texts, len(common.encode()) + 6, crowded_bytes=200)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=90),
    st.integers(1, 6),
    st.integers(1, 210),
)
def test_suffix_array_is_sorted_with_exact_ranks(pattern, repeats, depth):
    data = bytes(pattern * repeats + pattern[::-1])
    suffix_lengths = np.arange(len(data), 0, -1)
    suffixes, ranks = sort_suffixes(
        np.frombuffer(data, np.uint8), suffix_lengths, depth
    )
    prefixes = [data[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(
        range(len(data) - depth + 1)
    ) and prefixes == sorted(prefixes)
    assert list(ranks[1:] == ranks[:-1]) == [
        a == b for a, b in zip(prefixes, prefixes[1:])
    ]


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark, remove):
    duplicate_text = text(1, 60)
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, text(2, 60)),
        (None, text(3, 60)),
        (None, None),
    ]
    actual = records(
        remove(make_df_with_conflicting_columns(spark, rows, "removed", "places"))
    )
    assert (
        all(bool(row["removed"]) == (row["text"] == duplicate_text) for row in actual)
        and len(actual) == 5
    )
    assert_extra_columns_preserved(actual)
    assert records(remove(make_docs_df(spark, []))) == []
