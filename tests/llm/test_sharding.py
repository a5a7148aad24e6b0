"""Tests for the balance and data locality of k-d tree shards."""

import random
from collections import Counter, defaultdict

from pyspark.sql.functions import length

from corkboard.llm.sharding import assign_shards, write_shards
from tests.llm.samples import (
    assert_extra_columns_preserved,
    make_docs_df,
    records,
    make_df_with_conflicting_columns,
)
from tests.support import make_df


def group_by_shard(rows: list[dict]) -> dict[int, list[dict]]:
    shards = defaultdict(list)
    for row in rows:
        assert row["size"] == len((row["text"] or "").encode()) + 1
        shards[row["shard"]].append(row)
    for shard_rows in shards.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    return dict(sorted(shards.items()))


def test_splits_at_weighted_median_of_widest_dimension(spark, tmp_path):
    # The first four grid columns hold as many bytes as the other twelve.
    grid = [
        (x, y, f"{x:02}{y:02}".ljust(29 if x < 4 else 9))
        for x in range(16)
        for y in range(10)
    ]
    rows = [
        (n, text, x * 1e-3, f"https://{y}.example")
        for n, (x, y, text) in enumerate(grid)
    ]
    corpus_df = make_df(spark, rows, "doc_id long, text string, x double, site string")
    sharded_df = assign_shards(corpus_df, ["x", "site"], target_bytes=600)
    actual = records(sharded_df)
    assert [row["shard"] for row in actual] == [
        2 * (x >= 4) + (y >= 5) for x, y, _ in grid
    ]

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, shard_rows in group_by_shard(actual).items():
        (file,) = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        stored_rows = spark.read.parquet(str(file)).collect()
        assert [row.slot for row in stored_rows] == list(range(len(shard_rows)))


def test_distinguishes_strings_with_long_common_prefix(spark, salting):
    sources = ["books", *(f"web/{'site-' * 20}{letter}" for letter in "abc")]
    rows = [(n, f"{n:03}", sources[n % 4]) for n in range(200)]
    corpus_df = make_df(spark, rows, "doc_id long, text string, source string")
    actual = records(assign_shards(corpus_df, ["source"], shards=4))
    assert [row["shard"] for row in actual] == [n % 4 for n in range(200)]


def test_splits_hot_keys_and_colocates_small_duplicate_groups(spark, salting):
    rng = random.Random(0)
    texts = [
        None,
        "",
        *["hot" * 10] * 700,
        *(f"{n % 900}é" * (1 + n % 9) for n in range(1400)),
    ]
    sources = rng.choices(["big", "big", "big", None, "", "small"], k=len(texts))
    rows = [
        (n, text, "en", source) for n, (text, source) in enumerate(zip(texts, sources))
    ]
    corpus_df = make_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    corpus_df = corpus_df.withColumn("n_chars", length("text"))
    actual = records(assign_shards(corpus_df, shards=5))
    sizes = [
        sum(row["size"] for row in shard_rows)
        for shard_rows in group_by_shard(actual).values()
    ]
    assert len(sizes) == 5 and max(sizes) < 1.02 * min(sizes)
    shards_per_text = Counter(
        text for text, _ in {(row["text"], row["shard"]) for row in actual}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [
        "hot" * 10
    ]


def test_handles_edge_case_rows(spark):
    rows = [(1, "a"), (1, "a"), (None, None), (None, "z" * 1_000_000)]
    corpus_df = make_df_with_conflicting_columns(spark, rows, "shard", "size")
    actual = records(assign_shards(corpus_df, ["size", "doc_id"], shards=4))
    assert len(actual) == 4 and set(group_by_shard(actual)) <= set(range(4))
    assert_extra_columns_preserved(actual)
    assert (
        records(assign_shards(make_docs_df(spark, []), ["text", "doc_id"], shards=8))
        == []
    )
