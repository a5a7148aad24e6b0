"""Test the skew-handling operators against brute-force Python implementations."""

import hashlib
import random
from collections import Counter, defaultdict
from functools import reduce
from itertools import combinations, permutations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    input_file_name,
    lit,
    md5,
    spark_partition_id,
    when,
)

from corkboard.operators.baskets import (
    Baskets,
    frequent_pairs,
    frequent_itemsets,
    count_neighbours,
)
from corkboard.operators.graphs import co_occurrence_pagerank, connected_components
from corkboard.operators.joins import find_hot_keys, salted_join
from corkboard.operators.offsets import limit_messages, is_unread
from corkboard.operators.ranking import exact_percentiles
from corkboard.operators.running import RunningAggregate, with_running_aggregates
from corkboard.operators.selection import number_rows
from corkboard.operators.sketches import BloomFilter, find_heavy_hitters
from tests.support import (
    assert_rows_equal,
    make_df,
    collect_sorted_rows,
    session_settings,
)

NO_AQE_OR_BROADCAST_CONFIG = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_skewed_df(spark, num_rows: int = 6000):
    """Return an eight-partition DataFrame in which every third row has the same key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 100 > 1, col("id"))
    return spark.range(0, num_rows, 1, 8).select(key.alias("key"))


def get_max_partition_share(df, partition_col) -> float:
    sizes = [
        count
        for _, count in collect_sorted_rows(
            df.select(partition_col.alias("part")).groupBy("part").count()
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, salting, how):
    df = make_skewed_df(spark, 600)
    lookup_df = make_df(
        spark, [(0, "a"), (0, "b"), (5, "c"), (None, "d")], "key bigint, value string"
    )
    assert_rows_equal(
        salted_join(df, lookup_df, ["key"], how),
        collect_sorted_rows(df.join(lookup_df, "key", how)),
    )


def test_salted_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        salted_join(make_skewed_df(spark), make_df(spark, [(0,)], "key int"), ["key"])


def test_salted_join_reduces_partition_skew(spark, salting):
    df = make_skewed_df(spark)
    lookup_df = df.groupBy("key").count()
    assert len(find_hot_keys(df, ["key"])) == 2
    with session_settings(spark, NO_AQE_OR_BROADCAST_CONFIG):
        assert (
            get_max_partition_share(df.join(lookup_df, "key"), spark_partition_id())
            > 1 / 3
        )
        assert (
            get_max_partition_share(
                salted_join(df, lookup_df, ["key"]), spark_partition_id()
            )
            < 1 / 4
        )


def test_running_aggregates_span_block_boundaries(spark):
    rng = random.Random(0)
    rows = [
        (group, n, rng.choice([None, rng.randrange(99)]))
        for group in "ab"
        for n in range(50)
    ]
    df = make_df(spark, rows, "g string, n int, v int")
    value, block = col("v"), floor(col("n") / 7)
    result_df = with_running_aggregates(
        df,
        ["g"],
        ["n"],
        block,
        s=RunningAggregate.sum(value),
        m=RunningAggregate.max(value),
    )

    def get_preceding(group, end):
        return [v for g, n, v in rows if g == group and n < end and v is not None]

    assert_rows_equal(
        result_df.select("g", "n", "s", "m", "s_overall"),
        [
            (
                g,
                n,
                sum(get_preceding(g, n)),
                max(get_preceding(g, n), default=None),
                sum(get_preceding(g, 50)),
            )
            for g, n, _ in rows
        ],
    )


def test_percentiles_are_exact_across_full_int_range(spark):
    rng = random.Random(0)
    values = sorted(rng.choice([5, rng.randrange(-(2**31), 2**31)]) for _ in range(997))
    rows = [(None, value) for value in values] + [(None, None), ("empty", None)]
    counts_df = make_df(spark, rows, "g string, v int").groupBy("g", "v").count()
    assert_rows_equal(
        exact_percentiles(
            counts_df, "g", "v", {"low": 0, "p10": 10, "p99": 99, "high": 100}
        ),
        [
            (None, 997, 1, values[0], values[99], values[987], values[-1]),
            ("empty", 0, 1, None, None, None, None),
        ],
    )


def test_number_rows_follows_sort_order_and_distributes_duplicates(spark):
    df = make_skewed_df(spark)
    sorted_keys = sorted(
        (key for (key,) in collect_sorted_rows(df)),
        key=lambda key: -1 if key is None else key,
    )
    numbered = number_rows(df, ["key"])
    assert_rows_equal(numbered.rows, enumerate(sorted_keys))
    assert get_max_partition_share(numbered.rows, input_file_name()) < 1 / 4
    assert_rows_equal(numbered.at([-1, 5999, 5999, 6000]), [(5999, sorted_keys[-1])])


def test_sampling_is_seeded_and_independent_of_partitioning(spark):
    positions = [
        int(hashlib.md5(f"7:{n}".encode()).hexdigest()[:15], 16) % 10 for n in range(40)
    ]
    for num_partitions in (1, 5):
        numbered = number_rows(
            spark.range(100, 110).repartition(num_partitions), ["id"]
        )
        assert_rows_equal(
            numbered.sample(40, seed=7),
            [(n, p, 100 + p) for n, p in enumerate(positions)],
        )
    assert number_rows(spark.range(0), ["id"]).sample(5).count() == 0


@pytest.mark.parametrize("limit", [1, 2, 3, 5, 9])
def test_limit_messages_handles_block_and_partition_boundaries(spark, limit):
    offsets = [
        (partition, offset)
        for partition in (0, 3)
        for offset in (7, 65_535, 65_536, 2**40)
    ]
    topic_df = make_df(
        spark, reversed(offsets), "msg_partition bigint, msg_offset bigint"
    )
    assert_rows_equal(limit_messages(topic_df, limit), offsets[:limit])


def generate_baskets(long_ones: int) -> list[list[str]]:
    rng = random.Random(long_ones)
    items = [f"t{n:02}" for n in range(24)]
    small_baskets = [rng.sample(items[:12], rng.randrange(1, 5)) for _ in range(40)]
    large_baskets = [rng.sample(items, 18 - n) for n in range(long_ones)]
    return [
        sorted(basket)
        for basket in [*small_baskets, *small_baskets[:5], *large_baskets, ["alone"]]
    ]


def as_baskets(spark, baskets: list[list[str]]) -> Baskets:
    rows = [(f"b{n}", item) for n, basket in enumerate(baskets) for item in basket * 2]
    return Baskets.of(
        make_df(spark, rows, "b string, i string"), "b", "i", piece_size=5
    )


@pytest.mark.parametrize("long_ones", [1, 4])
def test_pair_counts_are_exact_when_large_baskets_are_isolated_or_tiled(
    spark, salting, long_ones
):
    baskets = generate_baskets(long_ones)
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    spark_baskets = as_baskets(spark, baskets)
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 3
    ]
    assert_rows_equal(frequent_pairs(spark_baskets, 3), expected)
    assert_rows_equal(
        count_neighbours(spark_baskets),
        Counter(item for pair in pair_counts for item in pair).items(),
    )


def test_basket_with_all_items_avoids_pair_explosion(spark):
    items_df = spark.range(60_000).toDF("item")
    pair_dfs = [
        items_df.select(floor(col("item") / 2) * 2 + replica, "item")
        for replica in (0, 1)
    ]
    members_df = (
        items_df.select(lit(-1).alias("basket"), "item")
        .union(pair_dfs[0])
        .union(pair_dfs[1])
    )
    baskets = Baskets.of(members_df, "basket", "item")
    assert_rows_equal(
        frequent_pairs(baskets, 3).groupBy("count").agg(F.count("*")), [(3, 30_000)]
    )
    assert_rows_equal(
        count_neighbours(baskets).groupBy("partners").count(), [(59_999, 60_000)]
    )


def test_count_neighbours_avoids_pair_explosion_for_multiple_large_baskets(spark):
    item_ranges = {
        0: (0, 60_000),
        1: (0, 60_000),
        2: (50_000, 90_000),
        3: (89_999, 90_001),
    }
    basket_dfs = [
        spark.range(*bounds).withColumn("basket", lit(basket_id))
        for basket_id, bounds in item_ranges.items()
    ]
    baskets = Baskets.of(reduce(DataFrame.union, basket_dfs), "basket", "id")
    expected = [
        (59_999, 50_000),
        (89_999, 10_000),
        (39_999, 29_999),
        (40_000, 1),
        (1, 1),
    ]
    assert_rows_equal(count_neighbours(baskets).groupBy("partners").count(), expected)


def test_offset_filter_is_exact_when_partitions_exceed_comparison_limit(spark):
    offsets = [
        (partition, offset) for partition in range(130) for offset in range(0, 140, 7)
    ]
    topic_df = make_df(spark, offsets, "msg_partition bigint, msg_offset bigint")
    unread_df = topic_df.filter(
        is_unread({partition: partition for partition in range(129)})
    )
    assert_rows_equal(
        unread_df, [(p, offset) for p, offset in offsets if offset >= p or p == 129]
    )


def test_frequent_itemsets_are_exact(spark, salting):
    baskets = generate_baskets(long_ones=3)
    itemset_counts = Counter(
        s
        for basket in baskets
        for size in (2, 3, 4)
        for s in combinations(basket, size)
    )
    expected = [
        (list(items), count) for items, count in itemset_counts.items() if count >= 3
    ]
    assert_rows_equal(frequent_itemsets(as_baskets(spark, baskets), 3, 4), expected)


@pytest.mark.parametrize("small", [1000, 0], ids=["broadcast", "joined"])
def test_co_occurrence_pagerank_matches_edge_list_pagerank(spark, salting, small):
    baskets = generate_baskets(long_ones=1)
    edges = Counter(pair for basket in baskets for pair in permutations(basket, 2))
    out_degree = Counter(a for a, _ in edges.elements())
    scores = dict.fromkeys(out_degree, 1 / len(out_degree))
    for _ in range(6):
        contributions = defaultdict(float)
        for (a, b), weight in edges.items():
            contributions[b] += scores[a] * weight / out_degree[a]
        scores = {
            item: 0.15 / len(scores) + 0.85 * contributions[item] for item in scores
        }
    assert_rows_equal(
        co_occurrence_pagerank(as_baskets(spark, baskets), 6, small=small),
        scores.items(),
    )


def test_connected_components_on_path_star_and_random_graphs(spark, salting):
    rng = random.Random(0)
    shuffled = rng.sample(range(1000, 1100), 100)
    edges = [
        *((n, n + 1) for n in range(100)),
        *zip(shuffled, shuffled[1:]),
        *((2999, n) for n in range(2000, 2100)),
        *((rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)),
        (5000, 5000),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]
    assert_rows_equal(
        connected_components(make_df(spark, edges, "a int, b int")), expected
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    value = when(row_id % 100 == 0, -1).when(row_id % 210 == 1, -2).otherwise(row_id)
    df = spark.range(0, 210_000, 1, 8).select(value.cast("string").alias("value"))
    ((heavy_hitter, estimate, total),) = collect_sorted_rows(
        find_heavy_hitters(df, "value", one_in=100)
    )
    assert (heavy_hitter, total) == (
        "-1",
        210_000,
    ) and 2100 <= estimate <= 2100 + total / 200


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(40_000).select(
        "id", md5(col("id").cast("string")).alias("key")
    )
    members_df = ids_df.filter("id < 20000")
    bloom = BloomFilter.of(members_df.union(members_df), "key")
    candidates_df = bloom.screen(ids_df, "key", "maybe").filter("maybe")
    assert candidates_df.filter("id < 20000").count() == 20_000
    assert candidates_df.filter("id >= 20000").count() < 40
    assert bloom.table.count() * 32 < 20_000 * 4
