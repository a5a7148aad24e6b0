"""Item co-occurrence analysis over a table of distinct ``(basket, item)`` rows.

The number of pairs is quadratic in basket size, and one basket may contain every item. To limit the
cost, rare items are pruned first, identical baskets are expanded once, the longest baskets are
looked up instead of expanded, and other long baskets are processed in tiles. All results are exact.
"""

from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_position,
    arrays_overlap,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from corkboard.functions.numbers import ceil_div
from corkboard.operators.joins import find_hot_keys, salted_join
from corkboard.scratch import RollingCheckpoint, materialize
from corkboard.session import get_shuffle_partitions

# Baskets above this size count as long and are never collected into one row to generate pairs.
CHUNK_SIZE = 256
# Maximum number of long basket IDs held on the driver. Any other long baskets are paired in tiles.
MAX_UNEXPANDED_BASKETS = 1000


@dataclass(frozen=True)
class Baskets:
    """Materialized ``(basket, item)`` rows in ``members``, with an upper bound on the row count."""

    members: DataFrame
    row_count: int
    piece_size: int = CHUNK_SIZE

    @classmethod
    def of(
        cls, df: DataFrame, basket_col: str, item_col: str, piece_size: int = CHUNK_SIZE
    ) -> Self:
        """Build baskets from two columns of ``df``, dropping duplicates."""
        distinct = df.select(basket_col, item_col).distinct()
        members = materialize(distinct.toDF("basket", "item"), "members")
        return cls(members, members.count(), piece_size)

    def join(self, lookup: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Join the members to a lookup table keyed by basket or item, salting hot keys."""
        hot_keys = find_hot_keys(self.members, [key], self.row_count)
        return salted_join(self.members, lookup, [key], how, hot_keys)

    def sizes(self) -> DataFrame:
        """Return the ``size`` of each ``basket``."""
        return self.members.groupBy("basket").agg(count("*").alias("size"))


def _explode_leading_items(
    item_lists: DataFrame, leading_items: Column | str = "items"
) -> DataFrame:
    """Explode ``leading_items`` into ``item``, keeping only the subsequent items in ``items``."""
    exploded = item_lists.select("*", posexplode(leading_items).alias("_place", "item"))
    suffix = F.slice("items", col("_place") + 2, F.size("items"))
    return exploded.withColumn("items", suffix).drop("_place")


def _pairs_within_lists(item_lists: DataFrame, weight: Column) -> DataFrame:
    """Generate ``(a, b, weight)`` from short sorted ``items``, expanding identical lists once."""
    distinct_lists = item_lists.groupBy("items").agg(F.sum(weight).alias("weight"))
    pairs = _explode_leading_items(distinct_lists).select(
        "item", explode("items"), "weight"
    )
    return pairs.toDF("a", "b", "weight")


def _pairs_across_chunks(chunks: DataFrame) -> DataFrame:
    """Generate ``(a, b, weight)`` from every tile, i.e. every pair of chunks of one basket."""
    chunk_id = col("piece")
    other_id = col("other")
    replicated = chunks.withColumn(
        "other", explode(sequence(lit(0), col("pieces") - 1))
    )
    tile_key = ["basket", "row", "column"]
    left = (
        replicated.filter(chunk_id < other_id)
        .select("basket", chunk_id, other_id, "items")
        .toDF(*tile_key, "left")
    )
    right = (
        replicated.filter(chunk_id > other_id)
        .select("basket", other_id, chunk_id, "items")
        .toDF(*tile_key, "right")
    )
    # Force a shuffle join to distribute the tiles of one basket across tasks.
    tiles = left.join(right.hint("merge"), tile_key)
    pairs = tiles.withColumn("left", explode("left")).withColumn(
        "right", explode("right")
    )
    return pairs.select(least("left", "right"), greatest("left", "right"), lit(1))


def _count_pairs(baskets: Baskets, long_basket_sizes: DataFrame | None) -> DataFrame:
    """Return the ``count`` of each pair ``a`` < ``b``, given the sizes of any long baskets."""
    if long_basket_sizes is None:
        with_sizes = baskets.members.withColumn("size", lit(1))
    else:
        with_sizes = baskets.join(long_basket_sizes, "basket", "left").fillna(
            {"size": 1}
        )
    chunks = (
        with_sizes.withColumn("pieces", ceil_div(col("size"), baskets.piece_size))
        .groupBy("basket", "pieces", pmod(xxhash64("item"), "pieces").alias("piece"))
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    pairs = _pairs_within_lists(chunks, lit(1))
    if long_basket_sizes is not None:
        pairs = pairs.union(_pairs_across_chunks(chunks))
    return pairs.groupBy("a", "b").agg(F.sum("weight").alias("count"))


def _find_longest_baskets(
    baskets: Baskets, limit: int
) -> tuple[list, DataFrame | None]:
    """Return up to ``limit`` long basket IDs, longest first.

    Also return the sizes of all long baskets if there are more than ``limit``, otherwise ``None``.
    """
    sizes = baskets.sizes().filter(col("size") > baskets.piece_size)
    longest = sizes.orderBy(desc("size"), "basket").limit(limit + 1).collect()
    return [row.basket for row in longest[:limit]], (
        sizes if len(longest) > limit else None
    )


def _with_item_columns(pairs: DataFrame, items: DataFrame, max_rows: int) -> DataFrame:
    """Join the other columns of ``items`` to both pair sides, as ``<name>_a`` and ``<name>_b``."""
    joined = pairs = materialize(pairs, "pairs")
    for side in ("a", "b"):
        renamed = items.toDF(side, *(f"{name}_{side}" for name in items.columns[1:]))
        joined = salted_join(
            joined, renamed, [side], "left", find_hot_keys(pairs, [side], max_rows)
        )
    return joined


def frequent_pairs(baskets: Baskets, min_count: int) -> DataFrame:
    """Find pairs ``a`` < ``b`` that co-occur in ``count`` >= ``min_count`` baskets.

    ``count_a`` and ``count_b`` hold each item's own basket count. A frequent pair must also occur
    outside the ``min_count - 1`` longest baskets, so those are never expanded. They only add to
    the counts of candidate pairs generated from the other baskets.
    """
    longest_ids, long_basket_sizes = _find_longest_baskets(baskets, min_count - 1)
    is_unexpanded = col("basket").isin(longest_ids)
    items = baskets.members.groupBy("item").agg(
        count("*").alias("count"),
        collect_set(when(is_unexpanded, col("basket"))).alias("aside"),
    )
    items = materialize(items.filter(col("count") >= min_count), "items")
    pruned = replace(
        baskets, members=baskets.join(items, "item", "left_semi").filter(~is_unexpanded)
    )
    candidates = _count_pairs(pruned, long_basket_sizes).filter(
        col("count") + len(longest_ids) >= min_count
    )
    pairs = _with_item_columns(candidates, items, baskets.row_count)
    total_count = col("count") + F.size(array_intersect("aside_a", "aside_b"))
    pair_counts = pairs.select(
        "a", "b", total_count.alias("count"), "count_a", "count_b"
    )
    return pair_counts.filter(col("count") >= min_count)


def _count_neighbours_by_group(item_groups: DataFrame, baskets: Baskets) -> DataFrame:
    """For each group (``kind``), count the neighbours an item has through the group's baskets."""
    groups = (
        item_groups.groupBy("kind")
        .count()
        .withColumn("number", monotonically_increasing_id())
    )
    groups = materialize(groups, "kinds")
    members = groups.select(
        explode("kind").alias("basket"), col("number").alias("item")
    )
    group_baskets = replace(baskets, members=members)
    overlapping = _count_pairs(group_baskets, group_baskets.sizes()).drop("count")
    with_sizes = _with_item_columns(
        overlapping, groups.select("number", "count"), baskets.row_count
    )
    neighbour_sizes = with_sizes.select(stack(lit(2), "a", "count_b", "b", "count_a"))
    sizes_by_group = (
        groups.select("number", "count").union(neighbour_sizes).groupBy("number")
    )
    neighbour_counts = sizes_by_group.agg((F.sum("count") - 1).alias("partners"))
    return groups.join(neighbour_counts, "number").select("kind", "partners")


def count_neighbours(baskets: Baskets) -> DataFrame:
    """Count the distinct items that share a basket with each ``item``, as ``partners``.

    Items without neighbours are omitted. The longest baskets aren't expanded. Instead, items in
    exactly the same subset of them form a group (``kind``) and are neighbours of all items in
    overlapping groups, so only the groups need to be paired.
    """
    longest_ids, long_basket_sizes = _find_longest_baskets(
        baskets, MAX_UNEXPANDED_BASKETS
    )
    is_unexpanded = col("basket").isin(longest_ids)
    pairs = _count_pairs(
        replace(baskets, members=baskets.members.filter(~is_unexpanded)),
        long_basket_sizes,
    )
    item = explode(array("a", "b")).alias("item")
    if not longest_ids:
        return pairs.select(item).groupBy("item").agg(count("*").alias("partners"))

    group_key = sort_array(
        collect_list(array_position(lit(longest_ids), col("basket")))
    )
    item_groups = (
        baskets.members.filter(is_unexpanded)
        .groupBy("item")
        .agg(group_key.alias("kind"))
    )
    item_groups = materialize(item_groups, "inside")
    hot_keys = find_hot_keys(item_groups, ["kind"], baskets.row_count)
    unexpanded_counts = salted_join(
        item_groups,
        _count_neighbours_by_group(item_groups, baskets),
        ["kind"],
        hot=hot_keys,
    )
    pairs = _with_item_columns(pairs, item_groups, baskets.row_count)
    uncounted_pairs = pairs.filter(~arrays_overlap("kind_a", "kind_b").eqNullSafe(True))
    partial_counts = unexpanded_counts.select("item", "partners").union(
        uncounted_pairs.select(item, lit(1))
    )
    return partial_counts.groupBy("item").agg(F.sum("partners").alias("partners"))


def _explode_leading_items_distributed(
    item_lists: DataFrame, piece_size: int
) -> DataFrame:
    """Run :func:`_explode_leading_items` across tasks, in chunks of ``piece_size`` items."""
    starts = sequence(lit(1), greatest(F.size("items"), lit(1)), lit(piece_size))
    suffixes = item_lists.withColumn("_start", explode(starts))
    suffixes = suffixes.withColumn(
        "items", F.slice("items", "_start", F.size("items"))
    ).drop("_start")
    repartitioned = suffixes.repartition(
        get_shuffle_partitions(item_lists.sparkSession), "prefix", "items"
    )
    return _explode_leading_items(repartitioned, F.slice("items", 1, piece_size))


def frequent_itemsets(baskets: Baskets, min_count: int, max_size: int) -> DataFrame:
    """Find itemsets of size 2 to ``max_size`` with ``count`` >= ``min_count``, as sorted ``items``.

    Itemsets grow by one item per iteration. Each intermediate row represents the baskets containing
    a frequent ``prefix`` and lists the later ``items`` that extend it to a frequent itemset; no
    others can extend it further. Unlike FP-growth, this stops at ``max_size``, so a long list
    shared by several baskets isn't expanded into all its subsets. List length is bounded by the
    number of frequent items, which is at most ``row_count / min_count``.
    """
    is_frequent = col("count") >= min_count
    frequent_items = baskets.members.groupBy("item").count().filter(is_frequent)
    # Sort by ascending frequency so that the most common items never prefix a long list.
    sorted_items = sort_array(collect_list(struct("count", "item")))["item"]
    item_lists = (
        baskets.join(frequent_items, "item")
        .groupBy("basket")
        .agg(sorted_items.alias("items"))
    )
    item_lists = (
        item_lists.groupBy("items").count().withColumn("prefix", F.slice("items", 1, 0))
    )

    checkpoint = RollingCheckpoint("prefixes")
    itemsets = []
    extended_prefix = array_append("prefix", col("item"))
    for size in range(2, max_size + 1):
        item_lists = _explode_leading_items_distributed(item_lists, baskets.piece_size)
        item_lists = item_lists.select(
            extended_prefix.alias("prefix"), "items", "count"
        )
        item_lists = checkpoint.save(item_lists.filter(F.size("items") > 0))
        candidates = item_lists.select(
            "prefix", explode("items").alias("item"), "count"
        )
        counts = candidates.groupBy("prefix", "item").agg(F.sum("count").alias("count"))
        itemsets.append(materialize(counts.filter(is_frequent), "sets"))
        if size < max_size:
            extensions = (
                itemsets[-1]
                .groupBy("prefix")
                .agg(collect_list("item").alias("allowed"))
            )
            hot_keys = find_hot_keys(item_lists, ["prefix"], baskets.row_count)
            item_lists = salted_join(
                item_lists,
                extensions.filter(F.size("allowed") > 1),
                ["prefix"],
                hot=hot_keys,
            )
            item_lists = item_lists.withColumn(
                "items", array_intersect("items", "allowed")
            ).drop("allowed")
    return reduce(DataFrame.union, itemsets).select(
        sort_array(extended_prefix).alias("items"), "count"
    )
