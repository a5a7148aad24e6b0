"""Tag co-occurrence analysis and clustering of pins by shared images.

A pin is identified by ``unique_id``, and its tags are the union of the tags on all its rows.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping,
    ifnull,
    isnotnull,
    lit,
    size,
    xxhash64,
)

from corkboard.functions.text import parse_tags
from corkboard.operators.baskets import (
    Baskets,
    frequent_pairs,
    frequent_itemsets,
    count_neighbours,
)
from corkboard.operators.graphs import (
    co_occurrence_pagerank,
    connected_components,
    modularity_communities,
)
from corkboard.operators.joins import salted_join
from corkboard.operators.ranking import most_frequent_value, top_n_per_group
from corkboard.scratch import materialize


def _explode_tags(pins: DataFrame, tags: Column | None = None) -> DataFrame:
    """Explode ``tags`` (default: parsed ``tag_list``) into ``unique_id, category, tag`` rows."""
    tag = explode(parse_tags(col("tag_list")) if tags is None else tags)
    return pins.filter(isnotnull("unique_id")).select(
        "unique_id", "category", tag.alias("tag")
    )


def build_tag_baskets(pins: DataFrame) -> Baskets:
    """Build one basket per pin, with its tags as the items."""
    return Baskets.of(_explode_tags(pins), "unique_id", "tag")


def get_top_tags(pins: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each category's top tags by pin count, with their share of the category's pins."""
    # Add an empty sentinel tag to every pin. It ranks first and its count is the category size.
    tags = array_prepend(parse_tags(ifnull("tag_list", lit(""))), "")
    pin_tags = _explode_tags(pins, tags)
    counts = pin_tags.groupBy("category", "tag").agg(
        count_distinct("unique_id").alias("pin_count")
    )
    top_tags = top_n_per_group(
        counts, ["category"], [desc("pin_count"), "tag"], top_n + 1
    )
    category_size = F.max("pin_count").over(Window.partitionBy("category"))
    ranked = top_tags.select(
        "category",
        (col("place") - 1).alias("place"),
        "tag",
        "pin_count",
        (col("pin_count") / category_size).alias("pin_share"),
    )
    return ranked.filter(col("place") > 0)


def compute_tag_affinities(pins: DataFrame, min_pins: int = 3) -> DataFrame:
    """Compute the ``lift`` of each tag pair that co-occurs on at least ``min_pins`` pins."""
    baskets = build_tag_baskets(pins)
    tagged_pin_count = float(baskets.sizes().count())
    pairs = frequent_pairs(baskets, min_pins)
    tag_pairs = pairs.toDF("tag_a", "tag_b", "both_pins", "pins_a", "pins_b")
    count_product = col("pins_a").cast("double") * col("pins_b")
    return tag_pairs.withColumn(
        "lift", col("both_pins") * tagged_pin_count / count_product
    )


def find_frequent_tag_sets(
    pins: DataFrame, inverse_support: int = 1000, min_pins: int = 3, max_size: int = 4
) -> DataFrame:
    """Find tag sets on at least ``1 / inverse_support`` of tagged pins and ``min_pins`` pins."""
    baskets = build_tag_baskets(pins)
    tagged_pin_count = baskets.sizes().count()
    return frequent_itemsets(
        baskets, max(min_pins, ceil(tagged_pin_count / inverse_support)), max_size
    ).select(
        array_join("items", ",").alias("tag_set"),
        size("items").alias("set_size"),
        col("count").alias("pin_count"),
        (col("count") / tagged_pin_count).alias("support"),
    )


def compute_tag_pagerank(pins: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the degree (``partners``) and PageRank of each tag that co-occurs with another."""
    baskets = build_tag_baskets(pins)
    ranked = count_neighbours(baskets).join(
        co_occurrence_pagerank(baskets, iterations), "item"
    )
    return ranked.withColumnRenamed("item", "tag")


def detect_tag_communities(pins: DataFrame) -> DataFrame:
    """Assign each tag to a community of co-occurring tags, which is a candidate subcategory.

    A community is named after its most frequent tag. ``community_size`` is its number of tags, and
    ``category`` is the one in which they occur most. Isolated tags form singleton communities.
    """
    labels = modularity_communities(build_tag_baskets(pins)).withColumnRenamed(
        "item", "tag"
    )
    groups = _explode_tags(pins).groupingSets(
        [["tag", "category"], ["tag"]], "tag", "category"
    )
    counts = groups.agg(
        count_distinct("unique_id").alias("pin_count"),
        (grouping("category") == 1).alias("overall"),
    )
    label = coalesce("community", xxhash64("tag")).alias("label")
    labelled = counts.join(labels, "tag", "left").select(*counts.columns, label)
    labelled = materialize(labelled, "labelled")

    members = labelled.filter("overall").drop("category")
    community_names = members.groupBy("label").agg(
        most_frequent_value(col("tag"), col("pin_count")).alias("community"),
        count("*").alias("community_size"),
    )
    top_categories = (
        labelled.filter(~col("overall"))
        .groupBy("label", "category")
        .agg(F.sum("pin_count").alias("uses"))
        .groupBy("label")
        .agg(most_frequent_value(col("category"), col("uses")).alias("category"))
    )
    enriched = salted_join(
        members, community_names.join(top_categories, "label"), ["label"]
    )
    return enriched.select(
        "tag", "pin_count", "community", "community_size", "category"
    )


def cluster_by_shared_image(raw_pins: DataFrame) -> DataFrame:
    """Assign each pin to a repost cluster: a connected component of pins that share images.

    Pins sharing an image are linked to the one with the smallest ID rather than pairwise, so even
    an image used by a third of all pins produces only one edge per pin.
    """
    pins = raw_pins.filter(col("unique_id") != "")
    pin_images = pins.filter(col("image_src").startswith("http")).select(
        "unique_id", "image_src"
    )
    images = pin_images.groupBy("image_src").agg(
        F.min("unique_id").alias("first_pin"), F.max("unique_id").alias("last_pin")
    )
    shared_images = images.filter(col("first_pin") != col("last_pin"))
    edges = salted_join(pin_images, shared_images, ["image_src"]).select(
        "unique_id", "first_pin"
    )

    singleton_clusters = pins.select("unique_id", col("unique_id").alias("cluster_id"))
    clusters = singleton_clusters.union(connected_components(edges)).groupBy(
        "unique_id"
    )
    clusters = materialize(
        clusters.agg(F.min("cluster_id").alias("cluster_id")), "clusters"
    )
    cluster_sizes = clusters.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    with_sizes = salted_join(clusters, cluster_sizes, ["cluster_id"])
    return with_sizes.select("unique_id", "cluster_id", "cluster_size")
