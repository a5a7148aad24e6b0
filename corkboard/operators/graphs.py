"""Iterative graph algorithms. State is checkpointed to shared storage, and hot keys are salted."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from corkboard.operators.baskets import Baskets
from corkboard.operators.joins import find_hot_keys, salted_join
from corkboard.scratch import RollingCheckpoint, cached, materialize
from corkboard.session import get_shuffle_partitions

# Maximum number of narrow rows (two or three numbers) to broadcast or process in a single task.
SMALL_GRAPH_ROWS = 1_000_000
_ROWS_PER_TASK = 20_000
_CHECKPOINT_INTERVAL = 5
# Fixed-point weight of one membership. Integer sums don't depend on the order of addition.
_MEMBERSHIP = 2**24
# Stop after this many iterations without improvement, since moves can oscillate.
_MAX_STALLED_ITERATIONS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two node columns. Each iteration reattaches a node's smaller neighbours to the
    smallest of them, then shortcuts one step towards the root. These are the small-star and
    large-star operations of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    They never increase the edge count, and they roughly halve path lengths in each iteration.
    """
    endpoints = edges.columns
    node = col("node")
    neighbour = col("neighbour")
    parent = col("parent")
    oriented = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("neighbour")
    )
    checkpoint = RollingCheckpoint("components")
    edges = checkpoint.save(oriented.filter(node != neighbour).distinct())
    edge_count = changed_count = edges.count()
    while changed_count:
        parents = edges.groupBy("node").agg(F.min(neighbour).alias("parent"))
        hot_keys = find_hot_keys(edges, ["node"], edge_count)
        small_star = salted_join(edges, parents, ["node"], hot=hot_keys).select(
            when(neighbour == parent, node).otherwise(neighbour).alias("node"),
            parent.alias("neighbour"),
            (neighbour != parent).alias("moved"),
        )
        hot_keys = find_hot_keys(small_star, ["neighbour"], edge_count)
        large_star = (
            salted_join(
                small_star,
                parents.toDF("neighbour", "parent"),
                ["neighbour"],
                "left",
                hot_keys,
            )
            .groupBy("node", coalesce(parent, neighbour).alias("neighbour"))
            .agg(bool_or(col("moved") | parent.isNotNull()).alias("moved"))
        )
        edges = checkpoint.save(large_star)
        edge_count, changed_count = edges.agg(count("*"), count_if("moved")).first()
    return edges.select(node, neighbour.alias("root"))


def _build_transition_weights(baskets: Baskets) -> tuple[DataFrame, DataFrame]:
    """Return ``node`` IDs for items with neighbours, and each node's weight (``share``) per pool.

    A pool is a basket with more than one item. Each node also gets its own pool with a negative
    weight, which cancels the self-loops through its other pools.
    """
    row_id = monotonically_increasing_id()
    pools = baskets.sizes().filter(col("size") > 1)
    pools = materialize(pools.withColumn("pool", row_id), "pools")
    members = materialize(baskets.join(pools, "basket").drop("basket"), "shared")
    items = members.groupBy("item").agg(
        count("*").alias("pools"), F.sum(col("size") - 1).alias("outflow")
    )
    nodes = materialize(items.withColumn("node", row_id), "nodes")
    weights = salted_join(
        members,
        nodes,
        ["item"],
        hot=find_hot_keys(members, ["item"], baskets.row_count),
    )
    weights = weights.select("pool", "node", (1 / col("outflow")).alias("share"))
    self_loop_corrections = nodes.select(
        bitwise_not("node"), "node", -col("pools") / col("outflow")
    )
    return nodes, materialize(weights.union(self_loop_corrections), "flows")


def co_occurrence_pagerank(
    baskets: Baskets,
    iterations: int = 20,
    damping: float = 0.85,
    small: int = SMALL_GRAPH_ROWS,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``item`` with neighbours in the co-occurrence graph.

    Item-to-item edges are never materialized. Scores propagate from items to baskets and back to
    items, which costs one row per membership rather than one per pair. With at most ``small``
    items, the scores are broadcast and every basket fits in a task, so the memberships aren't
    reshuffled. Larger graphs use salted joins for both steps.
    """
    nodes, transitions = _build_transition_weights(baskets)
    node_count = max(nodes.count(), 1)
    inflow = F.sum(col("share") * col("score"))
    if node_count <= small:
        num_partitions = min(
            get_shuffle_partitions(transitions.sparkSession),
            1 + baskets.row_count // _ROWS_PER_TASK,
        )
        transitions = transitions.repartition(
            num_partitions, "pool"
        ).sortWithinPartitions("pool")

        def propagate_scores(scores: DataFrame) -> DataFrame:
            scored = transitions.join(broadcast(scores), "node")
            return scored.withColumn("pooled", inflow.over(Window.partitionBy("pool")))

    else:
        hot_nodes = find_hot_keys(transitions, ["node"])
        hot_pools = find_hot_keys(transitions, ["pool"])

        def propagate_scores(scores: DataFrame) -> DataFrame:
            scored = salted_join(transitions, scores, ["node"], hot=hot_nodes)
            totals = scored.groupBy("pool").agg(inflow.alias("pooled"))
            return salted_join(transitions, totals, ["pool"], hot=hot_pools)

    checkpoint = RollingCheckpoint("scores")
    scores = nodes.select("node", lit(1 / node_count).alias("score"))
    next_score = ((1 - damping) / node_count + damping * F.sum("pooled")).alias("score")
    with cached(transitions):
        for remaining in reversed(range(iterations)):
            scores = propagate_scores(scores).groupBy("node").agg(next_score)
            if remaining % _CHECKPOINT_INTERVAL == 0:
                scores = checkpoint.save(scores)
    return nodes.join(scores, "node").select("item", "score")


def _find_best_communities(
    members: DataFrame, labels: DataFrame, total_degree: int
) -> DataFrame:
    """Find the ``best`` community for each ``node``, the one with the highest modularity gain.

    ``members`` has each node's number of ``items`` per ``basket`` and that basket's ``weight``.
    ``labels`` has its ``degree`` and current community (``own``). ``score`` is the node's
    modularity contribution in its current community, and ``possible`` is that in the best one.
    """
    node, community, degree, current = map(col, ("node", "community", "degree", "own"))
    item_count = col("items")
    is_current = (community == current).cast("int")
    labelled = salted_join(
        members, labels, ["node"], hot=find_hot_keys(members, ["node"], total_degree)
    )
    community_counts = (
        labelled.groupBy("basket", current)
        .sum("items")
        .toDF("basket", "community", "count")
    )
    edge_weight = (
        F.sum((col("count") - item_count * is_current) * col("weight") * item_count)
        / _MEMBERSHIP
    )
    community_weights = (
        salted_join(
            labelled,
            community_counts,
            ["basket"],
            hot=find_hot_keys(members, ["basket"], total_degree),
        )
        .groupBy(node, degree, current, community)
        .agg(edge_weight.alias("tie"))
    )
    volumes = labels.groupBy(current.alias("community")).agg(
        F.sum(degree).alias("volume")
    )
    gain = (
        col("tie") - degree / total_degree * (col("volume") - degree * is_current)
    ) / total_degree
    return (
        salted_join(
            community_weights,
            volumes,
            ["community"],
            hot=find_hot_keys(community_counts, ["community"], total_degree),
        )
        .groupBy(node, degree, current)
        .agg(
            F.max(struct(gain, is_current, community))["community"].alias("best"),
            F.sum(gain * is_current).alias("score"),
            F.max(gain).alias("possible"),
        )
    )


def _run_local_moving(
    members: DataFrame, total_degree: int, tolerance: float
) -> DataFrame:
    """Move nodes until the gain is below ``tolerance``; return each one's community as ``own``."""
    # Start each item in its shortest basket's community, so that long baskets start with few items.
    initial_label = xxhash64(F.max(struct("weight", "basket")))
    labels = members.groupBy("node").agg(
        count("*").alias("degree"), initial_label.alias("own")
    )
    checkpoint = RollingCheckpoint("communities")
    scores = []
    while True:
        best_moves = checkpoint.save(
            _find_best_communities(members, labels, total_degree)
        )
        score, potential_score = best_moves.agg(
            F.sum("score"), F.sum("possible")
        ).first()
        scores.append(score)
        has_stalled = (
            len(scores) > _MAX_STALLED_ITERATIONS
            and score < max(scores[:-_MAX_STALLED_ITERATIONS]) + tolerance
        )
        if potential_score < score + tolerance or has_stalled:
            return best_moves.select("node", "own")
        # Freeze a different quarter of the nodes each iteration so that neighbours don't oscillate.
        can_move = pmod(xxhash64("node", lit(len(scores))), lit(4)) > 0
        next_label = when(can_move, col("best")).otherwise(col("own"))
        labels = best_moves.select("node", "degree", next_label.alias("own"))


def _merge_mutual_best_pairs(members: DataFrame, total_degree: int) -> DataFrame:
    """Merge mutual best matches into one community (``own``), with the modularity ``gain``."""
    singletons = members.groupBy("node").agg(
        F.sum("items").alias("degree"), F.min("node").alias("own")
    )
    best_moves = materialize(
        _find_best_communities(members, singletons, total_degree), "choices"
    )
    reversed_moves = best_moves.select("best", "node", lit(True)).toDF(
        "node", "best", "mutual"
    )
    return best_moves.join(reversed_moves, ["node", "best"], "left").select(
        "node",
        when(col("mutual"), least("node", "best")).otherwise(col("node")).alias("own"),
        when(col("mutual"), col("possible")).otherwise(0.0).alias("gain"),
    )


def modularity_communities(baskets: Baskets, tolerance: float = 1e-3) -> DataFrame:
    """Assign a ``community`` to each ``item`` with neighbours in the co-occurrence graph.

    Two items in a basket of size n share an edge of weight 1 / (n - 1), so all memberships have
    equal weight. Edges are never materialized: an item's edge weight to a community is the sum,
    over its baskets, of that weight times the number of other items in the community.

    As in the Louvain method, items first move between communities, and then communities merge.
    Each phase stops once the remaining modularity gain falls below ``tolerance``.
    """
    with_sizes = baskets.join(baskets.sizes().filter(col("size") > 1), "basket")
    weight = floor(_MEMBERSHIP / (col("size") - 1)).alias("weight")
    members = with_sizes.select(
        "basket", weight, col("item").alias("node"), lit(1).alias("items")
    )
    checkpoint = RollingCheckpoint("memberships")
    members = checkpoint.save(members)
    if not (total_degree := members.count()):
        return with_sizes.select("item", xxhash64("item").alias("community"))

    labels = _run_local_moving(members, total_degree, tolerance)
    assignments = labels.toDF("item", "node")
    gain = math.inf
    while gain >= tolerance:
        labelled = salted_join(
            members,
            labels,
            ["node"],
            hot=find_hot_keys(members, ["node"], total_degree),
        )
        grouped = labelled.groupBy("basket", "weight", col("own").alias("node"))
        members = checkpoint.save(grouped.agg(F.sum("items").alias("items")))
        labels = _merge_mutual_best_pairs(members, total_degree)
        (gain,) = labels.agg(F.sum("gain")).first()
        assignments = salted_join(
            assignments,
            labels,
            ["node"],
            hot=find_hot_keys(assignments, ["node"], total_degree),
        )
        assignments = assignments.select("item", col("own").alias("node"))
    return assignments.toDF("item", "community")
