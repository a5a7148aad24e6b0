"""Partition documents into size-balanced shards with similar metadata using a k-d tree.

Each tree level splits every node at the weighted median of its widest dimension. Exact medians are
found by iterative histogram refinement, so no task has to sort a node or hold it in memory.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from corkboard.llm.corpus import Corpus, text_or_empty
from corkboard.llm.workspace import Workspace, keep
from corkboard.operators.running import RunningAggregate, with_running_aggregates
from corkboard.operators.selection import number_rows
from corkboard.session import get_shuffle_partitions

# The shard count is capped because each tree level collects and broadcasts a small record per node.
MAX_SHARDS = 2**20

_HISTOGRAM_BINS = 1024
# Values use more than the minimum bits if their ranks require it. The remaining bits break ties.
_COORDINATE_BITS, _MIN_VALUE_BITS = 62, 24
_ROWS_PER_SLOT_BLOCK = 2**18
# Duplicate texts are co-located unless their total size exceeds this fraction of a shard.
_MAX_UNSPLIT_GROUP_FRACTION = 0.02


@dataclass(frozen=True)
class _SplitSearch:
    """Search state for the split point of ``node``, whose upper child has the ID ``upper``.

    The split point is between coordinates ``low`` and ``high``, ``wanted`` bytes into that range.
    """

    node: int
    upper: int
    dimension: int
    low: int
    high: int
    wanted: int


def _encode_dimensions(
    workspace: Workspace, points: DataFrame, axis_cols: Sequence[str], row_count: int
) -> tuple[DataFrame, int]:
    """Encode dimensions as order-preserving numbers; return the points and tie-breaker bit count.

    Strings are encoded as the dense rank of their full value.
    """
    value_bits = _MIN_VALUE_BITS
    for name in axis_cols:
        if isinstance(points.schema[name].dataType, NumericType):
            value = col(name).cast("double")
            points = points.withColumn(name, when(F.abs(value) < 1e300, value))
            continue
        encoded = coalesce(col(name).cast("string"), lit("")).cast("binary")
        points = points.withColumn(name, encoded)
        ranks = number_rows(points.select(name).distinct(), [name])
        value_bits = max(value_bits, ranks.count.bit_length())
        ranked = workspace.look_up(points, ranks.rows, [name], at_most=row_count)
        ranked = ranked.withColumn(name, col("row_position").cast("double"))
        points = workspace.save(ranked.select(points.columns), "ranked")
    return points, _COORDINATE_BITS - value_bits


def _compute_coordinates(
    workspace: Workspace,
    points: DataFrame,
    axis_cols: Sequence[str],
    tie_bits: int,
    max_group_bytes: float,
    row_count: int,
) -> DataFrame:
    """Compute each document's ``point``, with one coordinate per dimension.

    Each coordinate holds the scaled value in its high bits and a tie-breaker in its low bits.
    Duplicate texts share one point unless their total size exceeds ``max_group_bytes``.
    """
    ranges = points.agg(
        *(array(F.min(name), F.max(name)) for name in axis_cols)
    ).first()
    groups = points.groupBy("content").agg(
        F.count("*").alias("copies"),
        F.sum("size").alias("bytes"),
        struct(*(F.min(name).alias(name) for name in axis_cols)).alias("shared"),
    )
    groups = groups.filter((col("copies") > 1) & (col("bytes") <= max_group_bytes))
    group_values = col("shared")
    tie_hash = when(group_values.isNull(), xxhash64("row")).otherwise(col("content"))
    tie_breaker = shiftrightunsigned(tie_hash, 64 - tie_bits)

    def to_coordinate(name: str, low: float | None, high: float | None) -> Column:
        scale = (
            (2 ** (_COORDINATE_BITS - tie_bits) - 1) / (high - low)
            if low != high
            else 0.0
        )
        scaled = (coalesce(group_values[name], name) - (low or 0.0)) * scale
        return (
            shiftleft(zeroifnull(F.round(scaled).cast("long")), tie_bits) + tie_breaker
        )

    point = array(
        *(to_coordinate(name, *bounds) for name, bounds in zip(axis_cols, ranges))
    )
    joined = workspace.look_up(points, groups, ["content"], "left", row_count)
    return joined.select(
        "row", "size", point.alias("point"), lit(0).cast("long").alias("node")
    )


def _project_onto_split_dimension(
    points: DataFrame, splits: Sequence[_SplitSearch], how: str
) -> DataFrame:
    splits_df = points.sparkSession.createDataFrame(
        pa.Table.from_pylist(list(map(asdict, splits)))
    )
    joined = points.join(broadcast(splits_df), "node", how)
    return joined.withColumn("x", col("point")[col("dimension").cast("int")])


def _init_split_searches(
    points: DataFrame, leaf_counts: dict[int, int], num_dimensions: int, tie_bits: int
) -> list[_SplitSearch]:
    """Start a search over the full range of the widest dimension of each node with multiple leaves."""
    axes = [col("point")[axis] for axis in range(num_dimensions)]
    bounding_boxes = points.groupBy("node").agg(
        F.sum("size"), array(*map(F.min, axes)), array(*map(F.max, axes))
    )
    searches = []
    for node, size, lows, highs in bounding_boxes.collect():
        if lower_leaves := leaf_counts[node] // 2:
            widths = [
                (high >> tie_bits) - (low >> tie_bits) for low, high in zip(lows, highs)
            ]
            axis = widths.index(max(widths))
            target_bytes = size * lower_leaves // leaf_counts[node]
            searches.append(
                _SplitSearch(
                    node,
                    node + lower_leaves,
                    axis,
                    lows[axis],
                    highs[axis],
                    target_bytes,
                )
            )
    return searches


def _find_weighted_medians(
    points: DataFrame, searches: Sequence[_SplitSearch]
) -> list[_SplitSearch]:
    """Refine each search until ``high`` is the last coordinate below the split point."""
    finished = []
    active = {search.node: search for search in searches}
    bin_index = expr(f"(x - low) DIV ((high - low) DIV {_HISTOGRAM_BINS} + 1)")
    while active:
        bins = (
            _project_onto_split_dimension(points, list(active.values()), "inner")
            .filter("x BETWEEN low AND high")
            .groupBy("node", "wanted", bin_index.alias("bin"))
            .agg(
                F.sum("size").alias("size"),
                F.min("x").alias("low"),
                F.max("x").alias("high"),
            )
        )
        preceding_bytes = F.sum("size").over(
            Window.partitionBy("node").orderBy("bin")
        ) - col("size")
        bins = bins.select(
            "node",
            "low",
            "high",
            "size",
            (col("wanted") - preceding_bytes).alias("rest"),
        )
        for node, low, high, size, remaining_bytes in bins.filter(
            "rest >= 0 AND rest < size"
        ).collect():
            search = active.pop(node)
            if low < high:
                active[node] = replace(
                    search, low=low, high=high, wanted=remaining_bytes
                )
            else:
                finished.append(
                    replace(
                        search, high=high if 2 * remaining_bytes >= size else high - 1
                    )
                )
    return finished


def _assign_slots(points: DataFrame, shards: int, row_count: int) -> DataFrame:
    num_partitions = get_shuffle_partitions(points.sparkSession)
    blocks_per_shard = (
        1 + max(num_partitions, row_count // _ROWS_PER_SLOT_BLOCK) // shards
    )
    block = pmod(F.hash("row"), blocks_per_shard)
    assignments = points.select("row", "size", col("node").cast("int").alias("shard"))
    numbered = with_running_aggregates(
        assignments, ["shard"], [block, "row"], block, slot=RunningAggregate.sum(lit(1))
    )
    return numbered.drop("slot_overall")


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
    target_bytes: int = 2**30,
    shards: int | None = None,
) -> DataFrame:
    """Partition documents on the ``dimensions`` columns into shards of about ``target_bytes``.

    If ``shards`` is set, the target is the total size divided by ``shards``. Nodes with an odd leaf
    count are split in proportion to their children's leaf counts. A dimension's width is relative
    to its range over the whole table, measured in distinct values for strings. Duplicate texts go
    to the same shard unless that would cause skew. Adds the following columns:

    - ``size``: the text's UTF-8 byte length plus 1 for a separator, so 1 for null or empty text.
    - ``shard``: the zero-based shard ID. Oversized documents stay whole and may leave shards empty.
    - ``slot``: the contiguous, zero-based position within the shard.

    Null and non-finite values map to the low end of their dimension. Ties are broken by a hash,
    even if all rows tie. See :mod:`corkboard.llm.corpus` for other input edge cases.
    """
    if not dimensions:
        raise ValueError("a k-d tree needs a dimension")
    corpus = Corpus.of(docs)
    axis_cols = [f"axis_{axis}" for axis in range(len(dimensions))]
    with Workspace(docs.sparkSession) as workspace:
        metadata = corpus.select(
            (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
            xxhash64(text_or_empty()).alias("content"),
            *(
                col(dimension).alias(name)
                for dimension, name in zip(dimensions, axis_cols)
            ),
        )
        metadata = workspace.save(metadata, "measured")
        total_bytes, max_doc_bytes = metadata.agg(
            *(zeroifnull(agg_fn("size")) for agg_fn in (F.sum, F.max))
        ).first()
        shards = max(1, -(-total_bytes // target_bytes)) if shards is None else shards
        if not 1 <= shards <= MAX_SHARDS:
            raise ValueError(f"there can be 1 to {MAX_SHARDS} shards, not {shards}")
        max_group_bytes = max(
            max_doc_bytes, _MAX_UNSPLIT_GROUP_FRACTION * total_bytes / shards
        )
        encoded, tie_bits = _encode_dimensions(
            workspace, metadata, axis_cols, corpus.count
        )
        points = _compute_coordinates(
            workspace, encoded, axis_cols, tie_bits, max_group_bytes, corpus.count
        )
        points = workspace.save(points, "points")

        # Map each node, identified by its first shard ID, to its leaf count.
        leaf_counts = {0: shards}
        while total_bytes and max(leaf_counts.values()) > 1:
            searches = _init_split_searches(
                points, leaf_counts, len(axis_cols), tie_bits
            )
            if splits := _find_weighted_medians(points, searches):
                node = when(col("x") > col("high"), col("upper")).otherwise(col("node"))
                reassigned = _project_onto_split_dimension(
                    points, splits, "left"
                ).withColumn("node", node)
                points, prev_points = (
                    workspace.save(reassigned.select(points.columns), "points"),
                    points,
                )
                workspace.discard(prev_points)
            for first_shard, count in list(leaf_counts.items()):
                leaf_counts |= {
                    first_shard: count // 2,
                    first_shard + count // 2: count - count // 2,
                }
        assignments = keep(_assign_slots(points, shards, corpus.count), "shards")
    return corpus.attach(
        assignments,
        lambda annotations: {
            name: annotations[name] for name in assignments.columns[1:]
        },
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new directory, one file per shard, sorted by slot."""
    sorted_docs = sharded_docs.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
