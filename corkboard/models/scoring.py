"""Predict the highest-scoring label for each sparse vector with a linear model stored as a table.

Joining vectors to the model would produce a row for every vector, feature and label with that
feature. Instead, the vectors are partitioned into blocks. Each block receives the model weights for
only its own features, once, and its task computes the dot products locally.
"""

import math
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    size,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from corkboard.scratch import cached, materialize

# Bounds on the average number of vector entries per block. Smaller blocks aren't worth a task.
MIN_BLOCK_ENTRIES = 100_000
MAX_BLOCK_ENTRIES = 1_000_000
# A task processes its block in batches of roughly this many products and scores.
_STEP_CELLS = 2**15
_UNSCORED = np.iinfo(np.int64).min

# Pickle this module's helpers by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _best_labels(rows: pa.Table, model: pa.Table) -> tuple[pa.Array, pa.Array]:
    """Return each row's best label and score, given ``labels`` and ``factors`` per feature."""
    flat_labels = pc.list_flatten(model["labels"])
    labels = pc.unique(flat_labels).sort()
    label_idx = pc.index_in(flat_labels, labels).to_numpy().astype(np.int64)
    coefficients = pc.list_flatten(model["factors"]).to_numpy()
    feature_offsets = _offsets(pc.list_value_length(model["labels"]).to_numpy())

    feature_idx = pc.index_in(pc.list_flatten(rows["features"]), model["feature"])
    in_model = feature_idx.is_valid().to_numpy()
    feature_idx = feature_idx.drop_null().to_numpy()
    row_idx = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["features"]))[
        in_model
    ]
    weights = pc.list_flatten(rows["weights"]).to_numpy()[in_model].astype(np.int64)
    fanout = np.diff(feature_offsets)[feature_idx]
    product_offsets = _offsets(fanout)
    shifts = feature_offsets[feature_idx] - product_offsets[:-1]

    row_offsets = _offsets(np.bincount(row_idx, minlength=len(rows)))
    cumulative_cost = product_offsets[row_offsets[:-1]] + np.arange(len(rows)) * len(
        labels
    )
    _, batch_starts = np.unique(cumulative_cost // _STEP_CELLS, return_index=True)
    best_idx, scores = np.empty((2, len(rows)), np.int64)
    for start, end in pairwise([*batch_starts, len(rows)]):
        batch = slice(row_offsets[start], row_offsets[end])
        model_idx = np.arange(
            product_offsets[batch.start], product_offsets[batch.stop]
        ) + shifts[batch].repeat(fanout[batch])
        score_idx = ((row_idx[batch] - start) * len(labels)).repeat(
            fanout[batch]
        ) + label_idx[model_idx]
        sums = np.full((end - start) * len(labels), _UNSCORED)
        sums[score_idx] = 0
        np.add.at(
            sums,
            score_idx,
            weights[batch].repeat(fanout[batch]) * coefficients[model_idx],
        )
        sums = sums.reshape(end - start, len(labels))
        best_idx[start:end], scores[start:end] = sums.argmax(axis=1), sums.max(axis=1)
    unscored = scores == _UNSCORED
    return labels.take(pa.array(best_idx, mask=unscored)), pa.array(
        scores, mask=unscored
    )


@dataclass(frozen=True)
class VectorBlocks:
    """Vectors partitioned into ``count`` blocks, with an index from feature to ``blocks``."""

    vectors: DataFrame
    needs: DataFrame
    count: int

    def best(self, model: DataFrame, *keep: str) -> DataFrame:
        """Return each vector's ``keep`` columns, highest-scoring ``label`` and its ``score``.

        ``model`` has an integer ``weight`` per ``feature`` and ``label``, and scores are exact dot
        products. Only labels that share a feature with the vector are candidates; if there are
        none, label and score are null. Ties go to the smallest label.
        """

        def score_block(rows: pa.Table, model_shard: pa.Table) -> pa.Table:
            if len(model_shard):
                labels, scores = _best_labels(rows, model_shard)
            else:
                label_type = model_shard["labels"].type.value_type
                labels = pa.nulls(len(rows), label_type)
                scores = pa.nulls(len(rows), pa.int64())
            return (
                rows.select(keep)
                .append_column("label", labels)
                .append_column("score", scores)
            )

        label_weight = struct("label", col("weight").cast("bigint").alias("weight"))
        weights_by_feature = model.groupBy("feature").agg(
            collect_list(label_weight).alias("links")
        )
        model_shards = weights_by_feature.join(self.needs, "feature").select(
            explode("blocks").alias("block"),
            "feature",
            col("links.label").alias("labels"),
            col("links.weight").alias("factors"),
        )
        model_shards = model_shards.repartitionById(self.count, "block")
        vectors = self.vectors.select(
            *dict.fromkeys(["block", "features", "weights", *keep])
        )
        schema = StructType([vectors.schema[name] for name in keep])
        schema = schema.add("label", model.schema["label"].dataType).add(
            "score", "long"
        )
        return (
            vectors.groupBy("block")
            .cogroup(model_shards.groupBy("block"))
            .applyInArrow(score_block, schema)
        )


@contextmanager
def materialize_vector_blocks(
    vectors: DataFrame, *order: str
) -> Iterator[VectorBlocks]:
    """Cache ``vectors`` in blocks within the context, so that rescoring shuffles only the model.

    Each vector has a ``features`` array and an integer ``weights`` array, both without nulls. The
    input is read more than once. Blocks are range-partitioned by ``order``, which should co-locate
    vectors with the same features and end in a unique key.
    """
    (entry_count,) = vectors.agg(zeroifnull(F.sum(size("features")))).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks_per_core = math.ceil(entry_count / cores / MAX_BLOCK_ENTRIES)
    block_count = max(min(cores * blocks_per_core, entry_count // MIN_BLOCK_ENTRIES), 1)
    # Range boundaries are sampled, so materialize the blocks: a lost one must be restored exactly.
    partitioned = vectors.repartitionByRange(block_count, *order).withColumn(
        "block", spark_partition_id()
    )
    blocks = materialize(partitioned, "blocks")
    block_features = blocks.select(
        "block", explode("features").alias("feature")
    ).distinct()
    feature_index = block_features.groupBy("feature").agg(
        collect_list("block").alias("blocks")
    )
    with cached(blocks.repartitionById(block_count, "block")) as cached_blocks:
        cached_blocks.count()
        yield VectorBlocks(
            cached_blocks, materialize(feature_index, "needs"), block_count
        )
