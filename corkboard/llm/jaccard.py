"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Signature trees verify every match between distinct sets. A single tree over the whole corpus would
have saturated bitmaps in its upper levels, so Spark first partitions the sets into candidate
groups, without losing any matches:

1. Deduplicate identical sets, keeping one representative document for each.
2. Prune sets that have too many corpus-unique shingles to reach the threshold.
3. Group sets that share a rare shingle under one of those sets. Similar sets must share one of
   their rarest shingles (the prefix filter of Bayardo et al., "Scaling Up All Pairs Similarity
   Search", 2007).

Groups too large for one task are split into subtrees. Spark prunes subtree pairs by size range and
maximum possible overlap, and each remaining pair is traversed by one task.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from corkboard.llm.blocks import (
    HASH_MULTIPLIERS,
    TextBlock,
    to_list_array,
    mix64,
    polynomial_hashes,
    split_batch,
    find_run_starts,
    expand_group_indices,
)
from corkboard.llm.corpus import Corpus, text_or_empty
from corkboard.llm.fingerprints import Fingerprints, find_duplicate_positions
from corkboard.llm.signature_trees import (
    SignatureTree,
    can_reach_threshold,
    find_similar_sets,
    token_bitmaps,
)
from corkboard.llm.workspace import SMALL_ARROW_BATCH_CONF, Workspace, keep
from corkboard.operators.graphs import SMALL_GRAPH_ROWS, connected_components
from corkboard.session import default_settings

# Target number of shingles per subtree. Small sets count as a fixed minimum fraction of this.
SHINGLES_PER_TREE = 2**18
_SETS_PER_TREE = 512


def _shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words, word_counts = TextBlock([text.lower() for text in texts.to_pylist()]).words()
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    doc_indices, positions = expand_group_indices(shingle_counts)
    starts = (np.cumsum(word_counts) - word_counts)[doc_indices] + positions
    ends = starts + np.minimum(word_counts, width)[doc_indices]
    hashes = mix64(polynomial_hashes(words, starts, ends, HASH_MULTIPLIERS[1])).view(
        np.int64
    )
    for shingles in np.split(hashes, np.cumsum(shingle_counts)):
        shingles.sort()
    distinct_indices = find_run_starts(hashes, doc_indices)
    return to_list_array(
        hashes[distinct_indices],
        np.searchsorted(doc_indices[distinct_indices], np.arange(len(texts))),
    )


def _summarize_shingle_sets(
    batch: pa.RecordBatch, width: int, sample_fraction: Fraction
) -> pa.RecordBatch:
    """Return each set's size, digest and ``probes``, its shingles within a fixed hash range."""
    sets = _shingle_sets(batch["text"], width)
    hashes = sets.values.to_numpy()
    offsets = sets.offsets.to_numpy()
    digests = [
        xxhash.xxh3_128_digest(shingles.tobytes())
        for shingles in np.split(hashes, offsets[1:-1])
    ]
    probe_indices = np.flatnonzero(hashes <= int(sample_fraction * (2**64 - 1)) - 2**63)
    return pa.record_batch(
        {
            "row": batch["row"],
            "size": np.diff(offsets).astype(np.int64),
            "digest": pa.array(digests, pa.binary()),
            "probes": to_list_array(
                hashes[probe_indices], np.searchsorted(probe_indices, offsets[:-1])
            ),
        }
    )


def _probe_fingerprints(batch: pa.RecordBatch) -> Iterator[Fingerprints]:
    for start in range(0, len(batch), _SETS_PER_TREE):
        sub_batch = batch.slice(start, _SETS_PER_TREE)
        doc_indices, positions = expand_group_indices(
            sub_batch["probes"].value_lengths().to_numpy()
        )
        values = sub_batch["probes"].flatten().to_numpy().view(np.uint64)
        yield Fingerprints(
            sub_batch["row"].to_numpy()[doc_indices], positions, values, mix64(values)
        )


def _find_subtree_edges(
    sets: pa.Table, threshold: Fraction, spanning: bool
) -> pa.Table:
    """Find edges within one subtree or between two; if ``spanning``, only a spanning forest."""
    sets = sets.sort_by("row")
    shingles = sets["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    bitmaps = token_bitmaps(shingles.flatten().to_numpy(), sizes)
    subtree_ids = sets["subtree"].to_numpy()
    trees = [
        SignatureTree(
            np.flatnonzero(subtree_ids == subtree_id),
            bitmaps,
            sizes,
            (len(sets) - 1).bit_length(),
        )
        for subtree_id in np.unique(subtree_ids)
    ]
    labels, component_ids = np.unique(sets["label"].to_numpy(), return_inverse=True)
    initial_ids, pairs = component_ids.copy(), []
    for left, right in find_similar_sets(trees[0], trees[-1], threshold, component_ids):
        low, high = sorted((component_ids[left], component_ids[right]))
        if spanning:
            component_ids[component_ids == high] = low
        else:
            pairs.append((low, high))
    pairs += set(
        zip(
            component_ids[component_ids != initial_ids],
            initial_ids[component_ids != initial_ids],
        )
    )
    edges = labels[np.array(pairs, int).reshape(-1, 2)]
    return pa.table({"a": edges[:, 0], "b": edges[:, 1]})


class _SimilarityJoin:
    """The stages of a similarity join. A set's id is the minimum ``row`` of its documents."""

    def __init__(
        self,
        workspace: Workspace,
        corpus: Corpus,
        width: int,
        threshold: float,
        tree_shingles: int,
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )
        self.work = workspace
        self.count = corpus.count
        self.tree_shingles = tree_shingles
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        texts_df = corpus.select(text_or_empty().cast("binary").alias("text"))
        with default_settings(workspace.spark, SMALL_ARROW_BATCH_CONF):
            self.documents = self._documents(texts_df, width)
            self.sets = self._sets(texts_df, width)
        self.members = self._members()

    def _look_up(
        self, df: DataFrame, lookup_df: DataFrame, *join_keys: str, how="inner"
    ) -> DataFrame:
        return self.work.look_up(df, lookup_df, join_keys, how, self.count)

    def _suffices(self, overlap: Column) -> Column:
        """Check whether a set of ``size`` could reach the threshold with this overlap."""
        return (
            overlap * self.threshold.denominator
            >= col("size") * self.threshold.numerator
        )

    def _leads(self) -> Column:
        """Check whether an overlap of ``reach`` meets the threshold against an equal-sized set.

        This always holds for the smaller set of a similar pair.
        """
        size_range = col("size"), col("size")
        return can_reach_threshold(self.threshold, col("reach"), size_range, size_range)

    def _documents(self, texts_df: DataFrame, width: int) -> DataFrame:
        """Return each ``row`` with its ``set`` id, set ``size`` and ``linkable`` candidate flag."""
        # A matching set has at most a (1 - threshold) fraction of unshared shingles. Sample twice
        # that fraction to detect sets that exceed the limit.
        sample_fraction = min(2 * (1 - self.threshold), Fraction(1))

        def summarize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    _summarize_shingle_sets(sub_batch, width, sample_fraction)
                    for sub_batch in split_batch(batch)
                )

        schema = "row long, size long, digest binary, probes array<long>"
        profiles_df = texts_df.mapInArrow(summarize_batches, schema).withColumn(
            "n_probes", F.size("probes")
        )
        profiles_df = self.work.save(profiles_df, "profiles")
        total_probes = profiles_df.agg(zeroifnull(F.sum("n_probes"))).first()[0]
        shared_df = find_duplicate_positions(
            profiles_df.select("row", "probes"), _probe_fingerprints, total_probes
        )
        shared_df = shared_df.select("row", F.size("places").alias("n_shared"))

        duplicates_df = profiles_df.filter("size > 0").groupBy("digest")
        duplicates_df = duplicates_df.agg(
            F.min("row").alias("set"), count("*").alias("n")
        ).filter("n > 1")
        n_unshared = col("n_probes") - zeroifnull("n_shared")
        documents_df = (
            self._look_up(profiles_df, duplicates_df, "digest", how="left")
            .join(shared_df, "row", "left")
            .select(
                "row",
                "size",
                coalesce("set", "row").alias("set"),
                self._suffices(col("size") - n_unshared).alias("linkable"),
            )
        )
        documents_df = self.work.save(documents_df, "documents")
        self.work.discard(profiles_df)
        return documents_df

    def _sets(self, texts_df: DataFrame, width: int) -> DataFrame:
        def shingle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for sub_batch in (
                sub_batch for batch in batches for sub_batch in split_batch(batch)
            ):
                shingles = _shingle_sets(sub_batch["text"], width)
                yield pa.record_batch({"row": sub_batch["row"], "shingles": shingles})

        candidates_df = self.documents.filter(
            "linkable AND row = set AND size > 0"
        ).select("row")
        if candidates_df.count() <= SMALL_GRAPH_ROWS:
            candidates_df = broadcast(candidates_df)
        texts_df = texts_df.join(candidates_df, "row", "left_semi")
        return self.work.save(
            texts_df.mapInArrow(shingle_batches, "row long, shingles array<long>"),
            "sets",
        )

    def _members(self) -> DataFrame:
        """Return the sets in each ``group`` with their maximum overlap (``reach``) through it."""
        size = F.size("shingles").cast("long").alias("size")
        shingles_df = self.sets.select("row", size, "shingles")
        shingles_df = shingles_df.select(
            "row", "size", explode("shingles").alias("shingle")
        )
        frequencies_df = shingles_df.groupBy("shingle").count().filter("count > 1")
        frequency_window = Window.partitionBy("row").orderBy(desc("count"), "shingle")
        prefixes_df = (
            self._look_up(shingles_df, frequencies_df, "shingle")
            .withColumn("reach", row_number().over(frequency_window).cast("long"))
            .filter(self._suffices(col("reach")))
        )
        prefixes_df = self.work.save(prefixes_df.drop("count"), "prefixes")
        group_id = F.min(when(self._leads(), col("row"))).alias("group")
        groups_df = prefixes_df.groupBy("shingle").agg(group_id, count("*").alias("n"))
        groups_df = groups_df.filter(col("group").isNotNull() & (col("n") > 1)).drop(
            "n"
        )
        grouped_members = self._look_up(prefixes_df, groups_df, "shingle").groupBy(
            "group", "row", "size"
        )
        return self.work.save(
            grouped_members.agg(F.max("reach").alias("reach")), "members"
        )

    def _trees(self) -> Column:
        """Return an aggregate expression for the number of subtrees to split the sets into."""
        tree_fraction = greatest(
            col("size") / self.tree_shingles, lit(1 / _SETS_PER_TREE)
        )
        return ceil(F.sum(least(tree_fraction, lit(0.5)))).alias("trees")

    def _links(self, assignments_df: DataFrame, spanning: bool) -> DataFrame:
        """Find edges by traversing the one or two subtrees assigned to each ``task`` in a group."""
        threshold = self.threshold

        def find_edges(sets: pa.Table) -> pa.Table:
            return _find_subtree_edges(sets, threshold, spanning)

        assignments_df = assignments_df.select(
            "group", "task", "subtree", "row", "label"
        ).join(self.sets, "row")
        edges_df = assignments_df.groupBy("group", "task").applyInArrow(
            find_edges, "a long, b long"
        )
        return self.work.save(edges_df, "links")

    def _subtree_pairs(self, members_df: DataFrame) -> DataFrame:
        """Assign candidate subtree pairs to tasks, skipping pairs where both are ``settled``."""
        kind = 2 * col("settled").cast("long") + col("leads").cast("long")
        members_df = members_df.withColumn("leads", self._leads()).withColumn(
            "kind", kind
        )
        tree_counts_df = members_df.groupBy("group", "kind").agg(self._trees())
        subtree_id = 4 * pmod(xxhash64("row"), "trees") + col("kind")
        members_df = self._look_up(
            members_df, tree_counts_df, "group", "kind"
        ).withColumn("subtree", subtree_id)
        members_df = self.work.save(members_df, "subtrees")

        roots_df = members_df.groupBy("group", "subtree", "settled", "leads").agg(
            F.min("size").alias("least"),
            F.max("size").alias("most"),
            F.max("reach").alias("reach"),
        )
        roots_df = roots_df.select("group", struct("*").alias("a"))
        a, b = col("a"), col("b")
        max_overlap = least(a.reach, b.reach)
        pairs_df = (
            roots_df.filter(~a.settled)
            .join(roots_df.toDF("group", "b"), "group")
            .filter((b.settled | (a.subtree <= b.subtree)) & (a.leads | b.leads))
            .filter(
                can_reach_threshold(
                    self.threshold, max_overlap, (a.least, a.most), (b.least, b.most)
                )
            )
        )
        task_id = shiftleft(a.subtree, 32) + b.subtree
        task_subtrees = explode(array_distinct(array(a.subtree, b.subtree)))
        tasks_df = pairs_df.select(
            "group", task_id.alias("task"), task_subtrees.alias("subtree")
        )
        return members_df.join(tasks_df, ["group", "subtree"])

    def all_links(self) -> DataFrame:
        """Return every pair ``a < b`` of similar sets."""
        members_df = self.members.withColumns(
            {"label": col("row"), "settled": lit(False)}
        )
        return self._links(self._subtree_pairs(members_df), spanning=False).distinct()

    def components(self) -> DataFrame:
        """Map each non-root ``set`` to its ``root``, the minimum id in its connected component.

        A large group is first split into overlapping subtrees, each joined only with itself and the
        group's most representative set. This connects a cluster of near-duplicates in linear time.
        Only sets left outside the group's largest component are then compared with the whole group.
        """
        size = col("size")
        groups_df = self.members.groupBy("group").agg(
            self._trees(),
            F.max(struct(col("reach") / size, -size, "row"))["row"].alias("typical"),
            F.min(size).alias("least"),
            F.max(size).alias("most"),
        )
        group_size_range = col("least"), col("most")
        is_candidate = can_reach_threshold(
            self.threshold, col("reach"), (size, size), group_size_range
        )
        members_df = self._look_up(self.members, groups_df, "group").filter(
            is_candidate
        )
        hashed_task_ids = [
            pmod(xxhash64("row", "group", lit(salt)), "trees") for salt in range(2)
        ]
        all_task_ids = sequence(lit(0), col("trees") - 1)
        task_ids = when(col("row") == col("typical"), all_task_ids).otherwise(
            array(*hashed_task_ids)
        )
        assignments_df = members_df.withColumn(
            "task", explode(array_distinct(task_ids))
        )
        assignments_df = assignments_df.withColumns(
            {"subtree": col("task"), "label": col("row")}
        )
        roots_df = connected_components(self._links(assignments_df, spanning=True))

        large_groups_df = members_df.filter("trees > 1").select(self.members.columns)
        if not groups_df.filter("trees > 1").isEmpty():
            labelled_df = large_groups_df.join(
                roots_df.toDF("row", "label"), "row", "left"
            )
            labelled_df = labelled_df.withColumn("label", coalesce("label", "row"))
            component_sizes_df = labelled_df.groupBy("group", "label").count()
            largest_df = component_sizes_df.groupBy("group").agg(
                F.max(struct("count", "label")).alias("main")
            )
            in_largest_component = col("label") == col("main.label")
            labelled_df = self._look_up(labelled_df, largest_df, "group").withColumn(
                "settled", in_largest_component
            )
            edges_df = self._links(self._subtree_pairs(labelled_df), spanning=True)
            if not edges_df.isEmpty():
                roots_df = connected_components(roots_df.union(edges_df))
        return roots_df.toDF("set", "root")


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tree_shingles: int = SHINGLES_PER_TREE,
) -> DataFrame:
    """Cluster documents into connected components by the similarity of their shingle sets.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A document's set contains its
    distinct ``width``-word shingles, or a single shingle of all its words if it is shorter. Two
    documents match if their Jaccard similarity is at least ``threshold``. Shingles are compared by
    64-bit hash. ``tree_shingles`` limits memory per task and doesn't affect the result. Adds the
    columns:

    - ``n_shingles``: the size of the set;
    - ``component_id``: the minimum ``doc_id`` in the cluster, or null if all its ids are null;
    - ``is_duplicate``: false for exactly one row per cluster, which has that id.

    Null texts and texts without words have empty sets and never match. Repeated rows are duplicates
    of each other. See :mod:`corkboard.llm.corpus` for other edge cases.
    """
    corpus = Corpus.of(docs)
    with Workspace(docs.sparkSession) as workspace:
        join = _SimilarityJoin(workspace, corpus, width, threshold, tree_shingles)
        components_df = workspace.look_up(
            join.documents, join.components(), ["set"], "left", corpus.count
        )
        components_df = components_df.select(
            "row", "size", coalesce("root", "set").alias("root")
        )
        components_df = workspace.save(
            components_df.join(corpus.select("doc_id"), "row"), "rooted"
        )
        canonical_doc = F.min(
            struct(isnull("doc_id").alias("unnamed"), "doc_id", "row")
        )
        canonical_df = components_df.groupBy("root").agg(canonical_doc.alias("first"))
        clusters_df = keep(
            workspace.look_up(
                components_df, canonical_df, ["root"], at_most=corpus.count
            ),
            "classes",
        )
    return corpus.attach(
        clusters_df,
        lambda result: {
            "n_shingles": result["size"],
            "component_id": result["first"]["doc_id"],
            "is_duplicate": result["row"] != result["first"]["row"],
        },
    )


class SimilarityGraph(NamedTuple):
    """``documents`` with the ``set_id`` of their shingle set, and the ``pairs`` of similar sets."""

    documents: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tree_shingles: int = SHINGLES_PER_TREE,
) -> SimilarityGraph:
    """Find all pairs ``a < b`` of distinct sets that match under :func:`cluster_near_duplicates`.

    Documents with the same ``set_id`` also match, but aren't expanded into pairs. The number of
    pairs is quadratic in the size of a near-duplicate cluster, so prefer clustering if it suffices.
    """
    corpus = Corpus.of(docs)
    with Workspace(docs.sparkSession) as workspace:
        join = _SimilarityJoin(workspace, corpus, width, threshold, tree_shingles)
        sets_df = keep(join.documents, "sets")
        pairs_df = keep(join.all_links(), "pairs")
    return SimilarityGraph(
        corpus.attach(sets_df, lambda result: {"set_id": result["set"]}), pairs_df
    )
