"""Cluster each category's pins into themes using spherical k-means on their words and tags.

All categories are clustered at once, and all state stays distributed. A *feature* is a term within
one category. Centroids are stored as a table with one row per theme and feature. Pins stay
partitioned in blocks, and each iteration sends a block the centroid rows for its own features, so a
pin is only compared with centroids that share a feature with it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    greatest,
    ifnull,
    inline,
    isnotnull,
    least,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    trim,
    xxhash64,
    zeroifnull,
)

from corkboard.models.examples import deduplicate_and_split_pins, terms
from corkboard.models.scoring import VectorBlocks, materialize_vector_blocks
from corkboard.operators.joins import find_hot_keys, salted_join
from corkboard.operators.ranking import top_n_per_group
from corkboard.scratch import RollingCheckpoint, materialize

# A term is a stop word for a category if it occurs in more than this fraction of pins outside it.
STOP_WORD_FRACTION = 0.02
# Weights are fixed-point integers (millionths), so sums don't depend on the order of addition.
_WEIGHT_SCALE = 1_000_000
_THEME_KEY = ("subject", "theme_no")


def _extract_term_occurrences(examples: DataFrame) -> DataFrame:
    occurrences = examples.select("pin_no", "subject", explode("terms").alias("term"))
    return occurrences.withColumn("feature", xxhash64("subject", "term"))


def _select_features(examples: DataFrame, pin_count: int) -> DataFrame:
    """Select the terms that recur within a subject, with their IDF over all pins as ``rarity``.

    Stop words, i.e. terms that are also common in other subjects, are excluded. ``split`` is the
    number of the subject's pins with the term or without it, whichever is smaller.
    """
    counts = (
        _extract_term_occurrences(examples)
        .groupBy("feature", "subject", "term")
        .count()
    )
    counts = materialize(counts, "features")
    subject_sizes = examples.groupBy("subject").agg(F.count("*").alias("size"))
    term_totals = counts.groupBy("term").agg(F.sum("count").alias("total"))
    recurring = salted_join(counts.filter(col("count") > 1), subject_sizes, ["subject"])
    is_stop_word = col("total") - col("count") > STOP_WORD_FRACTION * (
        pin_count - col("size")
    )
    idf = log((pin_count + 1) / col("total")).alias("rarity")
    features = recurring.join(term_totals, "term").filter(~is_stop_word)
    split_size = least("count", col("size") - col("count")).alias("split")
    return materialize(features.select("feature", "term", idf, split_size), "features")


def _build_vectors(occurrences: DataFrame) -> DataFrame:
    """Build each pin's ``features``, L2-normalized ``weights`` and seed feature (``vote``)."""
    idf = (col("rarity") * 1000).cast("bigint") + 1
    pins = occurrences.groupBy("pin_no", "subject").agg(
        collect_list(struct("feature", idf.alias("rarity"))).alias("entries"),
        (_WEIGHT_SCALE / sqrt(F.sum(idf * idf))).alias("scale"),
        F.max(struct("split", "feature"))["feature"].alias("vote"),
    )
    features = col("entries.feature").alias("features")
    weights = transform(
        "entries.rarity", lambda value: (value * col("scale")).cast("int")
    )
    return pins.select("pin_no", "subject", "vote", features, weights.alias("weights"))


def _seed_clusters(
    vectors: DataFrame, hot_features: list[int], pin_count: int
) -> DataFrame:
    """Initialize clusters from the pins that voted for each subject's best-supported features.

    Each pin votes once, for its feature with the largest split. Co-occurring features therefore
    compete for the same votes, so the seeds represent different themes. A seed needs either the
    most votes or half the square root of the total, so larger subjects can have more themes.
    """
    count = col("count")
    votes = materialize(vectors.groupBy("subject", "vote").count(), "votes")
    min_votes = least(F.max(count), sqrt(F.sum(count)) / 2).alias("quorum")
    hot_subjects = find_hot_keys(votes, ["subject"], pin_count)
    candidates = salted_join(
        votes, votes.groupBy("subject").agg(min_votes), ["subject"], hot=hot_subjects
    )
    by_support = Window.partitionBy("subject").orderBy(count.desc(), "vote")
    seeds = candidates.filter((count > 1) & (count >= col("quorum")))
    themes = seeds.select("vote", row_number().over(by_support).alias("theme_no"))
    return salted_join(vectors, themes, ["vote"], hot=hot_features)


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Compute unnormalized centroids as the ``sum`` of member weights per theme and feature."""
    entry = inline(arrays_zip("features", "weights")).alias("feature", "weight")
    entries = members.select(*_THEME_KEY, entry)
    return entries.groupBy(*_THEME_KEY, "feature").agg(F.sum("weight").alias("sum"))


def _centroid_norms(centroids: DataFrame) -> DataFrame:
    """Return each centroid's L2 norm as ``length``, equal to its members' total similarity."""
    total = col("sum").cast("decimal(18)")
    return centroids.groupBy(*_THEME_KEY).agg(
        sqrt(F.sum(total * total)).alias("length")
    )


def _assign_nearest_centroid(
    blocks: VectorBlocks, centroids: DataFrame, *keep: str
) -> DataFrame:
    """Assign ``theme_no`` and cosine ``similarity`` to pins sharing a feature with a centroid."""
    weight = greatest(
        (col("sum") / col("length") * _WEIGHT_SCALE).cast("bigint"), lit(1)
    )
    # Negate the label so that ties go to the highest theme number.
    label = (-col("theme_no")).alias("label")
    with_norms = centroids.join(_centroid_norms(centroids), list(_THEME_KEY))
    nearest = blocks.best(
        with_norms.select("feature", label, weight.alias("weight")), *keep
    )
    return nearest.filter(isnotnull("label")).select(
        *keep,
        (-col("label")).alias("theme_no"),
        (col("score") / _WEIGHT_SCALE**2).alias("similarity"),
    )


def find_themes(
    pins: DataFrame, num_top_terms: int = 8, tolerance: float = 1e-4
) -> DataFrame:
    """Return each pin with its theme, the theme's size and top terms, and cosine ``similarity``.

    Theme IDs have the form ``<category>/<number>``. Categories that differ only in case or padding
    are treated as one subject. Theme 0 holds the pins that share no term with any theme in their
    category. Iteration stops when the relative gain in total similarity falls below ``tolerance``.
    """
    examples = deduplicate_and_split_pins(pins).select(
        monotonically_increasing_id().alias("pin_no"),
        "unique_id",
        "category",
        lower(trim(ifnull("category", lit("")))).alias("subject"),
        terms().alias("terms"),
    )
    examples = materialize(examples, "examples")
    pin_count = examples.count()
    features = _select_features(examples, pin_count)
    hot_features = find_hot_keys(
        _extract_term_occurrences(examples), ["feature"], pin_count
    )
    weighted_terms = salted_join(
        _extract_term_occurrences(examples),
        features.drop("term"),
        ["feature"],
        hot=hot_features,
    )
    vectors = materialize(_build_vectors(weighted_terms), "vectors")

    checkpoint = RollingCheckpoint("centres")
    objective = 0.0
    members = _seed_clusters(vectors, hot_features, pin_count)
    with materialize_vector_blocks(vectors, "subject", "vote", "pin_no") as blocks:
        while True:
            centroids = checkpoint.save(_compute_centroids(members))
            prev_objective, (objective,) = (
                objective,
                _centroid_norms(centroids).agg(zeroifnull(F.sum("length"))).first(),
            )
            if objective <= prev_objective * (1 + tolerance):
                break
            members = _assign_nearest_centroid(
                blocks, centroids, "subject", "features", "weights"
            )

        nearest = _assign_nearest_centroid(blocks, centroids, "pin_no")
        assigned = examples.drop("terms").join(nearest, "pin_no", "left")
        assigned = materialize(
            assigned.fillna({"theme_no": 0, "similarity": 0.0}), "themes"
        )

    ranked_terms = sort_array(collect_list(struct("place", "term")))["term"]
    top_features = top_n_per_group(
        centroids, _THEME_KEY, [desc("sum"), "feature"], num_top_terms
    )
    descriptions = (
        top_features.join(features, "feature")
        .groupBy(*_THEME_KEY)
        .agg(ranked_terms.alias("leading"))
    )
    sizes = assigned.groupBy(*_THEME_KEY).agg(F.count("*").alias("theme_size"))
    themes = sizes.join(descriptions, list(_THEME_KEY), "left")
    hot_themes = find_hot_keys(assigned, _THEME_KEY, pin_count)
    return salted_join(assigned, themes, _THEME_KEY, hot=hot_themes).select(
        "unique_id",
        "category",
        concat_ws("/", *_THEME_KEY).alias("theme_id"),
        "theme_size",
        concat_ws(", ", "leading").alias("leading_terms"),
        "similarity",
    )
