"""Predict a pin's category from its words and tags using a sparse variant of naive Bayes.

The model is a table of per-term weights rather than an in-memory matrix, so there is no limit on
the vocabulary size or the number of categories.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    size,
    sqrt,
)

from corkboard.models.examples import (
    ModelResult,
    deduplicate_and_split_pins,
    report_model_result,
    terms,
)
from corkboard.models.scoring import materialize_vector_blocks
from corkboard.operators.joins import salted_join
from corkboard.operators.ranking import most_frequent_value
from corkboard.scratch import materialize

# A term is significant for a category if its count is this many standard deviations above expected.
MIN_DEVIATIONS = 2.0
# Even weak associations are significant on large data, so also require a minimum lift.
MIN_LIFT = 1.5
# Added to the observed and expected counts so that one occurrence of a rare term has little weight.
SMOOTHING = 0.5


def _compute_term_weights(
    train_df: DataFrame, category_counts: DataFrame, pin_count: int
) -> DataFrame:
    """Compute the log lift (``weight``) of significant term (``feature``) and ``label`` pairs."""
    occurrences = train_df.select("guess", explode("terms").alias("term"))
    term_counts = materialize(
        occurrences.groupBy("term", "guess").count(), "term-counts"
    )
    term_totals = term_counts.groupBy("term").agg(F.sum("count").alias("total"))
    joined = salted_join(term_counts, category_counts, ["guess"]).join(
        term_totals, "term"
    )

    observed = col("count")
    prior = col("size") / pin_count
    expected = col("total") * prior
    stddev = sqrt(expected * (1 - prior))
    threshold = greatest(expected + MIN_DEVIATIONS * stddev, expected * MIN_LIFT)
    log_lift = log((observed + SMOOTHING) / (expected + SMOOTHING)).cast(
        "decimal(8, 5)"
    )
    # Integer weights sum to the same score in any order, which keeps near-ties deterministic.
    weight = (log_lift * 100_000).cast("bigint")
    return joined.filter(observed > threshold).select(
        col("term").alias("feature"),
        col("guess").alias("label"),
        weight.alias("weight"),
    )


def _accuracy(predicted: Column) -> Column:
    return avg((col("category") == predicted).cast("int"))


def impute_categories(pins: DataFrame) -> ModelResult:
    """Predict every pin's category and use the prediction to impute null categories."""
    passthrough_columns = ("unique_id", "held_out", "category")
    examples = materialize(
        deduplicate_and_split_pins(pins).select(
            *passthrough_columns, terms().alias("terms")
        ),
        "examples",
    )
    has_label = isnotnull("category")
    train_df = examples.filter(has_label & ~col("held_out")).withColumnRenamed(
        "category", "guess"
    )
    category_counts = train_df.groupBy("guess").agg(count("*").alias("size"))
    majority_class, pin_count = category_counts.agg(
        most_frequent_value(col("guess"), col("size")), F.sum("size")
    ).first()

    term_weights = _compute_term_weights(train_df, category_counts, pin_count or 1)
    vectors = examples.withColumnRenamed("terms", "features")
    vectors = vectors.withColumn("weights", array_repeat(lit(1), size("features")))
    predicted = coalesce("label", lit(majority_class))
    with materialize_vector_blocks(vectors, "unique_id") as blocks:
        predictions = blocks.best(term_weights, *passthrough_columns).select(
            *passthrough_columns,
            predicted.alias("predicted_category"),
            coalesce("category", predicted).alias("filled_category"),
        )
        predictions = materialize(predictions, "predictions")
    metrics = predictions.filter(has_label & col("held_out")).agg(
        count("*").alias("pins"),
        _accuracy(col("predicted_category")).alias("accuracy"),
        _accuracy(lit(majority_class)).alias("commonest_category_accuracy"),
    )
    return report_model_result("category model", predictions, metrics)
