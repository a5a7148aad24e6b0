"""Predict follower counts and download failures from a pin's category, media type and image host.

Both are linear models over hashed features, so their size is fixed regardless of cardinality.
Pins with identical features are aggregated into one weighted example before fitting.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    isnotnull,
    lit,
    log10,
    lower,
    pmod,
    sqrt,
    trim,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from corkboard.functions.json_text import array_literal
from corkboard.functions.text import url_host
from corkboard.models.examples import (
    ModelResult,
    deduplicate_and_split_pins,
    report_model_result,
)
from corkboard.scratch import materialize

FEATURE_COUNT = 2**14
# Regularization strength: each coefficient is shrunk as if this many additional pins had the
# feature and a baseline outcome.
PRIOR_PINS = 5.0

_CATEGORICAL_COLUMNS = ("category", "is_image_or_video")
_RISK_BINS = 100_000


def _encode_categorical(name: str, value: Column) -> Column:
    """Hash a feature name with its trimmed, lowercased value. Null is its own category."""
    return xxhash64(lit(name), lower(trim(value)))


def _build_examples(
    pins: DataFrame,
    passthrough_column: Column,
    label: Column,
    extra_features: Sequence[Column] = (),
) -> DataFrame:
    features = array(
        *(_encode_categorical(name, col(name)) for name in _CATEGORICAL_COLUMNS),
        *extra_features,
    )
    examples = deduplicate_and_split_pins(pins).select(
        "unique_id",
        "held_out",
        passthrough_column,
        label.alias("label"),
        features.alias("traits"),
    )
    return materialize(examples, "examples")


def _filter_training_examples(examples: DataFrame) -> DataFrame:
    return examples.filter(~col("held_out") & isnotnull("label"))


def _fit_linear_predictor(
    estimator_cls: type[LinearRegression | LogisticRegression],
    weighted_examples: DataFrame,
    pin_count: int,
) -> Column:
    """Fit ``label`` on ``traits``, weighted by ``count``, and return the linear predictor.

    The predictor is a plain column expression, so scoring needs no model object on the executors.
    """
    hashing_tf = HashingTF(
        numFeatures=FEATURE_COUNT, inputCol="traits", outputCol="features"
    )
    estimator = estimator_cls(
        weightCol="count",
        regParam=PRIOR_PINS / pin_count,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    model = estimator.fit(hashing_tf.transform(weighted_examples))
    coefficients = array_literal(model.coefficients.toArray().tolist(), "array<double>")
    # HashingTF and hash() use the same MurmurHash3, so their feature indices match.
    return aggregate(
        "traits",
        lit(model.intercept),
        lambda acc, feature: acc
        + coefficients[pmod(F.hash(feature), lit(FEATURE_COUNT))],
    )


def impute_followers(pins: DataFrame) -> ModelResult:
    """Predict ``log10(1 + follower_count)`` for every pin, treating negative counts as missing."""
    followers = col("follower_count")
    examples = _build_examples(
        pins, followers, when(followers >= 0, log10(followers + 1.0))
    )
    weighted_examples = (
        _filter_training_examples(examples)
        .groupBy("traits")
        .agg(avg("label").alias("label"), count("*").alias("count"))
    )
    pin_count, label_mean, label_range = weighted_examples.agg(
        F.sum("count"),
        F.sum(col("label") * col("count")) / F.sum("count"),
        F.max("label") - F.min("label"),
    ).first()
    training_mean = predicted = lit(label_mean).cast("double")
    if label_range and label_range > 1e-9:
        predicted = greatest(
            _fit_linear_predictor(LinearRegression, weighted_examples, pin_count),
            lit(0.0),
        )
    scored = examples.withColumn("predicted_log", predicted)

    def compute_rmse(prediction: Column) -> Column:
        return sqrt(avg((col("label") - prediction) ** 2))

    metrics = scored.filter("held_out").agg(
        count("label").alias("pins"),
        compute_rmse(col("predicted_log")).alias("rmse"),
        compute_rmse(training_mean).alias("training_mean_rmse"),
    )
    return report_model_result(
        "follower model", scored.drop("label", "traits"), metrics
    )


def _compute_auc(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC for download failures from binned risk scores, counting ties as half."""
    bins = predictions.groupBy(floor(col("risk") * _RISK_BINS).alias("step")).agg(
        count_if("failed").alias("failed"), count_if(~col("failed")).alias("fetched")
    )
    negatives_below = F.sum("fetched").over(Window.orderBy("step")) - col("fetched") / 2
    pair_count = F.sum("failed").cast("double") * F.sum("fetched")
    return bins.withColumn("lower", negatives_below).agg(
        zeroifnull(F.sum(col("failed") + col("fetched"))).alias("pins"),
        try_divide(F.sum(col("failed") * col("lower")), pair_count).alias("auc"),
    )


def predict_download_failures(pins: DataFrame) -> ModelResult:
    """Predict the probability (``risk``) that each pin's image fails to download."""
    downloaded = col("downloaded")
    failed = when(downloaded.isin(0, 1), downloaded == 0)
    host_feature = _encode_categorical("host", url_host(col("image_src")))
    examples = _build_examples(
        pins, failed.alias("failed"), failed.cast("double"), [host_feature]
    )
    train_df = _filter_training_examples(examples)
    pin_count, failure_rate = train_df.agg(count("*"), avg("label")).first()
    risk = lit(failure_rate).cast("double")
    if failure_rate not in (None, 0.0, 1.0):
        weighted_examples = train_df.groupBy("traits", "label").count()
        risk = 1 / (
            1
            + exp(
                -_fit_linear_predictor(LogisticRegression, weighted_examples, pin_count)
            )
        )
    predictions = examples.select("unique_id", "held_out", "failed", risk.alias("risk"))
    return report_model_result(
        "download model", predictions, _compute_auc(predictions.filter("held_out"))
    )
