"""Hot key detection and salted joins for data skew on the larger side of a join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from corkboard.session import get_shuffle_partitions

HOT_ROWS_SETTING = "spark.corkboard.hotKeyRows"
DEFAULT_HOT_ROWS = 250_000
MAX_HOT_KEYS = 1000
_SAMPLE_ROWS_PER_HOT_KEY = 100


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows_per_key: int | None = None
) -> list[int]:
    """Return hashes of the most frequent keys with about ``spark.corkboard.hotKeyRows`` rows or more.

    Counts are estimated from a sample. They affect only how a join is partitioned, never its result.
    The scan is skipped if ``max_rows_per_key``, a known upper bound, is below the threshold.
    """
    threshold = int(df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    if max_rows_per_key is not None and max_rows_per_key < threshold:
        return []
    fraction = min(_SAMPLE_ROWS_PER_HOT_KEY / threshold, 1.0)
    sample = df.select(*keys).sample(fraction, seed=0)
    counts = sample.groupBy(xxhash64(*keys).alias("key_hash")).count()
    hot_keys = counts.filter(col("count") >= threshold * fraction).orderBy(
        desc("count")
    )
    return [row.key_hash for row in hot_keys.limit(MAX_HOT_KEYS).collect()]


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Compute ``df.join(lookup, keys, how)`` for an inner or left join where ``df`` may be skewed.

    Each hot key is salted across all shuffle partitions, and its few ``lookup`` rows are replicated
    for each salt. Adaptive query execution isn't enough, as it doesn't split a skewed join whose
    other side comes directly from an aggregation. Pass the result of :func:`find_hot_keys` as
    ``hot`` to avoid an extra scan of the join keys in ``df``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join can't be salted")
    if df.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"both sides must have the same types in {list(keys)}, to hash alike"
        )
    if hot is None:
        hot = find_hot_keys(df, keys)
    if not hot:
        return df.join(lookup, list(keys), how)
    is_hot = xxhash64(*keys).isin(list(hot))
    num_salts = when(is_hot, get_shuffle_partitions(df.sparkSession)).otherwise(1)
    salted = df.withColumn("_salt", pmod(spark_partition_id(), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
