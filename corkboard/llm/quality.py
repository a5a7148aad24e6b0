"""Flag low-quality documents using interpretable rules on text statistics, learned from labels.

Statistics and rules are built-in expressions, so evaluating a corpus takes one scan and no shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from corkboard.llm.corpus import let, text_or_empty, unique_column_name, words
from corkboard.llm.decision_lists import Rule, first_matching_rule, learn_rules

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_REPEAT_WINDOW = 3


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""

    def hash_ngram(start: Column) -> Column:
        ngram_hash = xxhash64(
            *(words[start + offset] for offset in range(_REPEAT_WINDOW))
        )
        return struct(ngram_hash.alias("content"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                get(ngrams, index + offset)["content"] for offset in (-1, 1)
            )
            return (ngram["content"] == prev_hash) | (ngram["content"] == next_hash)

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    ngrams = transform(sequence(lit(0), size(words) - _REPEAT_WINDOW), hash_ngram)
    count = let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
    return when(size(words) > _REPEAT_WINDOW, count).otherwise(0)


def text_counts(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Words are split on ASCII whitespace."""

    def build_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": size(split(text, "\n")),
            "n_distinct_words": size(array_distinct(words)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_exclamations": size(split(text, "!")) - 1,
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(words(text), build_counts)


def text_statistics(counts: Column) -> Column:
    """Compute rule features from :func:`text_counts`. Ratios with a zero denominator are 0."""
    ratios = {
        "symbols_per_word": ("n_symbols", "n_words"),
        "capitals_per_char": ("n_capitals", "word_chars"),
        "exclamations_per_word": ("n_exclamations", "n_words"),
        "repeated_word_share": ("n_repeat_words", "n_words"),
        "duplicate_line_share": ("n_dup_lines", "n_lines"),
        "distinct_word_share": ("n_distinct_words", "n_words"),
        "chars_per_word": ("word_chars", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
    }
    features = [
        (counts[numerator] / greatest(counts[denominator], lit(1))).alias(name)
        for name, (numerator, denominator) in ratios.items()
    ]
    return struct(*features, counts["n_words"].cast("double").alias("n_words"))


def _fails_base_filter(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _with_counts(docs: DataFrame, counts_col: str) -> DataFrame:
    # explode() ensures the counts are computed once; filter pushdown would duplicate a plain projection.
    return docs.withColumn(counts_col, explode(array(text_counts(text_or_empty()))))


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_precision: float = 0.8,
) -> tuple[Rule, ...]:
    """Learn an ordered list of rules that reject low-quality documents (``quality`` label 0).

    The rules are fitted on the statistics of at most ``max_examples`` labelled documents, sampled
    by a hash of ``doc_id``. Null labels, null IDs and documents that fail the base filter are
    excluded. If an ID has several labels, the lowest is used. Returns no rules if there are no
    low-quality examples.
    """
    sample_key = xxhash64("doc_id")
    doc_labels = labels.filter(col("quality").isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg((F.min("quality") == 0).alias("bad"))
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = doc_labels.orderBy(sample_key, "doc_id").limit(max_examples)
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    counts = col("counts")
    examples = (
        _with_counts(labelled_docs, "counts")
        .filter(~_fails_base_filter(counts))
        .select(
            sample_key.alias("draw"), "bad", text_statistics(counts).alias("statistics")
        )
        .orderBy("draw", "statistics")
        .limit(max_examples)
        .select("bad", "statistics.*")
    )
    targets, *features = (
        np.array(examples.collect(), float).reshape(-1, len(examples.columns)).T
    )
    return learn_rules(
        dict(zip(examples.columns[1:], features)), targets == 1, min_precision
    )


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate each document against the fixed base filter and ``rules``, adding these columns:

    - ``n_words`` and ``word_chars``: the word count and total word length in code points.
    - ``n_symbols``: the number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by trigrams repeated within the text.
    - ``base_failed``: true if there are fewer than 50 words or over half are in repeated trigrams.
    - ``rejected_by``: the first matching rule, or null.
    - ``kept``: true if the document passes the base filter and matches no rule.

    Null and empty texts have zero counts and fail the base filter. Rows are evaluated independently,
    so duplicates get the same result. See :mod:`corkboard.llm.corpus` for other input edge cases.
    """
    counts_col = unique_column_name(docs, "counts")
    counts = col(counts_col)
    rejected_by = first_matching_rule(rules, text_statistics(counts))
    output_columns = {
        **{name: counts[name] for name in REPORTED_COUNTS},
        "base_failed": _fails_base_filter(counts),
        "kept": ~_fails_base_filter(counts) & rejected_by.isNull(),
        "rejected_by": rejected_by,
    }
    return _with_counts(docs, counts_col).withColumns(output_columns).drop(counts_col)
