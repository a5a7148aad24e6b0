"""Remove duplicate passages using Rabin-Karp hashes of fixed-length sliding windows of words."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from corkboard.llm.blocks import (
    HASH_MULTIPLIERS,
    TextBlock,
    polynomial_hashes,
    split_batch,
    expand_group_indices,
)
from corkboard.llm.corpus import Corpus, text_or_empty, total_bytes
from corkboard.llm.fingerprints import Fingerprints, find_duplicate_positions
from corkboard.llm.workspace import keep

_BYTES_PER_WORD = 5
_INTERVALS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "removed": _INTERVALS_TYPE, "kept_text": pa.binary()}
)


def _window_fingerprints(batch: pa.RecordBatch, width: int) -> Iterator[Fingerprints]:
    for sub_batch in split_batch(batch):
        words, word_counts = TextBlock(sub_batch["text"].to_pylist()).words()
        doc_indices, positions = expand_group_indices(
            np.maximum(word_counts - width + 1, 0)
        )
        starts = (np.cumsum(word_counts) - word_counts)[doc_indices] + positions
        hashes, partition_hashes = (
            polynomial_hashes(words, starts, starts + width, base)
            for base in HASH_MULTIPLIERS[1:]
        )
        yield Fingerprints(
            sub_batch["row"].to_numpy()[doc_indices],
            positions,
            hashes,
            partition_hashes,
        )


def _remove_windows(
    text: bytes, positions: np.ndarray, width: int
) -> tuple[int, list, bytes]:
    """Merge the windows at ``positions`` into maximal intervals and remove them from the text."""
    gaps = np.flatnonzero(np.diff(positions) > width)
    starts = positions[np.append(0, gaps + 1)]
    ends = positions[np.append(gaps, -1)] + width
    block = TextBlock([text])
    offsets = np.append(block.word_spans()[0] - block.starts[0], len(text))
    retained_ranges = zip([0, *offsets[ends]], [*offsets[starts], len(text)])
    intervals = list(zip(starts.tolist(), ends.tolist()))
    return (
        len(offsets) - 1,
        intervals,
        b"".join(text[start:end] for start, end in retained_ranges),
    )


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected
    on the original input, and all occurrences are removed, including the first and those within a
    single document. Adds the following columns:

    - ``n_words``: the word count before removal.
    - ``removed``: maximal intervals of word indices, from ``start`` to ``end`` (exclusive).
    - ``kept_text``: the text without the removed words and their trailing whitespace.

    Nothing is removed from null, empty or shorter texts; null gives an empty ``kept_text``. Duplicate
    rows count as repeated occurrences. See :mod:`corkboard.llm.corpus` for other input edge cases.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    corpus = Corpus.of(docs)
    text_bytes = text_or_empty().cast("binary")
    texts = corpus.select(text_bytes.alias("text"))
    estimated_windows = total_bytes(texts) // _BYTES_PER_WORD
    duplicates = find_duplicate_positions(
        texts, partial(_window_fingerprints, width=window), estimated_windows
    )

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def remove_windows_udf(texts: pa.Array, positions: pa.Array) -> pa.Array:
        results = [
            (
                _remove_windows(text, starts.values.to_numpy(), window)
                if starts.is_valid
                else (len(text.split()), [], text)
            )
            for text, starts in zip(texts.to_pylist(), positions)
        ]
        return pa.array(results, _RESULT_TYPE)

    def build_output_columns(annotations):
        result = remove_windows_udf(text_bytes, annotations["places"])
        return {
            "n_words": result["n_words"],
            "removed": result["removed"],
            "kept_text": result["kept_text"].cast("string"),
        }

    return corpus.attach(keep(duplicates, "repeated-windows"), build_output_columns)
