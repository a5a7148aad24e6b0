"""Encode text as little-endian uint32 token ids using a ``tokenizers`` definition file."""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
# Maximum bytes of text to encode at once. Encoding uses about eight times this much memory.
SLICE_BYTES = 2**23
# Approximate size limit for the cache of words and token ids that an encoder reuses across batches.
CACHE_BYTES = 2**24

_WORDS_PER_TEXT = 128
_TEXTS_PER_CALL = 256
_PUNCTUATION = ".,!?;:"


def default_tokenizer_path() -> str:
    """Return the path of the byte-level tokenizer in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read the tokenizer definition at ``path``, or the default one if no path is given.

    Tasks receive the contents rather than the path, so only the driver needs the file.
    """
    return Path(path or default_tokenizer_path()).read_text("utf-8")


def _splits_at_spaces(definition: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the whole text."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsplittable_pattern = re.compile(f"(?:(?![{_PUNCTUATION}])[!-~])+")
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(
            unsplittable_pattern.fullmatch(token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )


def _to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string or binary array."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _in_range(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return data - np.uint8(low) <= high - low


def _is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | _in_range(data, 0x09, 0x0D)


def _is_non_whitespace_end(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets at which a known non-whitespace character ends.

    All non-ASCII Unicode whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    """
    mask = np.zeros(len(data) + 3, bool)
    mask[1:-2] = _in_range(data, 0x21, 0x7E)
    mask[2:-1] |= _in_range(data, 0xC3, 0xDF)
    mask[3:] |= (data == 0xE0) | _in_range(data, 0xE4, 0xEF)
    return mask[:-2]


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the word boundary offsets, which no token can span.

    Boundaries fall between texts, before whitespace, and before punctuation that follows a letter.
    """
    is_boundary = _is_non_whitespace_end(data)
    is_boundary[:-1] &= _is_ascii_whitespace(data)
    after_letter = _in_range(data[:-1] | 0x20, ord("a"), ord("z"))
    for punctuation_byte in _PUNCTUATION.encode():
        is_boundary[1:-1] |= after_letter & (data[1:] == punctuation_byte)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary).astype(np.int32)


class Encoder:
    """Encodes texts without truncating them or adding special tokens.

    Most words in a corpus are repeated. When the tokenizer allows it, only distinct words missing
    from a cache of size ``cache_bytes`` are encoded, producing the same ids several times faster.
    """

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_spaces(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._cache_bytes = cache_bytes
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        if not self._by_word:
            return self._encode_each(texts)
        # Arrow's allocator would otherwise retain memory from earlier batches.
        pa.default_memory_pool().release_unused()
        data, text_offsets = _to_buffers(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = _from_buffers(data, word_offsets).dictionary_encode()
        ids, id_offsets = _to_buffers(
            self._look_up(words.dictionary).take(words.indices)
        )
        return _from_buffers(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.BinaryArray:
        """Return the token ids of distinct words, encoding any cache misses.

        If the cache exceeds its size limit, all other words are evicted.
        """
        matches = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = words.filter(cache_indices < 0)
        if len(misses):
            cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
                len(misses)
            )
            self._known_words = pa.concat_arrays([self._known_words, misses])
            self._known_ids = pa.concat_arrays(
                [self._known_ids, self._encode_words(misses)]
            )
        ids = self._known_ids.take(cache_indices)
        if self._known_words.nbytes + self._known_ids.nbytes > self._cache_bytes:
            self._known_words, self._known_ids = words, ids
        return ids

    def _encode_each(self, texts: pa.Array) -> pa.BinaryArray:
        ids = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts.slice(start, _TEXTS_PER_CALL).cast(pa.string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]
        return pa.array(ids, pa.binary())

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        """Encode words, concatenating those whose tokens cannot merge across word boundaries.

        The concatenated ids are split back into words using the tokens' byte lengths.
        """
        data, offsets = _to_buffers(words)
        can_concat = (
            _is_ascii_whitespace(data[offsets[:-1]])
            & _is_non_whitespace_end(data)[offsets[1:]]
        )
        data, offsets = _to_buffers(words.filter(can_concat))
        texts = _from_buffers(data, np.append(offsets[::_WORDS_PER_TEXT], offsets[-1]))
        ids, _ = _to_buffers(self._encode_each(texts))
        token_ends = np.cumsum(self._token_bytes[ids.view(ID_TYPE)])
        split_ids = _from_buffers(
            ids, np.searchsorted(token_ends, offsets, "right") * ID_TYPE.itemsize
        )
        encoded = pa.concat_arrays(
            [split_ids, self._encode_each(words.filter(~can_concat))]
        )
        positions = np.where(
            can_concat, np.cumsum(can_concat), len(split_ids) + np.cumsum(~can_concat)
        )
        return encoded.take(positions - 1)
