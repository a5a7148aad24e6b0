"""Tests for encoding against the reference tokenizer and packing against a naive best-fit packer."""

import random
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corkboard.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from corkboard.llm.queries import best_fit_packing
from corkboard.llm.tokenizing import (
    Encoder,
    default_tokenizer_path,
    read_tokenizer_definition,
)
from corkboard.llm.workspace import SMALL_ARROW_BATCH_CONF
from corkboard.session import default_settings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    records,
    text,
    make_df_with_conflicting_columns,
)

WHITESPACE = [
    *" \t\n\r\x0b\x1c\x85\xa0",
    *map(chr, (0x1680, 0x180E, 0x2003, 0x2028, 0x3000)),
    "  ",
]
FRAGMENTS = [*WHITESPACE, *"aZ1é×中😀'.,!@[", "'s", " the", "<|endoftext|>"]


def ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoder_matches_reference_tokenizer(name):
    definition = read_tokenizer_definition(
        str(Path(default_tokenizer_path()).with_name(name))
    )
    encoder = Encoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(6000)
    ]
    for texts in random_texts, [""], ["a"], [" a", ""]:
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert (
            list(map(ids, encoder.encode(pa.array(["x", *texts])[1:]).to_pylist()))
            == expected
        )


@pytest.mark.parametrize("cache_bytes", [0, 20_000, 10**9])
def test_token_ids_are_independent_of_cache_size(cache_bytes):
    definition = read_tokenizer_definition()
    rng = random.Random(1)
    encoder = Encoder(definition, cache_bytes)
    tokenizer = Tokenizer.from_str(definition)
    for seed in range(30):
        texts = [text(seed % 12, 200), "".join(rng.choices(FRAGMENTS, k=40)), ""]
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert list(map(ids, encoder.encode(pa.array(texts)).to_pylist())) == expected


def test_limits_arrow_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "rpad(string(id), 100000, 'x') AS text"
    )
    with default_settings(spark, SMALL_ARROW_BATCH_CONF):
        batch_sizes = [
            row.size
            for row in texts_df.mapInArrow(get_batch_sizes, "size long").collect()
        ]
    assert sum(batch_sizes) >= 20_000_000 and max(batch_sizes) < 5_000_000


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_packer_uses_best_fit_bin_and_closes_fullest(lengths, max_open_bins):
    packer, remaining_capacities, used_by_bin = (
        BestFitPacker(20, max_open_bins),
        [],
        defaultdict(int),
    )
    for piece_index, length in enumerate(lengths):
        free_space = min(
            (space for space in remaining_capacities if space >= length), default=20
        )
        if free_space < 20 or len(remaining_capacities) == max_open_bins:
            remaining_capacities.remove(
                free_space if free_space < 20 else min(remaining_capacities)
            )
        remaining_capacities += [free_space - length] * (free_space > length)
        bin_id, offset = packer.place(length, piece_index)
        assert (
            offset == 20 - free_space == used_by_bin[bin_id]
            and packer.open == len(remaining_capacities) <= max_open_bins
        )
        used_by_bin[bin_id] += length


def test_packed_sequences_preserve_all_document_tokens(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * size for size in (62, 63, 64, 127)),
        text(0, 20_000),
    ]
    texts += [text(seed, seed % 40) for seed in range(200)]
    pieces_df = pack_documents(
        make_docs_df(spark, texts), capacity=64, open_bins=4, lane_pieces=50
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    pieces_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for row in pieces_df.orderBy("piece").collect():
        pieces_by_doc[row.doc_id].append(row)
        assert ids(sequences[row.sequence_id].ids)[row.offset :][: row.length] == ids(
            row.ids
        )
        assert row.offset in sequences[row.sequence_id].offsets
    for doc_id, doc_text in enumerate(texts):
        doc_pieces, expected = (
            pieces_by_doc[doc_id],
            tokenizer.encode(doc_text or "", add_special_tokens=False).ids,
        )
        assert [token for row in doc_pieces for token in ids(row.ids)] == [*expected, 2]
        starts = accumulate((row.length for row in doc_pieces[:-1]), initial=0)
        assert [(row.piece, row.start) for row in doc_pieces] == list(enumerate(starts))
        assert all(row.length == 64 for row in doc_pieces[1:])
    assert max(len(ids(row.ids)) for row in sequences.values()) == 64


def test_packing_overhead_is_below_one_percent(spark, data_root):
    pieces = records(best_fit_packing(spark, str(data_root / "sf0.01")))
    min_sequences = sum(row["length"] for row in pieces) / 1024
    assert len({row["sequence_id"] for row in pieces}) < 1.01 * min_sequences


def test_handles_edge_case_rows(spark):
    rows = [(1, "a"), (1, "a"), (None, None)]
    results = records(
        pack_documents(
            make_df_with_conflicting_columns(spark, rows, "length", "number", "ids")
        )
    )
    assert [(row["doc_id"], row["length"]) for row in results] == [
        (1, 2),
        (1, 2),
        (None, 1),
    ]
    assert sorted(row["offset"] for row in results) == [0, 2, 4]
    assert records(pack_documents(make_docs_df(spark, []))) == []
