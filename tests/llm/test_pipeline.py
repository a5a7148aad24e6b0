"""Tests for the pipeline stages and per-operator reports, using synthetic documents."""

import hashlib
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from corkboard.llm import queries
from corkboard.llm.tokenizing import read_tokenizer_definition
from tests.llm.samples import (
    assert_extra_columns_preserved,
    make_docs_df,
    records,
    text,
    make_df_with_conflicting_columns,
)
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = text(99, 20)
CLEAN_TEXTS = [text(seed, 150) for seed in range(9)]
LOW_QUALITY_TEXTS = [text(seed, 150).replace(" ", "### ") for seed in range(10, 19)]
PII_TEXT = f"{text(20, 80)} kim@mail.example {text(21, 5000)}"
TEXTS = [
    *CLEAN_TEXTS,
    *LOW_QUALITY_TEXTS,
    CLEAN_TEXTS[0],
    f"{CLEAN_TEXTS[1]} more",
    f"{text(22, 80)} {BENCHMARK_ITEM}",
    PII_TEXT,
    None,
    "",
]


def sha256(data: str) -> str:
    return hashlib.sha256(data.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    documents = [(n, doc, "en", "web", len(doc or "")) for n, doc in enumerate(TEXTS)]
    tables = {
        "documents": (documents, DOCUMENTS_SCHEMA),
        "labels": (
            [(n, int(n < 9), 0) for n in range(18)],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": ([(0, BENCHMARK_ITEM)], "item_id long, text string"),
        "pages": (
            [(n, "u", CLEAN_TEXTS[0]) for n in range(2)],
            "page_id long, url string, html string",
        ),
    }
    for name, (rows, schema) in tables.items():
        make_df(spark, rows, schema).coalesce(1).write.parquet(
            str(path / f"{name}.parquet")
        )
    return str(path)


def test_pipeline_packs_only_filtered_and_masked_text(spark, folder):
    tokens: dict[int, list[int]] = {}
    for row in corpus_pipeline.run(spark, folder).orderBy("piece").collect():
        tokens.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    packed = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens.items()}
    # With ten documents, a term shared with another one has an email disclosure score of at most 0.7.
    common_words = {word for doc in CLEAN_TEXTS for word in doc.split()}
    prefixes = {word[:3] for word in common_words}

    def mask_word(word: str) -> str:
        if "@" in word:
            return "[EMAIL]"
        if word in common_words:
            return word
        return f"{word[:3]}*" if word[:3] in prefixes else "[REDACTED]"

    assert packed == {
        **dict(enumerate(CLEAN_TEXTS)),
        21: " ".join(map(mask_word, PII_TEXT.split())),
    }


def test_masks_rare_name_cooccurring_with_rare_email(spark, folder):
    # The names and email addresses are synthetic.
    cases = {
        "ask Quorbel at q@mail.example": "ask [REDACTED] at [EMAIL]",
        "ask Marzwick at m@mail.example": "ask mar* at [EMAIL]",
        "meet Marzwick at m@mail.example": "meet mar* at [EMAIL]",
        "meet at the market": "meet at the market",
        "ask at the market": "ask at the market",
    }
    actual = records(
        corpus_pipeline.mask_personal_data(spark, make_docs_df(spark, cases), folder)
    )
    assert [row["text"] for row in actual] == list(cases.values())


EDGE_CASE_ROWS = [
    (1, CLEAN_TEXTS[0]),
    (1, CLEAN_TEXTS[0]),
    (2, None),
    (3, ""),
    (4, BENCHMARK_ITEM),
    (None, "a@b.cd"),
]


@pytest.mark.parametrize(
    "stage, expected",
    [
        (corpus_pipeline.drop_low_quality, EDGE_CASE_ROWS[:2]),
        (corpus_pipeline.drop_near_duplicates, EDGE_CASE_ROWS[1:]),
        (corpus_pipeline.drop_contaminated, [*EDGE_CASE_ROWS[:4], EDGE_CASE_ROWS[5]]),
        (corpus_pipeline.mask_personal_data, [*EDGE_CASE_ROWS[:5], (None, "[EMAIL]")]),
    ],
)
def test_stage_preserves_input_columns(spark, folder, stage, expected):
    conflicting_columns = (
        "kept",
        "is_duplicate",
        "contaminated",
        "spans",
        "sanitised_text",
    )
    input_df = make_df_with_conflicting_columns(
        spark, EDGE_CASE_ROWS, *conflicting_columns
    )
    result_df = stage(spark, input_df, folder)
    actual = records(result_df)
    assert result_df.dtypes == input_df.dtypes
    assert [(row["doc_id"], row["text"]) for row in actual] == expected
    assert {row[name] for row in actual for name in conflicting_columns} == {"mine"}
    assert_extra_columns_preserved(actual)


def test_all_stages_handle_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_df(spark, [], DOCUMENTS_SCHEMA), folder).count() == 0


def test_masking_updates_n_chars(spark, folder):
    input_df = make_df(
        spark, [(1, "to é@x kim@mail.example", None, None, 23)], DOCUMENTS_SCHEMA
    )
    assert (
        corpus_pipeline.mask_personal_data(spark, input_df, folder).first().n_chars
        == 14
    )


EMAIL_START = PII_TEXT.index("kim@")
EMAIL_SPAN = f"email:{EMAIL_START}:{EMAIL_START + 16}"
# A word unique to this document discloses the email address, so it gets its own span.
WORDS_IN_OTHER_TEXTS = {
    word for doc in TEXTS if doc != PII_TEXT for word in re.findall(r"\w+", doc or "")
}
EXPECTED_PII_SPANS = ",".join(
    EMAIL_SPAN if word.start() == EMAIL_START else f"term:{word.start()}:{word.end()}"
    for word in re.finditer(r"\S+", PII_TEXT)
    if word[0] not in WORDS_IN_OTHER_TEXTS
)
SIZE = len(CLEAN_TEXTS[1].encode())
CHECKSUM = zlib.crc32(CLEAN_TEXTS[1].encode())


@pytest.mark.parametrize(
    "query, number, expected",
    [
        (
            queries.quality_rules,
            9,
            {"n_symbols": 447, "base_failed": False, "kept": False},
        ),
        (
            queries.personal_data,
            21,
            {
                "n_email": 1,
                "spans": EXPECTED_PII_SPANS,
                "base_sha256": sha256(EMAIL_SPAN),
            },
        ),
        (queries.kd_tree_shards, 1, {"size": SIZE + 1, "text_crc32": CHECKSUM}),
        (queries.benchmark_contamination, 20, {"item_ids": [0], "matched_tokens": 20}),
        (
            queries.warc_revisits,
            1,
            {"refers_to": 0, "payload_digest": sha256(CLEAN_TEXTS[0])},
        ),
        (
            queries.substring_dedup,
            19,
            {"n_removed": 150, "kept_sha256": sha256("more")},
        ),
        (queries.jaccard_join, 19, {"n_shingles": 148, "component_id": 1}),
        (
            queries.suffix_array_dedup,
            19,
            {"n_removed": SIZE, "kept_sha256": sha256(" more")},
        ),
    ],
)
def test_reports_summarise_operator_output(spark, folder, query, number, expected):
    result_df = query(spark, folder)
    assert records(result_df, result_df.columns[0])[number].items() >= expected.items()
