"""Tests for identifier detection (against Python's re) and term masking. All PII is synthetic."""

import math
import random
import re
from collections import Counter

from corkboard.llm import privacy
from corkboard.llm.privacy import sanitise
from corkboard.llm.workspace import Workspace
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_docs_df,
    records,
    make_df_with_conflicting_columns,
    uses_python_workers,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card_number(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 14 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


IDENTIFIER_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_identifier_spans(text: str) -> list[tuple]:
    matches = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in IDENTIFIER_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(matches, key=lambda span: span[1])


def spans(row: dict) -> list[tuple]:
    return [(span["kind"], span["start"], span["end"]) for span in row["spans"]]


def test_identifier_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        "a",
        "@",
        ".",
        ".",
        "-",
        "+",
        " ",
        "(",
        "_",
        "😀",
        "1",
        "0",
        "25",
        "256",
        "b.c",
        "1.2.",
    ]
    parts += ["4111 1111 1111 1111", "+1 555", "00000"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4", "000000000000255.1.1.1"),
        "+30569309025904",
        *("".join(rng.choices(parts, k=40)) for _ in range(1500)),
    ]
    result_df = sanitise(make_docs_df(spark, texts), max_disclosure=1.0)
    actual = [spans(row) for row in records(result_df)]
    assert actual == [find_identifier_spans(text or "") for text in texts]
    assert {span[0] for doc_spans in actual for span in doc_spans} == set(
        IDENTIFIER_RULES
    ) and not uses_python_workers(result_df)


def test_fully_masks_overlapping_spans_and_very_long_texts(spark):
    long_non_matches = ["a" * 400_000 + " @", "1 " * 200_000, "7" * 400_000]
    cases = {
        "😀 +30569309025904 é a@b.co.": "😀 [PHONE] é [EMAIL].",
        "u@1.2.3.4 x": "[EMAIL] x",
        "x@y" + ".z" * 100_000: "[EMAIL]",
        " é ".join(f"u{n}@x.org" for n in range(20_000)): " é ".join(
            ["[EMAIL]"] * 20_000
        ),
        **{text: text for text in [*long_non_matches, None, ""]},
    }
    actual = records(sanitise(make_docs_df(spark, cases), min_texts=3))
    assert [row["sanitised_text"] for row in actual] == list(cases.values())


def test_revealing_terms_are_generalised_or_redacted(spark, salting):
    email_texts = [
        f"the Kowalczyk of Zzyzx wrote to jk@mail.example, note{n}" for n in range(3)
    ]
    duplicates = ["only Quill knows 10.0.0.1"] * 5
    medical_texts = [f"the zidovudine for H.I.V, case{n}" for n in range(3)]
    other_texts = [
        f"the kowtow of note{n} wrote to case{n} for zidane" for n in range(40)
    ]
    texts = [*email_texts, email_texts[0], *duplicates, *medical_texts, *other_texts]
    actual = records(
        sanitise(make_docs_df(spark, texts), protected=["h.i.v"], min_texts=3)
    )
    assert [row["sanitised_text"] for row in actual] == [
        *(f"the kow* of [REDACTED] wrote to [EMAIL], note{n}" for n in (0, 1, 2, 0)),
        *["only Quill knows [IP]"] * 5,
        *(f"the zid* for [NAME], case{n}" for n in range(3)),
        *other_texts,
    ]
    assert spans(actual[0]) == [("term", 4, 13), ("term", 17, 22), ("email", 32, 47)]


def test_masks_terms_unique_to_a_pii_document_by_default(spark):
    texts = ["write to Quill at q@mail.example", "write to a quiet one at once"]
    actual = records(sanitise(make_docs_df(spark, texts)))
    assert [row["sanitised_text"] for row in actual] == [
        "write to qui* at [EMAIL]",
        texts[1],
    ]


def test_max_disclosure_is_a_fraction_of_information_content(spark):
    # The entity appears in 4 of 64 documents (4 bits). "half" discloses 3 bits and "rarely" 2 bits.
    texts = [f"half rarely a@b.cd {'.' * n}" for n in range(4)]
    texts += ["half"] * 4 + ["rarely"] * 12 + ["other"] * 44
    actual = records(sanitise(make_docs_df(spark, texts), max_disclosure=0.7))
    assert actual[0]["sanitised_text"] == "[REDACTED] rarely [EMAIL] "
    assert [row["sanitised_text"] for row in actual[4:]] == texts[4:]


def test_non_revealing_terms_are_not_stored_per_document_or_shuffled(
    spark, monkeypatch
):
    row_counts = []
    plans = []
    original_save = Workspace.save

    def spy_save(workspace, df, name):
        saved_df = original_save(workspace, df, name)
        row_counts.append(saved_df.count())
        plans.append(df._jdf.queryExecution().toString())
        return saved_df

    monkeypatch.setattr(Workspace, "save", spy_save)
    filler = " ".join(f"word{n}" for n in range(200))
    actual = records(
        sanitise(
            make_docs_df(spark, [f"{filler} own{n} u{n}@x.org" for n in range(40)])
        )
    )
    assert {row["sanitised_text"] for row in actual} == {f"{filler} own* [EMAIL]"}
    assert max(row_counts) < 2 * 200
    # Only identifiers are shuffled as individual rows, and the corpus is scanned for them once.
    assert (
        len(re.findall(r"Exchange hashpartitioning\(row#\w+, rank#", "".join(plans)))
        == 1
    )
    assert sum("RLIKE" in plan for plan in plans) == 1


def find_revealing_spans(texts: list[str], threshold: float) -> list[list[tuple]]:
    """Return the spans of revealing terms in each text by scoring every entity-term pair."""
    words = [list(re.finditer("[a-z0-9]+", text)) for text in texts]
    terms = [
        {form for word in doc_words for form in (word[0], f"{word[0][:3]}*")}
        for doc_words in words
    ]
    masks = [[span[1:] for span in find_identifier_spans(text)] for text in texts]
    entities = [
        {text[start:end] for start, end in doc_masks}
        for text, doc_masks in zip(texts, masks)
    ]
    doc_freq = Counter(item for doc_items in terms + entities for item in doc_items)
    cooccurrences = Counter(
        (e, t)
        for doc_entities, doc_terms in zip(entities, terms)
        for e in doc_entities
        for t in doc_terms
    )

    def reveals(entity: str, term: str) -> bool:
        info_content = math.log(len(texts) / doc_freq[entity])
        return (
            info_content + math.log(cooccurrences[entity, term] / doc_freq[term])
        ) / info_content > threshold

    return [
        [
            ("term", *word.span())
            for word in doc_words
            if any(reveals(entity, word[0]) for entity in doc_entities)
            and not any(start <= word.start() < end for start, end in doc_masks)
        ]
        for doc_words, doc_entities, doc_masks in zip(words, entities, masks)
    ]


def test_common_term_prefilter_has_no_false_negatives(spark, salting, monkeypatch):
    # Simulate a large corpus: most terms aren't common and the revealing ones can't be broadcast.
    monkeypatch.setattr(privacy, "_COMMON_TERMS", 200)
    monkeypatch.setattr(privacy, "_BROADCAST_SPANS", 0)
    rng = random.Random(0)
    endings = [
        "",
        "",
        "footer desk@x.org",
        "footer desk@x.org",
        "u{0}@x.org n{0} 10.0.0.{1}",
    ]
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(12))
        + f" {rng.choice(endings).format(rng.randrange(12), rng.randrange(20))}"
        for _ in range(120)
    ]
    texts += [*texts[:20], None, ""]
    rows = [(n % 50 or None, text) for n, text in enumerate(texts)]
    expected = find_revealing_spans([text or "" for text in texts], 0.83)
    actual = [
        (
            row["doc_id"],
            row["text"],
            *(span for span in spans(row) if span[0] == "term"),
        )
        for row in records(
            sanitise(make_df_with_conflicting_columns(spark, rows), max_disclosure=0.83)
        )
    ]
    assert Counter(actual) == Counter(
        (*row, *doc_spans) for row, doc_spans in zip(rows, expected)
    )
    assert "footer" in {
        text[start:end] for _, text, *doc_spans in actual for _, start, end in doc_spans
    }


def test_handles_edge_case_rows(spark):
    rows = [(1, "a@b.cd"), (1, "a@b.cd"), (1, "to a@b.cd"), (None, "a@b.cd or")]
    actual = records(
        sanitise(
            make_df_with_conflicting_columns(spark, rows, "spans", "rank", "version")
        )
    )
    masked = sorted(row["sanitised_text"] for row in actual)
    assert masked == ["[EMAIL]", "[EMAIL]", "[EMAIL] or", "to [EMAIL]"]
    assert_extra_columns_preserved(actual)
    assert records(sanitise(make_docs_df(spark, []))) == []
