"""Tests for detecting verbatim and reparameterised benchmark leaks. All questions are synthetic."""

import pytest
from pyspark.sql.functions import array_join, col

from corkboard.llm.decontamination import find_contamination, template, tokens
from corkboard.llm.queries import read_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_docs_df,
    records,
    text,
    make_df_with_conflicting_columns,
    uses_python_workers,
)
from tests.support import make_df

ITEMS_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{} walks {} to meet {}, and then {} walks {} back with {}. how far did {} walk in all?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", "3 km", "Bob", "Ann", "5 km", "Bob", "Ann"
)
VARIANT_QUESTION = QUESTION_TEMPLATE.format(
    "Li Wei", "2.5 miles", "Eva", "Li Wei", "ten miles", "Eva", "Li Wei"
)
SHORT_QUESTION = "name the largest moon there is"


def test_templates_have_typed_placeholders(spark):
    docs_df = make_docs_df(
        spark, ["Mary Ann paid $1,200.50 for Two litres, 5% of ALL pounds", ""]
    )
    templates_df = docs_df.withColumn(
        "shape", array_join(template(tokens(col("text"))), " ")
    )
    assert [row["shape"] for row in records(templates_df)] == [
        "<name> paid <unit> <number> for <number> <unit> <number> <unit> of all pounds",
        "",
    ]


@pytest.mark.parametrize("broadcast_windows", [0, 1000])
def test_flags_only_verbatim_matches_and_consistent_variants(spark, broadcast_windows):
    passage = text(1, 40).split()
    cases = {
        f"{text(2, 30_000)}. {ORIGINAL_QUESTION} {text(3, 9)}": [(0, False)],
        ORIGINAL_QUESTION.lower().replace(" ", "\n "): [(0, False)],
        ORIGINAL_QUESTION.upper(): [(0, False)],
        VARIANT_QUESTION: [(0, True)],
        QUESTION_TEMPLATE.format("Cy", "1 km", "Di", "Ed", "2 m", "Flo", "Gus"): [],
        f"please {SHORT_QUESTION}; {ORIGINAL_QUESTION}": [(0, False), (1, False)],
        "name the largest moon there was": [],
        " ".join(passage[10:23]): [(2, False)],
        " ".join(passage[10:22]): [],
        "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15": [],
        **{edge_case: [] for edge_case in EDGE_CASE_TEXTS},
    }
    items = [
        (0, ORIGINAL_QUESTION),
        (0, ORIGINAL_QUESTION),
        (1, SHORT_QUESTION),
        (2, " ".join(passage)),
        (3, "9 " * 15),
    ]
    benchmark_df = make_df(spark, [*items, (4, None), (5, "")], ITEMS_SCHEMA)
    result_df = find_contamination(
        make_docs_df(spark, cases), benchmark_df, broadcast_windows=broadcast_windows
    )
    results = records(result_df)
    leaks = [
        [(leak["item_id"], leak["reparameterised"]) for leak in row["leaks"]]
        for row in results
    ]
    assert leaks == list(cases.values()) and not uses_python_workers(result_df)
    assert [row["contaminated"] for row in results] == list(map(bool, leaks))


@pytest.mark.parametrize("broadcast_windows", [0, 1000])
def test_items_of_mostly_numbers_or_names_require_exact_values(
    spark, broadcast_windows
):
    series = "continue: 2, 3, 5, 8, 13, 21, 34, 55, 89, 144"
    title = "Who Wrote The Glass Orchard"
    cases = {
        f"{text(4, 50)} {series} {text(5, 50)}": [(0, 11)],
        "continue: 1, 4, 9, 16, 25, 36, 49, 64, 81, 100": [],
        f"they asked: {title}? nobody knew": [(1, 1)],
        "they asked: Who Built The Stone Bridge? nobody knew": [],
        "0 " * 13: [(2, 13)],
        "0 " * 12: [],
        "the answer is 42": [],
    }
    benchmark_df = make_df(
        spark, enumerate([series, title, "0 " * 30, "is 42"]), ITEMS_SCHEMA
    )
    result_df = find_contamination(
        make_docs_df(spark, cases), benchmark_df, broadcast_windows=broadcast_windows
    )
    leaks_per_doc = [row["leaks"] for row in records(result_df)]
    leaks = [
        [(leak["item_id"], leak["matched_tokens"]) for leak in doc_leaks]
        for doc_leaks in leaks_per_doc
    ]
    assert leaks == list(cases.values())


@pytest.mark.parametrize("broadcast_windows", [0, 1000])
def test_counts_literal_tokens_across_entire_match(spark, broadcast_windows):
    def make_series(start: int, step: int = 1) -> str:
        return ", ".join(str(start + step * i) for i in range(20))

    race_template = (
        "{} ran {} km in {} minutes. {} ran {} km in {} minutes. Who ran faster?"
    )
    scores_item = "Al got 1 of 2, Bo got 3 of 4, Cy got 5 of 6, Di got 7 of 8"
    prefix = text(6, 14)
    items = [
        race_template.format("Ann", 3, 20, "Bob", 5, 30),
        f"find the mean of {make_series(1)}",
        f"{prefix} {make_series(100)}",
        scores_item,
    ]
    cases = {
        items[0]: [(0, 17, False)],
        race_template.format("Eva", 4, 25, "Li", 6, 40): [(0, 17, True)],
        race_template.format("Eva", 4, 4, "Eva", 4, 4): [],
        f"{text(7, 9)} find the mean of {make_series(50)}": [(1, 24, True)],
        f"take the mean of {make_series(50)}": [],
        make_series(50): [],
        f"{prefix} 100, 101, 102, 103, {make_series(0, step=0)}": [(2, 18, False)],
        scores_item: [(3, 20, False)],
    }
    benchmark_df = make_df(spark, enumerate(items), ITEMS_SCHEMA)
    result_df = find_contamination(
        make_docs_df(spark, cases), benchmark_df, broadcast_windows=broadcast_windows
    )
    leaks = [
        [tuple(leak.values()) for leak in row["leaks"]] for row in records(result_df)
    ]
    assert leaks == list(cases.values())


def test_flags_only_documents_containing_benchmark_items(spark, data_root):
    snapshot_dir = data_root / "sf0.01"
    docs_df, benchmark_df = (
        read_table(spark, snapshot_dir, name) for name in ("documents", "benchmark")
    )
    items = [row.text for row in benchmark_df.collect()]
    results = records(find_contamination(docs_df, benchmark_df))
    expected_flags = [any(item in row["text"] for item in items) for row in results]
    assert [row["contaminated"] for row in results] == expected_flags and any(
        expected_flags
    )


def test_handles_edge_case_rows(spark):
    docs_df = make_df_with_conflicting_columns(
        spark,
        [(1, SHORT_QUESTION), (1, SHORT_QUESTION), (1, "no"), (None, SHORT_QUESTION)],
        "leaks",
        "item_id",
    )
    benchmark_df = make_df(spark, [(None, SHORT_QUESTION)], ITEMS_SCHEMA)
    results = records(find_contamination(docs_df, benchmark_df))
    assert (
        all(row["contaminated"] == (row["text"] == SHORT_QUESTION) for row in results)
        and len(results) == 4
    )
    assert results[-1]["leaks"] == [
        {"item_id": None, "matched_tokens": 6, "reparameterised": False}
    ]
    assert_extra_columns_preserved(results)

    assert records(find_contamination(make_docs_df(spark, []), benchmark_df)) == []
    empty_benchmark_results = records(
        find_contamination(docs_df, make_df(spark, [], ITEMS_SCHEMA))
    )
    assert [row["contaminated"] for row in empty_benchmark_results] == [False] * 4
