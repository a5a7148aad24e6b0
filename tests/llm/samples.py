"""Sample corpora and test helpers. All words, names, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "\x00",
    "naïve 😀 中文",
    "a\x0bb\x0cc\rd\x1ce\xa0f",
]


def generate_words(seed: int, count: int) -> list[str]:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    syllables = ["ba", "ko", "mi", "tu", "é", "ran", "sel", "vo", "ña", "pli"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(count)]


def text(seed: int, count: int) -> str:
    """Return the output of :func:`generate_words` as a space-separated string."""
    return " ".join(generate_words(seed, count))


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, enumerate(texts), DOCS_SCHEMA)


def make_df_with_conflicting_columns(
    spark: SparkSession, rows: Iterable[tuple], *conflicting_columns: str
) -> DataFrame:
    """Create a documents DataFrame with extra, collision-prone columns all set to ``"mine"``."""
    extra_columns = [
        "row",
        "_row",
        "Facts",
        "counts",
        "given",
        "a.b c",
        *conflicting_columns,
    ]
    schema = ", ".join([DOCS_SCHEMA, *(f"`{name}` string" for name in extra_columns)])
    return make_df(
        spark, [(*row, *["mine"] * len(extra_columns)) for row in rows], schema
    )


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    """Assert that extra columns from :func:`make_df_with_conflicting_columns` are unchanged."""
    assert {
        row[name] for row in rows for name in ("row", "_row", "Facts", "a.b c")
    } == {"mine"}


def records(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    """Collect the rows as dictionaries, sorted by ``sort_key`` with nulls last."""
    rows = df.toArrow().to_pylist()
    return sorted(rows, key=lambda row: (row[sort_key] is None, row[sort_key] or 0))


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan runs Python code on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
