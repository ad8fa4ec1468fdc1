"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.rows import table

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po ve da".split(),
    "bb": "sch ung ein ber lich kei ach zu ge pf".split(),
    "cc": "ña ción que llo ado ja ez íu bo rr".split(),
}

# Names that collide with output and intermediate columns. Every operator must tolerate them.
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "keep_id",
    "digest",
    "sha256",
    "fingerprint",
    "component_id",
    "label",
    "spans",
    "start",
    "length",
    "offset",
    "words",
    "row",
    "n",
    "count",
    "matches",
    "found",
    "listed_id",
    "_text",
    "_key",
    "_salt",
    "content",
    "metadata",
    "place",
    "slot",
    "a.b",
)

# Null and duplicate IDs, a duplicate row, and null, empty, blank, unusual or very long texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "123 ... 456"),
    (9005, "\x00 ​ \U0001f9ea İß 漢字 é"),
    (9006, "lomi neta"),
    (9006, "lomi neta"),
    (None, "suta ripo veda"),
    (9007, "x" * 100_000),
    (9008, "kalo mine suta " * 20_000),
]


def word(rng: random.Random, lang: str = "aa") -> str:
    """Generate a random word of one to three syllables."""
    return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))


def prose(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate ``n_words`` random words, about 10% of them followed by a period."""
    return " ".join(
        word(rng, lang) + "." * (rng.random() < 0.1) for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in ``CONFLICTING_COLUMNS``."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus conflicting columns."""
    records = [dict(zip(("doc_id", "text", "lang", "source"), row)) for row in rows]
    df = table(spark, records, "doc_id long, text string, lang string, source string")
    return with_conflicting_columns(
        df.selectExpr("*", "bigint(length(text)) AS n_chars").coalesce(3)
    )


def labels(spark: SparkSession, label_col: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, label)`` pairs."""
    return table(
        spark,
        [{"doc_id": n, label_col: value} for n, value in rows],
        f"doc_id long, {label_col} int",
    )


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the ID in the first column."""
    return {row[0]: row for row in df.collect()}
