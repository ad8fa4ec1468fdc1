"""Test benchmark decontamination against a reference edit distance implementation."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import row_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns
from tests.rows import table
from tickloom.llm.decontamination import (
    detect_contamination,
    drop_contaminated,
    find_passages,
)
from tickloom.llm.edit_distance import find_closest_substring


def edit_distance_last_row(pattern, text, free_start):
    row = [0 if free_start else n for n in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def benchmark(spark, items):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    return with_conflicting_columns(table(spark, rows, "item_id long, text string"))


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    row = edit_distance_last_row(pattern, text, free_start=True)
    distance, start, end = find_closest_substring(pattern, text, len(pattern))
    assert (distance, end) == (min(row), row.index(min(row)))
    assert (
        edit_distance_last_row(pattern, text[start:end], free_start=False)[-1]
        == distance
    )
    assert find_closest_substring(pattern, text, distance - 1) is None


@pytest.mark.parametrize(
    ("error_rate", "block_chars"), [(0, 10_000), (0.2, 10_000), (0.4, 300)]
)
def test_finds_exactly_the_items_within_edit_distance_threshold(
    spark, error_rate, block_chars
):
    rng = random.Random(1)
    items = [
        rng.choices("abcde", k=rng.choice([1, 3, 5, 9, 10, 24, 70])) for _ in range(16)
    ]
    texts = []
    for _ in range(60):
        mutated = list(rng.choice(items))
        for _ in range(rng.randint(0, len(mutated) // 2)):
            pos = rng.randrange(len(mutated))
            mutated[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abcde", k=rng.randint(0, 1)
            )
        prefix, suffix = (
            rng.choices("abcde", k=rng.choice([0, 2, 20])) for _ in range(2)
        )
        texts.append(prefix + mutated + suffix)

    matches = find_passages(
        documents(spark, enumerate(map(" ".join, texts))),
        benchmark(spark, enumerate(map(" ".join, items))),
        error_rate,
        block_chars,
    ).collect()
    assert sorted(row[:3] for row in matches) == [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := min(edit_distance_last_row(item, text, True)))
        <= error_rate * len(item) + 1e-9
    ]
    for row in matches:
        passage = " ".join(texts[row.doc_id])[row.start : row.end].split(" ")
        assert (
            edit_distance_last_row(items[row.item_id], passage, False)[-1]
            == row.distance
        )


def test_ignores_case_and_punctuation_and_keeps_edge_case_rows(spark):
    item = prose(random.Random(2), 30, "bb")
    words = re.findall(r"\w+", item)
    reformatted = "İ 漢 " + ",\n".join(words).upper() + "!"
    partial_rows = [(3, " ".join(words[:15])), (4, " ".join(words[15:]))]
    contaminated_rows = [
        (1, reformatted),
        (1, reformatted),
        (2, "ka " * 200_000 + item),
        (5, "春眠不觉晓处处闻啼鸟"),
    ]
    docs = documents(spark, contaminated_rows + partial_rows + EDGE_CASE_ROWS)
    items = benchmark(
        spark,
        [(7, item), (7, item), (None, "春眠不觉晓，到处闻啼鸟"), (8, None), (9, "?!")],
    )

    report = detect_contamination(docs, items)
    assert report.count() == docs.count()
    assert row_multiset(
        report.filter("contaminated"), "doc_id", "n_items", "inline(passages)"
    ) == {
        (1, 1, 7, 0, 4, len(reformatted) - 1): 2,
        (2, 1, 7, 0, 600_000, 600_000 + len(item.rstrip("."))): 1,
        (5, 1, None, 1, 0, 10): 1,
    }
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert row_multiset(clean_df, "doc_id") == row_multiset(
        documents(spark, partial_rows + EDGE_CASE_ROWS), "doc_id"
    )


def test_empty_inputs(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    items = benchmark(spark, [(1, "lomi neta")])
    assert detect_contamination(docs.limit(0), items).isEmpty()
    assert row_multiset(detect_contamination(docs, items.limit(0)), "contaminated") == {
        (False,): len(EDGE_CASE_ROWS)
    }
