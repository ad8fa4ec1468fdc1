"""Test the batching, word splitting and sampling helpers."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa

from tests.compare import row_multiset
from tests.llm.corpus import documents, labels
from tickloom.llm.batches import chunks, map_texts, preaggregate_counts
from tickloom.llm.sampling import balanced_sample, sample_binary_labels
from tickloom.llm.words import Words, split_on_whitespace


def test_chunk_size_is_bounded_without_splitting_texts():
    texts = ["aa", "", "bb", "c" * 9, "d", "eeee"]
    actual = [
        chunk[0].to_pylist() for chunk in chunks([pa.record_batch({"text": texts})], 4)
    ]
    assert actual == [["aa", "", "bb"], ["c" * 9], ["d"], ["eeee"]]


def test_preaggregation_preserves_totals_when_flushed_early():
    tables = [pa.table({"key": [n, n % 3, 0], "n": [1, 2, 3]}) for n in range(40)]
    totals, expected = Counter(), Counter()
    for parts, counter in (
        (preaggregate_counts(tables, most_rows=5), totals),
        (tables, expected),
    ):
        for row in (row for part in parts for row in part.to_pylist()):
            counter[row["key"]] += row["n"]
    assert totals == expected


def test_splits_words_in_multiple_scripts():
    words = Words(pa.array(["skipped", "It's 2 ÉTÉ—été", "", "漢字 한글 हिन्दी"])[1:])
    assert words.spelt(0, 99) == [
        "it",
        "s",
        "2",
        "été",
        "été",
        "漢",
        "字",
        "한글",
        "हिन्दी",
    ]
    assert words.counts.tolist() == [5, 0, 4]
    assert len(set(words.hashes.tolist())) == 8


def test_splits_on_ascii_whitespace_only():
    parts, offsets = split_on_whitespace(
        pa.array(["x", " a\v\fb\x1c\x85\xa0c ", "", " ", "d"])[1:]
    )
    assert (parts.to_pylist(), offsets.tolist()) == (
        ["a", "b\x1c\x85\xa0c", "d"],
        [0, 2, 2, 2, 3],
    )


def test_invalid_utf8_is_replaced(spark):
    # The bytes are deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert row_multiset(
        map_texts(invalid_df, lambda texts: [texts.to_pylist()], "seen string")
    ) == {(1, "a�b"): 1}


def test_sample_is_bounded_balanced_and_independent_of_row_order(spark):
    rows = [
        (n, "x" * 84, "rare" if n < 10 else "common" if n % 3 else "usual")
        for n in range(3000)
    ]
    docs = documents(spark, [*rows, *[rows[10]] * 100, (1, "", None)])
    sample_df = balanced_sample(docs, "lang", 100, 9000)
    lang_counts = row_multiset(sample_df, "lang")
    assert lang_counts.total() == 90 and lang_counts["rare",] == 10
    assert abs(lang_counts["common",] - lang_counts["usual",]) < 25
    assert row_multiset(
        balanced_sample(docs.repartition(7), "lang", 100, 9000), "doc_id"
    ) == row_multiset(sample_df, "doc_id")
    assert (
        sample_binary_labels(
            labels(spark, "y", [(n, n % 3) for n in range(3000)]), "y", 50
        ).count()
        == 50
    )
