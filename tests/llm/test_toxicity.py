"""Test the tagger against brute-force enumeration and on held-out texts with synthetic insults."""

from __future__ import annotations

import math
import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.compare import row_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, collect_by_id, documents, labels, prose
from tests.rows import table
from tickloom.llm.crf import forward_backward
from tickloom.llm.toxicity import (
    drop_toxic,
    fit_tagger,
    fit_toxicity,
    score_toxicity,
    tag_spans,
)

INSULTS = ["grobnik", "fuzzwit", "blargh", "snivvel"]


def brute_force_marginals(logits, coupling):
    tag_sequences = np.array(list(product((0, 1), repeat=len(logits))))
    pairs = np.pad(tag_sequences[:, 1:] * tag_sequences[:, :-1], [(0, 0), (1, 0)])
    weights = np.exp(tag_sequences @ logits + coupling * pairs.sum(axis=1))
    return np.array([weights @ tag_sequences, weights @ pairs]) / weights.sum()


@pytest.mark.parametrize("coupling", [-3, 0, 2.5])
def test_marginals_match_brute_force(coupling):
    bounds = [0, 1, 3, 10, 11, 21, 24]
    logits = np.random.default_rng(0).normal(0, 4, bounds[-1])
    expected = np.hstack(
        [
            brute_force_marginals(logits[start:end], coupling)
            for start, end in pairwise(bounds)
        ]
    )
    actual = forward_backward(logits, np.isin(np.arange(bounds[-1]), bounds), coupling)
    np.testing.assert_allclose(actual, expected, rtol=1e-9)


def test_forward_backward_is_numerically_stable_on_long_sequences():
    logits = np.random.default_rng(1).choice([-500.0, 0.0, 500.0], 300_001)
    marginals, _ = forward_backward(logits, np.arange(len(logits)) == 0, 5.0)
    assert marginals[logits > 0].min() > 0.999 and marginals[logits < 0].max() < 0.001


def test_tagger_learns_phrase_from_spans_without_flagging_individual_words(spark):
    rng = random.Random(2)
    rows = [{"doc_id": -1, "text": None, "spans": [None, {"start": 5, "end": 9}]}]
    for n in range(300):
        prefix = prose(rng, 12) + " "
        phrase = ["wet sock", "wet", "sock"][n % 3]
        spans = [{"start": len(prefix), "end": len(prefix) + 8}] if n % 3 == 0 else None
        rows.append(
            {"doc_id": n, "text": f"{prefix}{phrase} {prose(rng, 12)}", "spans": spans}
        )
    schema = "doc_id long, text string, spans array<struct<start: int, end: int>>"
    tagger = fit_tagger(table(spark, rows, schema))

    texts = ["İ lomi, WET sock! ka", "lomi wet ka sock", "ka wet", "sock ka"]
    actual = collect_by_id(tag_spans(documents(spark, enumerate(texts)), tagger))
    assert [
        [texts[n][span.start : span.end] for span in actual[n].spans] for n in range(4)
    ] == [
        ["WET sock"],
        [],
        [],
        [],
    ]


def insulting(rng, n_words):
    words = prose(rng, n_words).split()
    for _ in range(2 + n_words // 50):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [
        (n, (prose if n % 6 else insulting)(rng, rng.randint(10, 200)))
        for n in range(600)
    ]
    # Add many near-duplicates of one toxic document that contains a harmless name.
    duplicated_text = insulting(rng, 200) + " zanzibar zanzibar"
    near_duplicates = [
        (n, f"{duplicated_text} {prose(rng, 1)}") for n in range(600, 2400, 6)
    ]
    label_rows = [(n, int(n % 6 == 0)) for n, _ in rows + near_duplicates] + [
        (9001, 1),
        (9002, None),
        (None, 1),
        (0, 1),
    ]
    return fit_toxicity(
        documents(spark, rows + near_duplicates + EDGE_CASE_ROWS),
        labels(spark, "toxic", label_rows),
    )


def test_learns_toxic_spans_from_document_labels(spark, model):
    rng = random.Random(4)
    texts = [
        (prose if n % 2 else insulting)(rng, rng.choice([5, 50, 3000]))
        for n in range(100)
    ]
    texts[1] += " zanzibar zanzibar"
    actual = collect_by_id(score_toxicity(documents(spark, enumerate(texts)), model))
    assert [actual[n].predicted for n in range(100)] == [1, 0] * 50
    for n, text in enumerate(texts):
        flagged = [
            word
            for span in actual[n].spans
            for word in text[span.start : span.end].split()
        ]
        assert flagged == [word for word in text.split() if word in INSULTS]


def test_flags_toxic_end_of_long_document_but_not_edge_case_rows(spark, model):
    rng = random.Random(5)
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (1, f"{prose(rng, 20_000)} {insulting(rng, 1000)}")]
    )
    scores = score_toxicity(docs, model).collect()
    assert [row.score for row in scores[:3]] == [0, 0, 0]
    assert all(
        math.isfinite(row.score) and row.predicted == (row.doc_id == 1)
        for row in scores
    )
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.columns == docs.columns
    assert row_multiset(non_toxic_df, "doc_id") == row_multiset(
        documents(spark, EDGE_CASE_ROWS), "doc_id"
    )


@pytest.mark.parametrize(
    "known", [[], [(9006, 0), (9001, 0)]], ids=["no-labels", "one-class"]
)
def test_predicts_non_toxic_without_positive_labels(spark, known):
    docs = documents(spark, EDGE_CASE_ROWS)
    scores = score_toxicity(docs, fit_toxicity(docs, labels(spark, "toxic", known)))
    assert row_multiset(scores, "predicted", "size(spans)") == {
        (0, 0): len(EDGE_CASE_ROWS)
    }
