"""Tests for the co-trained quality classifier, evaluated on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    labels,
    prose,
    word,
)
from tickloom.llm.logistic import fit_logistic, sigmoid
from tickloom.llm.quality import (
    PAGE_METRICS,
    co_train,
    build_document_views,
    score_quality,
    with_page_metrics,
)

JUNK_GENERATORS = {
    "symbols": lambda rng: " ".join(word(rng) + "###" for _ in range(60)),
    "traces": lambda rng: " ".join(word(rng) + "###" * (n % 5 == 0) for n in range(60)),
    "shouting": lambda rng: " ".join(word(rng).upper() + "!!" for _ in range(60)),
    "stutter": lambda rng: " ".join([word(rng)] * 60),
}


def make_corpus(doc_specs):
    rng = random.Random(1)
    return [
        (
            n,
            JUNK_GENERATORS[kind](rng) if kind else prose(rng, rng.randint(30, 90)),
            "aa",
            source,
        )
        for n, (kind, source) in enumerate(doc_specs)
    ]


def test_held_out_scores_are_accurate_and_calibrated(spark):
    doc_specs = [
        (kind, f"site{n % 7}")
        for n in range(60)
        for kind in [None] * 7 + list(JUNK_GENERATORS)
    ]
    is_good = np.array([kind is None for kind, _ in doc_specs])
    docs = with_page_metrics(documents(spark, make_corpus(doc_specs) + EDGE_CASE_ROWS))
    views = build_document_views(docs, measures=PAGE_METRICS)
    label_rows = [
        *enumerate(is_good[:200].astype(int)),
        (0, 1),
        (1, None),
        (None, 0),
        (77_777, 0),
        (9001, 1),
    ]
    scored_df = score_quality(
        views, co_train(views, labels(spark, "quality", label_rows), rounds=1)
    )

    assert scored_df.count() == docs.count()
    actual = collect_by_id(scored_df)
    scores = np.array([actual[n].score for n in range(200, len(doc_specs))])
    assert np.mean((scores >= 0.5) == is_good[200:]) >= 0.99
    assert np.mean((scores - is_good[200:]) ** 2) < 0.01
    assert [(actual[n].score, actual[n].keep) for n in (9001, 9002, 9003)] == [
        (0, False)
    ] * 3
    assert all(0 <= row.score <= 1 for row in actual.values())


def test_pseudo_labels_improve_both_views(spark):
    labelled = [(None, "library"), (None, "library"), ("symbols", "farm")] * 100
    unlabelled = [
        (None, "library"),
        (None, "archive"),
        ("traces", "farm"),
        ("symbols", "mill"),
    ] * 60
    doc_specs = (
        labelled
        + unlabelled
        + [("traces", "new"), (None, "mill"), ("symbols", "archive")]
    )
    views = build_document_views(
        documents(spark, make_corpus(doc_specs)), ["source"], []
    )
    labels_df = labels(
        spark, "quality", [(n, int(not kind)) for n, (kind, _) in enumerate(labelled)]
    )

    baseline, co_trained = (
        co_train(views, labels_df, rounds=rounds) for rounds in (0, 2)
    )
    before, after = (
        collect_by_id(score_quality(views, model)) for model in (baseline, co_trained)
    )
    mild_junk_id, mill_doc_id, archive_doc_id = range(
        len(doc_specs) - 3, len(doc_specs)
    )
    assert min(co_trained.n_pseudo_labels.values()) > 0
    assert (
        after[mild_junk_id].content_score
        < 0.05
        < 0.2
        < before[mild_junk_id].content_score
    )
    assert before[mill_doc_id].metadata_score == before[archive_doc_id].metadata_score
    assert (
        after[mill_doc_id].metadata_score
        < 0.2
        < 0.8
        < after[archive_doc_id].metadata_score
    )


@pytest.mark.parametrize(
    ("rows", "known"), [([], []), (EDGE_CASE_ROWS, []), (EDGE_CASE_ROWS, [(9006, 1)])]
)
def test_keeps_all_documents_with_words_when_labels_are_insufficient(
    spark, rows, known
):
    views = build_document_views(documents(spark, rows))
    scored_rows = score_quality(
        views, co_train(views, labels(spark, "quality", known), rounds=1)
    ).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        row.keep == (row.doc_id not in (9001, 9002, 9003)) for row in scored_rows
    )


def test_fit_logistic_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    outcomes = rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5)
    assert fit_logistic(features, outcomes, 0.1) == pytest.approx(
        [2, -1, 0.5], abs=0.08
    )
