"""Test language identification on held-out texts in three synthetic languages."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, collect_by_id, documents, prose
from tickloom.llm.language_id import (
    Ftrl,
    fit_languages,
    fit_temperature,
    identify_languages,
)


def make_labelled_docs(seed, languages, n_words):
    rng = random.Random(seed)
    return [(n, prose(rng, n_words, lang), lang) for n, lang in enumerate(languages)]


TRAINING_ROWS = make_labelled_docs(1, ["aa"] * 600 + ["bb"] * 60 + ["cc"] * 12, 40)


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        *EDGE_CASE_ROWS,
        (8001, None, "aa"),
        (8002, "123", "bb"),
        TRAINING_ROWS[0],
    ]
    return fit_languages(documents(spark, TRAINING_ROWS + edge_cases), max_rows=150)


def test_identifies_held_out_texts_including_rare_language(spark, model):
    held_out = make_labelled_docs(2, list(SYLLABLES) * 50, 8)
    predictions = collect_by_id(
        identify_languages(
            documents(spark, [(n, text, "zz") for n, text, _ in held_out]), model
        )
    )
    assert [predictions[n].lang_pred for n, _, _ in held_out] == [
        lang for _, _, lang in held_out
    ]
    assert 0.9 < np.mean([row.score for row in predictions.values()]) <= 1


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    rng = random.Random(3)
    mostly_bb = prose(rng, 30, "aa") + " " + prose(rng, 30_000, "bb")
    mixed = prose(rng, 9, "aa") + " " + prose(rng, 7, "bb")
    monolingual = prose(rng, 16, "aa")
    languages, scores = model.predict(
        pa.array([mostly_bb, mixed, "", monolingual.upper()])
    )
    assert (languages[0], languages[3]) == ("bb", "aa") and scores[1] < scores[3]
    assert model.predict(pa.array([mixed]))[1][0] == pytest.approx(scores[1])


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = identify_languages(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert [tuple(row) for row in predictions[:4]] == [
        (n, "und", 0) for n in range(9001, 9005)
    ]
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert all(
        row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1
        for row in predictions[4:]
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_stronger_l1_penalty_gives_sparser_weights(spark, model):
    sparse_model = fit_languages(
        documents(spark, TRAINING_ROWS), max_rows=150, learner=Ftrl(l1=0.2)
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], "und"), (EDGE_CASE_ROWS, "und"), ([(1, None, "aa")], "aa")],
)
def test_empty_or_minimal_training_data(spark, rows, expected):
    assert fit_languages(documents(spark, rows)).predict(pa.array(["lomi"]))[0] == [
        expected
    ]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    sampled_labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, sampled_labels) == pytest.approx(4, rel=0.05)
