"""Test unigram scores against reference counts and validate context-mixing probabilities."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tickloom.llm.bit_predictors import ByteCode, ByteStream, count_grams
from tickloom.llm.context_mixing import (
    BLOCK_BYTES,
    Mixers,
    compute_code_lengths,
    fit_mixing_model,
    score_against_baseline,
)
from tickloom.llm.unigram import fit_unigrams, score_unigrams

RNG = random.Random(1)
TRAINING_ROWS = [(n, prose(RNG, 80)) for n in range(200)] + [
    (200, "KA ÉÈ\x0bx\x1cy\xa0z"),
    (201, None),
]


def reference_tokenize(text):
    return [
        word.encode().lower() for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")
    ] + [None]


def expected_baseline_score(training, text):
    counts = Counter(
        token for _, train_text in training for token in reference_tokenize(train_text)
    )
    probs = [
        (counts[token] + 1) / (counts.total() + len(counts) + 1)
        for token in set(reference_tokenize(text))
    ]
    doc_counts = Counter(reference_tokenize(text))
    score = sum(
        doc_counts[token] * math.log10(prob)
        for token, prob in zip(set(reference_tokenize(text)), probs)
    )
    return (
        doc_counts.total(),
        sum(n for token, n in doc_counts.items() if token in counts),
        pytest.approx(score),
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_mixing_model(documents(spark, TRAINING_ROWS), slot_bits=20)


def bits_per_byte(model, *texts):
    lengths, bits = compute_code_lengths(model, pa.array(texts))
    return bits / lengths


@pytest.mark.parametrize("common_words", [0, 100, 100_000])
def test_baseline_matches_reference_for_any_broadcast_size(spark, common_words):
    rows = [*TRAINING_ROWS[-5:], (300, "ka éè ÉÈ unheard unheard"), *EDGE_CASE_ROWS]
    unigrams = fit_unigrams(documents(spark, TRAINING_ROWS))
    scored_rows = score_unigrams(
        documents(spark, rows), unigrams, common_words
    ).collect()
    assert {row.row.doc_id: row[1:] for row in scored_rows} == {
        n: expected_baseline_score(TRAINING_ROWS, text) for n, text in rows
    }


def test_counts_byte_ngrams_within_document_boundaries(spark):
    rows = [*TRAINING_ROWS[-4:], (300, " A\t\tb "), (301, "")]
    expected = Counter()
    for _, text in rows:
        padded = b"\n" * 5 + b" ".join(reference_tokenize(text)[:-1]) + b"\n"
        expected.update(
            padded[end : end + 1] + padded[end - 5 : end]
            for end in range(5, len(padded))
        )
    gram_counts = count_grams(documents(spark, rows)).collect()
    assert {gram.to_bytes(6, "little"): n for gram, n in gram_counts} == expected


def test_byte_code_is_complete_and_short_for_frequent_bytes():
    code = ByteCode(
        np.bincount(list(prose(random.Random(2), 5000).encode()), minlength=256)
    )
    assert np.sum(0.5**code.lengths) == 1
    assert code.lengths[ord(" ")] <= 3 < 8 < code.lengths[0] < 16


def test_next_byte_probabilities_sum_to_one_after_update(model):
    stream = ByteStream(pa.array([prose(random.Random(3), 60)]))
    *block, last_gram = stream.grams(slice(BLOCK_BYTES + 1))
    all_bytes = np.arange(256)
    mixers = Mixers(model, 256, np.append(block, last_gram & ~0xFF | all_bytes))
    mixers.advance(all_bytes.repeat(BLOCK_BYTES), np.tile(np.arange(BLOCK_BYTES), 256))
    bits_before = mixers.bits()
    mixers.advance(all_bytes, BLOCK_BYTES + all_bytes)
    assert np.sum(0.5 ** (mixers.bits() - bits_before)) == pytest.approx(1, abs=1e-4)


def test_bits_per_byte_is_near_entropy_only_for_in_distribution_text(model):
    rng = random.Random(4)
    text = prose(rng, 2000)
    entropy = 2000 * (math.log2(3) + 2 * math.log2(10) + 0.469) / len(text)
    held_out_bpb, shuffled_bpb, other_lang_bpb = bits_per_byte(
        model, text, "".join(rng.sample(text, 900)), prose(rng, 99, "bb")
    )
    assert 0.98 * entropy < held_out_bpb < 1.08 * entropy
    assert min(shuffled_bpb, other_lang_bpb) > 2 * held_out_bpb


def test_mixer_adapts_within_document_and_resets_between_documents(model):
    text = prose(random.Random(5), 150)
    untrained = replace(model, weights=np.zeros_like(model.weights))
    first_bpb, repeated_bpb, last_bpb = bits_per_byte(
        untrained, text, " ".join([text] * 10), text
    )
    assert repeated_bpb < 0.9 * first_bpb
    assert (
        last_bpb
        == first_bpb
        == pytest.approx(bits_per_byte(untrained, text)[0], rel=1e-6)
    )


@pytest.mark.parametrize(
    "training", [TRAINING_ROWS[:20], []], ids=["trained", "untrained"]
)
def test_edge_case_rows_get_model_and_baseline_scores(spark, training):
    scored_df = score_against_baseline(
        documents(spark, EDGE_CASE_ROWS), documents(spark, training)
    )
    scored_rows = scored_df.collect()
    texts = dict(EDGE_CASE_ROWS)
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        n for n, _ in EDGE_CASE_ROWS
    )
    for row in scored_rows:
        assert (row.n_tokens, row.n_known, row.base_score) == expected_baseline_score(
            training, texts[row.doc_id]
        )
        assert row.train_tokens == 81 * len(training)
        assert (
            -math.inf
            < row.score
            == pytest.approx(-math.log10(2) * row.bits_per_byte * row.n_bytes)
        )
        assert row.score < 0
