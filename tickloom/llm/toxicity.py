"""Toxic span tagging with a linear-chain conditional random field, and document scoring.

The tagger assigns each word a probability of being toxic. Their sum is the expected number of toxic
words, and a logistic calibration curve over that number and the text length gives the document's
score. Fitting reads a bounded sample; scoring is one pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, expr, when, xxhash64

from tickloom.llm.batches import (
    chunks,
    to_list_array,
    map_texts,
    ranges,
    segment_sums,
    text_or_empty,
)
from tickloom.llm.crf import ChainCRF, TokenBatch, fit_crf
from tickloom.llm.logistic import fit_logistic
from tickloom.llm.sampling import balanced_sample, sample_binary_labels
from tickloom.llm.selection import drop_rejected
from tickloom.llm.token_labels import distinct_examples, label_tokens
from tickloom.llm.words import Words, splitmix64
from tickloom.operators.grouping import aggregate
from tickloom.sources.scratch import materialize

_FEATURE_HASH_BITS = 20
_PREFIXES, _SUFFIX = (4, 5, 6, 7), 4
# Lower probabilities are tagger noise, which would accumulate over a long non-toxic text.
_MIN_PROBABILITY = 0.02
# Under the prior, a document of any length with one expected toxic word scores about 0.5.
_CALIBRATION_PRIOR = np.array([3.0, 0.0, -1.2])


def _featurize_words(words: Words) -> TokenBatch:
    """Build hashed features from each word, its prefixes, its suffix and its two bigrams."""
    starts, ends = words.starts, words.ends
    features = [
        words.hashes,
        *(
            words.hash_span(starts, np.minimum(starts + size, ends))
            for size in _PREFIXES
        ),
        words.hash_span(np.maximum(ends - _SUFFIX, starts), ends),
        *(words.hashes + 3 * words.neighbours(offset) for offset in (-1, 1)),
    ]
    buckets = [
        splitmix64(feature, seed) >> (64 - _FEATURE_HASH_BITS)
        for seed, feature in enumerate(features)
    ]
    return TokenBatch(
        np.array(buckets, np.int32), np.diff(words.owners, prepend=-1) > 0
    )


def _build_labeled_tokens(chunk: pa.RecordBatch) -> tuple[TokenBatch, np.ndarray]:
    words = Words(chunk["text"])
    spans = chunk["spans"].flatten()
    doc_idx = pc.list_parent_indices(chunk["spans"]).to_numpy()
    low = words.characters.offsets[doc_idx] + 1
    high = words.characters.offsets[doc_idx + 1] - 1
    starts, ends = (
        np.clip(low + bound.to_numpy(), low, high) for bound in spans.flatten()
    )
    first = np.searchsorted(words.ends, starts, "right")
    stop = np.searchsorted(words.starts, ends)
    tags = np.zeros(len(words.hashes), bool)
    tags[ranges(first, stop - first)] = True
    return _featurize_words(words), tags


def fit_tagger(
    annotated: DataFrame, max_rows: int = 8000, max_bytes: int = 6 << 20
) -> ChainCRF:
    """Fit the tagger to documents whose ``spans`` (start, end) cover their toxic characters.

    Any word that overlaps a span is labelled toxic; null lists and spans are ignored. Training uses
    a sample of whole documents, limited by ``max_rows`` and ``max_bytes``, half of which have spans
    if enough are available.
    """
    cast_spans = "transform(spans, span -> (bigint(span.start) AS start, bigint(span.end) AS end))"
    spans = expr(f"nvl(filter({cast_spans}, span -> span.start < span.end), array())")
    annotated = annotated.select("doc_id", spans.alias("spans"), text_or_empty())
    sample = balanced_sample(
        annotated.withColumn("has_spans", F.size("spans") > 0),
        "has_spans",
        max_rows,
        max_bytes,
    )
    table = sample.select(
        xxhash64("doc_id", "text").alias("turn"), "spans", "text"
    ).toArrow()
    batches = chunks(table.sort_by("turn").combine_chunks().to_batches(), 1 << 17)
    return fit_crf(
        [_build_labeled_tokens(batch) for batch in batches], 1 << _FEATURE_HASH_BITS
    )


def tag_spans(
    docs: DataFrame, tagger: ChainCRF, passthrough_cols: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Return ``n_words``, ``expected_toxic_words`` and the toxic ``spans`` for each full text.

    A span is a run of words that each have a toxic probability above 0.5. It has zero-based
    ``start`` and exclusive ``end`` character offsets, and the mean ``probability`` of its words.
    """

    def tag_batch(texts: pa.Array) -> list:
        words = Words(texts)
        tokens = _featurize_words(words)
        probs, _ = tagger.marginals(tokens)
        toxic_idx = np.flatnonzero(probs > 0.5)
        run_starts = np.flatnonzero(
            (np.diff(toxic_idx, prepend=-2) > 1) | tokens.opens[toxic_idx]
        )
        run_offsets = np.append(run_starts, len(toxic_idx))
        first = toxic_idx[run_starts]
        last = toxic_idx[run_offsets[1:] - 1]
        spans = pa.StructArray.from_arrays(
            [
                *words.span_in_text(first, last),
                segment_sums(probs[toxic_idx], run_offsets) / np.diff(run_offsets),
            ],
            ["start", "end", "probability"],
        )
        expected = segment_sums(probs * (probs >= _MIN_PROBABILITY), words.offsets)
        return [
            words.counts,
            expected,
            to_list_array(spans, np.searchsorted(first, words.offsets)),
        ]

    spans_schema = "spans array<struct<start: long, end: long, probability: double>>"
    return map_texts(
        docs,
        tag_batch,
        f"n_words long, expected_toxic_words double, {spans_schema}",
        passthrough_cols,
    )


_CALIBRATION_FEATURES = ("ln(0.5 + expected_toxic_words)", "ln((100 + n_words) / 400)")


@dataclass(frozen=True)
class ToxicityModel:
    """A tagger, plus the calibration weights and intercept that map its output to a score."""

    tagger: ChainCRF
    curve: tuple[float, ...] = tuple(_CALIBRATION_PRIOR.tolist())


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labels: int = 16_000
) -> ToxicityModel:
    """Fit a model to at most ``max_labels`` documents that ``labels`` marks as ``toxic`` 0 or 1.

    Unless both classes are present, the model learns nothing and tags no words.
    """
    sampled_labels = sample_binary_labels(labels, "toxic", max_labels)
    examples = materialize(
        docs.select("doc_id", text_or_empty()).join(sampled_labels, "doc_id"),
        "examples",
    )
    distinct_ids = materialize(distinct_examples(examples), "distinct-examples")
    examples = examples.join(broadcast(distinct_ids), "doc_id", "left_semi")
    tagger = fit_tagger(materialize(label_tokens(examples), "marked-examples"))

    calibration_data = aggregate(
        tag_spans(examples, tagger, ("label",)),
        [*_CALIBRATION_FEATURES, "label"],
        "count(*)",
    )
    table = np.array(sorted(calibration_data.collect())).reshape(-1, 4)
    coefficients = fit_logistic(
        table[:, :2], table[:, 2], 1.0, _CALIBRATION_PRIOR, table[:, 3]
    )
    return ToxicityModel(tagger, tuple(coefficients.tolist()))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` and the ``tag_spans`` columns for each document.

    ``predicted`` is 1 if the score is at least ``threshold``. Texts without words, including null
    and empty ones, score 0.
    """
    *weights, intercept = model.curve
    logit = sum(
        (weight * expr(term) for weight, term in zip(weights, _CALIBRATION_FEATURES)),
        intercept,
    )
    score = when(col("n_words") > 0, F.round(1 / (1 + exp(-logit)), 9)).otherwise(0.0)
    tagged = tag_spans(docs, model.tagger)
    predicted = (score >= threshold).cast("int")
    return tagged.select(
        "doc_id",
        score.alias("score"),
        predicted.alias("predicted"),
        *tagged.columns[1:],
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Drop documents that score at least ``threshold``, along with any rows that share their id."""
    return drop_rejected(
        docs, score_toxicity(docs, model, threshold).filter("predicted = 1")
    )
