"""A language model using online logistic context mixing, based on Mahoney (2005).

Each binary decision is predicted from a weighted sum of the bit predictors' logits. A gate, the
number of predictors that have seen the context, selects the weight set. A final refinement stage
adds a bias indexed by tree node and logit bin. Weights and biases are reset for each text and
updated block by block, always after the block is predicted. Scores are therefore valid
probabilities and do not depend on the other texts being scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tickloom.llm.batches import BATCH_BYTES, map_texts, lengths_to_offsets, ranges
from tickloom.llm.bit_predictors import (
    LOGIT_UNIT,
    ORDERS,
    BitPredictors,
    ByteCode,
    ByteStream,
    context_slots,
    count_grams,
    fit_predictors,
    iter_gram_batches,
)
from tickloom.llm.logistic import sigmoid
from tickloom.llm.unigram import fit_unigrams, row_key, score_unigrams

BLOCK_BYTES = 128
_N_INPUTS, _N_GATES = len(ORDERS), len(ORDERS) + 1
_RANGE_EDGES = (-2, 0, 2)
_REFINED_NODES = 16
_REFINED_RANGES = len(_RANGE_EDGES) + 1
_MIXING_RATE = 0.001
_REFINING_RATE = 0.02
_GREATEST_STEP = 0.1
_MAX_LOGIT = 20.0
_NODE, _SIGN = _N_INPUTS, _N_INPUTS + 1
_TEXTS_AT_ONCE, _GRAMS_AT_ONCE = 64, 1 << 14
_NEWTON_STEPS = 4


@dataclass(frozen=True)
class MixingModel:
    """A fitted Huffman code, predictor logits and initial mixing weights for each gate."""

    code: ByteCode
    slot_bits: int
    logits: np.ndarray
    weights: np.ndarray


def _fit_initial_weights(
    gram_counts: DataFrame, predictors: BitPredictors
) -> np.ndarray:
    """Fit weights with damped Newton steps over all training decisions, starting from uniform.

    Inputs are leave-one-out logits. Otherwise the weights would overfit to the highest-order
    context.
    """
    loo_broadcast = gram_counts.sparkSession.sparkContext.broadcast(predictors.left_out)
    code = predictors.code
    slot_bits = predictors.slot_bits
    weights = prior = np.full((_N_GATES, _N_INPUTS), 1 / _N_INPUTS)

    def compute_derivatives(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_N_GATES, _N_INPUTS, _N_INPUTS + 1))
        loo_logits = loo_broadcast.value
        for gram_batch, counts in iter_gram_batches(batches):
            gram_idx, nodes, bits = code.decisions(gram_batch)
            slots = (
                context_slots(gram_batch, slot_bits)[:, gram_idx]
                + nodes
                + bits * loo_logits.shape[1]
            )
            inputs = loo_logits.take(slots) * LOGIT_UNIT
            gates = np.count_nonzero(inputs[:, nodes == 0], axis=0)[gram_idx]
            for gate in range(_N_GATES):
                decision_idx = np.flatnonzero(gates == gate)
                features = inputs[:, decision_idx]
                sample_weights = counts[gram_idx[decision_idx]]
                probs = sigmoid(weights[gate] @ features)
                sums[gate, :, -1] += features @ (
                    sample_weights * (probs - bits[decision_idx])
                )
                sums[gate, :, :-1] += (
                    features * (sample_weights * probs * (1 - probs))
                ) @ features.T
        yield pa.record_batch({"place": np.arange(sums.size), "value": sums.ravel()})

    ridge = 10.0
    for _ in range(_NEWTON_STEPS):
        partial_sums = gram_counts.mapInArrow(
            compute_derivatives, "place long, value double"
        )
        totals = np.zeros((_N_GATES, _N_INPUTS, _N_INPUTS + 1))
        for index, value in partial_sums.groupBy("place").sum("value").collect():
            totals.flat[index] = value
        gradients = totals[..., -1:] + ridge * (weights - prior)[..., None]
        steps = np.linalg.solve(
            totals[..., :-1] + ridge * np.eye(_N_INPUTS), gradients
        )[..., 0]
        damping = np.maximum(2 * np.abs(steps).max(axis=1, keepdims=True), 1)
        weights = np.round(weights - steps / damping, 4)
    loo_broadcast.destroy()
    return weights


def fit_mixing_model(docs: DataFrame, slot_bits: int = 24) -> MixingModel:
    """Fit a model on the full text of the documents. The model uses ``2 ** slot_bits`` bytes.

    With no training documents, each byte initially costs eight bits.
    """
    gram_counts = count_grams(docs)
    predictors = fit_predictors(gram_counts, slot_bits)
    weights = _fit_initial_weights(gram_counts, predictors)
    return MixingModel(predictors.code, slot_bits, predictors.logits.copy(), weights)


class Predictions:
    """Cached predictor outputs, looked up once per distinct n-gram.

    A decision's inputs, node and outcome are packed into eight bytes for a single memory access.
    """

    def __init__(self, model: MixingModel, grams: np.ndarray) -> None:
        lengths = model.code.lengths.take(grams & 0xFF)
        offsets = lengths_to_offsets(lengths)
        decisions = np.zeros((offsets[-1], 8), np.int8)
        for start in range(0, len(grams), _GRAMS_AT_ONCE):
            gram_batch = grams[start : start + _GRAMS_AT_ONCE]
            gram_idx, nodes, bits = model.code.decisions(gram_batch)
            fields = decisions[offsets[start] :][: len(gram_idx)].T
            for field, slots in zip(fields, context_slots(gram_batch, model.slot_bits)):
                field[:] = model.logits.take(slots.take(gram_idx) + nodes)
            fields[_NODE] = np.minimum(nodes, _REFINED_NODES - 1) * _REFINED_RANGES
            fields[_SIGN] = 1 - 2 * bits
        gates = np.count_nonzero(decisions[offsets[:-1], :_N_INPUTS], axis=1)
        self.decisions = decisions.view(np.int64).ravel()
        self.by_gram = np.column_stack([gates, offsets[:-1], lengths]).astype(np.int32)


class Mixers:
    """Per-text online learning state, vectorised to process a block from many texts at once."""

    def __init__(self, model: MixingModel, n_texts: int, grams: np.ndarray) -> None:
        self.predictions = Predictions(model, grams)
        self.weights = np.tile(model.weights.T.astype(np.float32), n_texts)
        self.refinements = np.zeros(
            n_texts * _REFINED_NODES * _REFINED_RANGES, np.float32
        )
        self.nats = np.zeros(n_texts * _N_GATES)

    def bits(self) -> np.ndarray:
        """Return the cumulative code length of each text in bits."""
        return self.nats.reshape(-1, _N_GATES).sum(axis=1) / math.log(2)

    def advance(self, text_idx: np.ndarray, gram_idx: np.ndarray) -> None:
        """Score each ``(text_idx, gram_idx)`` pair, then update the weights and biases."""
        gates, starts, lengths = self.predictions.by_gram.take(gram_idx, axis=0).T
        mixer_idx = text_idx * _N_GATES + gates
        order = np.argsort(
            (mixer_idx - text_idx[0] * _N_GATES).astype(np.uint16), kind="stable"
        )
        mixer_idx = mixer_idx[order]
        lengths = lengths[order]
        boundaries = np.flatnonzero(np.diff(mixer_idx, prepend=-1))
        active_mixers = mixer_idx[boundaries]
        run_lengths = np.add.reduceat(lengths, boundaries)
        run_starts = lengths_to_offsets(run_lengths)[:-1]

        decisions = self.predictions.decisions.take(ranges(starts[order], lengths))
        fields = decisions.view(np.int8).reshape(-1, 8).T
        inputs = fields[:_N_INPUTS].astype(np.float32, order="C")
        logits = np.zeros(len(decisions), np.float32)
        for row, weights in zip(inputs, self.weights[:, active_mixers] * LOGIT_UNIT):
            logits += np.repeat(weights, run_lengths) * row

        biases_per_text = _REFINED_NODES * _REFINED_RANGES
        biases = self.refinements[
            text_idx[0] * biases_per_text : (text_idx[-1] + 1) * biases_per_text
        ]
        bin_offsets = fields[_NODE].astype(np.uint8)
        for edge in _RANGE_EDGES:
            bin_offsets += (logits >= edge).view(np.uint8)
        bias_idx = np.repeat(
            (active_mixers // _N_GATES - text_idx[0]) * biases_per_text, run_lengths
        )
        bias_idx += bin_offsets
        logits += biases.take(bias_idx, mode="clip")
        refined_logits = np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits)

        signs = fields[_SIGN].astype(np.float32)
        odds_against = np.exp(signs * refined_logits)
        self.nats[active_mixers] += np.add.reduceat(
            np.log(1 + odds_against), run_starts
        )

        errors = signs * odds_against / (1 + odds_against)
        gradients = np.add.reduceat(
            np.multiply(inputs, errors, out=inputs), run_starts, axis=1
        )
        steps = _MIXING_RATE * LOGIT_UNIT * gradients
        self.weights[:, active_mixers] -= np.clip(
            steps, -_GREATEST_STEP, _GREATEST_STEP
        )
        biases -= _REFINING_RATE * np.bincount(bias_idx, errors, len(biases))


def compute_code_lengths(
    model: MixingModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's byte count, including the end marker, and its code length in bits."""
    stream = ByteStream(texts)
    end = stream.starts[-1] + stream.lengths[-1]
    slices = (slice(pos, pos + _GRAMS_AT_ONCE) for pos in range(0, end, _GRAMS_AT_ONCE))
    encoded = (
        pa.chunked_array(list(map(stream.grams, slices))).dictionary_encode().chunks
    )
    gram_idx = np.concatenate([chunk.indices for chunk in encoded])
    mixers = Mixers(model, len(texts), encoded[-1].dictionary.to_numpy())

    longest_first = np.argsort(-stream.lengths)
    starts = stream.starts[longest_first]
    lengths = stream.lengths[longest_first]
    for batch_start in range(0, len(texts), _TEXTS_AT_ONCE):
        text_idx = np.arange(batch_start, min(batch_start + _TEXTS_AT_ONCE, len(texts)))
        for offset in range(0, lengths[batch_start], BLOCK_BYTES):
            text_idx = text_idx[lengths[text_idx] > offset]
            sizes = np.minimum(lengths[text_idx] - offset, BLOCK_BYTES)
            mixers.advance(
                np.repeat(text_idx, sizes),
                gram_idx[ranges(starts[text_idx] + offset, sizes)],
            )
    bits = np.empty(len(texts))
    bits[longest_first] = mixers.bits()
    return stream.lengths, bits


def score_texts(
    docs: DataFrame, model: MixingModel, carry: Sequence[str | Column] = ("doc_id",)
) -> DataFrame:
    """Compute ``n_bytes``, ``total_bits``, ``bits_per_byte`` and ``score`` (log10 probability).

    For null or empty text, only the end-of-text marker is scored.
    """
    logits_broadcast = docs.sparkSession.sparkContext.broadcast(model.logits)
    code = model.code
    slot_bits = model.slot_bits
    weights = model.weights

    def score_chunk(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return compute_code_lengths(
            MixingModel(code, slot_bits, logits_broadcast.value, weights), texts
        )

    code_lengths = map_texts(
        docs,
        score_chunk,
        "n_bytes long, total_bits double",
        carry,
        chunk_bytes=BATCH_BYTES,
    )
    bits = col("total_bits")
    return code_lengths.withColumns(
        {"bits_per_byte": bits / col("n_bytes"), "score": -math.log10(2) * bits}
    )


def score_against_baseline(docs: DataFrame, train_docs: DataFrame) -> DataFrame:
    """Score documents with a mixing model and a unigram baseline, both fitted on ``train_docs``."""
    unigrams = fit_unigrams(train_docs)
    mixing_scores = score_texts(docs, fit_mixing_model(train_docs), [row_key()])
    return mixing_scores.join(score_unigrams(docs, unigrams), "row").select(
        "row.doc_id",
        "n_tokens",
        "n_known",
        lit(unigrams.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )
