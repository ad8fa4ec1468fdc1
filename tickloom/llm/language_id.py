"""Language identification by sparse multinomial logistic regression on character n-grams.

Each text is encoded as an L2-normalised TF-IDF vector of hashed n-grams. Document frequencies are
counted over all labelled documents. The weights are trained on a bounded sample using
follow-the-regularised-leader (FTRL) with elastic-net penalties (McMahan et al., 2013), which leaves
most of them at zero. The softmax temperature is calibrated on a holdout split of the sample.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tickloom.llm.batches import (
    chunks,
    map_batches,
    map_texts,
    segment_sums,
    text_or_empty,
)
from tickloom.llm.sampling import balanced_sample
from tickloom.llm.words import LOWER, MARK, Characters

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 18
_N_FEATURES = 1 << _FEATURE_BITS
_CALIBRATION_DIVISOR = 5
_EXCERPT_CHARS = (12, 24, 48, 96)

_Example = tuple[np.ndarray, np.ndarray, int]


class _HashedNgrams:
    """Distinct hashed n-grams and their counts for each text. Non-letters count as a space."""

    def __init__(self, texts: pa.Array) -> None:
        characters = Characters(pc.utf8_lower(texts))
        self.has_letter = (
            np.maximum.reduceat(characters.kinds, characters.offsets[:-1]) >= LOWER
        )
        is_word_char = characters.kinds >= MARK
        keep_mask = is_word_char | np.roll(is_word_char, 1)
        keep_mask[characters.offsets[:-1]] = True
        positions = np.flatnonzero(keep_mask)
        codes = (characters.codes * is_word_char).take(positions) + np.uint32(1)
        text_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
        key_prefixes = np.repeat(
            text_keys[:-1], np.diff(np.searchsorted(positions, characters.offsets))
        )

        keys = []
        hashes = np.zeros(len(codes) + 1, np.uint32)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = ((hashes ^ hashes >> 15)[:-1] + codes[offset:]) * np.uint32(
                0x9E3779B1
            )
            ngram_keys = key_prefixes[offset:] | hashes >> (32 - _FEATURE_BITS)
            keys.append(
                ngram_keys[key_prefixes[offset:] == key_prefixes[: len(hashes)]]
            )
        unique_keys, self.counts = np.unique(np.concatenate(keys), return_counts=True)
        self.features = (unique_keys & (_N_FEATURES - 1)).astype(np.int64)
        self.offsets = np.searchsorted(unique_keys, text_keys)

    def tf_idf(self, idf: np.ndarray) -> np.ndarray:
        """Return the TF-IDF value of each n-gram, L2-normalised per text."""
        values = (1 + np.log(self.counts.astype(np.float32))) * idf.take(self.features)
        norms = np.sqrt(segment_sums(values * values, self.offsets, np.float32))
        return values / np.repeat(norms, np.diff(self.offsets))


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF over all documents, using one extra slot for the document count."""

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_FEATURES + 1, np.int64)
        for chunk in chunks(batches):
            np.add.at(counts, _HashedNgrams(chunk[0]).features, 1)
            counts[-1] += chunk.num_rows
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = map_batches(
        docs.select(text_or_empty()), count_doc_frequencies, "feature long, n long"
    )
    features, totals = partial_counts.groupBy("feature").sum("n").toArrow().columns
    frequencies = np.zeros(_N_FEATURES + 1)
    frequencies[features.to_numpy()] = totals.to_numpy()
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _build_examples(sample: list[tuple[int, str]], idf: np.ndarray) -> list[_Example]:
    """Build ``(features, values, label)`` examples from each full text and a short excerpt."""
    labels, texts, examples = [], [], []
    for (label, text), length in zip(sample, cycle(_EXCERPT_CHARS)):
        labels += [label, label]
        texts += [text, text[max(len(text) - length, 0) // 2 :][:length]]
    batch = pa.record_batch({"label": labels, "text": pa.array(texts, pa.string())})
    for chunk in chunks([batch]):
        ngrams = _HashedNgrams(chunk["text"])
        features = ngrams.features.astype(np.int32)
        values = ngrams.tf_idf(idf)
        for row in np.flatnonzero(ngrams.has_letter):
            row_slice = slice(*ngrams.offsets[row : row + 2])
            examples.append(
                (features[row_slice], values[row_slice], chunk["label"][row].as_py())
            )
    return examples


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.005
    epochs: int = 2

    def fit(
        self, examples: list[_Example], n_classes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train and return the features with a non-zero weight and their per-class weights."""
        seen = np.zeros(_N_FEATURES, bool)
        for features, _, _ in examples:
            seen[features] = True
        feature_to_row = np.cumsum(seen) - 1
        z_values, grad_norms = np.zeros((2, seen.sum(), n_classes), np.float32)

        def compute_weights(z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
            thresholded = np.clip(z, -self.l1, self.l1) - z
            return thresholded / ((self.beta + grad_norm) / self.alpha + self.l2)

        for features, values, label in islice(
            cycle(examples), self.epochs * len(examples)
        ):
            rows = feature_to_row[features]
            z, grad_norm = z_values.take(rows, axis=0), grad_norms.take(rows, axis=0)
            weights = compute_weights(z, grad_norm)
            errors = _softmax(values @ weights)
            errors[label] -= 1
            grads = np.outer(values, errors)
            new_norm = np.sqrt(grad_norm * grad_norm + grads * grads)
            z_values[rows], grad_norms[rows] = (
                z + grads - (new_norm - grad_norm) / self.alpha * weights,
                new_norm,
            )
        weights = compute_weights(z_values, grad_norms)
        active = weights.any(axis=1)
        return np.flatnonzero(seen)[active], weights[active]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the maximum-likelihood softmax temperature, or 1 if there are no labels.

    Label smoothing of ``1 / (n + 1)`` keeps a perfect fit from driving the temperature to zero.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 1)
    observed = (1 - smoothing) * logits[
        np.arange(len(labels)), labels
    ] + smoothing * logits.mean(axis=1)
    low, high = 0.05, 20.0
    for _ in range(40):
        middle = (low * high) ** 0.5
        is_overconfident = np.sum(_softmax(logits / middle) * logits) > observed.sum()
        low, high = (middle, high) if is_overconfident else (low, middle)
    return low


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``rows`` maps features to rows of ``weights``, or a final zero row."""

    languages: list[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its probability. Ties go to the first."""
        ngrams = _HashedNgrams(texts)
        rows = self.rows.take(ngrams.features)
        values = ngrams.tf_idf(self.idf)
        terms_by_language = (column.take(rows) * values for column in self.weights.T)
        logits = np.column_stack(
            [
                segment_sums(terms, ngrams.offsets, np.float32)
                for terms in terms_by_language
            ]
        )
        probs = _softmax(logits.astype(float) / self.temperature)
        predictions = np.array(self.languages)[probs.argmax(axis=1)]
        predictions = np.where(ngrams.has_letter, predictions, UNDETERMINED)
        return predictions, np.where(
            predictions == UNDETERMINED, 0.0, probs.max(axis=1)
        )


def fit_languages(
    docs: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 6 << 20,
    learner: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a language classifier on the ``text`` of documents with a non-null ``lang``.

    The weights are fitted on at most ``max_rows`` whole documents and ``max_bytes`` of text, split
    evenly across languages. If the sample is empty, the model predicts ``und`` for every text.
    """
    labelled_df = docs.select("doc_id", col("lang").cast("string"), "text").dropna(
        subset="lang"
    )
    idf = _compute_idf(labelled_df)
    sample_df = balanced_sample(labelled_df, "lang", max_rows, max_bytes)
    rows = sorted(sample_df.select(xxhash64("text"), "lang", text_or_empty()).collect())
    language_counts = Counter()
    train_set = []
    holdout_set = []
    languages = sorted({lang for _, lang, _ in rows}) or [UNDETERMINED]
    for _, lang, text in dict.fromkeys(rows):
        language_counts[lang] += 1
        split = (
            train_set if language_counts[lang] % _CALIBRATION_DIVISOR else holdout_set
        )
        split.append((languages.index(lang), text))

    features, weights = learner.fit(_build_examples(train_set, idf), len(languages))
    feature_to_row = np.full(_N_FEATURES, len(features))
    feature_to_row[features] = np.arange(len(features))
    weights = np.asfortranarray(np.pad(weights, [(0, 1), (0, 0)]))

    holdout_examples = _build_examples(holdout_set, idf)
    logits = np.array(
        [values @ weights[feature_to_row[ids]] for ids, values, _ in holdout_examples]
    )
    temperature = fit_temperature(
        logits, np.array([label for _, _, label in holdout_examples])
    )
    return LanguageModel(languages, idf, feature_to_row, weights, temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a calibrated ``score``, based only on each full text.

    Texts with no letters, including null and empty ones, get ``und`` with a score of 0.
    """
    return map_texts(docs, model.predict, "lang_pred string, score double")
