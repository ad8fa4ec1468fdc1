"""Document quality classification using co-training (Blum and Mitchell, 1998).

One logistic regression uses content features and another uses only page metadata. In each round,
both score all unlabelled documents and pass their confident predictions to the other as
pseudo-labels. Held-out labels are then used to calibrate the two views and fit ensemble weights.

The texts are scanned once. Training rounds run on a compact, materialized feature table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lit, octet_length, replace, when

from tickloom.functions.expressions import quoted
from tickloom.llm.batches import to_list_array, map_texts, segment_sums, text_or_empty
from tickloom.llm.logistic import fit_logistic, compute_logits
from tickloom.llm.sampling import sample_binary_labels, hash_uniform
from tickloom.llm.words import N_CHAR_CLASSES, Characters, Words, splitmix64
from tickloom.sources.scratch import materialize

VIEWS = ("content", "metadata")
PAGE_METRICS = ("n_chars", "n_bytes", "n_lines", "n_spaces")
_MAX_WORD_LENGTH = 12
_CATEGORY_BUCKETS = 64
_CALIBRATION_DIVISOR = 4
_EQUAL_WEIGHT_PRIOR = np.array([0.5, 0.5, 0.0])
_RIDGE = 1.0
# View features are proportions, where 0.1 is a large change, so scale the ridge penalty to match.
_VIEW_RIDGE = _RIDGE / 100


def _content_view(texts: pa.Array) -> list[pa.Array]:
    """Compute character-class bigram frequencies, word-length frequencies and repetition rates."""
    characters = Characters(texts)
    words = Words(texts)
    n_texts = len(texts)

    def sqrt_frequencies(
        text_indices: np.ndarray, values: np.ndarray, n_values: int
    ) -> np.ndarray:
        counts = np.bincount(
            text_indices * n_values + values, minlength=n_texts * n_values
        )
        counts = counts.reshape(n_texts, n_values)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    def flag_duplicates(hashes: np.ndarray) -> np.ndarray:
        keys = np.sort(words.owners << 44 | (hashes >> 20).view(np.int64))
        return np.diff(keys, prepend=-1) == 0

    text_indices = np.repeat(np.arange(n_texts), np.diff(characters.offsets))
    class_bigrams = characters.kinds * N_CHAR_CLASSES + np.roll(characters.kinds, -1)
    next_hashes = words.neighbours(1)
    trigrams = (
        words.hashes + splitmix64(next_hashes) + splitmix64(words.neighbours(2), 1)
    )
    repeats = [
        words.hashes == next_hashes,
        flag_duplicates(words.hashes),
        flag_duplicates(trigrams),
    ]
    features = np.column_stack(
        [
            sqrt_frequencies(text_indices, class_bigrams, N_CHAR_CLASSES**2),
            sqrt_frequencies(
                words.owners,
                np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1,
                _MAX_WORD_LENGTH,
            ),
            *(
                segment_sums(flags, words.offsets) / np.maximum(words.counts, 1)
                for flags in repeats
            ),
        ]
    )
    offsets = features.shape[1] * np.arange(n_texts + 1)
    return [
        words.counts > 0,
        to_list_array(pa.array(features.astype(np.float32).ravel()), offsets),
    ]


def with_page_metrics(docs: DataFrame) -> DataFrame:
    """Add ``n_bytes``, ``n_lines`` and ``n_spaces``, for crawls that didn't record them."""
    text = text_or_empty()

    def count_occurrences(char: str) -> Column:
        return octet_length(text) - octet_length(replace(text, lit(char), lit("")))

    return docs.withColumns(
        {
            "n_bytes": octet_length(text),
            "n_lines": count_occurrences("\n") + 1,
            "n_spaces": count_occurrences(" "),
        }
    )


def _metadata_view(categories: Sequence[str], measures: Sequence[str]) -> Column:
    """Build features: hashed categories, the first measure's log, and other log ratios to it."""
    logs = [
        f"ln(1 + greatest(nanvl(double({quoted(name)}), 0), 0))" for name in measures
    ]
    logs = [f"least({log}, 50) / 4" for log in logs]
    numeric = [*logs[:1], *(f"({log} - {logs[0]})" for log in logs[1:])]
    numeric += [f"pow({feature}, 2) / 2" for feature in numeric]
    indicators = [
        f"int(pmod(xxhash64({index}, {quoted(name)}), {_CATEGORY_BUCKETS}) = slot)"
        for index, name in enumerate(categories)
    ]
    n_hits = " + ".join(["0", *indicators])
    categorical = (
        f"transform(sequence(0, {_CATEGORY_BUCKETS - 1}), slot -> ({n_hits}) / 8)"
    )
    return expr(f"{categorical} || array({', '.join(numeric)})").cast("array<float>")


def build_document_views(
    docs: DataFrame,
    categories: Sequence[str] = ("source", "lang"),
    measures: Sequence[str] = ("n_chars",),
) -> DataFrame:
    """Materialize ``doc_id``, ``has_words`` and the ``content`` and ``metadata`` feature vectors.

    Null is treated as a separate category, and null or negative measures are treated as 0.
    """
    passthrough = ["doc_id", _metadata_view(categories, measures).alias("metadata")]
    views = map_texts(
        docs, _content_view, "has_words boolean, content array<float>", passthrough
    )
    return materialize(views, "views")


def _logit(view: str, weights: np.ndarray) -> Column:
    coefs = ", ".join(f"{weight!r}D" for weight in weights[:-1].tolist())
    products = (
        f"zip_with({view}, array({coefs}), (value, weight) -> nvl(value * weight, 0))"
    )
    return expr(
        f"aggregate({products}, {weights[-1].item()!r}D, (total, term) -> total + term)"
    )


def _to_probability(logit: Column) -> Column:
    return F.round(1 / (1 + exp(-logit)), 9)


def _to_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), width)


def _calibrate_weights(
    weights: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling and fold it into the weights."""
    logits = compute_logits(features, weights)[:, None]
    scale, shift = fit_logistic(logits, labels, _RIDGE, prior=np.array([1.0, 0.0]))
    return np.append(scale * weights[:-1], scale * weights[-1] + shift)


@dataclass(frozen=True)
class QualityModel:
    """Calibrated weights per view, ensemble weights, and pseudo-label counts per view."""

    views: dict[str, np.ndarray]
    combination: np.ndarray
    n_pseudo_labels: dict[str, int]


def _select_pseudo_labels(
    unlabelled: DataFrame,
    models: dict[str, np.ndarray],
    confidence: float,
    quotas: Sequence[int],
) -> pa.Table:
    """Sample pseudo-labels for each view from the other view's confident predictions.

    Rows hold the receiving view (``pupil``), its ``features`` and the ``label``. Documents on which
    the views confidently disagree are excluded. From the rest, about ``quotas[label]`` rows per
    view are sampled uniformly.
    """

    def predict_label(view: str) -> Column:
        probability = _to_probability(_logit(view, models[view]))
        return when(probability >= confidence, 1).when(probability <= 1 - confidence, 0)

    predictions = unlabelled.withColumns(
        {f"{view}_says": predict_label(view) for view in VIEWS}
    )
    stack_args = ", ".join(
        f"'{student}', {student}, {teacher}_says"
        for teacher, student in permutations(VIEWS)
    )
    candidates = (
        predictions.filter("(content_says = metadata_says) IS NOT FALSE")
        .selectExpr("doc_id", f"stack(2, {stack_args}) AS (pupil, features, label)")
        .filter("label IS NOT NULL")
    )
    fraction = lit(0.0)
    for student, label, count in candidates.groupBy("pupil", "label").count().collect():
        in_stratum = (col("pupil") == student) & (col("label") == label)
        fraction = when(in_stratum, quotas[label] / count).otherwise(fraction)
    sampled = candidates.filter(hash_uniform("doc_id") < fraction).orderBy(
        hash_uniform("doc_id") / fraction, "pupil"
    )
    return sampled.limit(len(VIEWS) * sum(quotas)).toArrow()


def co_train(
    views: DataFrame,
    labels: DataFrame,
    rounds: int = 3,
    confidence: float = 0.95,
    max_labels: int = 20_000,
    pseudo_labels_per_round: int = 4000,
) -> QualityModel:
    """Co-train a model from at most ``max_labels`` documents with a ``quality`` label of 0 or 1.

    Each round selects a new, larger set of pseudo-labels with the class proportions of the true
    labels. Their total sample weight never exceeds that of the true labels. Without labels, every
    text that contains words scores 0.5.
    """
    views = views.filter("has_words")
    seed_labels = sample_binary_labels(labels, "quality", max_labels)
    labelled = (
        views.join(seed_labels, "doc_id")
        .dropDuplicates(["doc_id"])
        .toArrow()
        .sort_by("doc_id")
    )
    if not labelled.num_rows:
        return QualityModel(
            dict.fromkeys(VIEWS, np.zeros(1)),
            _EQUAL_WEIGHT_PRIOR,
            dict.fromkeys(VIEWS, 0),
        )
    features = {
        view: _to_matrix(labelled[view], len(labelled[view][0])) for view in VIEWS
    }
    y_true = labelled["label"].to_numpy()
    is_train = np.arange(len(y_true)) % _CALIBRATION_DIVISOR != 1

    def fit_view(view: str, pseudo_labels: pa.Table | None = None) -> np.ndarray:
        x = features[view][is_train]
        y = y_true[is_train]
        sample_weight = np.ones(is_train.sum())
        if pseudo_labels:
            pseudo_weight = np.full(
                len(pseudo_labels), min(1.0, len(x) / len(pseudo_labels))
            )
            x = np.vstack([x, _to_matrix(pseudo_labels["features"], x.shape[1])])
            y = np.append(y, pseudo_labels["label"])
            sample_weight = np.append(sample_weight, pseudo_weight)
        weights = fit_logistic(x, y, _VIEW_RIDGE, importance=sample_weight)
        return _calibrate_weights(weights, features[view][~is_train], y_true[~is_train])

    models = {view: fit_view(view) for view in VIEWS}
    n_pseudo_labels = dict.fromkeys(VIEWS, 0)
    unlabelled = views.join(seed_labels, "doc_id", "left_anti")
    class_priors = (1 - y_true.mean(), y_true.mean())
    for round_number in range(1, rounds + 1):
        quotas = [
            round(round_number * pseudo_labels_per_round * prior)
            for prior in class_priors
        ]
        all_pseudo_labels = _select_pseudo_labels(
            unlabelled, models, confidence, quotas
        )
        for view in VIEWS:
            pseudo_labels = all_pseudo_labels.filter(pc.field("pupil") == view)
            models[view], n_pseudo_labels[view] = fit_view(view, pseudo_labels), len(
                pseudo_labels
            )

    holdout_logits = np.column_stack(
        [compute_logits(features[view][~is_train], models[view]) for view in VIEWS]
    )
    return QualityModel(
        models,
        fit_logistic(holdout_logits, y_true[~is_train], _RIDGE, _EQUAL_WEIGHT_PRIOR),
        n_pseudo_labels,
    )


def score_quality(
    views: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``keep`` (``score >= threshold``) and a score per view.

    Texts without words, including null and empty ones, score 0.
    """
    logits = views.select(
        "doc_id",
        "has_words",
        *(_logit(view, model.views[view]).alias(view) for view in VIEWS),
    )
    *weights, intercept = model.combination.tolist()
    combined = sum(
        (weight * col(view) for weight, view in zip(weights, VIEWS)), intercept
    )
    score = when(col("has_words"), _to_probability(combined)).otherwise(0.0)
    return logits.select(
        "doc_id",
        score.alias("score"),
        (score >= threshold).alias("keep"),
        *(_to_probability(col(view)).alias(f"{view}_score") for view in VIEWS),
    )
