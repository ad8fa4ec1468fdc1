"""A binary linear-chain conditional random field (CRF), vectorized over batches of sequences.

The score of a labeling is the sum of the feature weights of its positive tokens, plus a bias per
positive token and a coupling term per adjacent positive pair. Any 2x2 transition matrix reduces to
this form.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np

_MAX_LOGIT = 30.0


def _scan_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Evaluate the recurrence ``x = (a x + b) / (c x + 1)`` with a parallel prefix scan.

    The first map must be constant. Adjacent maps compose into a map of the same form, so
    recursively halving the chain takes O(n) work and O(log n) array operations.
    """
    values = b.copy()
    if len(b) > 1:
        (a1, b1, c1), (a2, b2, c2) = (a[:-1:2], b[:-1:2], c[:-1:2]), (
            a[1::2],
            b[1::2],
            c[1::2],
        )
        scale = 1 / (c2 * b1 + 1)
        composed = (
            (a2 * a1 + b2 * c1) * scale,
            (a2 * b1 + b2) * scale,
            (c2 * a1 + c1) * scale,
        )
        values[1::2] = _scan_recurrence(*composed)
        prev_values = values[1:-1:2]
        values[2::2] = (a[2::2] * prev_values + b[2::2]) / (c[2::2] * prev_values + 1)
    return values


def _forward_messages(
    odds: np.ndarray, is_start: np.ndarray, exp_coupling: float
) -> np.ndarray:
    """Return the factor by which earlier tokens in the sequence scale each token's odds."""
    prev_odds = np.where(is_start, 0.0, np.roll(odds, 1))
    return _scan_recurrence(exp_coupling * prev_odds, np.ones(len(odds)), prev_odds)


def forward_backward(
    logits: np.ndarray, is_start: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginals ``P(y[i] = 1)`` and ``P(y[i - 1] = 1, y[i] = 1)`` for each token.

    ``is_start`` marks the first token of each sequence.
    """
    odds = np.exp(np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT))
    exp_coupling = np.exp(coupling)
    forward = odds * _forward_messages(odds, is_start, exp_coupling)
    posterior_odds = (
        forward
        * _forward_messages(odds[::-1], np.roll(is_start, -1)[::-1], exp_coupling)[::-1]
    )
    token_probs = posterior_odds / (1 + posterior_odds)
    conditional_odds = exp_coupling * np.where(is_start, 0.0, np.roll(forward, 1))
    return token_probs, token_probs * conditional_odds / (1 + conditional_odds)


class TokenBatch(NamedTuple):
    """Concatenated sequences: a row of weight indices per feature type, and a sequence start mask."""

    slots: np.ndarray
    opens: np.ndarray


@dataclass
class ChainCRF:
    """CRF parameters: hashed feature weights, plus a bias and coupling that encode transitions."""

    weights: np.ndarray
    bias: float = -6.0
    coupling: float = 0.0

    def marginals(self, tokens: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the token and pairwise marginals under this model; see ``forward_backward``."""
        logits = (
            self.weights.take(tokens.slots).sum(axis=0, dtype=np.float64) + self.bias
        )
        return forward_backward(logits, tokens.opens, self.coupling)


def fit_crf(
    batches: Sequence[tuple[TokenBatch, np.ndarray]],
    n_features: int,
    steps: int = 300,
    learning_rate: float = 0.5,
    l2_penalty: float = 0.05,
) -> ChainCRF:
    """Fit a CRF by maximizing the conditional likelihood with AdaGrad, one batch per step."""
    model = ChainCRF(np.zeros(n_features, np.float32))
    grad_sq_sum = np.ones(n_features)
    transition_grad_sq_sum = np.ones(2)
    indexed_batches = []
    for tokens, labels in batches:
        feature_ids, inverse = np.unique(tokens.slots.ravel(), return_inverse=True)
        indexed_batches.append((tokens, labels, feature_ids, inverse.astype(np.int32)))

    for tokens, labels, feature_ids, inverse in islice(cycle(indexed_batches), steps):
        token_probs, pair_probs = model.marginals(tokens)
        errors = token_probs - labels
        grad = np.bincount(inverse, np.tile(errors, len(tokens.slots)))
        grad = grad + l2_penalty / len(batches) * model.weights[feature_ids]
        grad_sq_sum[feature_ids] += grad**2
        model.weights[feature_ids] -= (
            learning_rate * grad / np.sqrt(grad_sq_sum[feature_ids])
        )

        true_pairs = np.sum(labels & np.roll(labels, 1) & ~tokens.opens)
        transition_grad = np.array(
            [errors.sum(), pair_probs.sum() - true_pairs + l2_penalty * model.coupling]
        )
        transition_grad_sq_sum += transition_grad**2
        update = learning_rate * transition_grad / np.sqrt(transition_grad_sq_sum)
        model.bias, model.coupling = model.bias - update[0], model.coupling - update[1]
    return model
