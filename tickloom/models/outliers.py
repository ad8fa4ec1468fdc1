"""Multivariate outlier detection on per-tick metrics using the Mahalanobis distance."""

from __future__ import annotations

from datetime import datetime
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from tickloom.functions.expressions import all_not_null
from tickloom.models.parameters import (
    load_parameters,
    timestamp_literal,
    number,
    save_parameters,
    weighted_sum,
)
from tickloom.models.profiles import PROFILE_EVENTS
from tickloom.operators.readings import tick_readings
from tickloom.schema import TICK_KEY, Metric

# The 0.999 quantile of the chi-squared distribution with four degrees of freedom.
OUTLIER_THRESHOLD = 18.47

# A correlation matrix with a smaller eigenvalue is numerically singular.
_MIN_EIGENVALUE = 1e-12


def _build_log_features(samples: DataFrame) -> DataFrame:
    metrics = [Metric.value_as(event, event) for event in PROFILE_EVENTS]
    complete_ticks = tick_readings(samples.filter("value >= 0"), metrics).filter(
        all_not_null(*PROFILE_EVENTS)
    )
    return complete_ticks.selectExpr(
        *TICK_KEY, *(f"log1p({event}) AS {event}" for event in PROFILE_EVENTS)
    )


def fit_outlier_model(samples: DataFrame, split_time: datetime, model_dir: str) -> None:
    """Save the mean and sample covariance of log1p(reading) for complete ticks before ``split_time``."""
    n_features = len(PROFILE_EVENTS)
    n_points, *moments = (
        _build_log_features(samples.filter(f"time < {timestamp_literal(split_time)}"))
        .selectExpr(
            "count(*)",
            *(f"avg({event})" for event in PROFILE_EVENTS),
            *(
                f"covar_samp({a}, {b})"
                for a, b in combinations_with_replacement(PROFILE_EVENTS, 2)
            ),
        )
        .first()
    )
    covariance = np.zeros((n_features, n_features))
    if n_points > n_features:
        upper_indices = np.triu_indices(n_features)
        covariance[upper_indices] = covariance.T[upper_indices] = moments[n_features:]
    parameters = {
        "n_points": n_points,
        "mean": moments[:n_features],
        "covariance": covariance.tolist(),
    }
    save_parameters(samples.sparkSession, model_dir, parameters)


def _whitening_matrix(covariance: np.ndarray) -> np.ndarray | None:
    """Return the whitening matrix for ``covariance``, or ``None`` if the covariance is singular."""
    std_devs = np.sqrt(np.diag(covariance))
    if not std_devs.all():
        return None
    eigvals, eigvecs = np.linalg.eigh(covariance / np.outer(std_devs, std_devs))
    return (
        (eigvecs / np.sqrt(eigvals)).T / std_devs
        if eigvals[0] > _MIN_EIGENVALUE
        else None
    )


def score_outliers(
    samples: DataFrame, model_dir: str, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Score complete ticks by squared Mahalanobis distance, or null if the covariance is singular."""
    model = load_parameters(samples.sparkSession, model_dir)
    whitening = _whitening_matrix(np.array(model["covariance"]))
    score_expr = "double(NULL)"
    if whitening is not None:
        centred_exprs = [
            f"{event} - {number(mean)}"
            for event, mean in zip(PROFILE_EVENTS, model["mean"])
        ]
        score_expr = " + ".join(
            f"pow({weighted_sum(row, centred_exprs)}, 2)" for row in whitening
        )
    return _build_log_features(samples).selectExpr(
        *TICK_KEY, f"{score_expr} AS score", f"score > {threshold}D AS is_outlier"
    )
