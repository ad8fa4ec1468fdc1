"""Models that predict job runtime, peak memory usage and failure.

Each model has a function that builds a labelled dataset from historical jobs. A model reads only
its declared feature columns, so it can score new jobs that have no ``target`` yet.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tickloom.functions.clock import interval, seconds_between
from tickloom.functions.expressions import is_finite, is_in
from tickloom.models.linear import LinearModel
from tickloom.models.parameters import timestamp_literal
from tickloom.operators.grouping import aggregate
from tickloom.operators.jobs import HAS_RUN, IS_SINGLE_NODE, non_conflicting_jobs
from tickloom.operators.skew import Lookup, join_lookups
from tickloom.schema import FAILURE_CODES
from tickloom.sources.scratch import materialize

EARLY_PERIOD = interval(20 * 60)

_EARLY_EVENTS = ("cpuuser", "nfs", "block", "memused_minus_diskcache")
_REQUEST_FEATURES = (
    "ln(timelimit)",
    "(timelimit > 0) IS NOT TRUE",
    "ln(ncores)",
    "ln(nhosts)",
    "ngpus > 0",
)
_CATEGORICAL_FEATURES = (["jobname"], ["username"], ["queue"], ["username", "jobname"])

RUNTIME_MODEL = LinearModel(
    _REQUEST_FEATURES, [*_CATEGORICAL_FEATURES, ["jobname", "timelimit"]], smoothing=2
)
MEMORY_MODEL = LinearModel(
    _REQUEST_FEATURES,
    [*_CATEGORICAL_FEATURES, ["jobname", "queue"]],
    smoothing=0.5,
    percentile=90,
)
FAILURE_MODEL = LinearModel(
    numbers=(
        "ln(ncores)",
        "ln(nhosts)",
        "early_cpu IS NULL",
        "early_cpu",
        "early_nfs",
        "early_block",
        "early_memory",
        "early_memory_range",
    ),
    categories=(["jobname"], ["username"]),
    smoothing=20,
    logistic=True,
)

# Lower bound on peak memory, so that its logarithm is always defined.
_MIN_PEAK_GB = 0.001


def build_runtime_dataset(jobs: DataFrame) -> DataFrame:
    """Return completed jobs with ``actual_seconds`` and its logarithm as the target."""
    completed_jobs = non_conflicting_jobs(jobs).filter(
        f"exitcode = 'COMPLETED' AND {HAS_RUN}"
    )
    runtime_expr = seconds_between("start_time", "end_time")
    return completed_jobs.selectExpr(
        "*", f"{runtime_expr} AS actual_seconds", f"ln({runtime_expr}) AS target"
    )


def build_memory_dataset(samples: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return measured single-node jobs with ``peak_gb`` (excluding disk cache) and its log as the target."""
    memory_samples = samples.filter(
        f"event = 'memused_minus_diskcache' AND {is_finite('value')}"
    )
    return (
        non_conflicting_jobs(jobs)
        .filter(f"{IS_SINGLE_NODE} AND {HAS_RUN}")
        .join(
            aggregate(memory_samples, ["jid"], "max(value) AS peak_gb").hint("merge"),
            "jid",
        )
        .selectExpr("*", f"ln(greatest(peak_gb, {_MIN_PEAK_GB})) AS target")
    )


def with_early_features(samples: DataFrame, started_jobs: DataFrame) -> DataFrame:
    """Add features from each job's first 20 minutes of samples. Jobs must be unique by ``jid``."""
    relevant_samples = samples.filter(is_in("event", _EARLY_EVENTS))
    early_samples = join_lookups(
        relevant_samples.filter(f"value >= 0 AND {is_finite('value')}").drop("unit"),
        Lookup(
            started_jobs.select("jid", "start_time"),
            f"time BETWEEN start_time AND start_time + {EARLY_PERIOD}",
            slim=True,
        ),
        traffic=samples,
    )
    memory_filter = "FILTER (WHERE event = 'memused_minus_diskcache')"
    early_features = aggregate(
        early_samples.distinct(),
        ["jid"],
        "avg(least(value, 100)) FILTER (WHERE event = 'cpuuser') AS early_cpu",
        "log1p(avg(value) FILTER (WHERE event = 'nfs')) AS early_nfs",
        "log1p(avg(value) FILTER (WHERE event = 'block')) AS early_block",
        f"log1p(max(value) {memory_filter}) AS early_memory",
        f"log1p(max(value) {memory_filter}) - log1p(min(value) {memory_filter}) AS early_memory_range",
    )
    return started_jobs.join(early_features, "jid", "left")


def build_failure_dataset(samples: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return finished jobs that ran past ``EARLY_PERIOD``, with early features and a ``failed`` label."""
    eligible_jobs = non_conflicting_jobs(jobs).filter(
        "exitcode IS NOT NULL AND submit_time <= start_time"
        f" AND end_time - start_time > {EARLY_PERIOD}"
    )
    has_failed = is_in("exitcode", FAILURE_CODES)
    return with_early_features(samples, eligible_jobs).selectExpr(
        "*", f"{has_failed} AS failed", f"double({has_failed}) AS target"
    )


def backtest(
    model: LinearModel, dataset: DataFrame, split_time: datetime, model_dir: str
) -> DataFrame:
    """Fit and save a model on jobs that ended before ``split_time``, then score jobs submitted since."""
    dataset = materialize(dataset, "cases")
    model.fit(dataset.filter(f"end_time < {timestamp_literal(split_time)}"), model_dir)
    return model.predict(
        dataset.filter(f"submit_time >= {timestamp_literal(split_time)}"), model_dir
    )
