"""Estimate how much jobs slow each other down on shared nodes and the shared file system."""

from __future__ import annotations

from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tickloom.functions.clock import TEN_MINUTES, hours_between, time_bucket_index
from tickloom.models.parameters import number
from tickloom.operators.grouping import aggregate
from tickloom.operators.intervals import with_host_occupancy
from tickloom.operators.jobs import DURING_RUN, HAS_RUN, non_conflicting_jobs
from tickloom.operators.readings import readings
from tickloom.operators.skew import Lookup, join_lookups
from tickloom.sources.scratch import materialize

# A slope indicates a slowdown if it is more than this many standard errors below zero.
SIGNIFICANCE_Z_SCORE = 3

# Slots with lower CPU usage are hangs rather than slowdowns, and are excluded.
_BUSY_THRESHOLD = 5
# Shrinks a slope towards zero when the exposure has little variance.
_RIDGE_PENALTY = 1
_EXPOSURES = ("crowd", "traffic")
_CROSS_PRODUCT_PAIRS = tuple(combinations_with_replacement((*_EXPOSURES, "pace"), 2))


class Effect(NamedTuple):
    """The change in log CPU usage per unit of an exposure, and its standard error."""

    slope: float
    error: float

    @property
    def significant(self) -> bool:
        """Whether the slope indicates a statistically significant slowdown."""
        return self.slope < -SIGNIFICANCE_Z_SCORE * self.error


def _compute_exposures(
    samples: DataFrame, jobs: DataFrame, job_runs: DataFrame
) -> DataFrame:
    """Compute log CPU usage (``pace``) and both exposures per job, host and time slot.

    ``crowd`` counts the other jobs running on the host at the slot's first CPU reading. ``traffic``
    is log1p of the cluster's total NFS rate minus the job's own. Neither needs a pairwise job join.
    """
    slots = aggregate(
        readings(samples.filter("value >= 0"), ["cpuuser", "nfs"]),
        ["jid", "host", f"{time_bucket_index('time', TEN_MINUTES)} AS slot"],
        "min(time) FILTER (WHERE event = 'cpuuser') AS time",
        "avg(least(value, 100)) FILTER (WHERE event = 'cpuuser') AS cpu",
        "nvl(avg(value) FILTER (WHERE event = 'nfs'), 0) AS nfs",
    )
    slots = materialize(slots, "slots")
    run_lookup = Lookup(
        job_runs.select("jid", "start_time", "end_time", "host_list"),
        f"{DURING_RUN} AND array_contains(host_list, host)",
        "left_semi",
        bulky=True,
    )
    busy_slots = with_host_occupancy(slots.filter(f"cpu >= {_BUSY_THRESHOLD}"), jobs)
    return (
        join_lookups(busy_slots, run_lookup, traffic=slots)
        .join(aggregate(slots, ["slot"], "sum(nfs) AS all_nfs"), "slot")
        .join(aggregate(slots, ["jid", "slot"], "sum(nfs) AS own_nfs"), ["jid", "slot"])
        .selectExpr(
            "jid",
            "host",
            "ln(cpu) AS pace",
            "n_holders - 1D AS crowd",
            "log1p(greatest(all_nfs - own_nfs, 0)) AS traffic",
        )
    )


def _effects(per_job: DataFrame) -> list[Effect]:
    """Regress log CPU usage on the exposures, using each job's centred sums of cross products.

    A job's slots aren't independent, so standard errors are clustered by job. These are unreliable
    with few jobs, so the ordinary standard errors are used when they are larger.
    """

    def sum_terms(*terms: str) -> np.ndarray:
        return np.array(
            per_job.selectExpr(*(f"nvl(sum({term}), 0)" for term in terms)).first(),
            float,
        )

    gram = sum_terms(
        "crowd_crowd", "crowd_traffic", "crowd_traffic", "traffic_traffic"
    ).reshape(2, 2)
    *moments, sum_squares, dof = sum_terms(
        "crowd_pace", "traffic_pace", "pace_pace", "n_changes"
    )
    inverse = np.linalg.inv(gram + _RIDGE_PENALTY * np.eye(2))
    slopes = inverse @ moments
    ordinary_cov = inverse * max(sum_squares - slopes @ moments, 0) / max(dof - 2, 1)

    node_slope, nfs_slope = map(number, slopes.tolist())
    scores = (
        f"(crowd_pace - {node_slope} * crowd_crowd - {nfs_slope} * crowd_traffic)",
        f"(traffic_pace - {node_slope} * crowd_traffic - {nfs_slope} * traffic_traffic)",
    )
    score_cov = sum_terms(*(f"{a} * {b}" for a, b in product(scores, scores))).reshape(
        2, 2
    )
    std_errors = np.sqrt(
        np.maximum(ordinary_cov, inverse @ score_cov @ inverse).diagonal()
    )
    return list(map(Effect, slopes.tolist(), std_errors.tolist()))


def neighbour_interference(samples: DataFrame, jobs: DataFrame) -> DataFrame:
    """Estimate each job's exposure to other jobs and the fraction of CPU usage lost to it.

    Log CPU usage is regressed on the number of other jobs running on the host and on
    ln(1 + the other jobs' NFS rate). Only variation within one job on one host is used, so
    inherently slow programs that tend to share nodes don't confound the estimate. Each slope comes
    with its standard error. ``node_slowdown`` and ``nfs_slowdown`` apply a significant slope to the
    job's mean exposure, and are 0 otherwise.
    """
    job_runs = non_conflicting_jobs(jobs).filter(HAS_RUN)
    per_host = aggregate(
        _compute_exposures(samples, jobs, job_runs),
        ["jid", "host"],
        "count(*) AS n",
        *(f"sum({name}) AS {name}" for name in _EXPOSURES),
        *(
            f"count(*) * covar_pop({a}, {b}) AS {a}_{b}"
            for a, b in _CROSS_PRODUCT_PAIRS
        ),
    )
    per_job = aggregate(
        per_host,
        ["jid"],
        "sum(n) AS n_host_slots",
        "sum(n - 1) AS n_changes",
        *(f"sum({name}) / sum(n) AS mean_{name}" for name in _EXPOSURES),
        *(f"sum({a}_{b}) AS {a}_{b}" for a, b in _CROSS_PRODUCT_PAIRS),
    )
    per_job = materialize(per_job, "exposures")

    effect_exprs = []
    for name, exposure, effect in zip(("node", "nfs"), _EXPOSURES, _effects(per_job)):
        slope = number(effect.slope)
        effect_exprs += [
            f"{slope} AS {name}_slope",
            f"{number(effect.error)} AS {name}_slope_error",
            f"{effect.significant} AS {name}_significant",
            f"IF({effect.significant}, 1 - exp({slope} * mean_{exposure}), 0) AS {name}_slowdown",
        ]
    core_hours = f"greatest(ncores, 0) * {hours_between('start_time', 'end_time')}"
    return per_job.join(job_runs, "jid").selectExpr(
        "jid",
        "queue",
        "n_host_slots",
        "mean_crowd AS mean_neighbours",
        "expm1(mean_traffic) AS others_nfs_rate",
        *effect_exprs,
        f"{core_hours} * (1 - (1 - node_slowdown) * (1 - nfs_slowdown)) AS lost_core_hours",
    )
