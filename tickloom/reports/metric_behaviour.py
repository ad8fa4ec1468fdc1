"""Metric behaviour reports: correlations, usage before job exit, spikes and NFS peaks."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame

from tickloom.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    TEN_MINUTES,
    micros_between,
    time_bucket_index,
    time_bucket_start,
    year_and_month,
)
from tickloom.functions.expressions import all_not_null
from tickloom.operators.grouping import aggregate, top_n_per_group
from tickloom.operators.jobs import IS_SINGLE_NODE, non_conflicting_jobs
from tickloom.operators.readings import readings, tick_readings
from tickloom.operators.series import with_trailing_moments
from tickloom.operators.skew import Lookup, join_lookups
from tickloom.schema import EXPORT_EVENTS, EXPORT_METRICS, SERIES_KEY


def correlations(samples: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of metrics per queue, using single-node job ticks."""
    job_queues = (
        non_conflicting_jobs(jobs).filter(IS_SINGLE_NODE).selectExpr("jid", "queue")
    )
    ticks = join_lookups(tick_readings(samples), Lookup(job_queues), traffic=samples)
    metric_pairs = [
        f"'{a.event}', '{b.event}', {a.value_column}, {b.value_column}"
        for a, b in combinations(
            sorted(EXPORT_METRICS, key=lambda metric: metric.event), 2
        )
    ]
    observations = ticks.selectExpr(
        "queue",
        f"stack({len(metric_pairs)}, {', '.join(metric_pairs)}) AS (metric_a, metric_b, a, b)",
    )
    pearson_expr = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    return aggregate(
        observations.filter(all_not_null("a", "b")),
        ["queue", "metric_a", "metric_b"],
        "count(*) AS n_pairs",
        f"IF(min(a) < max(a) AND min(b) < max(b), {pearson_expr}, NULL) AS correlation",
    )


def usage_before_exit(
    samples: DataFrame,
    jobs: DataFrame,
    lookback_minutes: int = 60,
    step_minutes: int = 10,
) -> DataFrame:
    """Average each metric by exit code and time bucket before job end, weighting jobs equally."""
    finished_jobs = non_conflicting_jobs(jobs).filter(
        all_not_null("end_time", "exitcode")
    )
    minutes_left = (
        f"({micros_between('time', 'end_time')} DIV {60 * MICROS_PER_SECOND})"
    )
    exit_lookup = Lookup(
        finished_jobs.selectExpr("jid", "end_time", "exitcode"),
        f"time <= end_time AND {minutes_left} < {lookback_minutes:d}",
    )
    bucket_expr = (
        f"int({minutes_left} DIV {step_minutes:d} * {step_minutes:d}) AS minutes_before"
    )
    per_job = aggregate(
        join_lookups(readings(samples, EXPORT_EVENTS), exit_lookup, traffic=samples),
        ["jid", "exitcode", "event", bucket_expr],
        "avg(value) AS job_mean",
    )
    return aggregate(
        per_job,
        ["exitcode", "event", "minutes_before"],
        "count(*) AS n_jobs",
        "avg(job_mean) AS mean_value",
    )


def detect_spikes(
    samples: DataFrame,
    baseline_seconds: int = 2 * HOUR,
    min_readings: int = 6,
    z_threshold: float = 6,
) -> DataFrame:
    """Find readings over ``z_threshold`` standard deviations from their series' trailing mean."""
    with_baseline = with_trailing_moments(
        samples, SERIES_KEY, baseline_seconds, settle=readings
    )
    return with_baseline.filter(
        f"n_baseline >= {min_readings:d} AND baseline_varies"
        f" AND abs(value - baseline_mean) > {z_threshold} * baseline_sd"
    ).drop("baseline_varies")


def nfs_rates(samples: DataFrame, slot_seconds: int = TEN_MINUTES) -> DataFrame:
    """Compute each job's NFS ``rate`` per ``slot`` index as the sum of its per-host means."""
    per_host = aggregate(
        readings(samples.filter("value >= 0"), ["nfs"]),
        [f"{time_bucket_index('time', slot_seconds)} AS slot", "jid", "host"],
        "avg(value) AS rate",
    )
    return aggregate(per_host, ["slot", "jid"], "sum(rate) AS rate")


def nfs_peaks(
    samples: DataFrame, top_n: int = 10, slot_seconds: int = TEN_MINUTES
) -> DataFrame:
    """Return each month's top time slots by NFS throughput, with the top contributing job."""
    slot_totals = aggregate(
        nfs_rates(samples, slot_seconds),
        [f"{time_bucket_start('slot', slot_seconds)} AS slot_start"],
        "sum(rate) AS total_rate",
        "count(*) AS n_jobs",
        "min(struct(-round(rate, 6), jid, rate)) AS top",
    ).selectExpr("*", *year_and_month("slot_start"))
    peaks = top_n_per_group(
        slot_totals, ["year", "month"], "round(total_rate, 6) DESC, slot_start", top_n
    )
    return peaks.selectExpr(
        "year",
        "month",
        "place",
        "slot_start",
        "total_rate",
        "n_jobs",
        "top.jid AS top_jid",
        "top.rate AS top_rate",
    )
