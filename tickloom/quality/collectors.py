"""Collector health checks: missing metrics, late data, stuck sensors, sampling gaps and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.clock import (
    TEN_MINUTES,
    hours_between,
    inclusive_end,
    month_start,
    seconds_between,
    time_bucket_index,
    year_and_month,
)
from tickloom.functions.expressions import (
    true_condition_names,
    all_not_null,
    is_in,
    over,
)
from tickloom.operators.grouping import aggregate
from tickloom.operators.jobs import (
    DURING_RUN,
    HAS_RUN,
    LISTED_HOSTS,
    non_conflicting_jobs,
)
from tickloom.operators.readings import EVENTS_SEEN_BITMASK, has_events, readings
from tickloom.operators.scans import exact_percentiles, running_totals
from tickloom.operators.series import session_slots, find_consecutive_runs
from tickloom.operators.skew import Lookup, join_lookups
from tickloom.schema import REQUIRED_EVENTS, SAMPLES, SERIES_KEY, TICK_KEY
from tickloom.sources.scratch import materialize


def missing_metric_patterns(samples: DataFrame) -> DataFrame:
    """Count ticks per month and combination of missing required metrics."""
    required_samples = samples.filter(
        f"{all_not_null(*TICK_KEY)} AND {is_in('event', REQUIRED_EVENTS)}"
    )
    patterns = aggregate(
        aggregate(required_samples, TICK_KEY, EVENTS_SEEN_BITMASK),
        [*year_and_month("time"), "events_seen"],
        "count(*) AS n_ticks",
        "count(DISTINCT host) AS n_hosts",
    )
    missing_expr = true_condition_names(
        {event: f"NOT {has_events([event])}" for event in REQUIRED_EVENTS}
    )
    return patterns.selectExpr(
        "year",
        "month",
        f"IF({has_events()}, 'none', {missing_expr}) AS missing",
        "n_ticks",
        "n_hosts",
        f"n_ticks / sum(n_ticks) {over(['year', 'month'])} AS share",
    )


def unit_spellings(samples: DataFrame) -> DataFrame:
    """Return the row count, host count and time range for each metric and unit.

    Units are never converted, so multiple units for a metric mean mixed scales or join fan-out.
    """
    return aggregate(
        samples.filter("event IS NOT NULL"),
        ["event", "unit"],
        "count(*) AS n_rows",
        "count(DISTINCT host) AS n_hosts",
        "min(time) AS first_time",
        "max(time) AS last_time",
    )


def arrival_delays(late_samples: DataFrame) -> DataFrame:
    """Compute each month's p50, p95 and maximum late-arrival delay, in hours after month end.

    Only a sample's first delivery counts. Use this to decide how long to wait before exporting.
    """
    first_arrivals = aggregate(
        late_samples.filter("time IS NOT NULL"),
        SAMPLES.names,
        "min(arrived_at) AS arrived",
    )
    month_end = f"CAST(add_months({month_start('time')}, 1) AS TIMESTAMP_NTZ)"
    delay_expr = f"{hours_between(month_end, 'arrived')} AS delay"
    return exact_percentiles(
        first_arrivals.selectExpr(*year_and_month("time"), delay_expr),
        ["year", "month"],
        "delay",
        {"hours_p50": 50, "hours_p95": 95, "hours_max": 100},
    )


def telemetry_coverage(
    samples: DataFrame, jobs: DataFrame, slot_seconds: int = TEN_MINUTES
) -> DataFrame:
    """Compute the fraction of (host, time slot) pairs in each job's run that have a sample."""
    first_slot, last_slot = (
        time_bucket_index(time_expr, slot_seconds)
        for time_expr in ("start_time", inclusive_end("end_time"))
    )
    job_runs = (
        non_conflicting_jobs(jobs)
        .filter(HAS_RUN)
        .selectExpr("*", f"{LISTED_HOSTS} AS hosts")
    )
    expected = job_runs.selectExpr(
        "jid",
        "bigint(array_size(hosts)) AS n_hosts",
        f"n_hosts * ({last_slot} - {first_slot} + 1) AS n_expected",
    ).filter("n_hosts > 0")

    job_hosts = job_runs.selectExpr("jid", "start_time", "end_time", "hosts")
    run_ticks = join_lookups(
        samples.selectExpr(*TICK_KEY).distinct(),
        Lookup(job_hosts, f"{DURING_RUN} AND array_contains(hosts, host)", bulky=True),
        traffic=samples,
    )
    observed = aggregate(
        run_ticks,
        ["jid"],
        f"count(DISTINCT host, {time_bucket_index('time', slot_seconds)}) AS n",
    )
    return expected.join(observed, "jid", "left").selectExpr(
        "* EXCEPT (n)", "nvl(n, 0) AS n_observed", "nvl(n, 0) / n_expected AS coverage"
    )


def sampling_gaps(samples: DataFrame, threshold_seconds: int = 900) -> DataFrame:
    """Find gaps longer than the threshold between consecutive samples for each job and host."""
    sample_times = samples.filter(all_not_null(*TICK_KEY)).selectExpr(
        "jid", "host", "time AS first_time", "time AS last_time"
    )
    slots = session_slots(sample_times, ["jid", "host"], threshold_seconds)
    return slots.filter("session_start > silent_since").selectExpr(
        "jid",
        "host",
        "silent_since AS gap_start",
        "first_time AS gap_end",
        f"{seconds_between('silent_since', 'first_time')} AS gap_seconds",
    )


def stuck_sensor_runs(samples: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of identical consecutive readings, excluding the natural plateaus at 0 and 100."""
    is_stuck = f"n_readings >= {min_readings:d} AND label NOT IN (0, 100)"
    stuck_runs = find_consecutive_runs(
        readings(samples), SERIES_KEY, label="value", keep=is_stuck, traffic=samples
    )
    return stuck_runs.selectExpr(
        *SERIES_KEY, "first_time", "last_time", "n_readings", "label AS value"
    )


def metric_drift(samples: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive months for each metric."""
    value_counts = aggregate(
        readings(samples),
        ["event", f"{month_start('time')} AS own_month", "value"],
        "count(*) AS n",
    )
    aligned_counts = materialize(value_counts, "value-counts").selectExpr(
        "event",
        "value",
        "stack(2, own_month, n, 0L, add_months(own_month, 1), 0L, n) AS (period, newer, older)",
    )
    cumulative_counts = running_totals(
        aligned_counts, ["event", "period"], ["value"], {"newer": "sum", "older": "sum"}
    )
    cdf_diff = "try_divide(newer_so_far, newer_in_all) - try_divide(older_so_far, older_in_all)"
    return aggregate(
        cumulative_counts,
        ["event", *year_and_month("period")],
        "sum(newer) AS n_current",
        "sum(older) AS n_previous",
        f"max(abs({cdf_diff})) AS ks_distance",
    ).filter("ks_distance IS NOT NULL")
