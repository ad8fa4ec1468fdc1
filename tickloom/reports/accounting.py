"""Reports based only on accounting records: usage, queue waits, occupancy and job colocation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.clock import (
    HOUR,
    hours_between,
    interval,
    month_start,
    seconds_between,
    slot_start,
    year_and_month,
)
from tickloom.operators.grouping import aggregate
from tickloom.operators.intervals import overlapping_pairs
from tickloom.operators.jobs import (
    HAS_RUN,
    LISTED_HOSTS,
    runs,
    split_at_month_ends,
    non_conflicting_jobs,
)
from tickloom.operators.scans import exact_percentiles, running_totals
from tickloom.sources.scratch import materialize


def usage_rollup(jobs: DataFrame) -> DataFrame:
    """Roll up monthly core and GPU hours at each ``scope``: user, account and total.

    A run is charged to every month that it overlaps. Null and negative counts are treated as 0.
    """
    hours = hours_between("since", "until")
    per_user = aggregate(
        split_at_month_ends(runs(jobs)),
        [*year_and_month("since"), "account", "username"],
        "count(*) AS n_runs",
        f"sum(greatest(ncores, 0) * {hours}) AS core_hours",
        f"sum(greatest(ngpus, 0) * {hours}) AS gpu_hours",
    )
    scopes_expr = """stack(3, 'user', account, username, 'account', account, NULL, 'total', NULL, NULL)
        AS (scope, account, username)"""
    return aggregate(
        per_user.selectExpr("* EXCEPT (account, username)", scopes_expr),
        ["year", "month", "scope", "account", "username"],
        *(f"sum({name}) AS {name}" for name in ("n_runs", "core_hours", "gpu_hours")),
    )


def queue_waits(jobs: DataFrame) -> DataFrame:
    """Compute exact percentiles of wait time and time limit usage per queue and submit month."""
    group_cols = ["queue", "year", "month"]
    run_seconds = seconds_between("start_time", "end_time")
    run_metrics = runs(jobs).selectExpr(
        "queue",
        *year_and_month("submit_time"),
        "exitcode",
        f"{seconds_between('submit_time', 'start_time')} AS wait",
        f"IF(timelimit > 0, try_divide({run_seconds}, timelimit), NULL) AS limit_used",
    )
    unpivoted = run_metrics.selectExpr(
        *group_cols, "stack(2, true, wait, false, limit_used) AS (is_wait, value)"
    )
    percentiles = exact_percentiles(
        unpivoted, [*group_cols, "is_wait"], "value", {"p50": 50, "p95": 95}
    )
    return aggregate(
        run_metrics.unionByName(percentiles, allowMissingColumns=True),
        group_cols,
        "count(wait) AS n_runs",
        "count_if(exitcode = 'TIMEOUT') AS n_timeouts",
        "max(p50) FILTER (WHERE is_wait) AS wait_p50",
        "max(p95) FILTER (WHERE is_wait) AS wait_p95",
        "max(wait) AS wait_max",
        "max(p50) FILTER (WHERE NOT is_wait) AS limit_used_p50",
    )


def hourly_occupancy(jobs: DataFrame) -> DataFrame:
    """Compute the run count, mean reserved cores and exact peaks for each clock hour with a run.

    Each run emits a positive delta at its start and a negative one at its end, and a running total
    gives the occupancy. Runs are split at month boundaries rather than every hour, so months can be
    processed independently.
    """
    deltas = split_at_month_ends(runs(jobs)).selectExpr(
        f"{month_start('since')} AS period",
        "greatest(ncores, 0) AS ncores",
        "stack(2, since, 1, until, -1) AS (time, sign)",
    )
    # Add a zero delta at each hour boundary to capture the occupancy at the start of the hour.
    hour_boundaries = (
        deltas.select("period")
        .distinct()
        .selectExpr(
            "period", "explode(sequence(0, 24 * day(last_day(period)) - 1)) AS hour"
        )
        .selectExpr(
            "period",
            "0L AS ncores",
            f"CAST(period AS TIMESTAMP_NTZ) + {interval(HOUR)} * hour AS time",
            "0 AS sign",
        )
    )
    net_deltas = aggregate(
        deltas.unionByName(hour_boundaries),
        ["period", "time"],
        "sum(sign) AS runs",
        "sum(sign * ncores) AS cores",
        "count_if(sign > 0) AS starts",
    )
    occupancy = running_totals(
        net_deltas, ["period"], ["time"], {"runs": "sum", "cores": "sum"}
    )
    occupancy = occupancy.selectExpr("*", f"{slot_start('time', HOUR)} AS hour_start")
    rest_of_hour = hours_between("time", f"hour_start + {interval(HOUR)}")
    return aggregate(
        occupancy,
        ["hour_start"],
        "sum(IF(time = hour_start, runs_so_far, starts)) AS n_runs",
        f"sum(IF(time = hour_start, cores_so_far, cores * {rest_of_hour})) AS mean_cores",
        "max(runs_so_far) AS peak_runs",
        "max(cores_so_far) AS peak_cores",
    ).filter("n_runs > 0")


def colocated_pairs(jobs: DataFrame) -> DataFrame:
    """Find pairs of non-conflicting jobs that ran concurrently on the same host."""
    job_hosts = (
        non_conflicting_jobs(jobs)
        .filter(HAS_RUN)
        .selectExpr(
            "jid",
            "username",
            "start_time",
            "end_time",
            f"explode({LISTED_HOSTS}) AS host",
        )
    )
    overlap = seconds_between(
        "later.start_time", "least(earlier.end_time, later.end_time)"
    )
    return aggregate(
        overlapping_pairs(materialize(job_hosts, "placements"), "host", identity="jid"),
        [
            "least(earlier.jid, later.jid) AS jid_a",
            "greatest(earlier.jid, later.jid) AS jid_b",
        ],
        "count(*) AS n_shared_hosts",
        f"max({overlap}) AS overlap_seconds",
        "bool_or((earlier.username = later.username) IS TRUE) AS same_user",
    )
