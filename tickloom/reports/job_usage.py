"""Reports on job resource utilization."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.clock import hours_between, seconds_between, year_and_month
from tickloom.operators.grouping import aggregate, top_n_per_group
from tickloom.operators.jobs import DURING_RUN, HAS_RUN, non_conflicting_jobs
from tickloom.operators.readings import readings
from tickloom.operators.scans import percentile_expr, running_totals
from tickloom.operators.series import with_previous
from tickloom.operators.skew import Lookup, join_lookups
from tickloom.schema import SERIES_KEY
from tickloom.sources.scratch import materialize

RUN_HOURS = hours_between("start_time", "end_time")

# Output column, event and statistic of the usage summary.
_SUMMARY_AGGREGATES = (
    ("cpu_mean", "cpuuser", "mean"),
    ("gpu_mean", "gpu_usage", "mean"),
    ("mem_peak", "memused", "peak"),
    ("mem_nocache_peak", "memused_minus_diskcache", "peak"),
    ("block_mean", "block", "mean"),
    ("nfs_mean", "nfs", "mean"),
)


def usage_summary(samples: DataFrame, jobs: DataFrame) -> DataFrame:
    """Summarize CPU, GPU, memory and I/O usage across all hosts for each non-conflicting job.

    Samples are scanned once and pre-aggregated to one row per series. CPU series keep one row per
    distinct value so that the percentile can be computed.
    """
    partial_aggs = aggregate(
        readings(samples),
        [*SERIES_KEY, "IF(event = 'cpuuser', value, NULL) AS cpu"],
        "count(*) AS n",
        "sum(value) AS total",
        "max(value) AS peak",
    )
    materialized = materialize(partial_aggs, "tallies").selectExpr(
        "*", "nvl2(cpu, n, 0) AS n_cpu"
    )
    agg_exprs = []
    for column, event, statistic in _SUMMARY_AGGREGATES:
        event_filter = f"FILTER (WHERE event = '{event}')"
        stat_exprs = {
            "peak": f"max(peak) {event_filter}",
            "mean": f"sum(total) {event_filter} / sum(n) {event_filter}",
        }
        agg_exprs.append(f"{stat_exprs[statistic]} AS {column}")
    usage = aggregate(
        running_totals(materialized, ["jid"], ["cpu"], {"n_cpu": "sum"}),
        ["jid"],
        "count(DISTINCT host) AS hosts",
        "sum(n) AS n",
        f"{percentile_expr('cpu', 'n_cpu', 95)} AS cpu_p95",
        *agg_exprs,
    )

    first_col, *other_cols = (column for column, _, _ in _SUMMARY_AGGREGATES)
    return (
        non_conflicting_jobs(jobs)
        .join(usage, "jid", "left")
        .selectExpr(
            "jid",
            "username",
            "queue",
            "exitcode",
            "nvl(hosts, 0) AS n_hosts",
            "nvl(n, 0) AS n_readings",
            first_col,
            "cpu_p95",
            *other_cols,
        )
    )


def io_volume(samples: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Integrate each job's disk (GB/s) and NFS (MB/s) rates using the trapezoidal rule.

    Intervals longer than ``max_gap_seconds`` are skipped.
    """
    rates = readings(samples.filter("value >= 0"), ["block", "nfs"])
    intervals = with_previous(rates, SERIES_KEY, ["value"], traffic=samples).selectExpr(
        "jid",
        "event",
        f"{seconds_between('previous_time', 'time')} AS seconds",
        "(previous_value + value) / 2 AS rate",
    )
    return aggregate(
        intervals.filter(f"seconds <= {max_gap_seconds:d}"),
        ["jid"],
        "sum(IF(event = 'block', rate * seconds, 0)) AS block_gb",
        "sum(IF(event = 'block', seconds, 0)) AS block_seconds",
        "sum(IF(event = 'nfs', rate * seconds, 0)) AS nfs_mb",
        "sum(IF(event = 'nfs', seconds, 0)) AS nfs_seconds",
    )


def _aggregate_during_run(
    samples: DataFrame, job_runs: DataFrame, event: str, *agg_exprs: str
) -> DataFrame:
    """Join jobs to aggregates of their in-run ``event`` readings, dropping jobs that have none."""
    run_lookup = Lookup(
        job_runs.selectExpr("jid", "start_time", "end_time"), DURING_RUN
    )
    run_readings = join_lookups(readings(samples, [event]), run_lookup, traffic=samples)
    return aggregate(run_readings, ["jid"], *agg_exprs).join(job_runs, "jid")


def idle_gpu_jobs(
    samples: DataFrame,
    jobs: DataFrame,
    idle_threshold: float = 5,
    min_readings: int = 3,
    min_idle_percent: int = 80,
) -> DataFrame:
    """Find jobs whose reserved GPUs were mostly idle. Jobs without GPU readings are excluded."""
    gpu_jobs = non_conflicting_jobs(jobs).filter(f"ngpus > 0 AND {HAS_RUN}")
    count_exprs = (
        "count(*) AS n_readings",
        f"count_if(value < {idle_threshold}) AS n_idle",
    )
    return (
        _aggregate_during_run(samples, gpu_jobs, "gpu_usage", *count_exprs)
        .filter(
            f"n_readings >= {min_readings:d} AND 100 * n_idle >= {min_idle_percent:d} * n_readings"
        )
        .selectExpr(
            "jid",
            "username",
            "ngpus",
            "n_readings",
            "n_idle",
            f"ngpus * {RUN_HOURS} * n_idle / n_readings AS idle_gpu_hours",
        )
    )


def top_idle_core_users(
    samples: DataFrame, jobs: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top users by unused reserved core hours for each submit month."""
    cpu_jobs = non_conflicting_jobs(jobs).filter(
        f"username IS NOT NULL AND ncores > 0 AND {HAS_RUN}"
    )
    per_user = aggregate(
        _aggregate_during_run(
            samples, cpu_jobs, "cpuuser", "avg(least(greatest(value, 0), 100)) AS busy"
        ),
        [*year_and_month("submit_time"), "username"],
        "count(*) AS n_jobs",
        f"sum(ncores * {RUN_HOURS}) AS core_hours",
        f"sum(ncores * {RUN_HOURS} * (1 - busy / 100)) AS idle_core_hours",
    )
    top_users = top_n_per_group(
        per_user, ["year", "month"], "round(idle_core_hours, 6) DESC, username", top_n
    )
    return top_users.selectExpr(
        "year", "month", "place", "* EXCEPT (year, month, place)"
    )


def memory_growth(
    samples: DataFrame,
    min_readings: int = 6,
    min_gb_per_hour: float = 0.1,
    min_r_squared: float = 0.9,
) -> DataFrame:
    """Find (job, host) pairs whose memory usage, excluding disk cache, grows linearly."""
    # The fit does not depend on the time origin, but a recent one preserves more precision.
    hours = hours_between("TIMESTAMP_NTZ '2020-01-01 00:00:00'", "time")
    linear_fits = aggregate(
        readings(samples, ["memused_minus_diskcache"]).selectExpr(
            "*", f"{hours} AS hours"
        ),
        ["jid", "host"],
        "count(*) AS n_readings",
        "try_divide(covar_pop(value, hours), var_pop(hours)) AS gb_per_hour",
        "try_divide(pow(covar_pop(value, hours), 2), var_pop(hours) * var_pop(value)) AS r_squared",
        "max(value) AS peak_gb",
    )
    return linear_fits.filter(
        f"n_readings >= {min_readings:d} AND gb_per_hour >= {min_gb_per_hour}"
        f" AND r_squared >= {min_r_squared}"
    )


def load_imbalance(samples: DataFrame) -> DataFrame:
    """Measure CPU load balance for each multi-host job and identify its least loaded host."""
    host_loads = aggregate(
        readings(samples, ["cpuuser"]), ["jid", "host"], "avg(value) AS load"
    )
    return aggregate(
        host_loads,
        ["jid"],
        "count(*) AS n_hosts",
        "min(load) AS min_load",
        "avg(load) AS mean_load",
        "max(load) AS max_load",
        "IF(max(load) > 0, try_divide(avg(load), max(load)), NULL) AS balance",
        "min(struct(round(load, 9), host)).host AS idlest_host",
    ).filter("n_hosts > 1")
