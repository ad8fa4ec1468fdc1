"""Job failure reports: host failure rates, incident grouping and retry costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, nvl

from tickloom.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    interval,
    micros_between,
    time_bucket_index,
)
from tickloom.functions.expressions import all_not_null, is_in
from tickloom.operators.graphs import ancestor_totals, connected_components
from tickloom.operators.grouping import aggregate
from tickloom.operators.jobs import HAS_RUN, LISTED_HOSTS, runs, non_conflicting_jobs
from tickloom.operators.scans import running_totals
from tickloom.operators.series import session_slots
from tickloom.operators.skew import Lookup, join_lookups
from tickloom.schema import FAILURE_CODES
from tickloom.sources.scratch import materialize

FAILED = is_in("exitcode", FAILURE_CODES)


def host_failure_rates(jobs: DataFrame, z: float = 1.96) -> DataFrame:
    """Compute each host's failure rate and the lower bound of its Wilson score interval.

    A host is ``suspect`` if that lower bound exceeds the cluster-wide failure rate.
    """
    job_hosts = (
        runs(jobs)
        .filter("exitcode IS NOT NULL")
        .selectExpr("exitcode", f"explode({LISTED_HOSTS}) AS host")
    )
    host_counts = aggregate(
        job_hosts, ["host"], "count(*) AS n_runs", f"count_if({FAILED}) AS n_failed"
    )
    margin = f"{z}D * sqrt(n_failed * (1 - n_failed / n_runs) + {z * z / 4}D)"
    lower_bound = f"(n_failed + {z * z / 2}D - {margin}) / (n_runs + {z * z}D)"
    cluster_rate = host_counts.selectExpr("sum(n_failed) / sum(n_runs)").scalar()
    return host_counts.selectExpr(
        "*",
        "n_failed / n_runs AS failure_rate",
        f"IF(n_failed = 0, 0, {lower_bound}) AS rate_low",
    ).withColumn("suspect", col("rate_low") > cluster_rate)


def _find_failure_bursts(failures: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Sessionize failures by host; return a row per job and host with its burst ID in ``node``."""
    job_hosts = failures.selectExpr(
        "jid", "end_time", f"explode_outer({LISTED_HOSTS}) AS host"
    )
    # A failure without a host is keyed by job ID, so it forms its own burst.
    keyed_failures = job_hosts.selectExpr(
        "*",
        "nvl('host ' || host, 'job ' || jid) AS site",
        f"concat({time_bucket_index('end_time', max_gap_seconds)}, ' ', site) AS cell",
    )
    end_times = keyed_failures.selectExpr(
        "site", "end_time AS first_time", "end_time AS last_time"
    )
    slots = session_slots(end_times, ["site"], max_gap_seconds)
    burst_ids = slots.selectExpr(
        "concat(slot, ' ', site) AS cell", "concat(session_start, ' ', site) AS node"
    )
    with_burst_id = join_lookups(
        keyed_failures, Lookup(burst_ids, bulky=True), key="cell", spread_by=["jid"]
    )
    return with_burst_id.selectExpr("jid", "host", "end_time", "node")


def failure_incidents(jobs: DataFrame, max_gap_seconds: int = HOUR) -> DataFrame:
    """Group failures into incidents, linking them transitively by shared host and close end time.

    To avoid pairwise comparisons, failures are first sessionized into bursts per host. Only
    multi-host failures can link bursts, so connected components runs on a small graph of bursts.
    """
    failures = non_conflicting_jobs(jobs).filter(f"end_time IS NOT NULL AND {FAILED}")
    burst_members = materialize(
        _find_failure_bursts(failures, max_gap_seconds), "bursts"
    )
    min_burst_ids = aggregate(burst_members, ["jid"], "min(node) AS a")
    components = connected_components(
        burst_members.selectExpr("jid", "node AS b").join(min_burst_ids, "jid")
    )

    joined = join_lookups(
        burst_members, Lookup(components, how="left"), key="node", spread_by=["jid"]
    )
    labelled = materialize(
        joined.withColumn("component", nvl("component", "node")), "incidents"
    )
    incidents = aggregate(
        labelled,
        ["component"],
        "min(jid) AS incident",
        "count(DISTINCT jid) AS n_jobs",
        "count(DISTINCT host) AS n_hosts",
        "min(end_time) AS first_end",
        "max(end_time) AS last_end",
    )
    job_components = labelled.select("component", "jid").distinct()
    job_incidents = join_lookups(
        job_components, Lookup(incidents), key="component", spread_by=["jid"]
    )
    return job_incidents.drop("component")


def retry_chains(jobs: DataFrame, max_gap_seconds: int = 2 * HOUR) -> DataFrame:
    """Infer retry chains by linking each job to earlier unsuccessful attempts.

    A job's parent is the job with the same user and name that last failed or timed out, at most
    ``max_gap_seconds`` before the submission. Parents are found by sweep line rather than by
    self-join, because any number of jobs can share a name.
    """
    named_jobs = non_conflicting_jobs(jobs).filter(
        f"{all_not_null('username', 'jobname')} AND {HAS_RUN}"
    )
    group_cols = ["username", "jobname"]
    run_micros = micros_between("start_time", "end_time")
    failed_attempts = aggregate(
        named_jobs.filter(f"{FAILED} OR exitcode = 'TIMEOUT'"),
        [*group_cols, "end_time AS time"],
        f"min(struct(end_time, jid, {run_micros} AS lost)) AS setback",
    )
    timeline = named_jobs.selectExpr(
        *group_cols, "submit_time AS time", "jid"
    ).unionByName(failed_attempts, allowMissingColumns=True)
    # Failure rows have a null jid and sort first. Ordering by jid also splits up job arrays that
    # share a submit time.
    with_last_failure = running_totals(
        timeline, group_cols, ["time", "jid"], {"setback": "max"}
    )
    is_recent = f"time - setback_so_far.end_time <= {interval(max_gap_seconds)}"
    parent_links = with_last_failure.filter("jid IS NOT NULL").selectExpr(
        "jid AS node",
        f"IF({is_recent}, setback_so_far.jid, NULL) AS parent",
        "setback_so_far.lost AS weight",
    )
    return ancestor_totals(parent_links).selectExpr(
        "node AS jid",
        "parent AS parent_jid",
        "root AS root_jid",
        "depth + 1 AS attempt",
        f"weight / {MICROS_PER_SECOND}D AS lost_seconds",
    )
