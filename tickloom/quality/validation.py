"""Validate samples and job records against row-level rules and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_intersect

from tickloom import schema
from tickloom.functions.clock import to_micros
from tickloom.functions.expressions import (
    is_finite,
    true_condition_names,
    all_not_null,
    is_in,
    quoted,
)
from tickloom.operators.grouping import aggregate
from tickloom.operators.jobs import LISTED_HOSTS
from tickloom.operators.scans import running_totals
from tickloom.operators.skew import Lookup, join_lookups
from tickloom.sources.scratch import materialize

JOB_RULES = {
    "no_jid": "jid IS NULL",
    "no_submit_time": "submit_time IS NULL",
    "time_order": "start_time < submit_time OR end_time < start_time",
    "bad_request": "timelimit < 1 OR nhosts < 1 OR ncores < 1 OR ngpus < 0",
    "no_hosts": "start_time IS NOT NULL AND nvl(array_size(host_list), 0) = 0",
    "host_count": "array_size(host_list) > 0 AND array_size(host_list) <> nhosts",
    "bad_host": f"array_size(array_remove({LISTED_HOSTS}, '')) < array_size(host_list)",
}

SAMPLE_RULES = {
    "null_key": f"NOT {all_not_null(*schema.TICK_KEY, 'event')}",
    "unknown_metric": f"NOT {is_in('event', schema.EXPORT_EVENTS)}",
    "bad_value": f"({is_finite('value')} AND value >= 0) IS NOT TRUE"
    f" OR value > 100 AND {is_in('event', schema.PERCENTAGE_EVENTS)}",
    "orphan": "jid IS NOT NULL AND _hosts IS NULL",
    "off_host": "NOT array_contains(_hosts, host)",
    "outside_run": "_idle_until IS NOT NULL",
}

# Jobs with more records than this match samples to idle periods by sweep line, not by range join.
MAX_COMPARED_RECORDS = 64

# Sentinel bounds, in microseconds, that sort before and after any timestamp.
_EARLIEST = f"{-(2**63)}L"
_LATEST = f"{2**63 - 1}L"


def validate_jobs(jobs: DataFrame) -> DataFrame:
    """Deduplicate job records and add ``problems``, a comma-separated list of violated rules."""
    distinct_jobs = schema.require_types(jobs, schema.JOBS, "the job table").distinct()
    return distinct_jobs.selectExpr(
        "*", f"{true_condition_names(JOB_RULES)} AS problems"
    )


def _idle_periods(jobs: DataFrame) -> DataFrame:
    """Return the open intervals before, between and after each job's runs, in microseconds.

    Overlapping runs leave no gap, so most jobs have two intervals regardless of record count.
    """
    is_valid_run = "start_time IS NOT NULL AND (start_time <= end_time) IS NOT FALSE"
    start = f"IF({is_valid_run}, {to_micros('start_time')}, {_LATEST})"
    end = f"IF({is_valid_run}, nvl({to_micros('end_time')}, {_LATEST}), NULL)"
    # At each start, a row with a null end sorts first and gets the latest end of all earlier runs.
    boundaries = jobs.filter("jid IS NOT NULL").selectExpr(
        "jid",
        f"stack(3, {start}, {end}, {start}, NULL, {_LATEST}, NULL) AS (start, reach)",
    )
    with_max_end = running_totals(
        boundaries.distinct(), ["jid"], ["start", "reach"], {"reach": "max"}
    )
    idle_periods = with_max_end.filter("reach IS NULL").selectExpr(
        "jid", f"nvl(reach_so_far, {_EARLIEST}) AS _idle_since", "start AS _idle_until"
    )
    return idle_periods.filter("_idle_since < _idle_until")


def _sweep_idle_periods(samples: DataFrame, idle_periods: DataFrame) -> DataFrame:
    """Set ``_idle_until`` with a single sweep-line pass over each job's timeline."""
    boundaries = idle_periods.selectExpr("jid", "_idle_since + 1 AS _at", "_idle_until")
    # Boundary rows have a null _turn and sort first. The hash also splits up large groups of
    # samples that share a timestamp.
    timeline = samples.selectExpr(
        "*",
        f"{to_micros('time')} AS _at",
        "xxhash64(host, event, unit, value) AS _turn",
    ).unionByName(boundaries, allowMissingColumns=True)
    with_idle_end = running_totals(
        timeline, ["jid"], ["_at", "_turn"], {"_idle_until": "max"}
    )
    return with_idle_end.filter("_turn IS NOT NULL").selectExpr(
        *(quoted(name) for name in samples.columns if name != "_idle_until"),
        "IF(_at < _idle_until_so_far, _idle_until_so_far, NULL) AS _idle_until",
    )


def check_samples(samples: DataFrame, jobs: DataFrame) -> DataFrame:
    """Deduplicate samples and add ``problems``, a comma-separated list of violated rules.

    The host and time checks each pass if any record of the sample's job matches.
    """
    schema.require_types(samples, schema.SAMPLES, "the sample table")
    schema.require_types(jobs, schema.JOBS, "the job table")
    job_hosts = jobs.selectExpr("jid", "explode_outer(host_list) AS host")
    host_sets = aggregate(job_hosts, ["jid"], "collect_set(host) AS _hosts")
    record_counts = aggregate(
        jobs.filter("jid IS NOT NULL"), ["jid"], "count(*) AS _records"
    )
    skewed_jobs = materialize(
        record_counts.filter(f"_records > {MAX_COMPARED_RECORDS}"), "often-run"
    )
    idle_periods = _idle_periods(jobs)
    is_idle = f"_idle_since < {to_micros('time')} AND {to_micros('time')} < _idle_until"

    def enrich_samples(*lookups: Lookup) -> DataFrame:
        return join_lookups(
            samples.distinct(),
            Lookup(host_sets, how="left", bulky=True),
            *lookups,
            traffic=samples,
            spread_by=("time", "host", "value"),
        )

    if skewed_jobs.isEmpty():
        enriched = enrich_samples(Lookup(idle_periods, is_idle, "left"))
    else:
        regular_periods, skewed_periods = (
            idle_periods.join(skewed_jobs, "jid", how)
            for how in ("left_anti", "left_semi")
        )
        flagged = enrich_samples(
            Lookup(regular_periods, is_idle, "left"), Lookup(skewed_jobs, how="left")
        )
        # Only the sample's own host matters, so drop the rest to avoid sorting wide rows.
        skewed_samples = flagged.filter("_records IS NOT NULL").withColumn(
            "_hosts", array_intersect("_hosts", array("host"))
        )
        enriched = flagged.filter("_records IS NULL").unionByName(
            _sweep_idle_periods(skewed_samples, skewed_periods)
        )
    problems_expr = f"{true_condition_names(SAMPLE_RULES)} AS problems"
    return enriched.selectExpr(*map(quoted, samples.columns), problems_expr)


def quarantine(validated: DataFrame, output_dir: str) -> DataFrame:
    """Write validated rows to two partitions in one pass and return the quarantined rows.

    The partitions are ``verdict=passed`` and ``verdict=quarantined`` under ``output_dir``, which
    must not already exist.
    """
    with_verdict = validated.selectExpr(
        "*", "IF(problems = '', 'passed', 'quarantined') AS verdict"
    )
    with_verdict.write.partitionBy("verdict").parquet(output_dir)
    stored = validated.sparkSession.read.schema(with_verdict.schema).parquet(output_dir)
    return stored.filter("verdict = 'quarantined'").drop("verdict")
