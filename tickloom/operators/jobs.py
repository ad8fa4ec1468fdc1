"""Filters for job accounting records. ``jid`` is not unique: it may have conflicting records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.clock import inclusive_end, to_micros, month_start
from tickloom.functions.expressions import all_not_null, over, quoted
from tickloom.operators.grouping import aggregate
from tickloom.schema import JOBS

JOB_FIELDS = tuple(name for name in JOBS.names if name != "jid")
CLAIM_PERIOD = ("valid_from", "valid_until")

IS_SINGLE_NODE = "array_size(host_list) = 1"
HAS_RUN = "submit_time <= start_time AND start_time < end_time"
DURING_RUN = "start_time <= time AND time < end_time"
LISTED_HOSTS = "array_distinct(array_compact(host_list))"

_VALID_UNTIL_EXPR = "add_months(valid_from, 1) AS valid_until"


def single_node_jobs(jobs: DataFrame) -> DataFrame:
    """Return distinct records that list exactly one host, even if null; ``nhosts`` is ignored."""
    return jobs.filter(IS_SINGLE_NODE).distinct()


def runs(jobs: DataFrame) -> DataFrame:
    """Return distinct records whose submit, start and end times are non-null and in order."""
    return jobs.filter(HAS_RUN).distinct()


def non_conflicting_jobs(jobs: DataFrame) -> DataFrame:
    """Return one record per ``jid`` whose records are all identical, so ``jid`` is a unique key."""
    record = (
        f"struct({', '.join(quoted(name) for name in jobs.columns if name != 'jid')})"
    )
    min_max = aggregate(
        jobs.filter("jid IS NOT NULL"),
        ["jid"],
        f"min({record}) AS low",
        f"max({record}) AS high",
    )
    return min_max.filter("low = high").selectExpr("jid", "low.*")


def split_at_month_ends(job_runs: DataFrame) -> DataFrame:
    """Split each run into one row per month it overlaps, bounded by ``since`` and ``until``."""
    first_month = month_start("start_time")
    last_month = month_start(inclusive_end("end_time"))
    month_start_expr = "CAST(add_months(_first, _later) AS TIMESTAMP_NTZ)"
    month_end_expr = "CAST(add_months(_first, _later + 1) AS TIMESTAMP_NTZ)"
    return job_runs.selectExpr(
        "*",
        f"{first_month} AS _first",
        f"explode(sequence(0, int(months_between({last_month}, {first_month})))) AS _later",
    ).selectExpr(
        "* EXCEPT (_first, _later)",
        f"greatest(start_time, {month_start_expr}) AS since",
        f"least(end_time, {month_end_expr}) AS until",
    )


def _with_valid_from(jobs: DataFrame) -> DataFrame:
    submitted = jobs.filter(all_not_null("jid", "submit_time"))
    return submitted.selectExpr(
        *JOBS.names, f"{month_start('submit_time')} AS valid_from"
    )


def claims_in_submit_month(jobs: DataFrame) -> DataFrame:
    """Return single-node records as claims that are valid for their submit month.

    A claim is a job record with a validity period, ``valid_from`` to ``valid_until``, in which it
    applies to samples. Expiring it at month end keeps a reused ID separate from its earlier job.
    """
    return _with_valid_from(single_node_jobs(jobs)).selectExpr("*", _VALID_UNTIL_EXPR)


def claims_until_resubmission(jobs: DataFrame) -> DataFrame:
    """Return single-node claims valid until the next month in which the job ID is submitted."""
    months = _with_valid_from(jobs).selectExpr("jid", "valid_from").distinct()
    periods = months.selectExpr(
        "*", f"lead(valid_from) {over(['jid'], 'valid_from')} AS valid_until"
    )
    return _with_valid_from(single_node_jobs(jobs)).join(periods, ["jid", "valid_from"])


def get_latest_claims(jobs: DataFrame) -> DataFrame:
    """Deduplicate to one claim per job and submit month, keeping the latest ``end_time``.

    Ties are broken by the job fields in ascending order, with nulls last.
    """
    sort_keys = ["end_time IS NULL", f"-{to_micros('end_time')}"]
    for name in JOB_FIELDS:
        sort_keys += [f"{name} IS NULL", name]
    latest = aggregate(
        _with_valid_from(jobs.filter(IS_SINGLE_NODE)),
        ["jid", "valid_from"],
        f"min(struct({', '.join(sort_keys)})) AS kept",
    )
    fields = (f"kept.{name}" for name in JOB_FIELDS)
    return latest.selectExpr("jid", *fields, "valid_from", _VALID_UNTIL_EXPR)


def count_claims(claims: DataFrame) -> DataFrame:
    """Count the claims per job and validity period as ``n_job_rows``."""
    return aggregate(claims, ["jid", *CLAIM_PERIOD], "count(*) AS n_job_rows")


def within_claim(time_expr: str, prefix: str = "") -> str:
    """Build a predicate that checks whether a time or date is in a claim's validity period.

    ``prefix`` is prepended to the claim's column names.
    """
    day = f"CAST({time_expr} AS DATE)"
    return f"{day} >= {prefix}valid_from AND ({day} < {prefix}valid_until) IS NOT FALSE"
