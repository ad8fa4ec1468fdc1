"""The wide table: single-node job metrics pivoted into columns and joined with job attributes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tickloom import schema
from tickloom.functions.clock import Month
from tickloom.operators.align import pivot_samples
from tickloom.operators.jobs import (
    JOB_FIELDS,
    claims_in_submit_month,
    get_latest_claims,
    within_claim,
)
from tickloom.operators.months import filter_by_months
from tickloom.operators.readings import has_events, tick_readings
from tickloom.operators.sample_layout import SampleLayout
from tickloom.operators.skew import Lookup, join_lookups
from tickloom.schema import EXPORT_METRICS, TICK_KEY, VALUE_COLUMNS, Metric

# Maps job records to the months of their job's samples that each record applies to.
ClaimRule = Callable[[DataFrame], DataFrame]


def validate_sources(samples: DataFrame, jobs: DataFrame) -> None:
    """Fail early, with a clear message, if a source lacks a required column."""
    schema.require_columns(samples, schema.SAMPLES, "the sample table")
    schema.require_columns(jobs, schema.JOBS, "the job table")


def restructure_metrics(
    samples: DataFrame,
    jobs: DataFrame,
    metrics: Sequence[Metric],
    rule: ClaimRule = claims_in_submit_month,
    layout: SampleLayout | None = None,
) -> DataFrame:
    """Build a wide table with ``time, jid, host`` followed by the columns of the given metrics."""
    validate_sources(samples, jobs)
    return pivot_samples(samples, rule(jobs), metrics, layout)


def restructure(
    samples: DataFrame,
    jobs: DataFrame,
    rule: ClaimRule = claims_in_submit_month,
    layout: SampleLayout | None = None,
) -> DataFrame:
    """Build the 42-column wide table for all months.

    Exact duplicates are dropped and each sample is joined to its job's single-node records. Each
    tick yields the Cartesian product of its joined rows for the five required metrics and, if
    present, ``gpu_usage``. Conflicts therefore fan out: two differing job records produce 64 rows.

    By default, a record matches only samples from the month in which it was submitted. Pass
    ``claims_until_resubmission`` as the rule to include samples from later months.
    """
    return restructure_metrics(samples, jobs, EXPORT_METRICS, rule, layout).drop(
        *TICK_KEY
    )


def restructure_month(samples: DataFrame, jobs: DataFrame, month: Month) -> DataFrame:
    """Build the wide table for one month, reading only that month from both sources."""
    validate_sources(samples, jobs)
    return restructure(
        filter_by_months(samples, "time", [month]),
        filter_by_months(jobs, "submit_time", [month]),
    )


def restructure_compact(samples: DataFrame, jobs: DataFrame) -> DataFrame:
    """Build one wide row per tick from its maximum readings and the job record that ended last."""
    validate_sources(samples, jobs)
    complete_ticks_df = tick_readings(samples).filter(has_events())
    joined_df = join_lookups(
        complete_ticks_df,
        Lookup(get_latest_claims(jobs), within_claim("time")),
        traffic=samples,
    )
    return joined_df.selectExpr(*TICK_KEY, *VALUE_COLUMNS, *JOB_FIELDS).drop(
        "host_list"
    )


def restructure_outer(samples: DataFrame) -> DataFrame:
    """Return each tick with any export metric and its completeness, even without a job record."""
    return tick_readings(samples).selectExpr(
        *TICK_KEY,
        *VALUE_COLUMNS,
        "bit_count(events_seen) AS n_present",
        f"{has_events()} AS complete",
    )
