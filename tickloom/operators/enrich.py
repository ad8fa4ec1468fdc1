"""Enrich samples with job attributes, keeping them in long format."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tickloom.functions.clock import month_start, year_and_month
from tickloom.functions.expressions import all_not_null, is_in
from tickloom.operators.grouping import aggregate
from tickloom.operators.jobs import claims_in_submit_month, count_claims, within_claim
from tickloom.operators.skew import Lookup, join_lookups
from tickloom.schema import ENRICHED_COLUMNS, EXPORT_EVENTS, REQUIRED_EVENTS


def attach_claims(
    distinct_samples: DataFrame,
    claims: DataFrame,
    traffic: DataFrame | Mapping[str, int],
) -> DataFrame:
    """Join each sample to its job's records valid at that time. ``traffic`` identifies skewed jobs."""
    joined = join_lookups(
        distinct_samples,
        Lookup(claims, within_claim("time")),
        traffic=traffic,
        spread_by=("time", "host", "value"),
    )
    return joined.selectExpr(*ENRICHED_COLUMNS)


def enrich_samples(samples: DataFrame, jobs: DataFrame) -> DataFrame:
    """Join distinct samples to the distinct single-node job records submitted in the same month.

    The join matches only on ``jid`` and month. The host and the job's run interval aren't checked.
    """
    return attach_claims(
        samples.distinct(), claims_in_submit_month(jobs), traffic=samples
    )


def count_rows_by_metric(samples: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count enriched rows per month and event, and label each event with its role in the export.

    Samples are pre-aggregated per job to avoid skew in the join.
    """
    sample_counts = aggregate(
        samples.filter(all_not_null("time", "jid")).distinct(),
        ["jid", f"{month_start('time')} AS valid_from", "event"],
        "count(*) AS n_samples",
    )
    role_expr = f"""CASE WHEN {is_in("event", REQUIRED_EVENTS)} THEN 'required'
        WHEN {is_in("event", EXPORT_EVENTS)} THEN 'optional' ELSE 'unused' END AS role"""
    return aggregate(
        sample_counts.join(
            count_claims(claims_in_submit_month(jobs)), ["jid", "valid_from"]
        ),
        [*year_and_month("valid_from"), "event", role_expr],
        "sum(n_samples * n_job_rows) AS n_rows",
    )
