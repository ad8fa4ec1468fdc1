"""Predict the export's dropped rows, fan-out and changes from row counts, without running it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.clock import month_start, year_and_month
from tickloom.functions.expressions import literal, all_not_null, is_in
from tickloom.operators.bundles import deduplicate_samples
from tickloom.operators.grouping import aggregate
from tickloom.operators.jobs import (
    IS_SINGLE_NODE,
    claims_in_submit_month,
    count_claims,
    within_claim,
)
from tickloom.operators.months import filter_by_months, collect_months
from tickloom.operators.readings import EVENTS_SEEN_BITMASK, has_events
from tickloom.operators.repeats import deduplicate_with_counts, filter_matching_rows
from tickloom.operators.skew import Lookup, join_lookups
from tickloom.schema import EXPORT_EVENTS, REQUIRED_EVENTS, SAMPLES, TICK_KEY

_IS_EXPORTABLE = f"{all_not_null(*TICK_KEY)} AND {is_in('event', EXPORT_EVENTS)}"


def _variant_count_exprs(suffix: str = "", among: str = "true") -> dict[str, str]:
    """Build per-export-metric count expressions over a tick's distinct samples, keyed by alias."""
    return {
        f"n_{event}{suffix}": f"count_if({among} AND event = {literal(event)}) AS n_{event}{suffix}"
        for event in EXPORT_EVENTS
    }


def _wide_row_count_expr(suffix: str = "") -> str:
    """Build an expression for a tick's wide row count, which is null if it exceeds 38 digits.

    Each metric joins to the job records independently, so the per-metric counts multiply.
    """
    count_cols = [f"n_{event}{suffix}" for event in REQUIRED_EVENTS]
    product_expr = (
        f"CAST(greatest(n_gpu_usage{suffix} * n_job_rows, 1) AS DECIMAL(38, 0))"
    )
    for count_col in count_cols:
        product_expr = f"try_multiply({product_expr}, {count_col} * n_job_rows)"
    return f"IF(least({', '.join(count_cols)}) = 0, 0, {product_expr})"


def _is_complete_expr(suffix: str = "") -> str:
    return " AND ".join(f"n_{event}{suffix} > 0" for event in REQUIRED_EVENTS)


def fanout_forecast(samples: DataFrame, jobs: DataFrame) -> DataFrame:
    """Predict the number of exported ticks and resulting wide rows per month and job.

    The total and the per-tick maximum are exact. Each is null only if it exceeds 38 digits itself.
    """
    count_exprs = _variant_count_exprs()
    join_keys = ["jid", "valid_from"]
    ticks = aggregate(
        deduplicate_samples(samples.filter(_IS_EXPORTABLE)),
        TICK_KEY,
        *count_exprs.values(),
    )
    count_patterns = aggregate(
        ticks.filter(_is_complete_expr()),
        ["jid", f"{month_start('time')} AS valid_from", *count_exprs],
        "count(*) AS n_ticks",
    )
    matched_patterns = count_patterns.join(
        count_claims(claims_in_submit_month(jobs)), join_keys
    )
    return aggregate(
        matched_patterns.selectExpr(
            "*",
            f"{_wide_row_count_expr()} AS yield",
            "try_multiply(yield, n_ticks) AS n_rows",
        ),
        [*year_and_month("valid_from"), "jid", "n_job_rows"],
        "sum(n_ticks) AS n_keys",
        "IF(count(n_rows) = count(*), try_sum(n_rows), NULL) AS n_wide_rows",
        "IF(count(yield) = count(*), max(yield), NULL) AS max_per_key",
    )


def audit_export(
    published: DataFrame, samples: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Find months and jobs whose row counts in the published wide table differ from the forecast.

    This detects stale months and missing or duplicated files without rebuilding the table. A job
    whose expected row count overflows is listed with a null ``rows_due``.
    """
    join_keys = ["year", "month", "jid"]
    published_counts = aggregate(
        published,
        [*year_and_month("time_block"), "jid_block AS jid"],
        "count(*) AS n_found",
    )
    return (
        fanout_forecast(samples, jobs)
        .join(published_counts, join_keys, "full")
        .selectExpr(
            *join_keys,
            "nvl2(n_keys, n_wide_rows, 0) AS rows_due",
            "nvl(n_found, 0) AS rows_published",
        )
        .filter("rows_due IS DISTINCT FROM rows_published")
    )


def late_export_diff(
    samples: DataFrame, late_samples: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Find ticks that late samples would add, fan out or backfill with a GPU value.

    Each tick is returned with its wide row count before and after the change.
    """
    late_samples = late_samples.filter(_IS_EXPORTABLE).selectExpr(*SAMPLES.names)
    candidates = filter_by_months(
        samples, "time", collect_months(late_samples, "time")
    ).filter(_IS_EXPORTABLE)
    existing = filter_matching_rows(candidates, late_samples, TICK_KEY).selectExpr(
        *SAMPLES.names, "true AS on_time"
    )
    combined = existing.unionByName(late_samples.selectExpr("*", "false AS on_time"))
    ticks = aggregate(
        aggregate(combined, SAMPLES.names, "bool_or(on_time) AS on_time"),
        TICK_KEY,
        *_variant_count_exprs("_before", among="on_time").values(),
        *_variant_count_exprs("_after").values(),
        "count_if(NOT on_time) AS n_new",
    ).filter(f"{_is_complete_expr('_after')} AND n_new > 0")
    job_lookup = Lookup(
        count_claims(claims_in_submit_month(jobs)), within_claim("time")
    )

    # These three cases cover every change that a new distinct sample can cause.
    change_kind_expr = f"""CASE WHEN NOT ({_is_complete_expr("_before")}) THEN 'added'
        WHEN n_new = 1 AND n_gpu_usage_before = 0 AND n_gpu_usage_after * n_job_rows = 1
        THEN 'gpu_filled' ELSE 'multiplied' END AS change_kind"""
    count_exprs = (
        f"try_cast({_wide_row_count_expr(suffix)} AS BIGINT) AS rows{suffix}"
        for suffix in ("_before", "_after")
    )
    return join_lookups(ticks, job_lookup, traffic=late_samples).selectExpr(
        *TICK_KEY, change_kind_expr, *count_exprs
    )


def sample_loss_funnel(samples: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count each month's raw samples by outcome: ``exported``, or the first step that drops them.

    Outcomes that depend only on the samples are counted per job and month first. Job-level outcomes
    then override those groups as a whole, which avoids a join on individual samples.
    """
    ticks = aggregate(
        deduplicate_with_counts(samples),
        TICK_KEY,
        "sum(n_copies - 1) AS n_repeats",
        "count(*) AS n_distinct",
        f"count_if({is_in('event', EXPORT_EVENTS)}) AS n_used",
        EVENTS_SEEN_BITMASK,
    )
    count_exprs = {
        "repeat": "n_repeats",
        "other_metric": "n_distinct - n_used",
        "no_host": "IF(host IS NULL, n_used, 0)",
        "incomplete": f"IF(host IS NULL OR {has_events()}, 0, n_used)",
        "exported": f"IF(host IS NOT NULL AND {has_events()}, n_used, 0)",
    }
    per_job = aggregate(
        ticks,
        ["jid", f"{month_start('time')} AS period"],
        *(f"sum({expr}) AS n_{outcome}" for outcome, expr in count_exprs.items()),
    )

    # These sets hold months, so they stay small however many records a job has.
    submit_month = month_start("submit_time")
    job_months = aggregate(
        jobs,
        ["jid"],
        f"collect_set({submit_month}) AS months",
        f"collect_set(IF({IS_SINGLE_NODE}, {submit_month}, NULL)) AS single_node_months",
    )
    stack_args = ", ".join(f"'{outcome}', n_{outcome}" for outcome in count_exprs)
    outcome_counts = per_job.join(job_months, "jid", "left").selectExpr(
        "*", f"stack({len(count_exprs)}, {stack_args}) AS (own_fate, n_rows)"
    )
    outcome_expr = """CASE
        WHEN own_fate = 'repeat' THEN own_fate
        WHEN period IS NULL THEN 'no_time'
        WHEN months IS NULL THEN 'no_job'
        WHEN NOT array_contains(months, period) THEN 'other_month'
        WHEN NOT array_contains(single_node_months, period) THEN 'not_single_node'
        ELSE own_fate
    END AS fate"""
    return aggregate(
        outcome_counts.filter("n_rows > 0"),
        [*year_and_month("period"), outcome_expr],
        "sum(n_rows) AS n_rows",
    )
