"""Tests for shuffles and sorts in the wide table and its exports when all inputs are large."""

from __future__ import annotations

import random

import pytest

from tests.compare import row_multiset, get_physical_plan
from tests.rows import at, job, sample, sources, make_tick_samples
from tests.work import force_evaluation, measured
from tickloom.operators import align
from tickloom.operators.jobs import claims_in_submit_month

N_JOBS, N_TICKS = 20, 2000
JOBS = [job(f"j{n}") for n in range(N_JOBS)]

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_random_samples(interval_minutes: int = 1) -> list[dict]:
    """Generate complete ticks with random values, split evenly across the jobs."""
    rng = random.Random(0)
    return [
        row | {"value": rng.random()}
        for n in range(N_TICKS)
        for row in make_tick_samples(
            jid=f"j{n * N_JOBS // N_TICKS}", time=at(n * interval_minutes)
        )
    ]


def test_pivot_shuffles_under_18_bytes_per_sample(spark):
    rows = make_random_samples()
    samples_df, jobs_df = sources(spark, rows, JOBS)
    wide_df = align.pivot_samples(samples_df, claims_in_submit_month(jobs_df))
    with measured(spark) as metrics:
        force_evaluation(wide_df)
    assert metrics.shuffled_bytes < 18 * len(rows)


def test_pivot_keeps_null_zero_and_nan_distinct(spark):
    conflicts = [sample("nfs", value) for value in (None, 0.0, -0.0, float("nan"))]
    samples_df, jobs_df = sources(
        spark, [*make_tick_samples(), *conflicts] * 2, [job()]
    )
    wide_df = align.pivot_samples(samples_df, claims_in_submit_month(jobs_df))
    assert row_multiset(wide_df, "value_block", "string(nfs)") == {
        (1, text): 1 for text in (None, "0.0", "6.0", "NaN")
    }


def test_pivot_uses_sort_merge_join_only_for_large_job_tables(spark):
    def get_join_strategies(jobs_df):
        wide_df = align.pivot_samples(samples_df, claims_in_submit_month(jobs_df))
        return {
            strategy
            for strategy in ("ShuffledHashJoin", "SortMergeJoin")
            if strategy in get_physical_plan(wide_df)
        }

    samples_df, small_jobs_df = sources(spark, make_tick_samples(), [job()])
    large_jobs_df = (
        spark.range(10**8)
        .selectExpr("string(id) AS jid")
        .crossJoin(small_jobs_df.drop("jid"))
    )
    assert get_join_strategies(small_jobs_df) == {"ShuffledHashJoin"}
    assert get_join_strategies(large_jobs_df) == {"SortMergeJoin"}
