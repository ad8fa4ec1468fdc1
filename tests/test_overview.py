"""Tests for the accuracy of approximate aggregates and for stratified job sampling."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.compare import row_multiset, run_sql
from tickloom.definitions import with_shared_ctes
from tickloom.reports import overview, queries
from tickloom.sources.tables import Telemetry


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = run_sql(
        """SELECT (year(time), month(time), event) AS key, list(value ORDER BY value) AS values
        FROM (SELECT DISTINCT * FROM host_data)
        WHERE time IS NOT NULL AND event IS NOT NULL AND isfinite(value) GROUP BY ALL""",
        data_dir,
    )
    values_by_group = {
        tuple(key.as_py() for key in row.values()): v.as_py()
        for row, v in zip(*groups.columns)
    }
    estimates = queries.approx_metric_quantiles(spark, data_dir).collect()
    assert {row[:3]: row.n_samples for row in estimates} == {
        key: len(v) for key, v in values_by_group.items()
    }
    for row in estimates:
        values = values_by_group[row[:3]]
        tolerance = 0.002 * row.n_samples + 1
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_approx_active_counts_are_within_tolerance(spark, data_dir):
    exact_counts = run_sql(
        """SELECT day, count(*) FILTER (today) AS n_rows,
          count(DISTINCT jid) FILTER (today) AS jobs_day,
          count(DISTINCT (time, jid, host)) FILTER (today AND jid || host IS NOT NULL) AS ticks_day,
          count(DISTINCT jid) AS jobs_30d, count(DISTINCT host) AS hosts_30d
        FROM (
          SELECT *, time::DATE = day AS today
          FROM (SELECT DISTINCT time::DATE AS day FROM host_data)
          JOIN host_data ON time::DATE BETWEEN day - 29 AND day
        ) GROUP BY day ORDER BY day""",
        data_dir,
    ).to_pylist()
    estimates = queries.approx_active_counts(spark, data_dir).orderBy("day").collect()
    assert [row[:2] for row in estimates] == [
        (row["day"], row["n_rows"]) for row in exact_counts
    ]
    for estimate, expected in zip(estimates, exact_counts):
        assert list(estimate[2:]) == pytest.approx(
            list(expected.values())[2:], rel=0.05, abs=0
        )


def test_stratified_sample_selects_ten_percent_of_jobs_per_queue_with_all_samples(
    spark, data_dir
):
    query = """SELECT jid, queue, count(*) OVER (PARTITION BY queue) AS queue_jobs,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM host_data) s WHERE s.jid = jobs.jid) AS n
        FROM jobs"""
    eligible_jobs = {
        tuple(row.values())
        for row in run_sql(with_shared_ctes(query), data_dir).to_pylist()
    }
    sampled_jobs = row_multiset(queries.sample_jobs_by_queue(spark, data_dir))
    assert set(sampled_jobs) <= eligible_jobs and set(sampled_jobs.values()) == {1}
    assert Counter(row[1] for row in sampled_jobs) == {
        queue: math.ceil(n / 10) for _, queue, n, _ in eligible_jobs
    }


def test_stratified_sample_depends_on_seed_but_not_row_order(spark, awkward_dir):
    jobs_df = Telemetry(spark, awkward_dir).jobs
    sampled_ids = row_multiset(overview.stratified_sample_jobs(jobs_df), "jid")
    assert (
        row_multiset(
            overview.stratified_sample_jobs(jobs_df.union(jobs_df).repartition(5)),
            "jid",
        )
        == sampled_ids
    )
    assert (
        row_multiset(overview.stratified_sample_jobs(jobs_df, seed=2), "jid")
        != sampled_ids
    )
