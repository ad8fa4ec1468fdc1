"""Microsecond-precision boundary tests for report rules. Expected values are computed by hand."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.compare import row_multiset
from tests.rows import NOON, at, job, sample, sources, table, make_tick_samples
from tickloom import schema
from tickloom.operators.resample import align_nearest, resample
from tickloom.quality import collectors, export_impact, validation
from tickloom.reports import accounting, failures, overview

MICROSECOND = timedelta(microseconds=1)


def run(jid, start, end, **overrides):
    return job(
        jid, **{"submit_time": start, "start_time": start, "end_time": end, **overrides}
    )


def test_interval_of_exactly_900_seconds_is_not_a_gap(spark):
    times = [
        at(0),
        at(15),
        at(30) + MICROSECOND,
        at(30) + MICROSECOND,
        at(45) + MICROSECOND,
    ]
    samples = table(
        spark, [sample(None, None, time=time) for time in times], schema.SAMPLES
    )
    assert row_multiset(collectors.sampling_gaps(samples)) == {
        ("j", "n1", at(15), at(30) + MICROSECOND, 900.000001): 1
    }


def test_align_nearest_allows_60_seconds_and_prefers_earlier_sample_on_tie(spark):
    nfs_times = {
        "tie": [at(-1), at(1)],
        "later": [at(-1), at(1) - MICROSECOND],
        "far": [at(-1) - MICROSECOND, at(1) + MICROSECOND],
    }
    rows = [
        row for host in nfs_times for row in make_tick_samples("nfs", host=host)
    ] + [
        sample("nfs", value, host=host, time=time)
        for host, times in nfs_times.items()
        for value, time in zip((10, 20), times)
    ]
    aligned_df = align_nearest(table(spark, rows, schema.SAMPLES))
    assert set(row_multiset(aligned_df, "host", "nfs", "max_offset_us")) == {
        ("tie", 10, 60_000_000),
        ("later", 20, 59_999_999),
    }


def test_gap_of_exactly_one_hour_is_interpolated(spark):
    rows = [
        sample("nfs", value, time=time)
        for value, time in ((0, at(0)), (6, at(60)), (9, at(120) + MICROSECOND))
    ]
    resampled_df = resample(table(spark, rows, schema.SAMPLES))
    assert sorted(
        row_multiset(resampled_df, "grid_time", "round(value, 9)", "interpolated")
    ) == [(at(10 * step), step, 0 < step < 6) for step in range(7)]


def test_retry_window_is_0_to_7200_seconds_inclusive(spark):
    records = [
        run("first", at(-10), at(0), exitcode="FAILED"),
        run("twin", at(-30), at(0), exitcode="TIMEOUT"),
        run("early", at(0) - MICROSECOND, at(500)),
        run("at once", at(0), at(500)),
        run("in time", at(120), at(125), exitcode="NODE_FAIL"),
        run("too late", at(120) + MICROSECOND, at(500)),
        run("third", at(130), at(500)),
    ]
    assert set(
        row_multiset(failures.retry_chains(table(spark, records, schema.JOBS)))
    ) == {
        *((jid, None, jid, 1, 0) for jid in ("first", "twin", "early", "too late")),
        *((jid, "first", "first", 2, 600) for jid in ("at once", "in time")),
        ("third", "in time", "first", 3, 900),
    }


def test_failures_3600_seconds_apart_are_one_incident(spark):
    failed_jobs = {
        "a": (at(0), ["n1"]),
        "b": (at(60), ["n1", "n2"]),
        "c": (at(120), ["n2"]),
        "d": (at(120) + MICROSECOND, ["n1"]),
    }
    records = [
        run(jid, at(-9), end, host_list=hosts, exitcode="FAILED")
        for jid, (end, hosts) in failed_jobs.items()
    ]
    assert set(
        row_multiset(failures.failure_incidents(table(spark, records, schema.JOBS)))
    ) == {
        *((jid, "a", 3, 2, at(0), at(120)) for jid in "abc"),
        ("d", "d", 1, 1, at(120) + MICROSECOND, at(120) + MICROSECOND),
    }


def test_adjacent_runs_are_not_concurrent(spark):
    records = [
        run("a", at(0), at(30)),
        run("b", at(30), at(90), ncores=8),
        run("c", at(90) - MICROSECOND, at(120)),
    ]
    jobs = table(spark, records, schema.JOBS)
    occupancy_df = accounting.hourly_occupancy(jobs)
    assert set(
        row_multiset(
            occupancy_df,
            "hour_start",
            "n_runs",
            "round(mean_cores, 6)",
            "peak_runs",
            "peak_cores",
        )
    ) == {
        (at(0), 2, 6, 1, 8),
        (at(60), 2, 6, 2, 12),
    }
    assert row_multiset(accounting.colocated_pairs(jobs)) == {
        ("b", "c", 1, 1e-6, True): 1
    }


def test_loss_funnel_assigns_first_matching_outcome(spark):
    invalid_fields = {"event": "unknown", "host": None}
    rows = [
        *[sample("unknown", 1, time=None, jid=None, host=None)] * 3,
        *(
            sample("nfs", 1, jid=jid) | invalid_fields
            for jid in (None, "absent", "august", "wide", "j")
        ),
        sample("nfs", 1, host=None),
        *make_tick_samples("nfs", time=at(10)),
        *make_tick_samples("gpu_usage"),
    ]
    records = [
        job(),
        job("wide", host_list=[]),
        job("august", submit_time=datetime(2022, 8, 31), host_list=[]),
    ]
    assert set(
        row_multiset(
            export_impact.sample_loss_funnel(*sources(spark, rows, records)),
            "month",
            "fate",
            "n_rows",
        )
    ) == {
        (None, "repeat", 2),
        (None, "no_time", 1),
        (9, "no_job", 2),
        *(
            (9, outcome, 1)
            for outcome in ("other_month", "not_single_node", "other_metric", "no_host")
        ),
        (9, "incomplete", 5),
        (9, "exported", 5),
    }


def test_stratified_sample_preserves_monthly_proportions(spark):
    jobs_per_month = {1: 12_000, 2: 6000, 3: 1800, 4: 200}
    records = [
        job(
            f"JOB{month}{n:05d}",
            submit_time=datetime(2022, month, 1),
            queue=["a", None][n % 2],
        )
        for month, n_jobs in jobs_per_month.items()
        for n in range(n_jobs)
    ]
    sampled_counts = row_multiset(
        overview.stratified_sample_jobs(table(spark, records, schema.JOBS)),
        "month(submit_time)",
    )
    assert sampled_counts.total() == 2000
    assert all(
        abs(sampled_counts[month,] / 2000 - n / 20_000) <= 2.5 / math.sqrt(2000)
        for month, n in jobs_per_month.items()
    )


def test_sample_validation_uses_inclusive_bounds_for_every_run(spark):
    records = [
        run("j", at(0), at(10)),
        run("j", at(5), at(20)),
        run("j", at(30), None),
        run("k", None, at(9)),
    ]
    inside = [at(0), at(10), at(20), at(30), datetime(9999, 1, 1)]
    outside = [at(0) - MICROSECOND, at(20) + MICROSECOND, at(30) - MICROSECOND]
    rows = [sample("nfs", 1, time=time) for time in inside + outside] + [
        sample("nfs", 1, jid="k")
    ]
    assert row_multiset(
        validation.check_samples(*sources(spark, rows, records)),
        "jid",
        "time",
        "problems",
    ) == {
        **{("j", time, ""): 1 for time in inside},
        **{("j", time, "outside_run"): 1 for time in outside},
        ("k", NOON, "outside_run"): 1,
    }


def test_fanout_counts_are_exact_beyond_64_bits_and_still_audited_beyond_38_digits(
    spark,
):
    rows = [row for n in range(10) for row in make_tick_samples(time=at(n))]
    rows += [
        row | {"value": v}
        for n in range(2)
        for row in make_tick_samples(time=at(n), jid="k")
        for v in range(2000)
    ]
    rows += [
        row | {"value": v} for row in make_tick_samples(jid="l") for v in range(3000)
    ]
    samples, jobs = sources(
        spark, rows, [job(jid, ncores=n) for jid in "jkl" for n in range(1000)]
    )
    assert set(
        row_multiset(
            export_impact.fanout_forecast(samples, jobs), "* EXCEPT (year, month)"
        )
    ) == {
        ("j", 1000, 10, Decimal(10**19), Decimal(10**18)),
        ("k", 1000, 2, None, Decimal(64 * 10**36)),
        ("l", 1000, 1, None, None),
    }
    audit_df = export_impact.audit_export(table(spark, [], schema.WIDE), samples, jobs)
    assert set(row_multiset(audit_df, "jid", "rows_due", "rows_published")) == {
        ("j", 10**19, 0),
        ("k", None, 0),
        ("l", None, 0),
    }
