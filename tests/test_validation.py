"""Test sample validation against job IDs with few or many runs."""

from __future__ import annotations

import pytest

from tests.compare import row_multiset
from tests.rows import at, job, sample, sources
from tickloom.quality.validation import MAX_COMPARED_RECORDS, check_samples

MICROSECOND_IN_MINUTES = 1 / 60e6


@pytest.mark.parametrize("n_runs", [MAX_COMPARED_RECORDS, 20 * MAX_COMPARED_RECORDS])
def test_samples_between_job_runs_are_flagged_outside_run(spark, as_if_large, n_runs):
    starts = range(0, 10 * n_runs, 10)
    jobs = [
        job("once"),
        *(job(start_time=at(start), end_time=at(start + 4)) for start in starts),
    ]
    in_run_by_offset = {
        -MICROSECOND_IN_MINUTES: False,
        0: True,
        2: True,
        4: True,
        4 + MICROSECOND_IN_MINUTES: False,
        7: False,
    }
    expected = [
        ("j", "n1", at(start + offset), "" if is_in_run else "outside_run")
        for start in starts
        for offset, is_in_run in in_run_by_offset.items()
    ]
    expected += [
        ("j", "n2", at(1), "off_host"),
        ("j", None, at(1), "null_key"),
        ("j", "n1", None, "null_key"),
        ("once", "n1", at(7), ""),
        ("once", "n1", at(62), "outside_run"),
        ("unknown", "n1", at(7), "orphan"),
    ]
    samples = [
        sample("nfs", 1.0, jid=jid, host=host, time=time)
        for jid, host, time, _ in expected
    ]
    checked_df = check_samples(*sources(spark, samples + samples[:9], jobs))
    assert row_multiset(checked_df, "jid", "host", "time", "problems") == dict.fromkeys(
        expected, 1
    )
