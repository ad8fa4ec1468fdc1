"""Tests for how exports, reruns, restarts and refreshes affect output files."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.compare import row_multiset
from tests.rows import job, sample, sources, table, make_tick_samples
from tickloom import Month, schema
from tickloom.plans.export_account import export_with_report

TIMES = [
    datetime(2021, 9, 5),
    datetime(2022, 9, 5),
    datetime(2022, 10, 5),
    datetime(2022, 12, 5),
]
MONTHS = [Month(time.year, time.month) for time in TIMES]
SAMPLES = [row for time in TIMES for row in make_tick_samples(time=time)]
# December has samples, but no job was submitted in it.
JOBS = [job(submit_time=time) for time in TIMES[:3]]
HEADER = ",".join(schema.WIDE.names) + "\n"


def test_export_report_lists_status_of_every_month(spark, tmp_path):
    samples = [
        *make_tick_samples(time=TIMES[1]) * 2,
        sample("nfs", 1, time=TIMES[2]),
        *make_tick_samples(time=TIMES[3]),
    ]
    report_df = export_with_report(*sources(spark, samples, JOBS), str(tmp_path))
    assert sorted(row_multiset(report_df)) == [
        (2021, 9, "no_samples", 0, 1, 1, 0, None, 0),
        (2022, 9, "exported", 6, 1, 1, 6, ",".join(schema.EXPORT_EVENTS), 1),
        (2022, 10, "nothing_aligned", 1, 1, 1, 1, "nfs", 0),
        (2022, 12, "no_jobs", 6, 0, 0, 0, None, 0),
    ]
    assert {path.parent.name for path in tmp_path.rglob("part-*")} == {
        "month=9",
        "month=10",
    }
    assert [path.read_text() for path in tmp_path.rglob("month=10/part-*")] == [HEADER]
