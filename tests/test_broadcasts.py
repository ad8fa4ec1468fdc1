"""Test that tables with one row per job or job name are not broadcast, regardless of file size."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tests.awkward_data import write_table
from tests.compare import row_multiset
from tests.rows import job, sample, settings
from tests.work import measured
from tickloom import schema
from tickloom.cli import discover_queries
from tickloom.operators import sieve
from tickloom.reports.overview import write_extract
from tickloom.sources.tables import Telemetry

N_JOBS = 4000


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory):
    """Write uniquely named jobs with one distinct sample each. Half of them ran in May 2023."""
    data_dir = tmp_path_factory.mktemp("history")
    jobs = []
    for n in range(N_JOBS):
        start = datetime(2023, 5, 1) if n % 2 else datetime(2022, 9 + n % 3, 1)
        times = {
            "submit_time": start,
            "start_time": start,
            "end_time": start + timedelta(hours=1),
        }
        jobs.append(job(f"j{n}", jobname=f"name{n}", **times))
    samples = [
        sample("memused_minus_diskcache", 1.0 + n % 7, jid=f"j{n}")
        for n in range(N_JOBS)
    ]
    write_table(data_dir, "job_data", jobs, schema.JOBS)
    write_table(data_dir, "host_data", samples * 2, schema.SAMPLES)
    return str(data_dir)


def test_memory_model_does_not_broadcast_jobs_or_job_names(spark, history_dir):
    with measured(spark) as metrics:
        scored_rows = discover_queries()["predict_peak_memory"](
            spark, history_dir
        ).collect()
    assert {row.jid: row.peak_gb for row in scored_rows} == {
        f"j{n}": 1 + n % 7 for n in range(1, N_JOBS, 2)
    }
    assert metrics.broadcast < 100


def test_large_job_sample_is_not_broadcast_even_if_ids_fit_threshold(
    spark, history_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(sieve, "SIEVE_BITS", 64 * 64)
    telemetry = Telemetry(spark, history_dir)
    sampled_jobs = telemetry.jobs.filter("year(submit_time) = 2023").selectExpr(
        "*", f"{N_JOBS} AS queue_jobs"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "12k"}), measured(
        spark
    ) as metrics:
        sample_counts = row_multiset(
            write_extract(telemetry.samples, sampled_jobs, str(tmp_path)),
            "jid",
            "n_samples",
        )
    assert sample_counts == {(f"j{n}", 1): 1 for n in range(1, N_JOBS, 2)}
    assert Telemetry(spark, str(tmp_path)).samples.count() == N_JOBS // 2
    assert metrics.broadcast <= 64
