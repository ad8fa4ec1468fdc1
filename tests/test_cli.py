"""End-to-end tests for the CLI commands."""

from __future__ import annotations

import pytest

from tests.awkward_data import write_table
from tests.rows import at, job, sample, make_tick_samples
from tickloom import schema
from tickloom.cli import main, discover_queries
from tickloom.plans.job_store import JobStore
from tickloom.sources.csv_files import read_csv
from tickloom.streaming.samples import LiveWideTable


@pytest.fixture
def run(spark, tmp_path, capsys):
    (tmp_path / "landing").mkdir()
    write_table(tmp_path / "landing", "samples", make_tick_samples(), schema.SAMPLES)
    write_table(tmp_path, "job_data", [job()], schema.JOBS)
    write_table(
        tmp_path,
        "late",
        [sample("nfs", 7) | {"arrived_at": at(99)}],
        schema.LATE_SAMPLES,
    )

    def run_command(command: str) -> str:
        command = command.replace(
            "SOURCES", "--samples @/landing --jobs @/job_data.parquet"
        )
        main([arg.replace("@", str(tmp_path)) for arg in command.split()], spark)
        return capsys.readouterr().out

    return run_command


def test_incremental_commands_update_tables(spark, run, tmp_path):
    write_table(
        tmp_path,
        "feed",
        [job("k") | {"change_id": 1, "changed_at": at(0), "op": "upsert"}],
        schema.JOB_CHANGES,
    )
    run("merge-late --start-from @/landing --late @/late.parquet --table @/samples")
    run(
        "apply-changes --start-from @/job_data.parquet --changes @/feed.parquet --table @/jobs"
    )
    run("follow wide --input @/samples --jobs @/job_data.parquet --table @/wide")
    jobs = JobStore(spark, f"{tmp_path}/jobs").read()
    assert jobs.count() == 2
    assert LiveWideTable(spark, f"{tmp_path}/wide", jobs).read().count() == 2


def test_list_prints_every_query_with_description(run):
    lines = run("list").splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)
