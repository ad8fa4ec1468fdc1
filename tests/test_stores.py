"""Test stored tables with duplicate, out-of-order and interrupted updates."""

from __future__ import annotations

import math
import uuid
from datetime import datetime
from types import SimpleNamespace

import pytest

from tests.compare import row_multiset
from tests.rows import (
    NOON,
    at,
    get_data_file_mtimes,
    job,
    sample,
    sources,
    table,
    make_tick_samples,
)
from tickloom import Month, SchemaError, schema
from tickloom.operators.enrich import enrich_samples
from tickloom.plans import sample_store
from tickloom.plans.job_store import JobStore
from tickloom.quality import validation
from tickloom.sources import files, scratch
from tickloom.sources.ledger import VersionedTable
from tickloom.sources.metric_sets import read_metric_sets, write_metric_sets
from tickloom.sources.scope import MAX_RANGES, ScanFilter, build_scan_filter

OCTOBER = datetime(2022, 10, 5)


def change(change_id, minute, op, **fields):
    return job(**fields) | {"change_id": change_id, "changed_at": at(minute), "op": op}


def test_late_sample_merge_is_idempotent_and_only_writes_affected_partitions(
    spark, tmp_path
):
    tmp_path /= "samples"
    existing_rows = [
        sample("nfs", math.nan),
        sample("nfs", 1, time=OCTOBER),
        sample(None, None, time=None),
    ]
    late_rows = [
        row | {"arrived_at": at(n)}
        for n, row in enumerate([*existing_rows, sample("nfs", 2), sample("nfs", 2)])
    ]
    sample_store.create_sample_store(
        table(spark, existing_rows * 2, schema.SAMPLES), str(tmp_path)
    )
    initial_mtimes = get_data_file_mtimes(tmp_path)

    for _ in range(2):
        sample_store.merge_late_samples(
            table(spark, late_rows, schema.LATE_SAMPLES), str(tmp_path)
        )
        merged_df = sample_store.read_sample_store(spark, str(tmp_path))
        assert row_multiset(merged_df, "first_arrived_at") == {(None,): 3, (at(3),): 1}
    changed_files = initial_mtimes.items() ^ get_data_file_mtimes(tmp_path).items()
    assert [name.rpartition("/")[0] for name, _ in changed_files] == [
        "year=2022/month=9"
    ]


def test_merge_treats_negative_zero_as_duplicate_of_zero(spark, tmp_path):
    path = f"{tmp_path}/samples"
    resent_row = sample("nfs", -0.0) | {"arrived_at": OCTOBER}
    sample_store.create_sample_store(
        table(spark, [sample("nfs", 0.0)], schema.SAMPLES), path
    )
    sample_store.merge_late_samples(
        table(spark, [resent_row], schema.LATE_SAMPLES), path
    )
    assert sample_store.read_sample_store(spark, path).count() == 1


def test_job_store_handles_duplicate_and_out_of_order_changes(spark, tmp_path):
    store = JobStore(spark, str(tmp_path))
    store.create(
        table(
            spark,
            [job("a"), job("a", ncores=1), job("b"), job("c"), job(None)],
            schema.JOBS,
        )
    )
    newer = [
        change(3, 9, "upsert", jid="a", submit_time=OCTOBER),
        change(4, 9, "delete", jid="b"),
    ]
    older = [
        change(1, 9, "delete", jid="a"),
        change(8, 2, "upsert", jid="b"),
        change(2, 1, "upsert", jid="d"),
    ]
    for changes in (newer, older, newer + older):
        store.apply(table(spark, changes, schema.JOB_CHANGES))
    assert row_multiset(store.read(), "jid", "change_id") == dict.fromkeys(
        [("a", 3), ("c", None), ("d", 2), (None, None)], 1
    )


@pytest.fixture
def ledger(spark, tmp_path):
    ledger = VersionedTable(spark, str(tmp_path), schema.SAMPLES, "time", key=["event"])
    rows = [
        sample("a", 1),
        sample("a", 1),
        sample("b", 2, time=OCTOBER),
        sample(None, 3, time=None),
    ]
    ledger.commit(0, table(spark, rows, schema.SAMPLES))
    return ledger


def test_deletes_apply_only_to_earlier_batches(spark, ledger):
    replacements_df = table(
        spark, [sample("a", 4), sample(None, 5, time=None)], schema.SAMPLES
    )
    ledger.commit(1, replacements_df, retired=replacements_df)
    assert row_multiset(ledger.read(), "value") == {(2,): 1, (4,): 1, (5,): 1}
    assert row_multiset(ledger.read(before=1), "value") == {(1,): 2, (2,): 1, (3,): 1}
    assert row_multiset(ledger.added_by(1), "value") == {(4,): 1, (5,): 1}


def test_uncommitted_batch_is_invisible_and_committed_batch_is_immutable(
    spark, ledger, tmp_path
):
    def commit_batch(value):
        ledger.commit(
            1,
            table(
                spark,
                [sample("c", value, time=datetime(2020, value, 1))],
                schema.SAMPLES,
            ),
        )

    commit_batch(7)
    (tmp_path / "batch=1/_SUCCESS").unlink()
    assert ledger.read().filter("event = 'c'").isEmpty()
    commit_batch(8)
    commit_batch(9)
    assert row_multiset(ledger.read().filter("event = 'c'"), "value") == {(8,): 1}


@pytest.mark.parametrize("batch", [0, 3])
def test_commit_rejects_out_of_sequence_batch_id(ledger, batch):
    ledger.commit(1, ledger.read())
    with pytest.raises(ValueError, match="expects batch 2"):
        ledger.commit(batch, ledger.read())


def test_lookup_prunes_month_partitions(spark, ledger):
    assert ledger.near(
        table(spark, [sample("x", 0, time=at(60))], schema.SAMPLES), before=1
    ).isEmpty()
    october_df = ledger.read(scope=ScanFilter(months=[Month(2022, 10)]))
    assert row_multiset(october_df, "value") == {(2,): 1}
    assert all("month=10" in path for path in october_df.inputFiles())


def test_scan_filter_covers_all_hours_and_keys_within_max_ranges(spark):
    rows = [sample("e", 0, time=at(60 * n * n), jid=f"j{n * 7}") for n in range(300)]
    scan_filter = build_scan_filter(
        table(spark, [*rows, sample("e", 0, time=None, jid=None)], schema.SAMPLES),
        "time",
        "jid",
    )
    assert (
        len(scan_filter.hours) == len(scan_filter.keys) == MAX_RANGES
        and None in scan_filter.months
    )
    assert all(
        any(low <= row["jid"] <= high for low, high in scan_filter.keys) for row in rows
    )
    first_hour = scan_filter.hours[0][0]
    assert all(
        any(low <= first_hour + n * n <= high for low, high in scan_filter.hours)
        for n in range(300)
    )


def test_compaction_preserves_results_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tickloom.sources.ledger.COMPACTED_AT_ONCE", 2)

    def open_table():
        return VersionedTable(
            spark, str(tmp_path), schema.SAMPLES, "time", key=["event"], sorted_by="jid"
        )

    expected = {}
    for batch_id, (upserted, deleted) in enumerate(zip("abcaddeab", "-----c-e-")):
        batch_dfs = [
            table(spark, [sample(e, batch_id) for e in events], schema.SAMPLES)
            for events in (upserted, upserted + deleted)
        ]
        open_table().commit(batch_id, *batch_dfs)
        if batch_id == 4:
            # Simulate a crash during compaction.
            for uncommitted in ("4", "0-3"):
                (tmp_path / f"batch={uncommitted}/_SUCCESS").unlink()
            assert (
                dict(row_multiset(open_table().read(), "event", "value").keys())
                == expected
            )
            open_table().commit(batch_id, *batch_dfs)
        expected[upserted] = batch_id
        expected.pop(deleted, None)
        assert row_multiset(open_table().read(), "event", "value") == dict.fromkeys(
            expected.items(), 1
        )
    assert {path.split("/")[-4] for path in open_table().read().inputFiles()} == {
        "batch=0-7",
        "batch=8",
    }
    assert spark.read.parquet(f"{tmp_path}/batch=0-7").count() == 3


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    label = f"counting-{uuid.uuid4().hex}"
    checkpointer = scratch.IterationCheckpointer(label)
    state_df = spark.range(3)
    for _ in range(3):
        state_df = checkpointer.store(state_df.selectExpr("id + 1 AS id"))
    assert sorted(row_multiset(state_df)) == [(3,), (4,), (5,)]
    assert (
        len(
            files.find(
                spark, f"{scratch.get_checkpoint_dir(spark)}/tickloom", f"{label}-*"
            )
        )
        == 1
    )


def test_metric_partitions_support_arbitrary_names_and_are_overwritten_on_rerun(
    spark, tmp_path
):
    def write_events(events):
        rows = [sample(event, n) for n, event in enumerate(events)]
        write_metric_sets(enrich_samples(*sources(spark, rows, [job()])), str(tmp_path))

    events = [
        "block",
        "Block",
        "nfs ",
        "",
        "../a/b",
        "007",
        "x'; DROP TABLE t; --",
        "é" * 400,
    ]
    write_events(["outdated"])
    write_events([*events, None])
    assert len({path.name.lower() for path in tmp_path.glob("metric=*")}) == len(events)
    for value, event in enumerate(events):
        assert row_multiset(
            read_metric_sets(spark, str(tmp_path), event), "event", "value"
        ) == {(event, value): 1}
    partition_df = spark.read.parquet(str(next(tmp_path.glob("metric=Block*"))))
    assert tuple(partition_df.columns) == schema.ENRICHED_COLUMNS


def test_quarantine_separates_valid_and_invalid_samples(spark, tmp_path):
    tmp_path /= "checked"
    samples, jobs = sources(
        spark,
        [*make_tick_samples() * 2, sample("cpuuser", 101, host="n9", time=at(61))],
        [job()],
    )
    invalid_df = validation.quarantine(
        validation.check_samples(samples, jobs), str(tmp_path)
    )
    assert row_multiset(invalid_df, "problems") == {
        ("bad_value,off_host,outside_run",): 1
    }
    assert row_multiset(spark.read.parquet(f"{tmp_path}/verdict=passed"), "time") == {
        (NOON,): 6
    }
    with pytest.raises(SchemaError, match="value is string, not double"):
        validation.check_samples(samples.withColumn("value", samples.unit), jobs)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        scratch.get_checkpoint_dir(spark) in path
        for path in scratch.materialize(spark.range(3), "x").inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(sparkContext=mock_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.generate_checkpoint_path(mock_spark, "x")
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert scratch.generate_checkpoint_path(mock_spark, "x").startswith(
        "hdfs:///shared/tickloom/x-"
    )
