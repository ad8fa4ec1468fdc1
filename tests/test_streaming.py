"""Test live tables with late-arriving data and worst-case interruptions."""

from __future__ import annotations

import pytest

from tests.awkward_data import write_table
from tests.compare import row_multiset
from tests.rows import at, job, sample, sources, table, make_tick_samples
from tests.work import measured
from tickloom import schema
from tickloom.streaming.feeds import replay
from tickloom.streaming.hosts import LiveHostSessions
from tickloom.streaming.jobs import LiveIdleAlerts, LiveJobHistory
from tickloom.streaming.samples import LiveEnrichedSamples, LiveSamples, LiveWideTable


def iter_batch_snapshots(live_table, batches, *columns):
    for batch_id, rows in enumerate(batches):
        live_table.merge(table(live_table.spark, rows, schema.SAMPLES), batch_id)
        yield sorted(row_multiset(live_table.read(), *columns).elements())


def cpu(value, *minutes, **overrides):
    return [
        sample("cpuuser", value, time=at(minute), **overrides) for minute in minutes
    ]


def test_wide_row_is_emitted_when_complete_and_updated_by_late_gpu_sample(
    spark, tmp_path
):
    live_table = LiveWideTable(spark, str(tmp_path), table(spark, [job()], schema.JOBS))
    rows = make_tick_samples("gpu_usage")
    batches = [
        rows[:4],
        rows[3:],
        [sample("gpu_usage", 3)],
        [],
        [*rows, sample("nfs", 7)],
    ]
    snapshots = iter_batch_snapshots(live_table, batches, "value_gpu", "nfs")
    assert list(snapshots) == [[], [(None, 6)], [(3, 6)], [(3, 6)], [(3, 6), (3, 7)]]


def test_late_sample_merges_two_sessions(spark, tmp_path):
    batches = [
        cpu(1, 0, 10) + cpu(1, 60, jid="k"),
        cpu(1, 10, jid="l") + cpu(1, 0),
        cpu(1, 35, jid=None),
    ]
    assert list(
        iter_batch_snapshots(
            LiveHostSessions(spark, str(tmp_path)), batches, "* EXCEPT (host)"
        )
    ) == [
        [(at(0), at(10), 2, 1), (at(60), at(60), 1, 1)],
        [(at(0), at(10), 2, 2), (at(60), at(60), 1, 1)],
        [(at(0), at(60), 4, 3)],
    ]


def test_late_samples_raise_merge_split_and_retract_alerts(spark, tmp_path):
    batches = [
        cpu(1, 0, 20, *range(70, 400, 10)),
        cpu(1, 45),
        cpu(90, 200),
        cpu(90, 390.5),
        cpu(90, 20, 230),
    ]
    assert list(
        iter_batch_snapshots(
            LiveIdleAlerts(spark, str(tmp_path)), batches, "* EXCEPT (jid, host)"
        )
    ) == [
        [(at(70), at(390), 33)],
        [(at(0), at(390), 36)],
        [(at(0), at(190), 16), (at(210), at(390), 19)],
        [(at(0), at(190), 16), (at(210), at(390), 19)],
        [(at(45), at(190), 14), (at(240), at(390), 16)],
    ]


def test_high_cpu_sample_separates_alerts_despite_large_max_gap(spark, tmp_path):
    live_table = LiveIdleAlerts(spark, str(tmp_path), max_gap_seconds=3 * 3600)
    batches = [cpu(1, 0, 150, 290, 430, 570, 720) + cpu(90, 330), cpu(1, -10, 730)]
    *_, alerts = iter_batch_snapshots(live_table, batches, "idle_from", "idle_to")
    assert alerts == [(at(-10), at(290)), (at(430), at(730))]


def test_late_job_record_scans_small_fraction_of_month_partition(spark, tmp_path):
    live_table = LiveEnrichedSamples(spark, str(tmp_path))
    tick_df, job_df = sources(spark, make_tick_samples(), [job("j4321")])
    samples = (
        spark.range(10_000)
        .crossJoin(tick_df.drop("jid"))
        .selectExpr("*", "'j' || id AS jid")
    )
    live_table.merge(
        live_table.interleave(samples.select(schema.SAMPLES.names), job_df.limit(0)), 0
    )
    with measured(spark) as metrics:
        live_table.merge(live_table.interleave(tick_df.limit(0), job_df), 1)
    assert row_multiset(live_table.read(), "jid") == {("j4321",): 6}
    assert metrics.read < 60_000 / 10


def test_rows_read_per_change_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tickloom.sources.ledger.COMPACTED_AT_ONCE", 4)
    live_table = LiveJobHistory(spark, str(tmp_path))
    rows_read = []
    template_df = table(
        spark, [job() | {"op": "upsert", "changed_at": at(0)}], schema.JOB_CHANGES
    )

    def make_changes(ids_df, jid_expr):
        keys_df = ids_df.selectExpr("id AS change_id", f"{jid_expr} AS jid")
        return keys_df.crossJoin(template_df.drop("change_id", "jid"))

    for step in range(3):
        start_id = 100_000 + 20_000 * step
        live_table.merge(
            make_changes(spark.range(start_id, start_id + 20_000), "'j' || id"),
            2 * step,
        )
        with measured(spark) as metrics:
            live_table.merge(
                make_changes(spark.range(step, step + 1), "'j100500'"), 2 * step + 1
            )
        rows_read.append(metrics.read)
    assert max(rows_read) < 20_000 / 4 and rows_read[-1] < 1.05 * rows_read[0]
    assert row_multiset(live_table.read().filter("jid = 'j100500'"), "is_current") == {
        (True,): 1,
        (False,): 3,
    }


def test_replay_splits_table_into_micro_batches(spark, small_dir, tmp_path):
    live_table = LiveSamples(spark, str(tmp_path))
    live_table.catch_up(
        replay(spark, f"{small_dir}/host_data_late.parquet", schema.SAMPLES, batches=4)
    )
    assert len(list(tmp_path.glob("samples/batch=*"))) == 4
