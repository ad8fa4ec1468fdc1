"""Test micro-batch scan counts and edge-case handling in live tables. All data is synthetic."""

from __future__ import annotations

import pytest

from tests.compare import row_multiset
from tests.rows import at, job, sample, sources, table, make_tick_samples
from tests.work import measured
from tickloom import schema
from tickloom.streaming.samples import LiveEnrichedSamples, LiveWideTable

pytestmark = pytest.mark.usefixtures("as_if_large")


def with_read_counter(df):
    """Return a copy of ``df`` that is fully scanned, like a micro-batch, and a rows-read counter."""
    spark = df.sparkSession
    rows_read = spark.sparkContext.accumulator(0)
    counting_rdd = df.coalesce(1).rdd.map(lambda row: rows_read.add(1) or row)
    return spark.createDataFrame(counting_rdd, df.schema), rows_read


def test_wide_table_scans_batch_once(spark, tmp_path):
    live_table = LiveWideTable(
        spark, str(tmp_path), table(spark, [job(), job(None)], schema.JOBS)
    )
    null_key_rows = [
        *make_tick_samples(jid=None),
        *make_tick_samples(host=None),
        *make_tick_samples(time=None),
        sample(None, 1.0),
    ]
    rows = 2 * [*make_tick_samples(), sample("nfs", None), *null_key_rows]
    batch_df, rows_read = with_read_counter(table(spark, rows, schema.SAMPLES))
    live_table.merge(batch_df, 0)
    live_table.merge(table(spark, [], schema.SAMPLES), 1)
    assert row_multiset(live_table.read(), "jid_block", "nfs") == {
        ("j", 6): 1,
        ("j", None): 1,
    }
    assert rows_read.value == len(rows)


def test_wide_table_does_not_rescan_unmatched_samples(spark, tmp_path):
    jobs = table(spark, [job(), job("spread", host_list=["n1", "n2"])], schema.JOBS)
    live_table = LiveWideTable(spark, f"{tmp_path}/live", jobs)
    unmatched_rows = [
        row
        for jid in ("spread", "unknown")
        for minute in range(500)
        for row in make_tick_samples(jid=jid, time=at(minute))
    ]
    table(spark, make_tick_samples() + unmatched_rows, schema.SAMPLES).write.parquet(
        f"{tmp_path}/batch"
    )
    with measured(spark) as metrics:
        live_table.merge(spark.read.parquet(f"{tmp_path}/batch"), 0)
    assert row_multiset(live_table.read(), "jid_block") == {("j",): 1}
    assert metrics.read < 1.1 * len(unmatched_rows)


def test_enrichment_scans_batch_twice_and_joins_edge_case_rows_once(spark, tmp_path):
    live_table = LiveEnrichedSamples(spark, str(tmp_path))
    edge_case_rows = [
        sample(None, None, host=None),
        sample("nfs", float("nan")),
        sample("nfs", 1.0, jid="k"),
    ]
    null_key_rows = [sample("nfs", 1.0, jid=None), sample("nfs", 1.0, time=None)]
    ineligible_jobs = [
        job(None),
        job(submit_time=None),
        job(host_list=None),
        job(host_list=["n1", "n2"]),
    ]
    batches = [
        (2 * edge_case_rows + null_key_rows, [job(), job(), *ineligible_jobs]),
        (
            [*edge_case_rows, sample("block", 2.0)],
            [job(), job("k", host_list=[None]), job("k")],
        ),
    ]
    scan_counts = []
    for batch_id, (samples, jobs) in enumerate(batches):
        batch_df, rows_read = with_read_counter(
            live_table.interleave(*sources(spark, samples, jobs))
        )
        live_table.merge(batch_df, batch_id)
        scan_counts.append(rows_read.value / len(samples + jobs))
    assert row_multiset(live_table.read(), "jid", "event") == {
        ("j", None): 1,
        ("j", "nfs"): 1,
        ("j", "block"): 1,
        ("k", "nfs"): 2,
    }
    assert scan_counts == [2, 2]
