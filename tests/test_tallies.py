"""Test that per-key row counts can replace a table when only its key distribution matters."""

from __future__ import annotations

import pytest

from tests.compare import row_multiset
from tests.rows import at, job, sample, table, make_tick_samples
from tests.work import measured
from tickloom import schema
from tickloom.operators.display import stringify_arrays
from tickloom.operators.repeats import find_new_rows
from tickloom.operators.sample_layout import estimate_sample_layout
from tickloom.operators.skew import find_hot_keys
from tickloom.operators.tallies import repartition_by_hour_range, count_by_key
from tickloom.plans.wide_table import restructure
from tickloom.streaming.samples import LiveWideTable

pytestmark = pytest.mark.usefixtures("as_if_large")

KEY_COLUMNS = ["time", "jid"]


def reports(spark, minute_expr: str, jid_expr: str):
    time_expr = f"TIMESTAMP_NTZ '2022-09-28 00:00:00' + ({minute_expr}) * INTERVAL 1 MINUTE AS time"
    return spark.range(9000).selectExpr(
        time_expr, f"'j' || ({jid_expr}) AS jid", "'n1' AS host"
    )


def test_range_partitions_are_balanced_despite_timestamp_skew(spark, monkeypatch):
    monkeypatch.setattr("tickloom.operators.tallies.MOST_ROWS_PER_TASK", 1000)
    df = reports(spark, "IF(id % 3 = 0, 4000, id)", "id")
    repartitioned_df = repartition_by_hour_range(
        df, count_by_key(df, KEY_COLUMNS), KEY_COLUMNS
    )
    result_pdf = (
        repartitioned_df.selectExpr("spark_partition_id() AS task", "time")
        .toArrow()
        .to_pandas()
    )
    partition_stats = (
        result_pdf.time.dt.floor("h")
        .groupby(result_pdf.task)
        .agg(["min", "max", "size"])
    )
    assert len(partition_stats) == 10 and partition_stats["size"].max() <= 1000
    assert all(partition_stats["max"].values[:-1] <= partition_stats["min"].values[1:])


def test_skew_detection_from_key_counts_matches_source_rows(spark):
    df = reports(spark, "IF(id % 3 = 1, 0, id)", "IF(id % 3 > 0, 0, id + 1)")
    key_counts = count_by_key(df, schema.TICK_KEY)
    assert find_hot_keys(df, "jid", key_counts) == find_hot_keys(df, "jid") != {}
    assert estimate_sample_layout(df, key_counts) == estimate_sample_layout(df)


def test_duplicates_are_not_all_shuffled_to_one_task(spark):
    df = reports(spark, "IF(id % 2 = 0, 0, id)", "0")
    key_counts = count_by_key(df, KEY_COLUMNS)
    new_df = find_new_rows(
        df, df.limit(0), df.columns, in_ranges_of=KEY_COLUMNS, tally=key_counts
    )
    with measured(spark) as metrics:
        assert new_df.toArrow().num_rows == 4501
    assert max(map(sum, metrics.received.values())) < 5000


def test_deduplicates_rows_with_null_keys_or_hours_missing_from_key_counts(spark):
    edge_case_rows = [
        sample("nfs", 1, time=None),
        sample("nfs", 1, jid=None),
        sample("nfs", 1, time=at(600)),
    ]
    df = table(spark, edge_case_rows * 2, schema.SAMPLES)
    existing_df = table(spark, edge_case_rows[2:], schema.SAMPLES)
    key_counts = count_by_key(df.limit(0), KEY_COLUMNS)
    new_df = find_new_rows(
        df, existing_df, df.columns, in_ranges_of=KEY_COLUMNS, tally=key_counts
    )
    assert row_multiset(new_df, *KEY_COLUMNS) == {(None, "j"): 1, (at(0), None): 1}


def test_live_wide_table_matches_batch_output_for_edge_case_rows(spark, tmp_path):
    null_key_rows = [
        row for name in schema.TICK_KEY for row in make_tick_samples(**{name: None})
    ]
    edge_case_rows = [
        sample("nfs", None),
        sample("block", 1, unit=None),
        sample(None, 1),
    ]
    batches = [
        null_key_rows,
        make_tick_samples("gpu_usage") * 40
        + edge_case_rows
        + make_tick_samples(jid=""),
        [],
        make_tick_samples() + edge_case_rows + null_key_rows,
    ]
    jobs = table(spark, [job(), job(), job(""), job(None)], schema.JOBS)
    live_table = LiveWideTable(spark, str(tmp_path), jobs)
    for batch_id, rows in enumerate(batches):
        live_table.merge(table(spark, rows, schema.SAMPLES), batch_id)
    expected = row_multiset(
        stringify_arrays(
            restructure(table(spark, sum(batches, []), schema.SAMPLES), jobs)
        )
    )
    assert (
        row_multiset(stringify_arrays(live_table.read())) == expected
        and expected.total() == 5
    )
