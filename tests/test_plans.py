"""Tests for the physical plans and task workloads that drive performance on large, skewed tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import expr, lit

from tests.compare import assert_same_table, row_multiset, get_physical_plan, run_sql
from tests.rows import job, settings, table
from tests.work import force_evaluation, measured
from tickloom import Month, restructure, restructure_month, schema
from tickloom.cli import discover_queries
from tickloom.definitions import definition
from tickloom.operators import resample
from tickloom.operators.enrich import enrich_samples
from tickloom.operators.months import distinct_months
from tickloom.operators.readings import readings
from tickloom.operators.series import with_trailing_moments
from tickloom.quality.collectors import telemetry_coverage
from tickloom.quality.validation import check_samples
from tickloom.sources.tables import (
    Telemetry,
    read_table,
    with_month_columns,
    write_by_month,
)

SEPTEMBER = Month(2022, 9)
N_BURSTY_SAMPLES = 6000 * 6


@pytest.fixture(scope="module")
def bursty_dir(spark, tmp_path_factory):
    """Write skewed sample and job tables and return their directory.

    A third of the samples fall within one minute of one job; another third share one timestamp
    and have a null job ID. A third of the jobs form a failed job array with a single submit time
    and host.
    """
    data_dir = tmp_path_factory.mktemp("bursty")
    noon = "TIMESTAMP_NTZ '2022-09-10 12:00:00'"
    second = "INTERVAL 1 SECOND"
    burst_offset_expr = "(id + hash(id, event) % 2) / 100 - 30"
    spark.range(N_BURSTY_SAMPLES // 6, numPartitions=2).selectExpr(
        "id", f"explode(array{schema.EXPORT_EVENTS}) AS event"
    ).selectExpr(
        f"{noon} + {second} * array({burst_offset_expr}, 0, id * 60)[id % 3] AS time",
        "IF(id % 3 < 2, 'n0', 'n' || id DIV 30) AS host",
        "array('j1', NULL, 'j' || id DIV 30)[id % 3] AS jid",
        "event",
        "'u' AS unit",
        "double(IF(id % 3 = 1, id, IF(id % 999 = 0, 1e4, id DIV 25 % 7))) AS value",
    ).write.parquet(
        f"{data_dir}/host_data.parquet"
    )
    spark.range(6000, numPartitions=2).crossJoin(
        table(spark, [job()], schema.JOBS)
    ).withColumns(
        {
            "jid": expr("'j' || id"),
            "jobname": expr("IF(id % 3 = 0 OR id = 2, 'array', 'name' || id DIV 9)"),
            "submit_time": expr(
                f"{noon} + {second} * IF(id % 3 = 0, 0, id * 300 - 2000)"
            ),
            "start_time": expr(
                f"{noon} + {second} * IF(id % 3 = 0, id / 9, id * 300 - 2000)"
            ),
            "end_time": expr(
                f"{noon} + {second} * IF(id % 3 = 0, id / 9 + 1, id * 300 - 1500)"
            ),
            "exitcode": lit("FAILED"),
            "host_list": expr("array(IF(id % 3 = 0, 'n0', 'n' || id % 200))"),
        }
    ).drop(
        "id"
    ).write.parquet(
        f"{data_dir}/job_data.parquet"
    )
    return str(data_dir)


def test_usage_summary_scans_samples_once(spark, medium_dir):
    with measured(spark) as metrics:
        force_evaluation(discover_queries()["job_usage_summary"](spark, medium_dir))
    assert metrics.read < 1.3 * Telemetry(spark, medium_dir).samples.count()


@pytest.mark.parametrize("check", [telemetry_coverage, check_samples])
def test_host_lists_are_not_broadcast_regardless_of_compressed_size(
    spark, small_dir, check
):
    data = Telemetry(spark, small_dir)
    joins = re.findall(
        r"(\w+Join) \[jid#\d+, _salt", get_physical_plan(check(data.samples, data.jobs))
    )
    assert joins[-1] == "SortMergeJoin"


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ["conflicting_samples", "failure_incidents"])
def test_shuffled_row_count_does_not_grow_with_partition_count(spark, bursty_dir, name):
    def count_shuffled_rows(n_partitions):
        with settings(spark, {"spark.sql.shuffle.partitions": n_partitions}), measured(
            spark
        ) as metrics:
            force_evaluation(discover_queries()[name](spark, bursty_dir))
        return metrics.shuffled

    assert count_shuffled_rows("400") < 1.02 * count_shuffled_rows("8")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("package", "name"),
    [
        ("operators", "align_metrics_nearest"),
        ("operators", "resample_job_metrics"),
        ("reports", "rolling_metric_spikes"),
        ("reports", "retry_chains"),
        ("quality", "stuck_sensor_runs"),
        ("quality", "validate_samples"),
        ("quality", "attribute_unlabelled_samples"),
    ],
)
def test_task_skew_is_at_most_2x_on_bursty_data(spark, bursty_dir, package, name):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf), measured(spark) as metrics:
        result = discover_queries()[name](spark, bursty_dir).toArrow()
    assert_same_table(result, run_sql(definition(package, name), bursty_dir))
    large_stages = [
        row_counts for row_counts in metrics.received.values() if sum(row_counts) > 3000
    ]
    assert (
        result.num_rows
        and large_stages
        and all(
            max(row_counts) <= 2 * sum(row_counts) / 8 for row_counts in large_stages
        )
    )


def test_no_rows_are_pruned_when_partitioned_by_another_time_column(
    spark, medium_dir, tmp_path
):
    data = Telemetry(spark, medium_dir)
    write_by_month(data.jobs, f"{tmp_path}/marked", "end_time")
    with_month_columns(data.jobs, "end_time").write.partitionBy(
        "year", "month"
    ).parquet(f"{tmp_path}/foreign")
    expected = restructure_month(data.samples, data.jobs, SEPTEMBER).count()
    for name in ("marked", "foreign"):
        jobs_df = read_table(spark, f"{tmp_path}/{name}", schema.JOBS)
        assert restructure_month(data.samples, jobs_df, SEPTEMBER).count() == expected
        assert row_multiset(distinct_months(jobs_df, "submit_time")) == row_multiset(
            distinct_months(data.jobs, "submit_time")
        )


def test_month_and_event_filters_are_pushed_down_to_scan(spark, small_dir, tmp_path):
    data = Telemetry(spark, small_dir)
    path = f"{tmp_path}/samples"
    write_by_month(data.samples, path, "time")
    partitioned_df = read_table(spark, path, schema.SAMPLES)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(
            restructure_month(partitioned_df, data.jobs, SEPTEMBER)
        )
    assert re.search(r"PartitionFilters: \[[^\]]*make_date\(year", plan)
    assert all(
        predicate in plan
        for predicate in ("GreaterThanOrEqual(time", "LessThan(time", "In(event")
    )
    assert "ReadSchema: struct<>" in get_physical_plan(
        distinct_months(partitioned_df, "time")
    )

    expected_df = restructure_month(data.samples, data.jobs, SEPTEMBER)
    result_df = restructure_month(partitioned_df, data.jobs, SEPTEMBER)
    assert row_multiset(result_df, "time_block") == row_multiset(
        expected_df, "time_block"
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("jid", "transform"),
    [
        pytest.param("j", restructure, id="wide"),
        pytest.param("j", enrich_samples, id="enriched"),
        pytest.param("j", check_samples, id="checked"),
        pytest.param(None, check_samples, id="checked-without-id"),
        pytest.param(
            "j", lambda samples, _: resample.resample(samples, 60), id="resampled"
        ),
        pytest.param(
            "j", lambda samples, _: resample.align_nearest(samples), id="nearest"
        ),
        pytest.param(
            "j",
            lambda samples, _: with_trailing_moments(
                readings(samples), schema.SERIES_KEY, 7200
            ),
            id="moments",
        ),
    ],
)
def test_single_hot_key_is_distributed_across_tasks(spark, tmp_path, jid, transform):
    spark.range(6000).selectExpr(
        "TIMESTAMP_NTZ '2022-09-11 00:00:00' + id * INTERVAL 1 MINUTE AS time",
        "'n1' AS host",
        f"explode(array{schema.EXPORT_EVENTS}) AS event",
        "'u' AS unit",
        "1D AS value",
    ).withColumn("jid", lit(jid).cast("string")).write.parquet(f"{tmp_path}/samples")

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = transform(
            spark.read.parquet(f"{tmp_path}/samples"),
            table(spark, [job()], schema.JOBS),
        )
        rows_per_task = row_multiset(result_df, "spark_partition_id()", "hash(*) * 0")
    assert max(rows_per_task.values()) < 0.25 * rows_per_task.total()
