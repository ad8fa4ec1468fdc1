"""Batch job entry points that read a data directory and write to new scratch directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom import schema
from tickloom.functions.clock import Month
from tickloom.functions.expressions import list_length
from tickloom.operators.display import stringify_arrays
from tickloom.operators.enrich import enrich_samples
from tickloom.operators.grouping import aggregate
from tickloom.operators.months import distinct_months
from tickloom.operators.queries import DEFAULT_MONTH
from tickloom.operators.repeats import deduplicate_with_counts
from tickloom.plans import sample_store, wide_table
from tickloom.plans.export_account import export_with_report
from tickloom.plans.job_store import JobStore
from tickloom.schema import Metric
from tickloom.sources import csv_files
from tickloom.sources.metric_sets import read_metric_sets, write_metric_sets
from tickloom.sources.scratch import materialize, generate_checkpoint_path
from tickloom.sources.tables import (
    MONTH_COLUMNS,
    Telemetry,
    create_local_dataframe,
    materialize_by_month,
)

GPU_VIEW = (
    Metric("cpuuser", {"username": "username", "value": "value_cpuuser"}),
    Metric.value_as("gpu_usage", "value_gpu"),
    Metric.value_as("memused", "value_memused", required=False),
    Metric.value_as("nfs", "nfs", required=False),
)


def restructure_one_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the compact wide table, with conflicts resolved to one row per key."""
    data = Telemetry(spark, data_dir)
    compact_df = wide_table.restructure_compact(data.samples, data.jobs)
    return materialize_by_month(
        compact_df, generate_checkpoint_path(spark, "compact"), "time"
    )


def align_chosen_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a wide view for GPU jobs. CPU and GPU usage are required, memory and NFS optional."""
    data = Telemetry(spark, data_dir)
    return wide_table.restructure_metrics(data.samples, data.jobs, GPU_VIEW)


def align_metrics_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ticks in wide format, including those with missing metrics."""
    return wide_table.restructure_outer(Telemetry(spark, data_dir).samples)


def export_wide_csv(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Write one month's wide table to CSV and read it back, with non-metric columns as strings."""
    data = Telemetry(spark, data_dir)
    output_dir = generate_checkpoint_path(spark, "export")
    csv_files.write_csv(
        wide_table.restructure_month(data.samples, data.jobs, month), output_dir
    )
    fields = dict.fromkeys(schema.WIDE.names, schema.TEXT)
    fields |= dict.fromkeys(schema.VALUE_COLUMNS, schema.NUMBER)
    return csv_files.read_csv(
        spark, output_dir, schema.build_schema(**fields), own=True
    )


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all job records to CSV, including host lists, and read them back with their schema."""
    jobs = Telemetry(spark, data_dir).jobs
    output_dir = generate_checkpoint_path(spark, "export")
    csv_files.write_csv(jobs.selectExpr(*schema.JOBS.names), output_dir)
    return stringify_arrays(
        csv_files.read_csv(spark, output_dir, schema.JOBS, own=True)
    )


def export_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every month and return a report of row counts and export status per month."""
    data = Telemetry(spark, data_dir)
    return export_with_report(
        data.samples, data.jobs, generate_checkpoint_path(spark, "export")
    )


def dedup_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated samples partitioned by month and return them with occurrence counts."""
    deduplicated_df = deduplicate_with_counts(
        Telemetry(spark, data_dir).samples, in_ranges_of=schema.TICK_KEY
    )
    stored_df = materialize_by_month(
        deduplicated_df,
        generate_checkpoint_path(spark, "samples"),
        "time",
        rebalance=False,
    )
    return stored_df.drop(*MONTH_COLUMNS)


def dedup_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated jobs partitioned by month and return them with occurrence counts."""
    deduplicated_df = deduplicate_with_counts(
        Telemetry(spark, data_dir).jobs
    ).selectExpr(
        "* EXCEPT (n_copies)", f"{list_length('host_list')} AS n_listed", "n_copies"
    )
    stored_df = materialize_by_month(
        deduplicated_df, generate_checkpoint_path(spark, "jobs"), "submit_time"
    )
    return stringify_arrays(stored_df.drop(*MONTH_COLUMNS))


def split_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched samples as one dataset per metric and return statistics for each."""
    data = Telemetry(spark, data_dir)
    path = generate_checkpoint_path(spark, "metrics")
    write_metric_sets(enrich_samples(data.samples, data.jobs), path)
    return aggregate(
        read_metric_sets(spark, path),
        ["event"],
        "count(*) AS n_rows",
        "count(DISTINCT jid) AS n_jobs",
        "count_if(value IS NULL) AS n_null_values",
        "min(time) AS first_time",
        "max(time) AS last_time",
    )


def merge_late_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the sample table, merge in late-arriving samples and return the result."""
    data = Telemetry(spark, data_dir)
    path = generate_checkpoint_path(spark, "samples")
    sample_store.create_sample_store(data.samples, path)
    sample_store.merge_late_samples(data.late_samples, path)
    return sample_store.read_sample_store(spark, path).drop(*MONTH_COLUMNS)


def upsert_job_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the job table, apply the change feed and return the current records."""
    data = Telemetry(spark, data_dir)
    store = JobStore(spark, generate_checkpoint_path(spark, "jobs"))
    store.create(data.jobs)
    store.apply(data.job_changes)
    return stringify_arrays(store.read())


def downsample_host_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return hourly, daily and monthly rollups of each host's metrics."""
    return sample_store.downsample(
        Telemetry(spark, data_dir).samples, generate_checkpoint_path(spark, "summaries")
    )
