"""Individual steps of the restructuring pipeline, runnable on a data directory for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import Month
from tickloom.functions.expressions import list_length
from tickloom.operators import align, enrich, jobs, months, resample
from tickloom.operators.display import stringify_arrays
from tickloom.operators.grouping import aggregate
from tickloom.schema import EXPORT_EVENTS, EXPORT_METRICS, TICK_KEY, Metric
from tickloom.sources.tables import MONTH_COLUMNS, Telemetry, with_month_columns

DEFAULT_MONTH = Month(2022, 9)


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Telemetry(spark, data_dir)
    return enrich.enrich_samples(data.samples, data.jobs)


def _build_wide_table_up_to(
    spark: SparkSession, data_dir: str, event: str
) -> DataFrame:
    data = Telemetry(spark, data_dir)
    metrics = EXPORT_METRICS[: EXPORT_EVENTS.index(event) + 1]
    wide = align.pivot_samples(
        data.samples, jobs.claims_in_submit_month(data.jobs), metrics
    )
    return stringify_arrays(wide.drop(*TICK_KEY))


def scan_host_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all samples as stored, validating the required columns."""
    return Telemetry(spark, data_dir).samples


def scan_job_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all job records as stored, validating the required columns."""
    return stringify_arrays(Telemetry(spark, data_dir).jobs)


def filter_samples_by_month(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return the samples recorded in the given month."""
    return months.filter_by_months(Telemetry(spark, data_dir).samples, "time", [month])


def filter_jobs_by_submit_month(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return the job records submitted in the given month."""
    return stringify_arrays(
        months.filter_by_months(Telemetry(spark, data_dir).jobs, "submit_time", [month])
    )


def extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples per month of the year, across all years."""
    samples = with_month_columns(Telemetry(spark, data_dir).samples, "time")
    return aggregate(samples, ["month"], "count(*) AS n_samples")


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples per year."""
    samples = with_month_columns(Telemetry(spark, data_dir).samples, "time")
    return aggregate(samples, ["year"], "count(*) AS n_samples")


def array_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested and listed host counts of each job record."""
    records = Telemetry(spark, data_dir).jobs
    return records.selectExpr(
        "jid", "nhosts", f"{list_length('host_list')} AS n_listed"
    )


def sort_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months with samples, sorted by year and month."""
    samples = Telemetry(spark, data_dir).samples
    return months.distinct_months(samples, "time").orderBy(*MONTH_COLUMNS)


def list_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months the export processes: those with samples, numbered in calendar order."""
    return months.numbered_months(Telemetry(spark, data_dir).samples)


def month_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's distinct samples and job records, and flag whether it can be exported."""
    data = Telemetry(spark, data_dir)
    return months.month_row_counts(data.samples, data.jobs)


def single_node_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct single-node job records with their host and submit month."""
    records = jobs.single_node_jobs(Telemetry(spark, data_dir).jobs)
    flattened = records.selectExpr(
        "* EXCEPT (host_list)", "host_list[0] AS listed_host"
    )
    return with_month_columns(flattened, "submit_time")


def enrich_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sample of a single-node job, with 6 sample columns and 13 job columns."""
    return stringify_arrays(_enriched(spark, data_dir))


def distinct_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each month's events after the job join, with their roles in the export."""
    data = Telemetry(spark, data_dir)
    return enrich.count_rows_by_metric(data.samples, data.jobs)


def suffix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched ``block`` samples with their 19 columns named as in the wide table."""
    block = align.select_metric(_enriched(spark, data_dir), Metric.whole("block"))
    return stringify_arrays(block.drop(*TICK_KEY))


def append_metric_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot memory usage with and without disk cache into columns, for each tick that has both."""
    data = Telemetry(spark, data_dir)
    events = ("memused", "memused_minus_diskcache")
    metrics = [Metric.value_as(event, f"value_{event}") for event in events]
    return align.pivot_samples(
        data.samples, jobs.claims_in_submit_month(data.jobs), metrics
    )


def join_block_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the first 38 wide-table columns, for ticks with both ``block`` and ``cpuuser``."""
    return _build_wide_table_up_to(spark, data_dir, "cpuuser")


def left_join_gpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the first 39 wide-table columns, adding ``gpu_usage`` where available."""
    return _build_wide_table_up_to(spark, data_dir, "gpu_usage")


def join_memused(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the first 40 wide-table columns, also requiring ``memused``."""
    return _build_wide_table_up_to(spark, data_dir, "memused")


def join_memused_minus_diskcache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the first 41 wide-table columns, also requiring ``memused_minus_diskcache``."""
    return _build_wide_table_up_to(spark, data_dir, "memused_minus_diskcache")


def join_nfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 42 wide-table columns, including ``nfs``, without writing any output."""
    return _build_wide_table_up_to(spark, data_dir, "nfs")


def align_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each tick's export metrics into columns, then join the job fields."""
    return _build_wide_table_up_to(spark, data_dir, EXPORT_EVENTS[-1])


def align_metrics_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ``block`` reading to the other metrics' nearest readings within a minute."""
    return resample.align_nearest(Telemetry(spark, data_dir).samples)


def resample_job_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series to a ten-minute grid, interpolating across gaps of up to an hour."""
    return resample.resample(Telemetry(spark, data_dir).samples)


def restructure_multi_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ten-minute series of the six metrics for multi-node jobs, which the export excludes."""
    data = Telemetry(spark, data_dir)
    return resample.multi_node_series(data.samples, data.jobs)
