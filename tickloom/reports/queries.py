"""Entry points that run each report against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.reports import accounting, failures, job_usage, metric_behaviour, overview
from tickloom.sources.scratch import generate_checkpoint_path
from tickloom.sources.tables import Telemetry


def job_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's CPU, GPU, memory and I/O usage with its accounting data."""
    telemetry = Telemetry(spark, data_dir)
    return job_usage.usage_summary(telemetry.samples, telemetry.jobs)


def job_io_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute disk and NFS I/O volume per job."""
    return job_usage.io_volume(Telemetry(spark, data_dir).samples)


def idle_gpu_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that reserved GPUs but left them mostly idle."""
    telemetry = Telemetry(spark, data_dir)
    return job_usage.idle_gpu_jobs(telemetry.samples, telemetry.jobs)


def top_idle_core_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users per month by reserved but unused core hours."""
    telemetry = Telemetry(spark, data_dir)
    return job_usage.top_idle_core_users(telemetry.samples, telemetry.jobs)


def memory_growth_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs whose memory usage grows steadily, which may indicate a leak."""
    return job_usage.memory_growth(Telemetry(spark, data_dir).samples)


def multi_node_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure load imbalance across the hosts of multi-node jobs."""
    return job_usage.load_imbalance(Telemetry(spark, data_dir).samples)


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the six metrics, per queue."""
    telemetry = Telemetry(spark, data_dir)
    return metric_behaviour.correlations(telemetry.samples, telemetry.jobs)


def usage_before_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize metrics over the last hour of each job, by exit code."""
    telemetry = Telemetry(spark, data_dir)
    return metric_behaviour.usage_before_exit(telemetry.samples, telemetry.jobs)


def rolling_metric_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples that deviate sharply from the previous two hours of their series."""
    return metric_behaviour.detect_spikes(Telemetry(spark, data_dir).samples)


def nfs_peak_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten NFS load peaks per month and their contributors."""
    return metric_behaviour.nfs_peaks(Telemetry(spark, data_dir).samples)


def account_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly core and GPU hours by account and user, with subtotals."""
    return accounting.usage_rollup(Telemetry(spark, data_dir).jobs)


def queue_wait_and_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize wait times and time limit utilization per queue and month."""
    return accounting.queue_waits(Telemetry(spark, data_dir).jobs)


def cluster_occupancy_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an hourly time series of running jobs and reserved cores."""
    return accounting.hourly_occupancy(Telemetry(spark, data_dir).jobs)


def colocated_job_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of jobs that ran concurrently on the same node."""
    return accounting.colocated_pairs(Telemetry(spark, data_dir).jobs)


def host_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure rates per node and flag outliers."""
    return failures.host_failure_rates(Telemetry(spark, data_dir).jobs)


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each failure to an incident."""
    return failures.failure_incidents(Telemetry(spark, data_dir).jobs)


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's first attempt and the run time lost since that attempt."""
    return failures.retry_chains(Telemetry(spark, data_dir).jobs)


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of each metric per month."""
    return overview.metric_quantiles(Telemetry(spark, data_dir).samples)


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day distinct counts of jobs, hosts and ticks."""
    return overview.active_counts(Telemetry(spark, data_dir).samples)


def heavy_hitter_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that account for at least 1% of a month's samples."""
    return overview.heavy_hitters(Telemetry(spark, data_dir).samples)


def sample_jobs_by_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% of each queue's jobs, with their samples, and return those jobs."""
    telemetry = Telemetry(spark, data_dir)
    sampled_jobs = overview.stratified_sample_jobs(telemetry.jobs)
    return overview.write_extract(
        telemetry.samples, sampled_jobs, generate_checkpoint_path(spark, "extract")
    )
