"""Entry points for running data quality checks on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tickloom.quality import (
    attribution,
    collectors,
    conflicts,
    export_impact,
    validation,
)
from tickloom.schema import SAMPLES
from tickloom.sources.scratch import generate_checkpoint_path
from tickloom.sources.tables import Telemetry


def validate_job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid job records separately; return the invalid ones with violations."""
    validated = validation.validate_jobs(Telemetry(spark, data_dir).jobs)
    invalid_jobs = validation.quarantine(
        validated, generate_checkpoint_path(spark, "checked-jobs")
    )
    return invalid_jobs.selectExpr("jid", "submit_time", "exitcode", "problems")


def validate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid samples separately; return the invalid ones with violations."""
    data = Telemetry(spark, data_dir)
    validated = validation.check_samples(data.samples, data.jobs)
    invalid_samples = validation.quarantine(
        validated, generate_checkpoint_path(spark, "checked-samples")
    )
    return invalid_samples.selectExpr(*SAMPLES.names, "problems")


def conflicting_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings reported more than once with different values or units."""
    return conflicts.conflicting_samples(Telemetry(spark, data_dir).samples)


def conflicting_job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find job IDs with conflicting accounting records."""
    return conflicts.conflicting_job_records(Telemetry(spark, data_dir).jobs)


def fanout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the number of rows that each job will contribute to the export."""
    data = Telemetry(spark, data_dir)
    return export_impact.fanout_forecast(data.samples, data.jobs)


def late_export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ticks that late samples would add to or change in the published table."""
    data = Telemetry(spark, data_dir)
    return export_impact.late_export_diff(data.samples, data.late_samples, data.jobs)


def late_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long after the end of each month its late samples arrive."""
    return collectors.arrival_delays(Telemetry(spark, data_dir).late_samples)


def metric_unit_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the units reported for each metric."""
    return collectors.unit_spellings(Telemetry(spark, data_dir).samples)


def sample_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw samples by outcome: exported, or the step that drops them."""
    data = Telemetry(spark, data_dir)
    return export_impact.sample_loss_funnel(data.samples, data.jobs)


def missing_metric_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which combinations of required metrics are missing in each month."""
    return collectors.missing_metric_patterns(Telemetry(spark, data_dir).samples)


def job_telemetry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each job's run that is covered by samples."""
    data = Telemetry(spark, data_dir)
    return collectors.telemetry_coverage(data.samples, data.jobs)


def sampling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sampling gaps longer than 15 minutes for each job and host."""
    return collectors.sampling_gaps(Telemetry(spark, data_dir).samples)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more identical consecutive readings."""
    return collectors.stuck_sensor_runs(Telemetry(spark, data_dir).samples)


def metric_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift for each metric."""
    return collectors.metric_drift(Telemetry(spark, data_dir).samples)


def attribute_unlabelled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match samples without a job ID to the job running on their host at the time."""
    data = Telemetry(spark, data_dir)
    return attribution.attribute_unlabelled_samples(data.samples, data.jobs)
