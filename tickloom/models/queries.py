"""Queries that fit and apply models on a data directory, saving them to new scratch directories."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom import schema
from tickloom.models import (
    host_effects,
    interference,
    outliers,
    phases,
    predictions,
    profiles,
)
from tickloom.models.parameters import timestamp_literal
from tickloom.sources.scratch import materialize, generate_checkpoint_path
from tickloom.sources.tables import Telemetry, read_table

# Train/test cutoff: models are trained on data before this time and score the data after it.
DEFAULT_SPLIT = datetime(2023, 3, 1)


def similar_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each job, find the five jobs with the most similar resource usage."""
    return profiles.similar_jobs(
        profiles.job_profiles(Telemetry(spark, data_dir).samples)
    )


def cluster_job_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster job profiles into six workload types and return each profile with its cluster."""
    job_profiles = materialize(
        profiles.job_profiles(Telemetry(spark, data_dir).samples), "profiles"
    )
    model_dir = generate_checkpoint_path(spark, "workload-types")
    profiles.fit_workload_types(job_profiles, model_dir)
    return profiles.assign_workload_types(job_profiles, model_dir)


def host_cpu_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each host's CPU usage, adjusted for the programs it ran."""
    telemetry = Telemetry(spark, data_dir)
    return host_effects.host_cpu_effects(telemetry.samples, telemetry.jobs)


def predict_job_failure(
    spark: SparkSession, data_dir: str, split_time: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Return each holdout job's outcome and the failure risk predicted from its first 20 minutes."""
    telemetry = Telemetry(spark, data_dir)
    dataset = predictions.build_failure_dataset(telemetry.samples, telemetry.jobs)
    scored_jobs = predictions.backtest(
        predictions.FAILURE_MODEL,
        dataset,
        split_time,
        generate_checkpoint_path(spark, "failure"),
    )
    return scored_jobs.selectExpr("jid", "failed", "prediction AS risk")


def predict_job_runtime(
    spark: SparkSession, data_dir: str, split_time: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Return each holdout job's actual runtime and the runtime predicted at submission."""
    dataset = predictions.build_runtime_dataset(Telemetry(spark, data_dir).jobs)
    scored_jobs = predictions.backtest(
        predictions.RUNTIME_MODEL,
        dataset,
        split_time,
        generate_checkpoint_path(spark, "runtime"),
    )
    return scored_jobs.selectExpr(
        "jid", "actual_seconds", "exp(prediction) AS predicted_seconds"
    )


def predict_peak_memory(
    spark: SparkSession, data_dir: str, split_time: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Return each single-node holdout job's actual and predicted 90th-percentile peak memory."""
    telemetry = Telemetry(spark, data_dir)
    dataset = predictions.build_memory_dataset(telemetry.samples, telemetry.jobs)
    scored_jobs = predictions.backtest(
        predictions.MEMORY_MODEL,
        dataset,
        split_time,
        generate_checkpoint_path(spark, "memory"),
    )
    return scored_jobs.selectExpr("jid", "peak_gb", "exp(prediction) AS recommended_gb")


def score_sample_outliers(
    spark: SparkSession, data_dir: str, split_time: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Score ticks from ``split_time`` onwards against the joint distribution of earlier metrics."""
    samples = Telemetry(spark, data_dir).samples
    model_dir = generate_checkpoint_path(spark, "usual-behaviour")
    outliers.fit_outlier_model(samples, split_time, model_dir)
    return outliers.score_outliers(
        samples.filter(f"time >= {timestamp_literal(split_time)}"), model_dir
    )


def job_phase_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each job's run into idle, staging, computing, checkpointing, waiting and hanging."""
    telemetry = Telemetry(spark, data_dir)
    return phases.phase_segments(telemetry.samples, telemetry.jobs)


def neighbour_interference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each job's slowdown from contention on its nodes and the shared file system."""
    telemetry = Telemetry(spark, data_dir)
    return interference.neighbour_interference(telemetry.samples, telemetry.jobs)


def crowded_cluster_interference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate neighbour interference from the two ``*_crowded`` tables in ``data_dir``."""
    telemetry = Telemetry(spark, data_dir)
    samples = read_table(spark, telemetry.path("host_data_crowded"), schema.SAMPLES)
    jobs = read_table(spark, telemetry.path("job_data_crowded"), schema.JOBS)
    return interference.neighbour_interference(samples, jobs)
