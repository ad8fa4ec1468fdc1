"""Entry points that run the streaming jobs by replaying source tables in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom import schema
from tickloom.operators.display import stringify_arrays
from tickloom.sources.scratch import generate_checkpoint_path
from tickloom.sources.tables import Telemetry
from tickloom.streaming.feeds import replay
from tickloom.streaming.hosts import LiveHostSessions, LiveHostWindows
from tickloom.streaming.jobs import LiveIdleAlerts, LiveJobHistory
from tickloom.streaming.samples import LiveEnrichedSamples, LiveSamples, LiveWideTable


def _replay_source_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "host_data",
    table_schema: StructType = schema.SAMPLES,
) -> DataFrame:
    return replay(spark, Telemetry(spark, data_dir).path(table_name), table_schema)


def stream_dedup_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest on-time and late-arriving samples into a deduplicated table."""
    combined_stream = _replay_source_table(spark, data_dir).unionByName(
        _replay_source_table(spark, data_dir, "host_data_late")
    )
    return LiveSamples(spark, generate_checkpoint_path(spark, "live-samples")).catch_up(
        combined_stream
    )


def stream_enrich_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stream of samples to the stream of job records."""
    table = LiveEnrichedSamples(spark, generate_checkpoint_path(spark, "live-enriched"))
    combined_stream = table.interleave(
        _replay_source_table(spark, data_dir),
        _replay_source_table(spark, data_dir, "job_data", schema.JOBS),
    )
    return stringify_arrays(table.catch_up(combined_stream))


def stream_restructure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the 42-column wide table from the sample stream."""
    table = LiveWideTable(
        spark,
        generate_checkpoint_path(spark, "live-wide"),
        Telemetry(spark, data_dir).jobs,
    )
    return stringify_arrays(table.catch_up(_replay_source_table(spark, data_dir)))


def stream_host_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CPU and memory metrics per host over one-hour sliding windows."""
    table = LiveHostWindows(spark, generate_checkpoint_path(spark, "live-windows"))
    return table.catch_up(_replay_source_table(spark, data_dir))


def stream_host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each host's samples into periods of continuous reporting."""
    table = LiveHostSessions(spark, generate_checkpoint_path(spark, "live-sessions"))
    return table.catch_up(_replay_source_table(spark, data_dir))


def stream_idle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a job's CPU stays idle on a host for half an hour."""
    return LiveIdleAlerts(
        spark, generate_checkpoint_path(spark, "live-alerts")
    ).catch_up(_replay_source_table(spark, data_dir))


def stream_job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain every version of each job record with its validity interval (SCD Type 2)."""
    changes = _replay_source_table(
        spark, data_dir, "job_data_changes", schema.JOB_CHANGES
    )
    history = LiveJobHistory(
        spark, generate_checkpoint_path(spark, "live-history")
    ).catch_up(changes)
    job_columns = ("jid", "account", "exitcode", "start_time", "end_time")
    return history.selectExpr(
        "change_id", *job_columns, "valid_from", "valid_to", "is_current"
    )
