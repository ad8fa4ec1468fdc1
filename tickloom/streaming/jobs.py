"""Live job tables: idle CPU alerts and the version history of the accounting records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom import schema
from tickloom.functions.clock import HOUR, interval, time_bucket_index
from tickloom.operators.grouping import aggregate
from tickloom.operators.intervals import filter_overlapping_spans
from tickloom.operators.readings import readings
from tickloom.operators.series import find_consecutive_runs, with_next_time
from tickloom.schema import COUNT, NUMBER, TEXT, TIME
from tickloom.sources.scope import ScanFilter, compute_key_ranges
from tickloom.streaming.live_table import (
    LiveTable,
    explode_ranges_to_hours,
    compute_affected_ranges,
    build_hourly_scan_filter,
    read_overlapping_intervals,
)

_JOB_HOST_KEYS = ("jid", "host")
_CPU_READINGS_SCHEMA = schema.build_schema(jid=TEXT, host=TEXT, time=TIME, value=NUMBER)
_ALERTS_SCHEMA = schema.build_schema(
    jid=TEXT, host=TEXT, first_time=TIME, last_time=TIME, n_readings=COUNT
)
_JOB_VERSIONS_SCHEMA = schema.build_schema(
    **schema.column_types(schema.JOB_CHANGES), valid_to=TIME
)


class LiveIdleAlerts(LiveTable):
    """Periods in which a job's CPU stays idle on a host for at least ``min_seconds``.

    A late reading may extend, merge, split or cancel alerts, but only within ``max_gap_seconds``
    of it. An affected idle period is either a stored alert or shorter than ``min_seconds``, which
    bounds the time range that must be recomputed around the new readings.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        idle_threshold: float = 5,
        min_seconds: int = 1800,
        max_gap_seconds: int = 1500,
    ):
        super().__init__(spark, folder)
        self._idle_below = idle_threshold
        self._min_seconds = min_seconds
        self._max_gap_seconds = max_gap_seconds
        self._readings = self.ledger(
            "readings", _CPU_READINGS_SCHEMA, "time", sorted_by="jid"
        )
        self._alerts = self.ledger(
            "alerts",
            _ALERTS_SCHEMA,
            "last_time",
            key=[*_JOB_HOST_KEYS, "first_time"],
            sorted_by="jid",
            since_column="first_time",
        )

    def _readings_within(self, ranges: DataFrame, batch_id: int) -> DataFrame:
        """Load readings for the hours in ``ranges``, padded by one gap to find idle period ends."""
        hour_buckets = explode_ranges_to_hours(
            ranges, _JOB_HOST_KEYS, self._max_gap_seconds
        )
        matching_readings = (
            self._readings.read(
                batch_id + 1, build_hourly_scan_filter(self._readings, hour_buckets)
            )
            .selectExpr("*", f"{time_bucket_index('time', HOUR)} AS hour")
            .join(hour_buckets, [*_JOB_HOST_KEYS, "hour"], "left_semi")
        )
        return aggregate(
            matching_readings, [*_JOB_HOST_KEYS, "time"], "max(value) AS value"
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._readings.commit(batch_id, readings(batch_df, ["cpuuser"]))
        affected_ranges = compute_affected_ranges(
            self._readings.added_by(batch_id), _JOB_HOST_KEYS, self._max_gap_seconds
        )
        affected_alerts = read_overlapping_intervals(
            self._alerts, affected_ranges, _JOB_HOST_KEYS, batch_id
        )

        min_duration = interval(self._min_seconds)
        recompute_ranges = affected_ranges.selectExpr(
            *_JOB_HOST_KEYS,
            f"since - {min_duration} AS since",
            f"until + {min_duration} AS until",
        ).union(affected_alerts.drop("n_readings"))
        idle_periods = find_consecutive_runs(
            self._readings_within(recompute_ranges, batch_id),
            _JOB_HOST_KEYS,
            label=f"value < {self._idle_below}",
            keep=f"label AND last_time - first_time >= {min_duration}",
            max_gap_seconds=self._max_gap_seconds,
        )
        self._alerts.commit(
            batch_id,
            filter_overlapping_spans(idle_periods, affected_ranges, _JOB_HOST_KEYS),
            retired=affected_alerts,
        )

    def read(self) -> DataFrame:
        return self._alerts.read().withColumnsRenamed(
            {"first_time": "idle_from", "last_time": "idle_to"}
        )


class LiveJobHistory(LiveTable):
    """SCD Type 2 history of the job records, built from changes that may arrive out of order.

    Deletes are stored because they close the previous version, but are filtered out on read.
    Versions are clustered by job rather than by time, so a batch reads only the Parquet pages that
    contain its jobs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._versions = self.ledger(
            "versions", _JOB_VERSIONS_SCHEMA, None, key=["change_id"], sorted_by="jid"
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        candidate_versions = self._versions.read(
            batch_id, ScanFilter(keys=compute_key_ranges(batch_df, "jid"))
        )
        existing_versions = candidate_versions.join(
            batch_df.select("jid").distinct(), "jid", "left_semi"
        )
        combined_changes = existing_versions.selectExpr(
            "*", "true AS known"
        ).unionByName(batch_df, allowMissingColumns=True)
        deduplicated_changes = aggregate(
            combined_changes,
            schema.JOB_CHANGES.names,
            "count(known) > 0 AS known",
            "max(valid_to) AS stored_valid_to",
        )
        upserts = (
            with_next_time(
                deduplicated_changes, ["jid"], "changed_at", tiebreak="change_id"
            )
            .withColumnRenamed("next_changed_at", "valid_to")
            .filter("NOT known OR valid_to IS DISTINCT FROM stored_valid_to")
        )
        self._versions.commit(batch_id, upserts, retired=upserts.filter("known"))

    def read(self) -> DataFrame:
        return (
            self._versions.read()
            .filter("op <> 'delete'")
            .selectExpr(
                "change_id",
                *schema.JOBS.names,
                "changed_at AS valid_from",
                "valid_to",
                "valid_to IS NULL AS is_current",
            )
        )
