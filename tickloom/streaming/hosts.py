"""Live host tables: sliding-window load metrics and reporting sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom import schema
from tickloom.functions.clock import HOUR, time_bucket_index
from tickloom.functions.expressions import is_finite, all_not_null, over
from tickloom.operators.grouping import aggregate
from tickloom.operators.repeats import filter_matching_rows, find_new_rows
from tickloom.operators.series import session_slots
from tickloom.schema import COUNT, NUMBER, TEXT, TIME
from tickloom.sources.scratch import IterationCheckpointer
from tickloom.streaming.live_table import (
    LiveTable,
    append_new_rows,
    compute_affected_ranges,
    read_overlapping_intervals,
)

_WINDOWS_SCHEMA = schema.build_schema(
    host=TEXT, window_start=TIME, n_cpu=COUNT, cpu_sum=NUMBER, mem_peak=NUMBER
)
_REPORTS_SCHEMA = schema.build_schema(host=TEXT, time=TIME, jid=TEXT)
_SESSION_JOBS_SCHEMA = schema.build_schema(
    host=TEXT, first_time=TIME, last_time=TIME, n_times=COUNT, jid=TEXT
)


class LiveHostWindows(LiveTable):
    """Mean CPU and peak memory use of each host over sliding windows, from deduplicated samples."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        seconds: int = HOUR,
        slide_seconds: int = HOUR // 2,
    ):
        super().__init__(spark, folder)
        self._window = (
            f"window(time, '{seconds:d} seconds', '{slide_seconds:d} seconds')"
        )
        self._gains = IterationCheckpointer("window-gains")
        self._samples = self.ledger("samples", schema.SAMPLES, "time", sorted_by="host")
        self._windows = self.ledger(
            "windows",
            _WINDOWS_SCHEMA,
            "window_start",
            key=["host", "window_start"],
            sorted_by="host",
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        cpu_mem_samples = batch_df.filter("event IN ('cpuuser', 'memused')")
        valid_samples = cpu_mem_samples.filter(
            f"{all_not_null('time', 'host')} AND {is_finite('value')}"
        )
        new_samples = append_new_rows(self._samples, valid_samples, batch_id)
        window_keys = self._windows.key
        windowed_samples = new_samples.selectExpr(
            "host",
            f"{self._window}.start AS window_start",
            "bigint(event = 'cpuuser') AS n_cpu",
            "IF(event = 'cpuuser', value, NULL) AS cpu_sum",
            "IF(event = 'memused', value, NULL) AS mem_peak",
        )
        agg_exprs = (
            "sum(n_cpu) AS n_cpu",
            "sum(cpu_sum) AS cpu_sum",
            "max(mem_peak) AS mem_peak",
        )
        batch_aggregates = self._gains.store(
            aggregate(windowed_samples, window_keys, *agg_exprs)
        )
        affected_windows = self._windows.near(batch_aggregates, before=batch_id).join(
            batch_aggregates.select(window_keys), window_keys, "left_semi"
        )
        updated_windows = aggregate(
            batch_aggregates.unionByName(affected_windows), window_keys, *agg_exprs
        )
        self._windows.commit(batch_id, updated_windows, retired=affected_windows)

    def read(self) -> DataFrame:
        return self._windows.read().selectExpr(
            "host",
            "window_start",
            "n_cpu",
            "try_divide(cpu_sum, n_cpu) AS cpu_mean",
            "mem_peak",
        )


class LiveHostSessions(LiveTable):
    """Reporting sessions per host, separated by gaps longer than ``gap_seconds``.

    A new timestamp can only extend or merge sessions, so it is combined with nearby stored sessions
    without rereading their samples. A session is stored as one row per job seen in it, which keeps
    the distinct job count exact without an unbounded array.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_seconds: int = 1500):
        super().__init__(spark, folder)
        self._gap_seconds = gap_seconds
        self._delivered = IterationCheckpointer("delivered-reports")
        self._earlier = IterationCheckpointer("earlier-reports")
        self._touched = IterationCheckpointer("touched-sessions")
        self._reports = self.ledger(
            "reports", _REPORTS_SCHEMA, "time", sorted_by="host"
        )
        self._sessions = self.ledger(
            "sessions",
            _SESSION_JOBS_SCHEMA,
            "last_time",
            key=["host", "first_time"],
            sorted_by="host",
            since_column="first_time",
        )

    def _joined(
        self, existing_sessions: DataFrame, new_reports: DataFrame, new_times: DataFrame
    ) -> DataFrame:
        """Merge new reports into existing sessions. Only ``new_times`` increment ``n_times``."""
        point_interval_exprs = ("host", "time AS first_time", "time AS last_time")
        intervals = (
            existing_sessions.drop("jid")
            .distinct()
            .union(new_times.selectExpr(*point_interval_exprs, "1L AS n_times"))
            .union(new_reports.selectExpr(*point_interval_exprs, "0L AS n_times"))
        )
        slots = session_slots(
            intervals, ["host"], self._gap_seconds, "sum(n_times) AS n_times"
        )
        session_window = over(["host", "session_start"])
        sessions = slots.selectExpr(
            "host",
            "slot",
            "session_start AS first_time",
            f"max(last_time) {session_window} AS last_time",
            f"sum(n_times) {session_window} AS n_times",
        )
        jobs = (
            existing_sessions.drop("n_times")
            .unionByName(new_reports.selectExpr(*point_interval_exprs, "jid"))
            .selectExpr(
                "host",
                f"{time_bucket_index('first_time', self._gap_seconds)} AS slot",
                "jid",
            )
        )
        return sessions.join(jobs.distinct(), ["host", "slot"]).drop("slot").distinct()

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate each tick's samples into one report. Checkpoint DataFrames that are reused.
        valid_samples = batch_df.filter(all_not_null("time", "host"))
        reports = self._delivered.store(
            valid_samples.select(_REPORTS_SCHEMA.names).distinct()
        )
        existing_reports = filter_matching_rows(
            self._reports.near(reports, before=batch_id), reports, ["host", "time"]
        )
        existing_reports = (
            self._earlier.store(existing_reports) if batch_id else existing_reports
        )
        new_reports = append_new_rows(
            self._reports, reports, batch_id, known=existing_reports
        )
        affected_ranges = compute_affected_ranges(
            new_reports, ["host"], self._gap_seconds
        )
        affected_sessions = read_overlapping_intervals(
            self._sessions, affected_ranges, ["host"], batch_id
        )
        affected_sessions = (
            self._touched.store(affected_sessions) if batch_id else affected_sessions
        )
        sessions = self._joined(
            affected_sessions,
            new_reports,
            find_new_rows(new_reports, existing_reports, ["host", "time"]),
        )
        self._sessions.commit(batch_id, sessions, retired=affected_sessions)

    def read(self) -> DataFrame:
        session_columns = ["host", "first_time", "last_time", "n_times"]
        return aggregate(self._sessions.read(), session_columns, "count(jid) AS n_jobs")
