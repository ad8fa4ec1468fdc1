"""Segment each job's run into phases based on its resource metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.clock import TEN_MINUTES, interval, slot_start
from tickloom.functions.expressions import CUMULATIVE_FRAME, over
from tickloom.operators.grouping import aggregate
from tickloom.operators.jobs import non_conflicting_jobs
from tickloom.operators.readings import tick_readings

# A slot is inactive when both CPU and GPU usage are below this percentage.
IDLE_THRESHOLD = 5
# A dip is CPU usage below this fraction of the job's median.
DIP_THRESHOLD = 0.85
# A burst is I/O above both this multiple of the job's median rate and this minimum in MB/s.
BURST_FACTOR, BURST_MB_PER_SECOND = 3, 20
# A hang is at least this many consecutive inactive slots with no burst-level I/O.
HANG_SLOTS = 3
# A longer gap between slots starts a new segment.
MAX_GAP_SECONDS = 1800


def _aggregate_job_slots(samples: DataFrame, jobs: DataFrame) -> DataFrame:
    """Average per-host usage by job and ten-minute slot, so runtime bounds a job's row count."""
    slots = aggregate(
        tick_readings(samples.filter("value >= 0")),
        ["jid", f"{slot_start('time', TEN_MINUTES)} AS time"],
        "avg(value_cpuuser) AS cpu",
        "nvl(avg(value_gpu), 0) AS gpu",
        "nvl(avg(nfs), 0) + 1000 * nvl(avg(value_block), 0) AS io",
    )
    job_intervals = non_conflicting_jobs(jobs).select("jid", "start_time", "end_time")
    return slots.join(job_intervals, "jid").filter(
        f"cpu IS NOT NULL AND time + {interval(TEN_MINUTES)} > start_time"
        " AND (greatest(time, start_time) < end_time) IS NOT FALSE"
    )


def _with_phase(slots: DataFrame) -> DataFrame:
    job_window = over(["jid"])
    is_active = f"greatest(cpu, gpu) >= {IDLE_THRESHOLD}"
    flagged_slots = slots.selectExpr(
        "*",
        f"{is_active} AS active",
        *(
            f"median(IF({is_active}, {metric}, NULL)) {job_window} AS typical_{metric}"
            for metric in ("cpu", "io")
        ),
    ).selectExpr(
        "*",
        f"NOT active OR cpu < {DIP_THRESHOLD} * typical_cpu AND typical_cpu >= {IDLE_THRESHOLD} AS dip",
        f"io > greatest({BURST_FACTOR} * typical_io, {BURST_MB_PER_SECOND}) AS burst",
    )
    trailing_window = over(
        ["jid"], "time", f"ROWS BETWEEN {HANG_SLOTS - 1} PRECEDING AND CURRENT ROW"
    )
    leading_window = over(
        ["jid"], "time", f"ROWS BETWEEN CURRENT ROW AND {HANG_SLOTS - 1} FOLLOWING"
    )
    is_stalled = f"NOT active AND io <= {BURST_MB_PER_SECOND}"
    phase_expr = f"""CASE
        WHEN burst AND (time < under_way) IS NOT FALSE THEN 'staging'
        WHEN burst AND dip THEN 'checkpointing'
        WHEN (time < first_work) IS NOT FALSE THEN 'idle'
        WHEN max(n_stalled) {leading_window} = {HANG_SLOTS} THEN 'hanging'
        WHEN dip THEN 'waiting'
        ELSE 'computing'
    END"""
    return flagged_slots.selectExpr(
        "*",
        f"min(IF(dip OR burst, NULL, time)) {job_window} AS under_way",
        f"min(IF(active OR burst, time, NULL)) {job_window} AS first_work",
        f"count_if({is_stalled}) {trailing_window} AS n_stalled",
    ).selectExpr(*slots.columns, f"{phase_expr} AS phase")


def phase_segments(samples: DataFrame, jobs: DataFrame) -> DataFrame:
    """Split each non-conflicting job's run into numbered, single-phase segments.

    Ten-minute slots are compared with the job's median over its active slots. Steady state begins
    at the first active slot with neither a CPU dip nor an I/O burst.

    - ``staging``: a burst before steady state. ``checkpointing``: a later burst with a dip or pause.
    - ``idle``: the time before the job's first active slot or burst.
    - ``hanging``: any later period of 30 minutes or more with no activity or burst-level I/O.
    - ``waiting``: any other dip or pause. ``computing``: all remaining slots.

    Segments are clipped to the job's run. ``io_mean`` is combined disk and NFS throughput in MB/s.
    """
    ordered_window = over(["jid"], "time")
    is_same_segment = f"""lag(phase) {ordered_window} = phase
        AND time - lag(time) {ordered_window} <= {interval(MAX_GAP_SECONDS)}"""
    segmented_slots = (
        _with_phase(_aggregate_job_slots(samples, jobs))
        .selectExpr("*", f"IF({is_same_segment}, 0, 1) AS opens")
        .selectExpr(
            "*", f"int(sum(opens) {over(['jid'], 'time', CUMULATIVE_FRAME)}) AS segment"
        )
    )
    return aggregate(
        segmented_slots,
        ["jid", "segment", "phase"],
        "min(greatest(time, start_time)) AS phase_start",
        f"max(least(time + {interval(TEN_MINUTES)}, end_time)) AS phase_end",
        "count(*) AS n_slots",
        "avg(cpu) AS cpu_mean",
        "avg(io) AS io_mean",
    )
