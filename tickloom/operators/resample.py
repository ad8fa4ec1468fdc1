"""Align and resample time series whose timestamps don't match exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    TEN_MINUTES,
    to_micros,
    time_bucket_index,
    time_bucket_start,
)
from tickloom.functions.expressions import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    all_not_null,
    over,
    quoted,
)
from tickloom.operators.grouping import aggregate
from tickloom.operators.jobs import non_conflicting_jobs
from tickloom.operators.readings import readings, tick_readings
from tickloom.operators.series import with_time_slices, with_previous
from tickloom.operators.slices import join_slice_aggregates, aggregate_slices
from tickloom.schema import (
    EXPORT_METRICS,
    PERCENTAGE_EVENTS,
    SERIES_KEY,
    TICK_KEY,
    VALUE_COLUMNS,
    Metric,
)


def align_nearest(
    samples: DataFrame,
    metrics: Sequence[Metric] = EXPORT_METRICS,
    tolerance_seconds: int = 60,
) -> DataFrame:
    """As-of join the first metric to the nearest reading of every other, within a tolerance.

    Ties resolve to the earlier reading. ``max_offset_us`` is the offset of the farthest match.
    Each series is forward-filled and backward-filled instead of self-joined. A long series is split
    into slices, each seeded with the nearest readings outside its boundaries.
    """
    anchor, *other_cols = (quoted(metric.value_column) for metric in metrics)
    tolerance_us = tolerance_seconds * MICROS_PER_SECOND
    group_cols = ["jid", "host"]
    slice_key = ["jid", "host", "_slice"]
    ticks = with_time_slices(
        tick_readings(samples, metrics), group_cols, traffic=samples
    )
    ticks = ticks.selectExpr("*", f"{to_micros('time')} AS _at")

    boundary_aggs = []
    carry_exprs = []
    fill_exprs = []
    nearest_exprs = []
    value_exprs = []
    offset_exprs = []
    for i, column in enumerate(other_cols):
        reading_time = f"IF({column} IS NULL, NULL, _at)"
        for side, direction, agg_func in (
            ("before", "ASC", "max_by"),
            ("after", "DESC", "min_by"),
        ):
            name = f"_{side}{i}"
            cross_slice_window = over(
                group_cols, f"_slice {direction}", PRECEDING_ROWS_FRAME
            )
            slice_window = over(slice_key, f"_at {direction}", CUMULATIVE_FRAME)
            for field, source in (
                (f"{name}_value", column),
                (f"{name}_at", reading_time),
            ):
                boundary_aggs.append(f"{agg_func}({source}, {reading_time}) AS {field}")
                carry_exprs.append(
                    f"last({field}, true) {cross_slice_window} AS {field}_beyond"
                )
                fill_exprs.append(f"last({source}, true) {slice_window} AS {field}")
            nearest_exprs.append(f"nvl({name}_value, {name}_value_beyond) AS {name}")
            nearest_exprs.append(
                f"abs(_at - nvl({name}_at, {name}_at_beyond)) AS {name}_by"
            )
        offset = f"least(_before{i}_by, _after{i}_by)"
        nearest_value = f"IF(_before{i}_by = {offset}, _before{i}, _after{i})"
        value_exprs.append(
            f"IF({offset} <= {tolerance_us}, {nearest_value}, NULL) AS {column}"
        )
        offset_exprs.append(f"IF({offset} <= {tolerance_us}, {offset}, NULL)")

    # Slices without an anchor reading need no carry-over. Checking for one also lets both sides
    # of the join reuse the same shuffle of the ticks.
    carry_over = aggregate_slices(
        ticks, group_cols, f"count({anchor}) AS _n_anchors", *boundary_aggs
    )
    carry_over = carry_over.selectExpr(*slice_key, "_n_anchors", *carry_exprs).filter(
        "_n_anchors > 0"
    )
    required_cols = (
        quoted(metric.value_column) for metric in metrics if metric.required
    )
    return (
        join_slice_aggregates(
            ticks.selectExpr(*TICK_KEY, anchor, "_at", "_slice", *fill_exprs),
            group_cols,
            carry_over,
        )
        .selectExpr(*TICK_KEY, anchor, *nearest_exprs)
        .selectExpr(
            *TICK_KEY,
            anchor,
            *value_exprs,
            f"greatest(0L, {', '.join(offset_exprs)}) AS max_offset_us",
        )
        .filter(all_not_null(anchor, *required_cols))
    )


def resample(
    samples: DataFrame, step_seconds: int = TEN_MINUTES, max_gap_seconds: int = HOUR
) -> DataFrame:
    """Resample each series to a clock-aligned grid, interpolating linearly over short gaps only."""
    step_us = step_seconds * MICROS_PER_SECOND
    lagged = with_previous(
        readings(samples), SERIES_KEY, ["value"], traffic=samples
    ).selectExpr(
        "*",
        f"{to_micros('time')} AS _at",
        f"{to_micros('previous_time')} AS _previous_at",
    )
    # Each reading generates the grid points after the previous reading, up to its own timestamp.
    lower_bound = f"IF(_at - _previous_at <= {max_gap_seconds * MICROS_PER_SECOND}, _previous_at, _at - 1)"
    spans = lagged.selectExpr(
        "*", f"{lower_bound} DIV {step_us} + 1 AS _first", f"_at DIV {step_us} AS _last"
    )
    weight = f"(_slot * {step_us} - _previous_at) / (_at - _previous_at)"
    interpolated_value = f"previous_value + (value - previous_value) * ({weight})"
    return (
        spans.filter("_first <= _last")
        .selectExpr("*", "explode(sequence(_first, _last)) AS _slot")
        .selectExpr(
            *SERIES_KEY,
            f"{time_bucket_start('_slot', step_seconds)} AS grid_time",
            f"IF(_slot * {step_us} = _at, value, {interpolated_value}) AS value",
            f"_slot * {step_us} <> _at AS interpolated",
        )
    )


def multi_node_series(
    samples: DataFrame, jobs: DataFrame, bucket_seconds: int = TEN_MINUTES
) -> DataFrame:
    """Build a job-level series of the export metrics for multi-node jobs, whose host clocks differ.

    Each host's readings are averaged per time bucket. Percentages are then averaged across hosts,
    while rates and amounts are summed.
    """
    ticks = tick_readings(samples).filter(
        f"coalesce({', '.join(VALUE_COLUMNS)}) IS NOT NULL"
    )
    per_host = aggregate(
        ticks,
        ["jid", f"{time_bucket_index('time', bucket_seconds)} AS slot", "host"],
        *(f"avg({column}) AS {column}" for column in VALUE_COLUMNS),
    )
    aggregations = {
        m.value_column: "avg" if m.event in PERCENTAGE_EVENTS else "sum"
        for m in EXPORT_METRICS
    }
    per_job = aggregate(
        per_host,
        ["jid", f"{time_bucket_start('slot', bucket_seconds)} AS slot_start"],
        "count(*) AS n_hosts",
        *(
            f"{agg_func}({column}) AS {column}"
            for column, agg_func in aggregations.items()
        ),
    )
    multi_node_jobs = non_conflicting_jobs(jobs).filter("array_size(host_list) > 1")
    return per_job.join(multi_node_jobs, "jid", "left_semi")
