"""Time interval operations that avoid a cross join within each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickloom.functions.clock import to_micros, month_start
from tickloom.operators.grouping import aggregate
from tickloom.operators.jobs import HAS_RUN, LISTED_HOSTS
from tickloom.operators.scans import running_totals
from tickloom.operators.skew import Lookup, join_lookups


def filter_overlapping_spans(
    spans: DataFrame, ranges: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the distinct spans that overlap a range in the same group.

    Spans are ``[first_time, last_time]`` and ranges are ``[since, until]``. The month is part of
    the join key, so a span is compared only with the ranges that share a month with it.
    """

    def explode_months(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        months = f"sequence({month_start(start_col)}, {month_start(end_col)}, INTERVAL 1 MONTH)"
        return df.selectExpr("*", f"explode({months}) AS _month")

    join_keys = [*by, "_month"]
    aliased_keys = (f"{name} AS _range_{name}" for name in join_keys)
    ranges = explode_months(ranges, "since", "until").selectExpr(
        *aliased_keys, "since", "until"
    )
    conditions = [
        *(f"{name} = _range_{name}" for name in join_keys),
        "first_time <= until",
        "last_time >= since",
    ]
    spans = explode_months(spans, "first_time", "last_time")
    return (
        spans.join(ranges, expr(" AND ".join(conditions)), "left_semi")
        .drop("_month")
        .distinct()
    )


def coverage_changes(intervals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the change in coverage at each endpoint of a group's ``[start_time, end_time)``.

    ``step`` is 1 where the union of the intervals starts, -1 where it ends, and 0 for endpoints
    inside the union.
    """
    endpoints = intervals.selectExpr(
        *by, "stack(2, start_time, 1, end_time, -1) AS (time, depth)"
    )
    deltas = aggregate(endpoints, [*by, "time"], "sum(depth) AS depth")
    cumulative = running_totals(deltas, by, ["time"], {"depth": "sum"})
    return cumulative.selectExpr(
        *by, "time", "int(depth_so_far > 0) - int(depth_so_far > depth) AS step"
    )


def with_host_occupancy(df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add ``n_holders`` and ``sole_holder`` for the jobs running on a row's ``host`` at ``time``.

    Uses a sweep line per host instead of joining rows to runs. ``n_holders`` is the number of
    active jobs. When it is 1, ``sole_holder`` is the job that ends last of all started so far.
    """
    host_runs = jobs.filter(f"jid IS NOT NULL AND {HAS_RUN}").selectExpr(
        "jid", "start_time", "end_time", f"explode({LISTED_HOSTS}) AS host"
    )
    run_starts = host_runs.selectExpr(
        "host", "start_time AS time", "struct(end_time, jid) AS holder"
    )
    changes = coverage_changes(host_runs, ["jid", "host"]).unionByName(
        run_starts, allowMissingColumns=True
    )
    deltas = aggregate(
        changes, ["host", "time"], "sum(step) AS _holders", "max(holder) AS _holder"
    )
    # Deltas have a null _turn, so they sort first. The hash splits large ties on one timestamp.
    timeline = df.selectExpr("*", "xxhash64(*) AS _turn").unionByName(
        deltas, allowMissingColumns=True
    )
    aggregations = {"_holders": "sum", "_holder": "max"}
    cumulative = running_totals(timeline, ["host"], ["time", "_turn"], aggregations)
    return cumulative.filter("_turn IS NOT NULL").selectExpr(
        *df.columns,
        "nvl(_holders_so_far, 0) AS n_holders",
        "IF(_holders_so_far = 1, _holder_so_far.jid, NULL) AS sole_holder",
    )


def overlapping_pairs(intervals: DataFrame, group_col: str, identity: str) -> DataFrame:
    """Pair a group's rows whose ``[start_time, end_time)`` overlap, as ``earlier`` and ``later``.

    Two intervals overlap if the later one starts inside the earlier. This is a binned range join:
    each interval gets a bin size close to its own length, so it covers only a few bins, and each
    start time is looked up in one bin of every size in use. A month-long interval thus costs no
    more than a short one, and a dense group yields few candidates beyond the true pairs.
    """
    with_bounds = intervals.selectExpr(
        group_col,
        "struct(*) AS _row",
        f"{to_micros('start_time')} AS _from",
        f"{to_micros('end_time')} AS _to",
    )
    with_bin_size = with_bounds.selectExpr(
        "*", "2 * int(log2(_to - _from) / 2) AS _grid"
    )
    bins_expr = "sequence(shiftright(_from, _grid), shiftright(_to - 1, _grid))"
    binned = with_bin_size.selectExpr(
        group_col, "_grid", f"explode({bins_expr}) AS _cell", "_row AS earlier"
    )

    bin_sizes = Lookup(with_bin_size.selectExpr(group_col, "_grid").distinct())
    starts = join_lookups(
        with_bounds, bin_sizes, key=group_col, spread_by=[f"_row.{identity}"]
    ).selectExpr(
        group_col, "_grid", "shiftright(_from, _grid) AS _cell", "_row AS later"
    )
    in_order = f"(earlier.start_time, earlier.{identity}) < (later.start_time, later.{identity})"
    return (
        binned.join(starts, [group_col, "_grid", "_cell"])
        .filter(f"{in_order} AND later.start_time < earlier.end_time")
        .selectExpr(group_col, "earlier", "later")
    )
