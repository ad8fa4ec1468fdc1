"""Operators on rows in time order, for series of any length and sampling rate.

One job may hold a third of all samples, even within an hour. Such a series is cut into slices of
like row count, which are stitched together through one row each. Where the rows are dear to
compute, pass the stored table behind them as ``traffic``, and the slices are fitted to that.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tickloom.functions.clock import (
    MICROS_PER_SECOND,
    interval,
    to_micros,
    time_bucket_index,
)
from tickloom.functions.expressions import PRECEDING_ROWS_FRAME, CUMULATIVE_FRAME, over
from tickloom.operators.grouping import aggregate
from tickloom.operators.skew import shuffle_partitions
from tickloom.operators.slices import (
    SliceBoundaries,
    join_slice_aggregates,
    aggregate_slices,
)
from tickloom.sources.tasks import get_repartition_args

_MOMENTS = ("count", "avg", "var_pop", "min", "max")


def with_time_slices(
    rows: DataFrame,
    by: Sequence[str],
    traffic: DataFrame | None = None,
    time: str = "time",
) -> DataFrame:
    """Add ``_slice``, which cuts the long series along their time."""
    slices = SliceBoundaries.fit(
        rows if traffic is None else traffic, by, to_micros(time)
    )
    return slices.assign(rows, to_micros(time))


def _with_adjacent(
    sliced: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    prefix: str,
) -> DataFrame:
    shift, outermost = {"previous": ("lag", "max_by"), "next": ("lead", "min_by")}[
        prefix
    ]
    time, cell = order[0], [*by, "_slice"]
    edges = aggregate_slices(
        sliced, by, *(f"{outermost}({c}, {time}) AS {c}" for c in columns)
    )
    beyond = (f"{shift}({c}) {over(by, '_slice')} AS _beyond_{c}" for c in columns)
    within = (
        f"{shift}({c}) {over(cell, ', '.join(order))} AS _within_{c}" for c in columns
    )
    adjacent = (
        f"nvl2(_within_{time}, _within_{c}, _beyond_{c}) AS {prefix}_{c}"
        for c in columns
    )
    joined = join_slice_aggregates(
        sliced.selectExpr("*", *within), by, edges.selectExpr(*cell, *beyond)
    )
    return joined.selectExpr(*sliced.columns, *adjacent).drop("_slice")


def with_previous(
    rows: DataFrame,
    by: Sequence[str],
    columns: Sequence[str] = (),
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Add ``previous_time`` and ``previous_<column>``. Times must be unique within a series."""
    sliced = with_time_slices(rows, by, traffic)
    return _with_adjacent(sliced, by, ["time"], ["time", *columns], "previous")


def with_next_time(
    rows: DataFrame, by: Sequence[str], time: str, tiebreak: str
) -> DataFrame:
    """Add ``next_<time>``, the time of the row that follows by ``time`` and then ``tiebreak``."""
    return _with_adjacent(
        with_time_slices(rows, by, time=time), by, [time, tiebreak], [time], "next"
    )


def _merge_consecutive_rows(
    rows: DataFrame, lane: Sequence[str], continues: str, *results: str
) -> DataFrame:
    """Merge each row with the one before it in its lane where ``continues`` holds."""
    numbered = rows.selectExpr("*", f"IF({continues}, 0, 1) AS _opens").selectExpr(
        "*", f"sum(_opens) {over(lane, 'first_time', CUMULATIVE_FRAME)} AS _piece"
    )
    return aggregate(
        numbered,
        [*lane, "_piece"],
        "min(label) AS label",
        "min(first_time) AS first_time",
        "max(last_time) AS last_time",
        "sum(n_readings) AS n_readings",
        *results,
    ).drop("_piece")


def find_consecutive_runs(
    rows: DataFrame,
    by: Sequence[str],
    label: str,
    keep: str = "true",
    max_gap_seconds: int | None = None,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """The maximal sequences of consecutive rows with an equal, non-null ``label``.

    Each has ``label``, ``first_time``, ``last_time`` and ``n_readings``; ``keep`` is a condition on
    those. Times must be unique within a series. A pause longer than ``max_gap_seconds`` also ends a
    stretch.
    """

    def follows(lane: Sequence[str]) -> str:
        ordered = over(lane, "first_time")
        alike = f"lag(label) {ordered} = label"
        if max_gap_seconds is None:
            return alike
        return f"{alike} AND first_time - lag(last_time) {ordered} <= {interval(max_gap_seconds)}"

    cell = [*by, "_slice"]
    singles = (
        with_time_slices(rows, by, traffic)
        .selectExpr(
            *cell,
            f"{label} AS label",
            "time AS first_time",
            "time AS last_time",
            "1L AS n_readings",
        )
        .selectExpr(
            "*",
            f"lag(last_time) {over(cell, 'first_time')} IS NULL AS _leads",
            f"lead(last_time) {over(cell, 'first_time')} IS NULL AS _trails",
        )
    )
    edges = ("bool_or(_leads) AS _leads", "bool_or(_leads OR _trails) AS _at_edge")
    pieces = _merge_consecutive_rows(singles, cell, follows(cell), *edges)

    # Pieces at the edges of slices share a lane. The others are final and stay in their slice.
    lane = [*by, "_lane"]
    laned = pieces.filter(f"_at_edge OR ({keep})").selectExpr(
        "*", "IF(_at_edge, NULL, _slice) AS _lane"
    )
    whole = _merge_consecutive_rows(laned, lane, f"_leads AND {follows(lane)}")
    return whole.filter(keep).drop("_lane")


def session_slots(
    spans: DataFrame, by: Sequence[str], gap_seconds: int, *results: str
) -> DataFrame:
    """Group spans (``first_time``, ``last_time``) into sessions that pause for at most the gap.

    Spans that begin in one slot as long as the gap always share a session, so they are aggregated
    first, along with ``results``, and only slots are ordered. Each ``slot`` gets ``session_start``
    and ``silent_since``, the latest time that any earlier slot reaches.
    """
    slots = aggregate(
        spans,
        [*by, f"{time_bucket_index('first_time', gap_seconds)} AS slot"],
        "min(first_time) AS first_time",
        "max(last_time) AS last_time",
        *results,
    )
    opening = (
        f"IF(first_time - silent_since <= {interval(gap_seconds)}, NULL, first_time)"
    )
    return slots.selectExpr(
        "*", f"max(last_time) {over(by, 'slot', PRECEDING_ROWS_FRAME)} AS silent_since"
    ).selectExpr(
        "*", f"max({opening}) {over(by, 'slot', CUMULATIVE_FRAME)} AS session_start"
    )


def _moments_of_other_slices(parts: DataFrame, block: Sequence[str]) -> DataFrame:
    """Pool the heads of a block's earlier slices, and the tails of its later ones.

    Means are taken from the first one in the pool, so that large values don't cancel.
    """
    origins, pooled = [], []
    for half, name, order in (
        ("head", "earlier", "_slice"),
        ("tail", "later", "_slice DESC"),
    ):
        others = over(block, order, PRECEDING_ROWS_FRAME)
        origins.append(
            f"first({half}_avg, true) {over(block, order, CUMULATIVE_FRAME)} AS {half}_origin"
        )
        n = f"sum({half}_count) {others}"
        offset = f"({half}_avg - {half}_origin)"
        shift = f"try_divide(sum({half}_count * {offset}) {others}, {n})"
        squares = f"sum({half}_count * ({half}_var_pop + pow({offset}, 2))) {others}"
        pooled += [
            f"{n} AS {name}_count",
            f"{half}_origin + {shift} AS {name}_avg",
            f"greatest(try_divide({squares}, {n}) - pow({shift}, 2), 0) AS {name}_var_pop",
            *(
                f"{end}({half}_{end}) {others} AS {name}_{end}"
                for end in ("min", "max")
            ),
        ]
    shared = parts.selectExpr("*", *origins).selectExpr(*block, "_slice", *pooled)
    return shared.filter("earlier_count > 0 OR later_count > 0")


def _pool_moments(
    rows: DataFrame, by: Sequence[str], parts: Sequence[str]
) -> DataFrame:
    """Describe each row's baseline, given the moments of its named ``parts``."""

    def each(term: str) -> list[str]:
        return [term.format(part) for part in parts]

    def summed(term: str) -> str:
        return " + ".join(each(f"nvl({{0}}_count * ({term}), 0)"))

    squares = summed(
        "{0}_var_pop + ({0}_avg - baseline_mean) * ({0}_avg - baseline_mean)"
    )
    lowest, highest = (", ".join(each(f"{{0}}_{end}")) for end in ("min", "max"))
    return rows.selectExpr(
        *by,
        "time",
        "value",
        f"{summed('1')} AS n_baseline",
        f"try_divide({summed('{0}_avg')}, n_baseline) AS baseline_mean",
        f"IF(n_baseline > 1, sqrt(try_divide({squares}, n_baseline - 1)), NULL) AS baseline_sd",
        f"least({lowest}) < greatest({highest}) AS baseline_varies",
    )


def _repartition_by_series(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Send each series to one task. It will group as well as sort, so it gets half the rows."""
    usual_tasks = max(
        [shuffle_partitions(rows.sparkSession), *get_repartition_args(rows)]
    )
    return rows.repartition(2 * usual_tasks, *by)


def with_trailing_moments(
    rows: DataFrame,
    by: Sequence[str],
    seconds: int,
    traffic: DataFrame | None = None,
    settle: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Describe the values in ``[time - seconds, time)`` for every row of ``time`` and ``value``.

    Adds ``n_baseline``, ``baseline_mean``, ``baseline_sd`` (sample) and ``baseline_varies``.

    A sliding frame is recomputed for each row, which is quadratic in the sampling rate. With time
    cut into blocks as long as the frame, a frame is the tail of one block and the head of the next.
    Both are running aggregates, and their moments combine without cancellation (Chan et al., 1979).

    ``settle`` first reduces raw rows to one per series and time. A series that stays whole is
    settled in the task that scans it, so its rows are shuffled once. One that is cut is settled
    beforehand, as the copies of a single row could swamp a slice.
    """
    length = seconds * MICROS_PER_SECOND
    slices = SliceBoundaries.fit(
        rows if traffic is None else traffic, by, to_micros("time")
    )
    whole, cut = slices.split(rows)

    def in_blocks(table: DataFrame) -> DataFrame:
        copied = table.selectExpr(
            *by, "time", "value", "explode(array(true, false)) AS _own"
        )
        moved = copied.selectExpr(
            "*", f"{to_micros('time')} + IF(_own, 0, {length}) AS _at"
        )
        return moved.selectExpr("*", f"_at DIV {length} AS _block")

    unsliced = in_blocks(settle(_repartition_by_series(whole, by))).selectExpr(
        "*", "0 AS _slice"
    )
    sliced = slices.and_shifted(length).assign(in_blocks(settle(cut)), "_at")

    block = [*by, "_block"]
    cell = [*by, "_block", "_slice"]
    halves = {
        "head": ("IF(_own, value, NULL)", over(cell, "_at", PRECEDING_ROWS_FRAME)),
        "tail": (
            "IF(_own, NULL, value)",
            over(cell, "_at DESC, _own", CUMULATIVE_FRAME),
        ),
    }
    totals, running = [], []
    for half, (value, frame) in halves.items():
        totals += [f"{moment}({value}) AS {half}_{moment}" for moment in _MOMENTS]
        running += [
            f"{moment}({value}) {frame} AS {half}_{moment}" for moment in _MOMENTS
        ]
    others = _moments_of_other_slices(aggregate_slices(sliced, block, *totals), block)

    def scanned(table: DataFrame) -> DataFrame:
        return table.selectExpr("*", *running).filter("_own")

    dealt = sliced.repartition(*get_repartition_args(rows, *by, "_slice"))
    return _pool_moments(scanned(unsliced), by, list(halves)).union(
        _pool_moments(
            join_slice_aggregates(scanned(dealt), block, others),
            by,
            [*halves, "earlier", "later"],
        )
    )
