"""Pushdown range filters that limit a table scan to the data that incoming rows can affect."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import DataFrame

from tickloom.functions.clock import (
    HOUR,
    Month,
    time_bucket_index,
    time_bucket_start,
    year_and_month,
)
from tickloom.operators.grouping import aggregate

MAX_RANGES = 64
# Range predicates are evaluated on every row read. At high cardinality, extra ranges prune too
# little to justify a predicate that is too large for the JVM to compile.
_HIGH_CARDINALITY_THRESHOLD = 8 * MAX_RANGES
_MAX_HIGH_CARDINALITY_RANGES = 8
# Above this many distinct keys, key ranges cover so much of the table that they prune nothing.
_MAX_KEYS = 100_000


@dataclass(frozen=True)
class ScanFilter:
    """Months and inclusive hour index and key ranges to scan; ``None`` disables a filter.

    A ``None`` entry in ``months`` selects rows with a null timestamp. Rows with a null key always
    pass the key filter.
    """

    months: Collection[Month | None] | None = None
    hours: Sequence[tuple[int, int]] | None = None
    keys: Sequence[tuple[str, str]] | None = None


def _coalesce_ranges(
    ranges: list[tuple], distance_fn: Callable, cardinality: int
) -> list[tuple]:
    """Merge sorted ranges into at most ``MAX_RANGES``, preserving only the widest gaps."""
    gaps = {
        i: distance_fn(ranges[i - 1][1], ranges[i][0]) for i in range(1, len(ranges))
    }
    limit = (
        _MAX_HIGH_CARDINALITY_RANGES
        if cardinality > _HIGH_CARDINALITY_THRESHOLD
        else MAX_RANGES
    )
    split_indices = sorted(sorted(gaps, key=gaps.get, reverse=True)[: limit - 1])
    bounds = zip([0, *split_indices], [*split_indices, len(ranges)]) if ranges else ()
    return [(ranges[start][0], ranges[stop - 1][1]) for start, stop in bounds]


def compute_key_ranges(df: DataFrame, key_column: str) -> list[tuple[str, str]] | None:
    """Return ranges covering a string column's values, or ``None`` if there are too many values."""
    keys = df.select(key_column).dropna().distinct().take(_MAX_KEYS + 1)
    if len(keys) > _MAX_KEYS:
        return None
    points = sorted((value, value) for (value,) in keys)
    return _coalesce_ranges(
        points, lambda low, high: -len(commonprefix([low, high])), len(points)
    )


def build_scan_filter(
    df: DataFrame, time_column: str, key_column: str | None = None
) -> ScanFilter:
    """Build a filter for the months, hours and keys in ``df``. Spark merges consecutive hours."""
    hours = df.selectExpr(f"{time_bucket_index(time_column, HOUR)} AS hour").distinct()
    hours_by_month = aggregate(
        hours,
        year_and_month(time_bucket_start("hour", HOUR)),
        "sort_array(collect_list(hour)) AS hours",
    )
    starts_expr, ends_expr = (
        f"filter(hours, (hour, place) -> get(hours, place + {offset}) IS DISTINCT FROM hour + {offset})"
        for offset in (-1, 1)
    )
    month_rows = hours_by_month.selectExpr(
        "year", "month", starts_expr, ends_expr
    ).collect()
    hour_ranges = sorted(
        bounds for _, _, starts, ends in month_rows for bounds in zip(starts, ends)
    )
    n_hours = sum(end - start + 1 for start, end in hour_ranges)
    return ScanFilter(
        {month and Month(year, month) for year, month, _, _ in month_rows},
        _coalesce_ranges(hour_ranges, lambda low, high: high - low, n_hours),
        key_column and compute_key_ranges(df, key_column),
    )
