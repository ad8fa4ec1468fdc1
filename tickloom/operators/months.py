"""Operations on calendar months, the unit in which telemetry is processed and published.

When a table is known to be partitioned by the month of the given time column, its months come from
the partition values without reading a data column, and unwanted partitions are pruned. Any other
``year`` and ``month`` columns are treated as ordinary data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tickloom.functions.clock import Month, year_and_month
from tickloom.functions.expressions import over
from tickloom.operators.grouping import aggregate
from tickloom.sources.tables import MONTH_COLUMNS, is_partitioned_by_month


def _contiguous_ranges(months: Iterable[Month]) -> list[tuple[Month, Month]]:
    ranges: list[tuple[Month, Month]] = []
    for month in sorted(months):
        start = ranges.pop()[0] if ranges and ranges[-1][1] == month else month
        ranges.append((start, month.following))
    return ranges


def filter_by_months(
    df: DataFrame, time_column: str, months: Iterable[Month | None]
) -> DataFrame:
    """Keep the rows whose time falls in one of the months; ``None`` matches null times.

    The filter is a range predicate on the raw column, so it can be pushed down to the scan.
    """
    target_months = set(months)
    ranges = _contiguous_ranges(target_months - {None})

    def build_predicate(time: str) -> str:
        conditions = [
            f"{time} >= {start.first_day} AND {time} < {end.first_day}"
            for start, end in ranges
        ]
        return " OR ".join(
            [*conditions, f"{time} IS NULL" if None in target_months else "false"]
        )

    if is_partitioned_by_month(df, time_column):
        df = df.filter(build_predicate("make_date(year, month, 1)"))
    return df.filter(build_predicate(time_column))


def _select_year_month(df: DataFrame, time_column: str) -> DataFrame:
    if is_partitioned_by_month(df, time_column):
        return df.selectExpr(*(f"int({name}) AS {name}" for name in MONTH_COLUMNS))
    return df.selectExpr(*year_and_month(time_column))


def distinct_months(df: DataFrame, time_column: str) -> DataFrame:
    """Return the distinct ``year`` and ``month`` pairs, ignoring null times."""
    return _select_year_month(df, time_column).filter("month IS NOT NULL").distinct()


def collect_months(df: DataFrame, time_column: str) -> set[Month | None]:
    """Collect the distinct months to the driver, including ``None`` if any time is null."""
    months = _select_year_month(df, time_column).distinct().collect()
    return {month and Month(year, month) for year, month in months}


def numbered_months(samples: DataFrame) -> DataFrame:
    """Number the months with samples in calendar order. The window sees only one row per month."""
    ordinal = f"row_number() {over([], 'year, month')} AS ordinal"
    return (
        distinct_months(samples, "time")
        .selectExpr("*", ordinal)
        .orderBy(*MONTH_COLUMNS)
    )


def month_row_counts(samples: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count each month's distinct samples and job records; it can be exported if it has both."""
    sample_times = samples.distinct().selectExpr("time", "true AS is_sample")
    job_times = jobs.distinct().selectExpr("submit_time AS time", "false AS is_sample")
    counts = aggregate(
        sample_times.unionByName(job_times).filter("time IS NOT NULL"),
        year_and_month("time"),
        "count_if(is_sample) AS n_samples",
        "count_if(NOT is_sample) AS n_jobs",
    )
    return counts.selectExpr("*", "n_samples > 0 AND n_jobs > 0 AS has_data")
