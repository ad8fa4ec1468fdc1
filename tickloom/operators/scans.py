"""Running totals and exact percentiles over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tickloom.functions.expressions import PRECEDING_ROWS_FRAME, over, quoted
from tickloom.operators.grouping import aggregate
from tickloom.operators.slices import (
    SliceBoundaries,
    join_slice_aggregates,
    aggregate_slices,
)

_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    aggregations: Mapping[str, str],
) -> DataFrame:
    """Add running (``<column>_so_far``) and whole-group (``<column>_in_all``) aggregates.

    ``aggregations`` maps columns to ``sum``, ``min`` or ``max``. Rows that tie on ``order_cols``
    share a running value and are processed in one task, so end the ordering with a tiebreaker if
    many rows can tie.
    """
    sort_key = f"struct({', '.join(order_cols)})"
    sliced = SliceBoundaries.fit(df, group_cols, sort_key).assign(df, sort_key)
    slice_key = [*group_cols, "_slice"]

    partial_aggs = []
    carry_exprs = []
    window_exprs = []
    output_exprs = []
    for name, agg_func in aggregations.items():
        partial_aggs.append(f"{agg_func}({name}) AS {name}")
        carry_exprs.append(
            f"{agg_func}({name}) {over(group_cols, '_slice', PRECEDING_ROWS_FRAME)} AS _earlier_{name}"
        )
        carry_exprs.append(f"{agg_func}({name}) {over(group_cols)} AS _all_{name}")
        window_exprs.append(
            f"{agg_func}({name}) {over(slice_key, ', '.join(order_cols))} AS _running_{name}"
        )
        window_exprs.append(f"{agg_func}({name}) {over(slice_key)} AS _own_{name}")
        running_expr = _MERGE_TEMPLATES[agg_func].format(
            f"_earlier_{name}", f"_running_{name}"
        )
        output_exprs += [
            f"{running_expr} AS {name}_so_far",
            f"nvl(_all_{name}, _own_{name}) AS {name}_in_all",
        ]

    carry_over = aggregate_slices(sliced, group_cols, *partial_aggs).selectExpr(
        *slice_key, *carry_exprs
    )
    joined = join_slice_aggregates(
        sliced.selectExpr("*", *window_exprs), group_cols, carry_over
    )
    return joined.selectExpr(*map(quoted, df.columns), *output_exprs)


def percentile_expr(column: str, count_col: str, percent: int) -> str:
    """Build an aggregate for the smallest value whose cumulative count reaches ``percent``.

    Requires the ``running_totals`` columns of ``count_col``.
    """
    return f"min(IF(100 * {count_col}_so_far >= {percent:d} * {count_col}_in_all, {column}, NULL))"


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group, ignoring nulls.

    Each is the value at ascending rank ``ceil(percent * n / 100)`` among the group's n values.
    ``percentiles`` maps output column names to integer percentages.
    """
    counts = aggregate(
        df.filter(f"{column} IS NOT NULL"), [*group_cols, column], "count(*) AS n"
    )
    agg_exprs = (
        f"{percentile_expr(column, 'n', percent)} AS {name}"
        for name, percent in percentiles.items()
    )
    return aggregate(
        running_totals(counts, group_cols, [column], {"n": "sum"}),
        group_cols,
        *agg_exprs,
    )
