"""Grouped aggregation and ranking using SQL expression strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickloom.functions.expressions import over


def aggregate(df: DataFrame, group_by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply ``groupBy`` and ``agg`` with keys and aggregates given as SQL, as in ``selectExpr``."""
    return df.groupBy(*map(expr, group_by)).agg(*map(expr, agg_exprs))


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number in ``place``.

    Spark applies the limit within each task before the shuffle, so large groups don't cause skew.
    """
    ranked = df.selectExpr("*", f"row_number() {over(group_by, order_by)} AS place")
    return ranked.filter(f"place <= {n:d}")
