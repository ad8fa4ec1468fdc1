"""Exact deduplication of whole rows. Nulls compare equal, as do NaNs; array order matters.

Duplicates are aggregated map-side before the shuffle, so a row that occurs a billion times is
shuffled only once per task. Range partitioning the result for storage would then need a second
shuffle. To avoid it, rows are range partitioned first and deduplicated within each partition,
unless sampling detects a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from tickloom.functions.expressions import quoted
from tickloom.operators.grouping import aggregate
from tickloom.operators.sieve import split_by_bloom_filter
from tickloom.operators.skew import Lookup, has_hot_group, exceeds_broadcast_threshold
from tickloom.operators.tallies import repartition_by_hour_range
from tickloom.schema import TICK_KEY
from tickloom.sources.tasks import get_repartition_args


def _aggregate_duplicates(
    df: DataFrame,
    columns: Sequence[str],
    agg_exprs: Sequence[str],
    range_cols: Sequence[str],
    traffic: DataFrame,
    tally: DataFrame | None = None,
) -> DataFrame:
    if not range_cols:
        return aggregate(df, columns, *agg_exprs)
    if has_hot_group(traffic, range_cols, tally):
        deduplicated = aggregate(df, columns, *agg_exprs)
        return deduplicated.repartitionByRange(
            *get_repartition_args(df, *range_cols), xxhash64(*columns)
        )
    if tally is not None:
        repartitioned = repartition_by_hour_range(df, tally, range_cols)
        return aggregate(repartitioned, [*columns, "_task"], *agg_exprs).drop("_task")
    return aggregate(
        df.repartitionByRange(*get_repartition_args(df, *range_cols)),
        columns,
        *agg_exprs,
    )


def deduplicate_with_counts(
    df: DataFrame, in_ranges_of: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows and add each row's number of occurrences as ``n_copies``.

    If ``in_ranges_of`` is given, the result is range partitioned by those columns.
    """
    columns = [quoted(name) for name in df.columns]
    return _aggregate_duplicates(
        df, columns, ["count(*) AS n_copies"], in_ranges_of, traffic=df
    )


def prefilter_matching_rows(
    existing: DataFrame, incoming: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return a superset of ``filter_matching_rows`` without a shuffle.

    Large tables are narrowed with a Bloom filter on the tick key.
    """
    same_type_cols = {name for name, _ in set(existing.dtypes) & set(incoming.dtypes)}
    key_cols = [name for name in TICK_KEY if name in columns and name in same_type_cols]
    return (
        split_by_bloom_filter(existing, incoming, key_cols)[0]
        if key_cols and exceeds_broadcast_threshold(existing)
        else existing
    )


def filter_matching_rows(
    existing: DataFrame, incoming: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the existing rows that match an incoming row on ``columns``.

    Values are compared as they would be in a union of the two tables. If Spark can broadcast the
    incoming keys, no existing row is shuffled; otherwise the existing rows are prefiltered.
    """
    keys = incoming.selectExpr(
        *(f"{name} AS _delivered_{name}" for name in columns)
    ).distinct()
    join_condition = " AND ".join(f"{name} <=> _delivered_{name}" for name in columns)
    if Lookup(keys).is_shuffled():
        existing = prefilter_matching_rows(existing, incoming, columns)
    return existing.join(keys, expr(join_condition), "left_semi")


def find_new_rows(
    incoming: DataFrame,
    existing: DataFrame,
    columns: Sequence[str],
    *agg_exprs: str,
    in_ranges_of: Sequence[str] = (),
    tally: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct incoming rows that match no existing row on ``columns``.

    ``agg_exprs`` are additional aggregates over each new row's duplicates. If ``in_ranges_of``, a
    subset of ``columns``, is given, the result is range partitioned by it. If its first column is
    a timestamp, a ``tally`` with those columns saves two passes over the rows; the partition
    bounds then come from its hourly counts.
    """
    existing_keys = existing.selectExpr(*columns, "true AS _stored")
    combined = incoming.selectExpr("*", "false AS _stored").unionByName(
        existing_keys, allowMissingColumns=True
    )
    agg_exprs = ("bool_or(_stored) AS _stored", *agg_exprs)
    deduplicated = _aggregate_duplicates(
        combined, columns, agg_exprs, in_ranges_of, traffic=incoming, tally=tally
    )
    return deduplicated.filter("NOT _stored").drop("_stored")
