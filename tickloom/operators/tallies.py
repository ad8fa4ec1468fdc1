"""Per-key row counts that describe a table's distribution without rescanning it.

Spark does not prune columns in a streaming micro-batch, so even sampling reads the entire batch.
Each batch is therefore counted once, and operations that need only its keys reuse those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickloom.functions.clock import HOUR, time_bucket_index
from tickloom.operators.grouping import aggregate
from tickloom.schema import COUNT, build_schema
from tickloom.sources.tables import create_local_dataframe
from tickloom.sources.tasks import get_repartition_args

# Each task aggregates and sorts its rows, which takes about 600 bytes per row.
MOST_ROWS_PER_TASK = 250_000
# Use idle cores only if each output file would still have at least this many rows.
_MIN_ROWS_PER_TASK = 25_000


def count_by_key(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per distinct key, with its row count in ``_n_rows``."""
    return aggregate(df, by, "count(*) AS _n_rows")


def sample_from_counts(counts_df: DataFrame, fraction: float) -> DataFrame:
    """Sample a fraction of the counted rows, emitting each one's key with ``_drawn`` set to true.

    Keys with no sampled rows are retained with a null ``_drawn``.
    """
    sample_sizes_df = counts_df.selectExpr(
        "*", f"int(_n_rows * {fraction}D + rand(0)) AS _n_drawn"
    )
    return sample_sizes_df.selectExpr(
        "* EXCEPT (_n_rows, _n_drawn)",
        "explode_outer(array_repeat(true, _n_drawn)) AS _drawn",
    )


def repartition_by_hour_range(
    df: DataFrame, counts_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Repartition into hour ranges with similar row counts, identified by ``_task``.

    ``by`` must start with the timestamp column. An hour that spans several partitions is split by
    a hash of ``by``, so rows with equal keys are always colocated. Hours missing from ``counts_df``
    may go to any partition.
    """
    hour_expr = f"{time_bucket_index(by[0], HOUR)} AS _hour"
    hash_expr = f"xxhash64({', '.join(by)})"
    hourly_counts = aggregate(
        counts_df.dropna(subset=by[0]), [hour_expr], "sum(_n_rows)"
    ).collect()
    row_ranges, total = [], 0
    for hour, count in sorted(hourly_counts):
        row_ranges.append((hour, total, count))
        total += count

    spark, total = df.sparkSession, max(total, 1)
    usable_cores = min(
        spark.sparkContext.defaultParallelism, total // _MIN_ROWS_PER_TASK
    )
    num_partitions = max(
        total // MOST_ROWS_PER_TASK + 1, usable_cores, *get_repartition_args(df)
    )
    hours_df = create_local_dataframe(
        spark, row_ranges, build_schema(_hour=COUNT, _earlier=COUNT, _in_hour=COUNT)
    )
    position_expr = (
        f"nvl(_earlier + pmod({hash_expr}, _in_hour), pmod({hash_expr}, {total:d}))"
    )
    joined_df = df.selectExpr("*", hour_expr).join(broadcast(hours_df), "_hour", "left")
    assigned_df = joined_df.selectExpr(
        "*", f"int({position_expr} * {num_partitions:d} DIV {total:d}) AS _task"
    )
    return assigned_df.drop(*hours_df.columns).repartitionById(num_partitions, "_task")
