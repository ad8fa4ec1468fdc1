"""The persisted sample history: deduplication, merging of late-arriving data, and rollups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tickloom import schema
from tickloom.functions.clock import HOUR, month_start, slot_start
from tickloom.functions.expressions import is_finite, all_not_null
from tickloom.operators.grouping import aggregate
from tickloom.operators.months import filter_by_months, collect_months
from tickloom.operators.repeats import (
    deduplicate_with_counts,
    filter_matching_rows,
    find_new_rows,
)
from tickloom.sources.tables import read_by_month, write_by_month

STORED_SAMPLES = schema.build_schema(
    **schema.column_types(schema.SAMPLES), first_arrived_at=schema.TIME
)

# Period start expression for each rollup tier, from finest to coarsest.
_ROLLUP_TIERS = {
    "hour": slot_start("period_start", HOUR),
    "day": "CAST(CAST(period_start AS DATE) AS TIMESTAMP_NTZ)",
    "month": f"CAST({month_start('period_start')} AS TIMESTAMP_NTZ)",
}


def create_sample_store(samples: DataFrame, path: str) -> None:
    """Create a table from the deduplicated samples, treating all of them as on time."""
    schema.require_types(samples, schema.SAMPLES, "the sample table")
    columns = schema.SAMPLES.names
    deduplicated_df = deduplicate_with_counts(
        samples.selectExpr(*columns), in_ranges_of=schema.TICK_KEY
    )
    on_time_df = deduplicated_df.selectExpr(
        *columns, "CAST(NULL AS TIMESTAMP_NTZ) AS first_arrived_at"
    )
    write_by_month(on_time_df, path, "time", rebalance=False)


def read_sample_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored samples, including ``first_arrived_at``, ``year`` and ``month``."""
    return read_by_month(spark, path, STORED_SAMPLES)


def merge_late_samples(late_df: DataFrame, path: str) -> None:
    """Append late-arriving samples not yet in the table, each with its earliest arrival time.

    Only the affected month partitions are read and no files are rewritten. The merge is idempotent,
    so a retry after an interruption adds only the missing rows. A corrected value is stored
    alongside the original.
    """
    schema.require_types(late_df, schema.LATE_SAMPLES, "the late samples")
    columns = schema.SAMPLES.names
    stored_df = filter_by_months(
        read_sample_store(late_df.sparkSession, path),
        "time",
        collect_months(late_df, "time"),
    )
    new_df = find_new_rows(
        late_df,
        filter_matching_rows(stored_df, late_df, columns),
        columns,
        "min(arrived_at) AS first_arrived_at",
    )
    write_by_month(new_df, path, "time", mode="append")


def downsample(samples: DataFrame, output_dir: str) -> DataFrame:
    """Write hourly, daily and monthly rollups of each host's metrics and return their union.

    The samples are read once: each coarser tier is rolled up from the stored tier below it.
    """
    valid_df = samples.filter(
        f"{all_not_null('time', 'host', 'event')} AND {is_finite('value')}"
    ).distinct()
    source_df = valid_df.selectExpr(
        "time AS period_start",
        "host",
        "event",
        "1L AS n_samples",
        *(f"value AS {stat}_value" for stat in ("min", "max", "mean")),
    )
    tier_dfs = []
    for tier, period_expr in _ROLLUP_TIERS.items():
        rollup_df = aggregate(
            source_df,
            [f"{period_expr} AS period_start", "host", "event"],
            "sum(n_samples) AS n_samples",
            "min(min_value) AS min_value",
            "max(max_value) AS max_value",
            "sum(mean_value * n_samples) / sum(n_samples) AS mean_value",
        )
        path = f"{output_dir}/tier={tier}"
        rollup_df.write.parquet(path)
        source_df = samples.sparkSession.read.schema(rollup_df.schema).parquet(path)
        tier_dfs.append(source_df.selectExpr(f"'{tier}' AS tier", "*"))
    return reduce(DataFrame.unionByName, tier_dfs)
