"""Hot key detection and salted joins for skewed data.

Sampling is used only for load balancing and never affects the result of a join.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from tickloom.functions.expressions import quoted
from tickloom.operators.tallies import sample_from_counts
from tickloom.schema import COUNT, build_schema
from tickloom.sources.tables import create_local_dataframe
from tickloom.sources.tasks import estimate_input_bytes

# Target sample size for skew detection, subject to a minimum sampling fraction.
_SKEW_SAMPLE_BYTES = 1 << 20
_MIN_SAMPLE_FRACTION = 0.001
# Salt buckets hash to arbitrary partitions, so an even load needs several small ones per partition.
_SALT_BUCKETS_PER_PARTITION = 4
_MIN_ROWS_PER_SALT_BUCKET = 32


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def max_hot_keys(spark: SparkSession) -> int:
    """Return an upper bound on the hot key count, as each fills over half a shuffle partition."""
    return 2 * shuffle_partitions(spark)


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _estimate_plan_bytes(plan) -> int:
    return int(plan.stats().sizeInBytes())


def exceeds_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether the input exceeds the broadcast threshold, a size any one task can handle."""
    return estimate_input_bytes(df) > _broadcast_threshold(df.sparkSession)


def skew_sample_fraction(df: DataFrame) -> float:
    """Return the fraction of rows to sample when estimating the key distribution."""
    return min(
        1.0,
        max(
            _MIN_SAMPLE_FRACTION, _SKEW_SAMPLE_BYTES / max(estimate_input_bytes(df), 1)
        ),
    )


def compute_salt_buckets(
    counts: Mapping[Hashable, int], total: int, fraction: float, hot_key_limit: int
) -> dict:
    """Map each hot key to its number of salt buckets, based on sampled row counts."""
    salt_buckets = {
        key: min(
            math.ceil(_SALT_BUCKETS_PER_PARTITION * load),
            int(count / fraction / _MIN_ROWS_PER_SALT_BUCKET),
        )
        for key, count in counts.items()
        if (load := hot_key_limit * count / total) > 1
    }
    return {
        key: num_buckets for key, num_buckets in salt_buckets.items() if num_buckets > 1
    }


def count_top_keys(sample_df: DataFrame, key: str) -> tuple[dict[Hashable, int], int]:
    """Return row counts for the most frequent keys and the total row count, ignoring null keys."""
    counts_df = sample_df.filter(f"{key} IS NOT NULL").rollup(key).count()
    counts = dict(
        counts_df.orderBy(desc("count")).take(max_hot_keys(sample_df.sparkSession) + 1)
    )
    return counts, counts.pop(None, 0)


def find_hot_keys(
    df: DataFrame, key: str, counts_df: DataFrame | None = None
) -> dict[Hashable, int]:
    """Return the salt bucket count for each key that would fill over half a shuffle partition.

    If per-key row counts are given in ``counts_df``, they are sampled instead of scanning ``df``.
    """
    if not exceeds_broadcast_threshold(df):
        return {}
    fraction = skew_sample_fraction(df)
    if counts_df is None:
        sample_df = df.select(key).sample(fraction, seed=0)
    else:
        sample_df = sample_from_counts(counts_df, fraction).filter("_drawn")
    counts, total = count_top_keys(sample_df, key)
    return compute_salt_buckets(counts, total, fraction, max_hot_keys(df.sparkSession))


def has_hot_group(
    df: DataFrame, by: Sequence[str], counts_df: DataFrame | None = None
) -> bool:
    """Return whether any group defined by ``by`` would fill over half a shuffle partition."""
    group_hash = f"xxhash64({', '.join(by)}) AS _group"
    group_counts_df = (
        None if counts_df is None else counts_df.selectExpr("*", group_hash)
    )
    return bool(find_hot_keys(df.selectExpr(group_hash), "_group", group_counts_df))


class Lookup(NamedTuple):
    """A lookup table and the join condition to apply in addition to key equality.

    Set ``bulky`` for tables built from arrays or similar strings. These compress so well that file
    size is no guide to in-memory size, so they are never broadcast. Set ``slim`` for tables with a
    few narrow rows per key. When shuffled, these use a shuffle hash join, which avoids sorting the
    other side.
    """

    table: DataFrame
    condition: str = "true"
    how: str = "inner"
    bulky: bool = False
    slim: bool = False

    def is_shuffled(self) -> bool:
        """Return whether Spark will plan a shuffle join. AQE may still replace it at run time."""
        estimated_bytes = _estimate_plan_bytes(
            self.table._jdf.queryExecution().optimizedPlan()
        )
        return self.bulky or estimated_bytes > _broadcast_threshold(
            self.table.sparkSession
        )


def _broadcast_salt_buckets(
    df: DataFrame, salt_buckets: Mapping[Hashable, int], key: str
) -> DataFrame:
    bucket_schema = build_schema(**{key: df.schema[key].dataType}, _parts=COUNT)
    return broadcast(
        create_local_dataframe(df.sparkSession, salt_buckets.items(), bucket_schema)
    )


def _join_salt_buckets(
    df: DataFrame, buckets_df: DataFrame, key: str, salt_expr: str
) -> DataFrame:
    return df.join(buckets_df, key, "left").selectExpr(
        *map(quoted, df.columns), salt_expr
    )


def with_salt(
    df: DataFrame,
    salt_buckets: Mapping[Hashable, int],
    key: str = "jid",
    spread_by: Sequence[str] = ("time", "host"),
) -> DataFrame:
    """Add ``_salt``, distributing each listed key's rows over its number of ``salt_buckets``."""
    hash_expr = f"xxhash64({', '.join(spread_by)})"
    salt_expr = (
        f"IF({key} IS NULL, {hash_expr}, pmod({hash_expr}, nvl(_parts, 1))) AS _salt"
    )
    return _join_salt_buckets(
        df, _broadcast_salt_buckets(df, salt_buckets, key), key, salt_expr
    )


def join_lookups(
    df: DataFrame,
    *lookups: Lookup,
    traffic: DataFrame | Mapping[Hashable, int] | None = None,
    key: str = "jid",
    spread_by: Sequence[str] = ("time", "host"),
) -> DataFrame:
    """Join a large DataFrame to lookups with few rows per ``key``, e.g. samples to job records.

    Spark decides whether to broadcast each lookup. For shuffle joins, hot keys are salted: their
    rows are distributed by a hash of ``spread_by`` and their lookup rows are replicated to every
    salt bucket. Null keys never match, so they are spread across all partitions. All lookups use
    the same salt and therefore share one shuffle.

    If ``df`` is expensive to compute, set ``traffic`` to its source table for hot key detection, or
    to precomputed hot keys. Input already salted by ``with_salt`` keeps its salt; in that case,
    pass the same salt bucket mapping as ``traffic``.
    """
    lookup_dfs, key_condition = [lookup.table for lookup in lookups], f"{key} = _key"
    is_salted = "_salt" in df.columns
    if is_salted or any(lookup.is_shuffled() for lookup in lookups):
        traffic = df if traffic is None else traffic
        hot_keys = (
            find_hot_keys(traffic, key) if isinstance(traffic, DataFrame) else traffic
        )
        df = df if is_salted else with_salt(df, hot_keys, key, spread_by)
        buckets_df = _broadcast_salt_buckets(df, hot_keys, key)
        explode_expr = "explode(sequence(0L, nvl(_parts, 1) - 1)) AS _part"
        lookup_dfs = [
            _join_salt_buckets(lookup_df, buckets_df, key, explode_expr)
            for lookup_df in lookup_dfs
        ]
        key_condition += " AND _salt = _part"

    for lookup_df, lookup in zip(lookup_dfs, lookups):
        if lookup.slim and lookup.is_shuffled():
            lookup_df = lookup_df.hint("shuffle_hash")
        keyed_df = (
            lookup_df.hint("merge") if lookup.bulky else lookup_df
        ).withColumnRenamed(key, "_key")
        join_condition = expr(f"{key_condition} AND ({lookup.condition})")
        df = df.join(keyed_df, join_condition, lookup.how).drop("_key", "_part")
    return df.drop("_salt")
