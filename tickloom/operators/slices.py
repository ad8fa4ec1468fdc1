"""Range partitioning of skewed groups into slices with similar row counts.

A window over an entire group runs in a single task. This module samples the input to find groups
too large for one task and uses quantiles of the window ordering as slice boundaries. Each slice is
processed by its own task and receives what it needs from other slices as one aggregate row per
slice. All other groups are left unsliced.

The number of boundaries is a small multiple of the shuffle partition count, regardless of table
size. Their placement affects only load balancing, never results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, explode, expr

from tickloom.operators import skew
from tickloom.operators.grouping import aggregate
from tickloom.sources.scratch import cached

_SAMPLES_PER_SLICE = 24


def _group_hash_expr(by: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *by])}) AS _group"


@dataclass(frozen=True)
class SliceBoundaries:
    """Sorted boundaries (``_cuts``) for each skewed ``_group``, at most ``most_cuts`` per group."""

    by: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def fit(cls, df: DataFrame, by: Sequence[str], order_expr: str) -> SliceBoundaries:
        """Estimate boundaries along ``order_expr`` from the data to slice or its source table."""
        if not skew.exceeds_broadcast_threshold(df):
            return cls(by)
        spark = df.sparkSession
        fraction = skew.skew_sample_fraction(df)
        sample_df = df.sample(fraction, seed=0).selectExpr(
            _group_hash_expr(by), f"{order_expr} AS _position"
        )
        with cached(sample_df) as cached_df:
            counts, total = skew.count_top_keys(cached_df, "_group")
            slice_counts = skew.compute_salt_buckets(
                counts, total, fraction, skew.max_hot_keys(spark)
            )
            if not slice_counts:
                return cls(by)
            subsample_fraction = (
                _SAMPLES_PER_SLICE
                * sum(slice_counts.values())
                / sum(map(counts.get, slice_counts))
            )
            skewed_df = cached_df.filter(
                f"_group IN ({', '.join(f'{group}L' for group in slice_counts)})"
            )
            quantiles_expr = f"""filter(sort_array(collect_list(_position)),
                (position, place) -> (place + 1) % {_SAMPLES_PER_SLICE} = 0) AS _cuts"""
            boundaries_df = aggregate(
                skewed_df.sample(min(subsample_fraction, 1.0), seed=1),
                ["_group"],
                quantiles_expr,
            )
            arrow_table = boundaries_df.toArrow()
        max_boundaries = max(map(len, arrow_table["_cuts"]), default=0)
        return cls(
            by, spark.createDataFrame(arrow_table, boundaries_df.schema), max_boundaries
        )

    def and_shifted(self, offset: int) -> SliceBoundaries:
        """Return the existing boundaries plus a copy of each shifted by ``offset``."""
        if self.cuts is None:
            return self
        combined_boundaries = expr(
            f"sort_array(_cuts || transform(_cuts, cut -> cut + {offset:d}))"
        )
        return replace(
            self,
            cuts=self.cuts.withColumn("_cuts", combined_boundaries),
            most_cuts=2 * self.most_cuts,
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows of unskewed groups and the rows of skewed groups."""
        if self.cuts is None:
            return df, df.limit(0)
        hashed_df = df.selectExpr("*", _group_hash_expr(self.by))
        skewed_groups_df = broadcast(self.cuts.select("_group"))
        return tuple(
            hashed_df.join(skewed_groups_df, "_group", how).drop("_group")
            for how in ("left_anti", "left_semi")
        )

    def assign(self, df: DataFrame, order_expr: str) -> DataFrame:
        """Add ``_slice``, the 1-based slice index within a skewed group, or 0 for other groups."""
        if self.cuts is None:
            return df.selectExpr("*", "0 AS _slice")
        df = df.selectExpr("*", _group_hash_expr(self.by)).join(
            broadcast(self.cuts), "_group", "left"
        )
        df = df.selectExpr("*", "int(_cuts IS NOT NULL) AS _slice")
        for power in reversed(range(self.most_cuts.bit_length())):
            reached_boundary = f"get(_cuts, _slice + {2**power - 2}) <= {order_expr}"
            df = df.withColumn(
                "_slice", expr(f"IF({reached_boundary}, _slice + {2**power}, _slice)")
            )
        # explode blocks predicate pushdown, which would triple a filter at each binary search step.
        return df.drop("_group", "_cuts").withColumn("_slice", explode(array("_slice")))


def aggregate_slices(
    sliced_df: DataFrame, by: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Aggregate the skewed groups to one row per slice."""
    return aggregate(sliced_df.filter("_slice > 0"), [*by, "_slice"], *agg_exprs)


def join_slice_aggregates(
    sliced_df: DataFrame, by: Sequence[str], aggregates_df: DataFrame
) -> DataFrame:
    """Left join per-slice values derived from ``aggregate_slices``. Unmatched rows get nulls."""
    aliases = {name: f"_carried_{name}" for name in (*by, "_slice")}
    join_condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    joined_df = sliced_df.join(
        broadcast(aggregates_df.withColumnsRenamed(aliases)), join_condition, "left"
    )
    return joined_df.drop(*aliases.values())
