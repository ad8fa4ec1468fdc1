"""Bloom filtering before a join to avoid shuffling rows that cannot match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tickloom.operators.grouping import aggregate

SIEVE_BITS = 1 << 25


def split_by_bloom_filter(
    df: DataFrame, other_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``other_df`` on ``columns`` and rows that cannot.

    Each row of ``other_df`` sets one bit in a fixed-size broadcast bitmap, so the false positive
    rate grows with its number of keys. The columns must have the same types in both DataFrames.
    """
    bit_index = f"pmod(xxhash64({', '.join(columns)}), {SIEVE_BITS})"
    word_index = f"{bit_index} DIV 64"
    bit_mask = f"shiftleft(1L, int({bit_index} % 64))"
    bitmap_df = aggregate(
        other_df, [f"{word_index} AS _word"], f"bit_or({bit_mask}) AS _bits"
    )
    is_set = expr(f"{word_index} = _word AND (_bits & {bit_mask}) <> 0")
    return tuple(
        df.join(broadcast(bitmap_df), is_set, how) for how in ("left_semi", "left_anti")
    )
