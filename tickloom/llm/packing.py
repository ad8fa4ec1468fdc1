"""Pack document pieces into training sequences using shortest-pack-first histogram packing.

Packing is planned from the length histogram alone (Krell, Kosec, Perez and Fitzgibbon, 2021), so
the plan has at most two patterns per length regardless of corpus size. The n-th piece of a given
length is then assigned to the plan's n-th slot for that length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, sort_array, struct
from pyspark.sql.types import StructType

from tickloom.functions.expressions import quoted
from tickloom.llm.tokenization import ID_BYTES
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import create_local_dataframe

# Salt each length into this many window partitions so its pieces aren't all ranked in one task.
_RANK_PARTITIONS = 1024
_PLACEMENT_SCHEMA = (
    "length long, first_rank long, end_rank long, repeats long,"
    " first_sequence long, first_offset long"
)


class PackingPattern(NamedTuple):
    """``count`` sequences, each holding pieces of the given ``lengths`` and ``used`` tokens."""

    used: int
    lengths: tuple[int, ...]
    count: int


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign lengths in descending order, each to the shortest packs with enough free capacity."""
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    packs: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if packs and packs[0].used + length <= capacity:
                shortest, repeats = heapq.heappop(packs), 1
                if shortest.count > remaining:
                    heapq.heappush(
                        packs, shortest._replace(count=shortest.count - remaining)
                    )
            else:
                # No existing pack has room, so start a new one with as many pieces as fit.
                shortest = PackingPattern(0, (), remaining)
                repeats = min(capacity // length, remaining)
            count = min(shortest.count, remaining // repeats)
            lengths = shortest.lengths + (length,) * repeats
            heapq.heappush(
                packs, PackingPattern(shortest.used + length * repeats, lengths, count)
            )
            remaining -= count * repeats
    return sorted(packs, reverse=True)


def _places(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and placement for each of the few distinct lengths in each pattern."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, run in groupby(pattern.lengths):
            repeats = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += repeats * pattern.count
            yield length, first_rank, next_rank[length], repeats, sequence_id, offset
            offset += length * repeats
        sequence_id += pattern.count


def _rank_pieces(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, in an order set only by ``doc_id`` and ``start``."""
    salted_df = pieces.selectExpr(
        "*", f"pmod(xxhash64(piece.doc_id, piece.start), {_RANK_PARTITIONS}) AS part"
    )
    offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY part) - count AS earlier"
    )
    offsets_df = (
        salted_df.groupBy("length", "part")
        .count()
        .selectExpr("length", "part", offset_expr)
    )
    row_number_expr = "row_number() OVER (PARTITION BY length, part ORDER BY piece.doc_id, piece.start)"
    return salted_df.join(offsets_df, ["length", "part"]).selectExpr(
        "piece", "length", f"earlier + {row_number_expr} - 1 AS rank"
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id``, contiguous from 0, and its ``offset`` in that sequence.

    Pieces need ``doc_id``, ``start`` and a ``length`` of at most ``capacity``. Other columns pass
    through, except that existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate
    pieces each get their own slot.
    """
    passthrough_cols = [
        quoted(name) for name in pieces.drop("sequence_id", "offset").columns
    ]
    nested_df = pieces.select(
        col("length").cast("long"), struct(*passthrough_cols).alias("piece")
    )
    materialized_df = materialize(nested_df, "pieces")
    patterns = plan_patterns(
        dict(materialized_df.groupBy("length").count().take(capacity + 1)), capacity
    )
    placements_df = create_local_dataframe(
        pieces.sparkSession, _places(patterns), StructType.fromDDL(_PLACEMENT_SCHEMA)
    )
    return (
        _rank_pieces(materialized_df)
        .join(broadcast(placements_df), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
        )
    )


def assemble_sequences(
    packed_df: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, the padded ``ids`` and its ``pieces``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    pad_literal = f"X'{pad_id.to_bytes(ID_BYTES, 'little').hex()}'"
    pad_count_expr = f"IF(bit_count(n_tokens) = 1, 0, {capacity:d} - n_tokens)"
    parts = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "aggregate(parts.ids, X'', (head, tail) -> head || tail)"
            f" || rpad(X'', int({ID_BYTES} * {pad_count_expr}), {pad_literal}) AS ids",
            "transform(parts, p -> (p.offset, p.doc_id, p.start, p.length)) AS pieces",
        )
    )
