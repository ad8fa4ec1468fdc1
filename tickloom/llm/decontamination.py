"""Benchmark decontamination: find exact and fuzzy matches of benchmark items in a corpus.

An item of ``m`` words may differ from a passage by ``k = floor(error_rate * m)`` word insertions,
deletions or substitutions. If the item is split into ``k + 1`` segments, at least one must match
exactly (pigeonhole principle). Edit distance is therefore only computed around exact segment
matches, with no false negatives.

Matching ignores case, punctuation and whitespace. Items without words match nothing, and a very
short item matches wherever its words occur. The benchmark is sent to the executors in blocks of
bounded size, so document text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, inline, sort_array, struct

from tickloom.llm.batches import map_texts, ranges, text_or_empty
from tickloom.llm.edit_distance import find_closest_substring
from tickloom.llm.selection import drop_rejected
from tickloom.llm.words import SpanHasher, Words
from tickloom.sources.scratch import materialize

BLOCK_CHARS = 4 << 20
# Long segments are looked up by prefix, since any full match also matches the prefix.
_PROBE_WORDS = 8
_PREFILTER_BITS = 20
_MATCHES_SCHEMA = (
    "matches array<struct<item_id: long, distance: int, start: long, end: long>>"
)


class _PieceIndex:
    """Index of the segments in one block of benchmark items, sorted by hash."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], error_rate: float
    ) -> None:
        words = Words(pa.array([text for _, text in items], pa.string()))
        self.item_ids = [item_id for item_id, _ in items]
        self.patterns = [
            " ".join(words.spelt(*span))
            for span in zip(words.offsets, words.offsets[1:])
        ]
        self.sizes = words.counts
        self.budgets = np.floor(error_rate * self.sizes + 1e-9).astype(np.int64)

        n_segments = np.where(self.sizes > 0, self.budgets + 1, 0)
        item_idx = np.repeat(np.arange(len(items)), n_segments)
        segment_idx = ranges(np.zeros(len(items), np.int64), n_segments)
        starts, ends = (
            (segment_idx + offset) * self.sizes[item_idx] // n_segments[item_idx]
            for offset in (0, 1)
        )
        lengths = np.minimum(ends - starts, _PROBE_WORDS)
        positions = words.offsets[item_idx] + starts
        hashes = SpanHasher(words.hashes)(positions, positions + lengths)

        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.owners = item_idx[order]
        self.starts = starts[order]
        self.lengths = np.unique(lengths).tolist()
        self.screen = np.zeros(1 << _PREFILTER_BITS, bool)
        self.screen[hashes >> (64 - _PREFILTER_BITS)] = True

    def _hits(self, words: Words) -> np.ndarray:
        """Return segment matches as a two-row array of word positions and segment indices."""
        hash_span = SpanHasher(words.hashes)
        hits = [np.empty((2, 0), np.int64)]
        for length in self.lengths:
            probes = hash_span(slice(None, -length), slice(length, None))
            positions = np.flatnonzero(self.screen[probes >> (64 - _PREFILTER_BITS)])
            first_match = np.searchsorted(self.hashes, probes[positions])
            n_matches = (
                np.searchsorted(self.hashes, probes[positions], "right") - first_match
            )
            hits.append(
                np.stack(
                    [np.repeat(positions, n_matches), ranges(first_match, n_matches)]
                )
            )
        return np.hstack(hits)

    def _windows(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Return candidate (item index, start, end) windows, merging overlaps to avoid rescans."""
        positions, segment_idx = self._hits(words)
        item_idx = self.owners[segment_idx]
        text_idx = words.owners[positions]
        item_starts = positions - self.starts[segment_idx]
        starts = np.maximum(
            item_starts - self.budgets[item_idx], words.offsets[text_idx]
        )
        ends = np.minimum(
            item_starts + (self.sizes + self.budgets)[item_idx],
            words.offsets[text_idx + 1],
        )

        stride = len(words.hashes) + 1
        starts = np.sort(item_idx * stride + starts)
        ends = np.sort(item_idx * stride + ends)
        is_new_window = starts >= np.append(0, ends)[:-1]
        item_idx, starts = np.divmod(starts[is_new_window], stride)
        return zip(
            item_idx.tolist(),
            starts.tolist(),
            (ends[np.roll(is_new_window, -1)] % stride).tolist(),
        )

    def search(self, texts: pa.Array) -> list[list]:
        """Return the closest passage for every benchmark item found in each text."""
        words = Words(texts)
        matches_by_text: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for item_idx, start, end in self._windows(words):
            pattern = self.patterns[item_idx].split(" ")
            best = matches_by_text[words.owners[start]]
            max_distance = (
                best[item_idx][1] - 1 if item_idx in best else self.budgets[item_idx]
            )
            if match := find_closest_substring(
                pattern, words.spelt(start, end), max_distance
            ):
                distance, match_start, match_end = match
                span = words.span_in_text(start + match_start, start + match_end - 1)
                best[item_idx] = (self.item_ids[item_idx], distance, *span)
        return [[list(matches.values()) for matches in matches_by_text]]


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[tuple]]:
    block, remaining_chars = [], block_chars
    items = benchmark.select(col("item_id").cast("long"), text_or_empty()).distinct()
    for item in items.toLocalIterator(prefetchPartitions=True):
        if block and len(item.text) >= remaining_chars:
            yield block
            block, remaining_chars = [], block_chars
        block.append(tuple(item))
        remaining_chars -= len(item.text) + 1
    yield block


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per benchmark item found in each document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. The result has ``doc_id``,
    ``item_id``, ``distance``, ``start`` and ``end`` for the closest passage, with ties going to the
    earliest. Offsets are zero-based character positions and ``end`` is exclusive. The corpus is
    scanned once per benchmark block.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    block_results = []
    for block in _iter_benchmark_blocks(benchmark, block_chars):
        matches = map_texts(
            docs, _PieceIndex(block, error_rate).search, _MATCHES_SCHEMA
        )
        block_results.append(
            materialize(matches.select("doc_id", inline("matches")), "passages")
        )
    return reduce(DataFrame.union, block_results)


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Return ``contaminated``, ``n_items`` and ``passages`` (sorted by item) for each document.

    Matches are aggregated across rows with the same ``doc_id``.
    """
    passage = struct("item_id", "distance", "start", "end")
    passages_by_doc = (
        find_passages(docs, benchmark, error_rate)
        .groupBy(col("doc_id").alias("found_in"))
        .agg(sort_array(collect_set(passage)).alias("found"))
    )
    return (
        docs.select("doc_id")
        .join(passages_by_doc, expr("doc_id <=> found_in"), "left")
        .selectExpr(
            "doc_id",
            "found IS NOT NULL AS contaminated",
            "nvl(array_size(found), 0) AS n_items",
            "nvl(found, array()) AS passages",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Drop documents that match a benchmark item, including all rows with the same ``doc_id``."""
    return drop_rejected(docs, find_passages(docs, benchmark, error_rate))
