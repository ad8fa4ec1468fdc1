"""SimHash near-duplicate detection, using the pigeonring principle to find and prune candidates.

Split the 64 bits into ``m`` segments on a ring. If two fingerprints differ in at most ``t`` bits,
there is a starting segment from which every chain of ``l`` consecutive segments differs in at most
``l * t / m`` bits (Qin and Xiao, 2018). Chains whose threshold is below one bit must match exactly,
so they serve as the join key. Longer chains prune the candidate pairs before the full Hamming
distance is computed.

Identical fingerprints are deduplicated first, and oversized buckets are split without losing any
matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import map_batches, lengths_to_offsets, segment_sums
from tickloom.llm.selection import select_kept_docs
from tickloom.operators.graphs import connected_components
from tickloom.operators.skew import Lookup, join_lookups
from tickloom.sources.scratch import materialize

BUCKET_ROWS = 512
_HASH_BATCH_SIZE = 1 << 12
_WORDS_SQL = (
    "regexp_extract_all(translate(nvl(string(text), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',"
    r" 'abcdefghijklmnopqrstuvwxyz'), r'[^\x20\x09-\x0D]+', 0)"
)


def _majority_bits(hashes: pa.ListArray) -> np.ndarray:
    """For each list of hashes, return the bits that are set in more than half of them."""
    lengths = hashes.value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)
    flat_hashes = hashes.flatten().to_numpy()
    bit_counts = np.zeros((len(hashes), 64), np.int64)
    for start in range(0, len(flat_hashes), _HASH_BATCH_SIZE):
        chunk = flat_hashes[start : start + _HASH_BATCH_SIZE]
        low = np.searchsorted(offsets, start, "right") - 1
        high = np.searchsorted(offsets, start + len(chunk))
        chunk_offsets = np.clip(offsets[low : high + 1] - start, 0, len(chunk))
        bits = np.unpackbits(chunk.view(np.uint8)).astype(np.uint16)
        # Sum four 16-bit counters per uint64; chunks are too small for a counter to overflow.
        sums = segment_sums(
            bits.view(np.uint64).reshape(-1, 16), chunk_offsets, np.uint64
        )
        bit_counts[low:high] += sums.view(np.uint16)
    return np.packbits(2 * bit_counts > lengths[:, None]).view(np.int64)


def _fingerprint_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {"doc_id": batch[0], "fingerprint": _majority_bits(batch[1])}
        )


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` of each document's full text.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words`` words
    (or all words, if there are fewer) contributes its XXH64 hash. A text without words gets 0.
    """
    shingle = ", ".join(f"get(words, at + {offset})" for offset in range(shingle_words))
    starts = f"sequence(0, greatest(size(words) - {shingle_words:d}, 0))"
    hashes = f"transform({starts}, at -> xxhash64(concat_ws(' ', {shingle})))"
    words = docs.selectExpr("bigint(doc_id) AS doc_id", f"{_WORDS_SQL} AS words")
    hashed = words.selectExpr(
        "doc_id", f"IF(size(words) = 0, array(), {hashes}) AS hashes"
    )
    return map_batches(hashed, _fingerprint_batches, "doc_id long, fingerprint long")


@dataclass(frozen=True)
class SegmentRing:
    """A ring of ``2 * max_distance + 1`` segments, so near duplicates share two adjacent ones."""

    max_distance: int

    @property
    def size(self) -> int:
        """The number of segments."""
        return 2 * self.max_distance + 1

    def chain(self, start: int, length: int) -> str:
        """Return the bitmask of ``length`` consecutive segments from ``start`` as a SQL literal."""
        bits = (
            bit
            for bit in range(64)
            if (bit * self.size // 64 - start) % self.size < length
        )
        return f"{sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)}L"

    def within_budgets(self, start: int, xor_expr: str) -> str:
        """Build a SQL predicate that every chain from ``start`` is within its distance threshold.

        The full ring is excluded. An odd-length chain has the same threshold as the next longer
        one, so it needs no separate check.
        """
        conditions = (
            f"bit_count({xor_expr} & {self.chain(start, length)})"
            f" <= {length * self.max_distance // self.size}"
            for length in range(2, self.size, 2)
        )
        return f"({' AND '.join(['true', *conditions])})"

    def links(self, start: str, xor_expr: str) -> str:
        """Build a SQL predicate for near duplicates whose first viable segment is ``start``."""
        cases = (
            f"WHEN {self.within_budgets(i, xor_expr)} THEN {i}"
            for i in range(self.size)
        )
        first_viable = f"CASE {' '.join(cases)} END"
        within_distance = f"bit_count({xor_expr}) <= {self.max_distance}"
        return f"IF({first_viable} = {start}, {within_distance}, false)"


def _left_join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_col: str
) -> DataFrame:
    return join_lookups(
        df, Lookup(lookup_df, how="left"), key=key, spread_by=[salt_col]
    )


def _split_into_buckets(
    distinct_df: DataFrame, ring: SegmentRing, bucket_rows: int
) -> Iterator[DataFrame]:
    """Assign fingerprints to size-bounded buckets so that every near-duplicate pair shares one.

    Fingerprints in a bucket match on its masked bits. For an oversized bucket, the remaining bits
    are split into ``max_distance + 1`` groups; near duplicates must also match on one of these.
    """
    n_groups = ring.max_distance + 1
    unmasked = "filter(sequence(0, 63), bit -> bit_get(mask, bit) = 0)"
    refined_masks = (
        f"transform(sequence(0, {n_groups - 1}), part -> aggregate(filter({unmasked}, (bit, at) ->"
        f" at % {n_groups} = part), mask, (wider, bit) -> wider | shiftleft(1L, bit)))"
    )
    masks = ", ".join(ring.chain(start, 2) for start in range(ring.size))
    df = distinct_df.selectExpr(
        "fingerprint", f"posexplode(array({masks})) AS (start, mask)"
    )
    while True:
        df = df.selectExpr("*", "xxhash64(start, mask, fingerprint & mask) AS bucket")
        bucket_sizes = df.groupBy("bucket").count()
        oversized = materialize(
            bucket_sizes.filter(f"count > {bucket_rows:d}"), "crowded-buckets"
        )
        if oversized.isEmpty():
            yield df
            return
        df = materialize(
            _left_join_lookup(df, oversized, "bucket", "fingerprint"), "buckets"
        )
        yield df.filter("count IS NULL").drop("count")
        df = df.filter("count IS NOT NULL")
        df = df.selectExpr("fingerprint", "start", f"explode({refined_masks}) AS mask")


def find_close_pairs(
    distinct_df: DataFrame, max_distance: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Find all pairs ``a < b`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    Pairs from oversized buckets may be returned more than once.
    """
    if max_distance < 0 or bucket_rows < 2**max_distance:
        raise ValueError(
            "max_distance must be 0 or more, and bucket_rows 2 ** max_distance or more"
        )
    ring = SegmentRing(max_distance)
    bucketed = reduce(
        DataFrame.unionByName, _split_into_buckets(distinct_df, ring, bucket_rows)
    )
    left = bucketed.selectExpr("bucket", "start", "fingerprint AS a")
    right = bucketed.selectExpr("bucket", "start", "fingerprint AS b")
    is_match = f"a < b AND {ring.links('start', '(a ^ b)')}"
    return left.join(right, ["bucket", "start"]).filter(is_match).select("a", "b")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the component's smallest id.

    Fingerprints within Hamming distance ``max_distance`` are connected, so all texts without words
    share a component. ``component_id`` is null only if every id in the component is null.
    """
    doc_fingerprints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct_df = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    distinct_df = materialize(distinct_df, "distinct-fingerprints")
    components = connected_components(find_close_pairs(distinct_df, max_distance))
    members = components.withColumnRenamed("node", "fingerprint").join(
        distinct_df, "fingerprint"
    )
    members = materialize(members, "linked-fingerprints")
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("least_id"))
    member_min_ids = _left_join_lookup(
        members, min_ids, "component", "fingerprint"
    ).select("fingerprint", "least_id")
    component_ids = distinct_df.join(member_min_ids, "fingerprint", "left").selectExpr(
        "fingerprint", "nvl(least_id, first_id) AS component_id"
    )
    doc_components = _left_join_lookup(
        doc_fingerprints, component_ids, "fingerprint", "doc_id"
    )
    return doc_components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns."""
    components = find_near_duplicates(docs, shingle_words, max_distance)
    return select_kept_docs(
        docs, components.selectExpr("doc_id", "doc_id <=> component_id AS kept")
    )
