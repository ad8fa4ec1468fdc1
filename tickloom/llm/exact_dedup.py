"""Exact deduplication using a sharded cuckoo filter index of document digests.

Only digests are shuffled to the shards. A digest that misses its shard's filter is new, so its text
is not read again. Texts whose digest hits the filter are bucketed by digest and compared in full,
so neither false positives nor hash collisions can merge different texts.

Texts must be identical to match; null is treated as an empty string. Duplicate counts are
pre-aggregated within each task before any shuffle, and large duplicate groups are salted when the
results are joined back.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode
from pyspark.sql.types import StructType

from tickloom.llm.cuckoo import CuckooFilter
from tickloom.llm.selection import filter_by_ids, select_kept_docs
from tickloom.operators.skew import Lookup, join_lookups, shuffle_partitions
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import create_local_dataframe

DIGESTS_PER_SHARD = 500_000
_MIN_STEP = 64
# One row per shard: its filter, its digests and their reference counts, and its filter hits.
_SHARD_SCHEMA = "shard long, slots binary, digests array<long>, copies array<long>, hits array<long>"


def _count_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = (
            pa.table(batch).group_by(["shard", "digest"]).aggregate([([], "count_all")])
        )
        yield from counts.rename_columns({"count_all": "n"}).to_batches()


def _sum_digest_counts(digest_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    digests, inverse = np.unique(
        digest_counts["digest"].to_numpy(), return_inverse=True
    )
    return digests, np.bincount(inverse, digest_counts["n"].to_numpy()).astype(np.int64)


class _Shard:
    """One shard row of the index, deserialized in the task that processes it."""

    def __init__(self, shard_state: pa.Table) -> None:
        self.digests, self.copies, self.hits = (
            shard_state[name].combine_chunks().flatten().to_numpy().copy()
            for name in ("digests", "copies", "hits")
        )
        if shard_state.num_rows:
            self.filter = CuckooFilter(
                np.frombuffer(shard_state["slots"][0].as_py(), "<u2").copy()
            )
        else:
            self.filter = CuckooFilter.holding(self.digests)

    def insert(self, digest_counts: pa.Table) -> None:
        """Insert digests in batches that grow with the shard, keeping the total work linear."""
        offset = 0
        while offset < digest_counts.num_rows:
            batch_size = max(len(self.digests) // 4, offset // 16, _MIN_STEP)
            self._admit(*_sum_digest_counts(digest_counts.slice(offset, batch_size)))
            offset += batch_size

    def _admit(self, digests: np.ndarray, counts: np.ndarray) -> None:
        is_hit = self.filter.contains(digests)
        is_stored = is_hit.copy()
        is_stored[is_hit] = np.isin(digests[is_hit], self.digests)
        new_digests = digests[~is_stored]
        positions = np.searchsorted(self.digests, new_digests)
        self.digests = np.insert(self.digests, positions, new_digests)
        self.copies = np.insert(self.copies, positions, 0)
        self.copies[np.searchsorted(self.digests, digests)] += counts
        if not self.filter.insert(new_digests):
            self.filter = CuckooFilter.holding(self.digests, 2 * len(self.filter.slots))
        # Duplicates within a batch count as hits: they would match the first copy's fingerprint.
        self.hits = np.union1d(self.hits, digests[is_hit | (counts > 1)])

    def delete(self, digest_counts: pa.Table) -> None:
        digests, counts = _sum_digest_counts(digest_counts)
        self.copies[np.searchsorted(self.digests, digests)] -= counts
        is_referenced = self.copies > 0
        self.filter.delete(self.digests[~is_referenced])
        self.digests, self.copies = (
            self.digests[is_referenced],
            self.copies[is_referenced],
        )
        self.hits = np.intersect1d(self.hits, self.digests)

    def packed(self, shard_id: int) -> pa.Table:
        array_columns = {
            name: [getattr(self, name)] for name in ("digests", "copies", "hits")
        }
        return pa.table(
            {
                "shard": [shard_id],
                "slots": [self.filter.slots.tobytes()],
                **array_columns,
            }
        )


def _probe_shard(queries: pa.Table, shard_state: pa.Table) -> pa.Table:
    digests = (
        np.unique(queries["digest"].to_numpy())
        if shard_state.num_rows
        else np.empty(0, np.int64)
    )
    for slots in shard_state["slots"].to_pylist():
        digests = digests[CuckooFilter(np.frombuffer(slots, "<u2")).contains(digests)]
    return pa.table({"digest": digests})


def _select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("bigint(doc_id) AS doc_id", "nvl(string(text), '') AS text")


def _join_on_digest(df: DataFrame, lookup: Lookup) -> DataFrame:
    return join_lookups(df, lookup, key="digest", spread_by=["doc_id"])


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index of documents by digest. ``insert`` and ``delete`` return a new index.

    ``shards`` has one row per filter, ``entries`` has one narrow row per document, and ``content``
    has the texts, which are read from their original source until the index is saved.
    """

    n_shards: int
    digest_bits: int
    shards: DataFrame
    entries: DataFrame
    content: DataFrame

    @classmethod
    def empty(
        cls, spark: SparkSession, n_shards: int, digest_bits: int = 64
    ) -> DigestIndex:
        """Create an empty index sized for about ``n_shards * DIGESTS_PER_SHARD`` distinct texts."""
        schemas = (
            _SHARD_SCHEMA,
            "doc_id long, sha256 binary, digest long, shard long",
            "doc_id long, text string",
        )
        tables = (
            create_local_dataframe(spark, [], StructType.fromDDL(schema))
            for schema in schemas
        )
        return cls(n_shards, digest_bits, *tables)

    @classmethod
    def of(cls, docs: DataFrame) -> DigestIndex:
        """Build an index from ``docs``, scaling the shard count to the number of documents."""
        spark = docs.sparkSession
        n_shards = max(
            shuffle_partitions(spark), math.ceil(docs.count() / DIGESTS_PER_SHARD)
        )
        return cls.empty(spark, n_shards).insert(docs)

    def save(self, path: str) -> None:
        """Write the index to a new directory, with the texts clustered by shard and digest."""
        self.shards.write.parquet(f"{path}/shards")
        content = self._keyed(self.content).hint("rebalance", "shard")
        content.sortWithinPartitions("shard", "digest").write.parquet(f"{path}/content")
        settings = f"{self.n_shards} AS n_shards", f"{self.digest_bits} AS digest_bits"
        self.shards.sparkSession.range(1).selectExpr(*settings).write.parquet(
            f"{path}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Load an index written by ``save``."""
        settings, shards, content = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("settings", "shards", "content")
        )
        return cls(
            *settings.first(),
            shards,
            content.drop("text"),
            content.select("doc_id", "text"),
        )

    def _keyed(self, content: DataFrame) -> DataFrame:
        return content.selectExpr(
            "*",
            "unhex(sha2(text, 256)) AS sha256",
            f"shiftright(xxhash64(sha256), {64 - self.digest_bits}) AS digest",
            f"pmod(digest, {self.n_shards}) AS shard",
        )

    def _entries_of(self, content: DataFrame) -> DataFrame:
        return materialize(self._keyed(content).drop("text"), "digests")

    @staticmethod
    def _meet(
        entries: DataFrame, shards: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        """Cogroup the entries' digest counts with their shards and apply ``func`` to each group."""
        digest_counts = entries.select("shard", "digest").mapInArrow(
            _count_digests, "shard long, digest long, n long"
        )
        cogrouped = digest_counts.groupBy("shard").cogroup(shards.groupBy("shard"))
        return materialize(cogrouped.applyInArrow(func, schema), "shards")

    def _changed(
        self, entries: DataFrame, update: Callable[[_Shard, pa.Table], None]
    ) -> DataFrame:
        def update_shard(
            key: tuple, digest_counts: pa.Table, shard_state: pa.Table
        ) -> pa.Table:
            shard = _Shard(shard_state)
            update(shard, digest_counts)
            return shard.packed(key[0].as_py())

        return self._meet(entries, self.shards, update_shard, _SHARD_SCHEMA)

    def insert(self, docs: DataFrame) -> DigestIndex:
        """Add documents. Filters that overflow are resized and rebuilt from their stored digests."""
        new_entries = self._entries_of(_select_id_and_text(docs))
        return replace(
            self,
            shards=self._changed(new_entries, _Shard.insert),
            entries=self.entries.unionByName(new_entries),
            content=self.content.unionByName(_select_id_and_text(docs)),
        )

    def delete(self, ids: DataFrame) -> DigestIndex:
        """Remove documents by ``doc_id``, if present, and drop digests with no remaining copies."""
        deleted_entries = materialize(
            filter_by_ids(self.entries, ids, "left_semi"), "deleted"
        )
        return replace(
            self,
            shards=self._changed(deleted_entries, _Shard.delete),
            entries=filter_by_ids(self.entries, deleted_entries, "left_anti"),
            content=filter_by_ids(self.content, deleted_entries, "left_anti"),
        )

    def _suspects(
        self, entries: DataFrame, content: DataFrame, hits: DataFrame
    ) -> DataFrame:
        """Return candidate duplicates: the text and keys of entries whose digest is in ``hits``."""
        ids = materialize(
            _join_on_digest(entries, Lookup(hits)).select("doc_id"), "hit-ids"
        )
        return materialize(
            self._keyed(filter_by_ids(content, ids, "left_semi")), "hit-texts"
        )

    @staticmethod
    def _verified(candidates: DataFrame, indexed_docs: DataFrame) -> DataFrame:
        """Return the largest id and count of indexed documents matching each candidate's text."""
        groups = indexed_docs.groupBy("digest", col("text").alias("stored_text")).agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        matched = _join_on_digest(candidates, Lookup(groups, "text = stored_text"))
        return matched.select("doc_id", "sha256", "keep_id", "group_size")

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``keep_id`` and ``group_size`` for documents whose text is indexed."""
        queries = self._entries_of(_select_id_and_text(docs))
        hits = self._meet(
            queries, self.shards.select("shard", "slots"), _probe_shard, "digest long"
        )
        candidates = self._suspects(queries, _select_id_and_text(docs), hits)
        indexed_docs = self._suspects(self.entries, self.content, hits)
        return self._verified(candidates, indexed_docs).drop("sha256")

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``sha256`` per indexed row.

        Each duplicate group keeps its largest id; a null id is kept only if there is no other.
        Every occurrence of a repeated row counts toward ``group_size`` and gets the same result.
        """
        hits = materialize(self.shards.select(explode("hits").alias("digest")), "hits")
        candidates = self._suspects(self.entries, self.content, hits)
        join_key = "(doc_id, sha256) AS row"
        verified = self._verified(candidates, candidates).selectExpr(
            join_key, "keep_id", "group_size"
        )
        joined = self.entries.selectExpr(join_key).join(
            verified.distinct(), "row", "left"
        )
        return joined.selectExpr(
            "row.doc_id",
            "nvl(keep_id, row.doc_id) AS keep_id",
            "nvl(group_size, 1) AS group_size",
            "keep_id IS NULL OR keep_id <=> row.doc_id AS kept",
            "row.sha256",
        )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Index the documents and return their exact duplicate groups; see ``DigestIndex.groups``."""
    return DigestIndex.of(docs).groups()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id and all of its columns."""
    return select_kept_docs(docs, find_exact_duplicates(docs))
