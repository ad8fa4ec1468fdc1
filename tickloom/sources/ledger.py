"""A merge-on-read Parquet table, versioned by batch number. Committed files are immutable.

Each batch is one Spark write to ``batch=N/year=Y/month=M``. It contains inserted rows and
tombstones for deleted keys, so its cost scales with the size of the change, not of the table.
A write is committed once Spark creates its ``_SUCCESS`` marker. Until then it is invisible to
readers, and a retry overwrites it.

Every eight batches are compacted into one directory, ``batch=0-7``, every eight of those again, and
so on. Readers use the highest-level directories, whose number is logarithmic in the batch count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, StructType

from tickloom import schema
from tickloom.functions.clock import HOUR, Month, time_bucket_index
from tickloom.functions.expressions import literal
from tickloom.operators.sieve import split_by_bloom_filter
from tickloom.operators.skew import Lookup
from tickloom.sources import files
from tickloom.sources.scope import ScanFilter, build_scan_filter
from tickloom.sources.tables import (
    MONTH_COLUMNS,
    create_local_dataframe,
    with_month_columns,
)
from tickloom.sources.tasks import with_partition_size_limit, read_parquet

COMPACTED_AT_ONCE = 8
# Readers skip Parquet pages using min/max statistics, so a lookup reads about this many rows.
ROWS_PER_PAGE = 2000

_MAX_LEVELS = 8
_NULL_TIMESTAMP = "CAST(NULL AS TIMESTAMP_NTZ)"
_METADATA_COLUMNS = {
    "_batch": schema.COUNT,
    "_retired": BooleanType(),
    "_first_hour": schema.COUNT,
    "_hour": schema.COUNT,
}


def _parse_partition_month(partition_path: str) -> Month | None:
    year, month = (part.partition("=")[2] for part in partition_path.split("/"))
    return Month(int(year), int(month)) if month.isdigit() else None


class VersionedTable:
    """A single-writer table at ``path``, with batches numbered consecutively from 0.

    Without a ``key`` the table is append-only, and without a ``time_column`` all rows share one
    partition. Files are sorted by the string column ``sorted_by`` and then by time. Rows that
    represent intervals are partitioned by end time, with their start time in ``since_column``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        time_column: str | None,
        key: Sequence[str] = (),
        sorted_by: str | None = None,
        since_column: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.time_column = time_column
        self.key = list(key)
        self.sorted_by = sorted_by
        self.since_column = since_column
        self._finished: dict[range, dict[Month | None, str]] = {}
        self._next_batch = 0

    def next_batch(self) -> int:
        """Return the next batch id, which equals the number of committed batches."""
        while batch_range := self._widest(
            self._next_batch, COMPACTED_AT_ONCE**_MAX_LEVELS
        ):
            self._next_batch = batch_range.stop
        return self._next_batch

    def commit(
        self,
        batch_id: int,
        inserts: DataFrame,
        retired: DataFrame | None = None,
        rebalance: bool = True,
    ) -> None:
        """Commit the next batch. Replaying the last committed batch is a no-op.

        ``retired`` holds the key, time and sort columns of the rows to delete. All earlier rows
        with a matching key are deleted; rows that this batch inserts with that key are kept.

        With ``rebalance=False`` there is no shuffle, and each task writes one file per month.
        """
        expected_id = self.next_batch()
        if batch_id == expected_id - 1:
            return
        if batch_id != expected_id:
            raise ValueError(f"{self.path} expects batch {expected_id}, not {batch_id}")
        self._compact(before=batch_id)
        self._write(range(batch_id, batch_id + 1), inserts, retired, rebalance)

    def months(self, batch_id: int | None = None) -> set[Month]:
        """Return the months written by one committed batch, or by all batches by default."""
        batch_ranges = self._covering(
            *((0, self.next_batch()) if batch_id is None else (batch_id, batch_id + 1))
        )
        return {
            month
            for batch_range in batch_ranges
            for month in self._folders(batch_range)
            if month
        }

    def added_by(self, batch_id: int) -> DataFrame:
        """Return the rows inserted by a committed batch."""
        entries = self._entries(self._covering(batch_id, batch_id + 1), ScanFilter())
        return entries.filter("NOT _retired").drop(*_METADATA_COLUMNS)

    def read(
        self, before: int | None = None, scope: ScanFilter = ScanFilter()
    ) -> DataFrame:
        """Read the latest snapshot or the one preceding a batch, with an optional scan filter."""
        batch_ranges = self._covering(
            0, self.next_batch() if before is None else before
        )
        return self._surviving(self._entries(batch_ranges, scope))

    def near(self, df: DataFrame, before: int) -> DataFrame:
        """Read a superset of the stored rows that share an hour and sort key with ``df``."""
        scan_filter = (
            build_scan_filter(df, self.time_column, self.sorted_by)
            if before
            else ScanFilter()
        )
        return self.read(before, scan_filter)

    def _folder(self, batch_range: range) -> str:
        return f"{self.path}/batch={batch_range[0]}" + (
            f"-{batch_range[-1]}" if len(batch_range) > 1 else ""
        )

    def _folders(self, batch_range: range) -> dict[Month | None, str] | None:
        """List and cache a batch range's month partitions, or return ``None`` if uncommitted."""
        batch_dir = self._folder(batch_range)
        if batch_range not in self._finished and files.exists(
            self.spark, f"{batch_dir}/_SUCCESS"
        ):
            partitions = files.find(self.spark, batch_dir, "year=*/month=*")
            self._finished[batch_range] = {
                _parse_partition_month(name): f"{batch_dir}/{name}"
                for name in partitions
            }
        return self._finished.get(batch_range)

    def _widest(self, start: int, max_size: int) -> range | None:
        """Return the largest committed range of up to ``max_size`` batches from ``start``."""
        sizes = (COMPACTED_AT_ONCE**level for level in range(_MAX_LEVELS, -1, -1))
        candidates = (
            range(start, start + size)
            for size in sizes
            if size <= max_size and start % size == 0
        )
        return next(
            (
                batch_range
                for batch_range in candidates
                if self._folders(batch_range) is not None
            ),
            None,
        )

    def _covering(self, start: int, stop: int) -> Iterator[range]:
        while start < stop:
            if not (batch_range := self._widest(start, stop - start)):
                raise ValueError(f"batch {start} of {self.path} is not finished")
            yield batch_range
            start = batch_range.stop

    def _compact(self, before: int) -> None:
        size = COMPACTED_AT_ONCE
        while before and before % size == 0:
            batch_range = range(before - size, before)
            if self._folders(batch_range) is None:
                entries = self._entries(
                    self._covering(batch_range.start, before), ScanFilter()
                )
                tombstones = (
                    entries.filter("_retired")
                    if batch_range.start and self.key
                    else None
                )
                self._write(batch_range, self._surviving(entries), tombstones)
            size *= COMPACTED_AT_ONCE

    def _write(
        self,
        batch_range: range,
        inserts: DataFrame,
        retired: DataFrame | None,
        rebalance: bool = True,
    ) -> None:
        entries = inserts.selectExpr(*self.columns.names, "false AS _retired")
        if retired is not None:
            tombstone_columns = {
                *self.key,
                self.time_column,
                self.sorted_by,
                self.since_column,
            } - {None}
            tombstones = retired.selectExpr(
                *tombstone_columns, "true AS _retired"
            ).distinct()
            entries = entries.unionByName(tombstones, allowMissingColumns=True)
        # Parquet page skipping works on integer columns, but not on TIMESTAMP_NTZ.
        time_expr = self.time_column or _NULL_TIMESTAMP
        entries = with_month_columns(
            with_partition_size_limit(entries), time_expr
        ).selectExpr(
            "*",
            f"{batch_range.start:d}L AS _batch",
            f"{time_bucket_index(self.since_column or time_expr, HOUR)} AS _first_hour",
            f"{time_bucket_index(time_expr, HOUR)} AS _hour",
        )
        sort_columns = [
            name
            for name in (*MONTH_COLUMNS, "_retired", self.sorted_by, "_hour")
            if name
        ]
        if len(batch_range) > 1:
            # Range partitioning costs an extra pass, but keeps each key in one long-lived file.
            output_df = entries.repartitionByRange(*sort_columns)
        elif not rebalance:
            output_df = entries
        else:
            # A key lookup opens every file in a month, so split by week only without a sort key.
            week_expr = f"{'0' if self.sorted_by else '_hour DIV 168'} AS _week"
            output_df = entries.selectExpr("*", week_expr).hint(
                "rebalance", *MONTH_COLUMNS, "_week"
            )
        (
            output_df.drop("_week")
            .sortWithinPartitions(*sort_columns)
            .write.partitionBy(*MONTH_COLUMNS)
            .option("partitionOverwriteMode", "static")
            .option("parquet.page.row.count.limit", ROWS_PER_PAGE)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(self._folder(batch_range), mode="overwrite")
        )

    def _entries(self, batch_ranges: Iterable[range], scope: ScanFilter) -> DataFrame:
        storage_schema = schema.build_schema(
            **schema.column_types(self.columns), **_METADATA_COLUMNS
        )
        paths = [
            partition_path
            for batch_range in batch_ranges
            for month, partition_path in self._folders(batch_range).items()
            if scope.months is None or month in scope.months
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], storage_schema)
        entries = read_parquet(self.spark, *paths, columns=storage_schema)
        if scope.hours is not None:
            predicates = (
                f"_hour >= {low}L AND _first_hour <= {high}L"
                for low, high in scope.hours
            )
            entries = entries.filter(" OR ".join(["_hour IS NULL", *predicates]))
        if scope.keys is not None:
            sort_key = self.sorted_by
            predicates = (
                f"{sort_key} >= {literal(low)} AND {sort_key} <= {literal(high)}"
                for low, high in scope.keys
            )
            entries = entries.filter(" OR ".join([f"{sort_key} IS NULL", *predicates]))
        return entries

    def _surviving(self, entries: DataFrame) -> DataFrame:
        if self.key:
            key_expr = f"struct({', '.join(self.key)})"
            inserts = entries.filter("NOT _retired")
            tombstones = entries.filter("_retired")
            deleted_keys = tombstones.selectExpr(
                f"{key_expr} AS _key", "_batch AS _ended_by"
            )
            is_deleted = expr(f"{key_expr} = _key AND _batch < _ended_by")
            if Lookup(deleted_keys).is_shuffled():
                candidates, unmatched = split_by_bloom_filter(
                    inserts, tombstones, self.key
                )
                entries = unmatched.union(
                    candidates.join(deleted_keys, is_deleted, "left_anti")
                )
            else:
                entries = inserts.join(deleted_keys, is_deleted, "left_anti")
        return entries.drop(*_METADATA_COLUMNS)
