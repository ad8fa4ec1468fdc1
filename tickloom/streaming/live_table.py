"""Base class and helpers shared by all streaming jobs.

Samples can arrive months late and must still be processed. That rules out a watermark, so Spark's
state store would have to keep the full history on the executors. State lives in stored tables
instead. A micro-batch reads only its own hours and jobs or hosts, and appends only its changes.

Batch N reads the tables as they were before N and commits under N. Spark retries an unfinished
batch with the same ID and rows, so stopping at any point neither loses nor duplicates data.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import (
    HOUR,
    interval,
    time_bucket_index,
    time_bucket_start,
)
from tickloom.operators.grouping import aggregate
from tickloom.operators.intervals import filter_overlapping_spans
from tickloom.operators.repeats import prefilter_matching_rows, find_new_rows
from tickloom.sources.ledger import VersionedTable
from tickloom.sources.scope import ScanFilter, build_scan_filter


class LiveTable(ABC):
    """A table maintained from a stream, kept in ``folder`` with its state tables and checkpoint."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Batch IDs start at 0, and the latest batch may be retried."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""

    def follow(self, stream: DataFrame, **trigger_options) -> StreamingQuery:
        """Start merging a stream with the given trigger, resuming from any existing checkpoint."""
        writer = stream.writeStream.foreachBatch(self.merge)
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Merge all currently available data, stop the query, and return the table."""
        self.follow(stream, availableNow=True).awaitTermination()
        return self.read()

    def ledger(
        self,
        name: str,
        table_schema: StructType,
        time_column: str | None,
        **table_options,
    ) -> VersionedTable:
        """Return the named versioned table under this job's directory."""
        return VersionedTable(
            self.spark,
            f"{self.folder}/{name}",
            table_schema,
            time_column,
            **table_options,
        )


def append_new_rows(
    table: VersionedTable,
    df: DataFrame,
    batch_id: int,
    known: DataFrame | None = None,
    tally: DataFrame | None = None,
) -> DataFrame:
    """Append the distinct rows that are not already in the table, and return them.

    Pass ``known`` to skip the lookup; it must include every stored row that could match an input
    row. Pass ``tally`` (row counts by at least time and sort key) to scan the input only once.
    """
    columns = table.columns.names
    range_columns = [table.time_column, table.sorted_by]
    if known is None:
        known = prefilter_matching_rows(table.near(df, before=batch_id), df, columns)
    new_rows = find_new_rows(
        df, known, columns, in_ranges_of=range_columns, tally=tally
    )
    table.commit(batch_id, new_rows, rebalance=False)
    return table.added_by(batch_id)


def compute_affected_ranges(
    new_rows: DataFrame, group_keys: Sequence[str], margin_seconds: int
) -> DataFrame:
    """Return the ``[since, until]`` range of new rows per group and day, padded by a margin."""
    margin = interval(margin_seconds)
    return aggregate(
        new_rows,
        [*group_keys, "date(time) AS day"],
        f"min(time) - {margin} AS since",
        f"max(time) + {margin} AS until",
    )


def explode_ranges_to_hours(
    ranges: DataFrame, group_keys: Sequence[str], margin_seconds: int = 0
) -> DataFrame:
    """Pad each range by a margin and explode it into one row per overlapping ``hour`` bucket."""
    margin = interval(margin_seconds)
    first_hour = time_bucket_index(f"since - {margin}", HOUR)
    last_hour = time_bucket_index(f"until + {margin}", HOUR)
    return ranges.selectExpr(
        *group_keys, f"explode(sequence({first_hour}, {last_hour})) AS hour"
    )


def build_hourly_scan_filter(
    table: VersionedTable, hour_buckets: DataFrame
) -> ScanFilter:
    """Build a table's scan filter from the output of ``explode_ranges_to_hours``."""
    return build_scan_filter(
        hour_buckets, time_bucket_start("hour", HOUR), table.sorted_by
    )


def read_overlapping_intervals(
    table: VersionedTable, ranges: DataFrame, group_keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Read the stored intervals that overlap ``ranges``.

    Intervals are partitioned by end time, so earlier months are pruned. In the remaining months,
    Parquet pages holding only other groups or intervals that start too late are skipped.
    """
    if not batch_id:
        return table.read(before=0)
    scan_filter = build_hourly_scan_filter(
        table, explode_ranges_to_hours(ranges, group_keys)
    )
    months_to_scan = {
        month
        for month in table.months()
        if scan_filter.months and month >= min(scan_filter.months)
    }
    return filter_overlapping_spans(
        table.read(batch_id, replace(scan_filter, months=months_to_scan)),
        ranges,
        group_keys,
    )
