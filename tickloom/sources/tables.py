"""Parquet I/O for the source tables in a data directory and for month-partitioned tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom import schema
from tickloom.functions.clock import Month, year_and_month
from tickloom.functions.expressions import quoted
from tickloom.sources import files
from tickloom.sources.tasks import read_parquet

MONTH_COLUMNS = ("year", "month")
# Lineage column identifying the dump record a stored row came from. Not part of the row's data.
ORIGIN = "_origin"
# Marker file prefix, followed by the name of the time column the month partitions derive from.
_MONTH_PARTITION_PREFIX = "_months_of_"


def mark_partitioned_by_month(df: DataFrame, time_column: str) -> DataFrame:
    """Mark ``year`` and ``month`` as derived from a time column to enable partition pruning.

    The marker is column metadata, so it is lost if any of the three columns is replaced.
    """
    metadata = {_MONTH_PARTITION_PREFIX: time_column}
    marked_columns = (time_column, *MONTH_COLUMNS)
    return df.select(
        *(
            (
                df[quoted(name)].alias(name, metadata=metadata)
                if name in marked_columns
                else quoted(name)
            )
            for name in df.columns
        )
    )


def is_partitioned_by_month(df: DataFrame, time_column: str) -> bool:
    """Return whether ``df`` has the ``mark_partitioned_by_month`` metadata for this time column."""
    marked_columns = {
        field.name
        for field in df.schema
        if field.metadata.get(_MONTH_PARTITION_PREFIX) == time_column
    }
    return marked_columns >= {time_column, *MONTH_COLUMNS}


def _apply_partition_marker(df: DataFrame, path: str) -> DataFrame:
    if set(MONTH_COLUMNS) <= set(df.columns):
        markers = files.find(df.sparkSession, path, f"{_MONTH_PARTITION_PREFIX}*")
        if len(markers) == 1:
            return mark_partitioned_by_month(
                df, markers[0].removeprefix(_MONTH_PARTITION_PREFIX)
            )
    return df


def read_table(
    spark: SparkSession, path: str, required_schema: StructType
) -> DataFrame:
    """Read all columns of a Parquet table and validate that the required ones are present."""
    df = schema.require_columns(read_parquet(spark, path), required_schema, path)
    return _apply_partition_marker(df, path).drop(ORIGIN)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], table_schema: StructType
) -> DataFrame:
    """Create a small or empty local relation, which has a known size and needs no task to read."""
    records = [dict(zip(table_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(table_schema)), table_schema
    )


@dataclass
class Telemetry:
    """A data directory that holds each source table as ``<name>.parquet`` (file or directory)."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{table_name}.parquet"

    @cached_property
    def samples(self) -> DataFrame:
        """Metric samples, one row per value."""
        return read_table(self.spark, self.path("host_data"), schema.SAMPLES)

    @cached_property
    def jobs(self) -> DataFrame:
        """Job accounting records."""
        return read_table(self.spark, self.path("job_data"), schema.JOBS)

    @cached_property
    def late_samples(self) -> DataFrame:
        """Late-arriving samples, delivered after the main load."""
        return read_table(self.spark, self.path("host_data_late"), schema.LATE_SAMPLES)

    @cached_property
    def job_changes(self) -> DataFrame:
        """The change feed of the accounting records."""
        return read_table(self.spark, self.path("job_data_changes"), schema.JOB_CHANGES)

    @cached_property
    def sample_dump(self) -> DataFrame:
        """Raw CSV records of samples."""
        return read_table(self.spark, self.path("host_data_dump"), schema.DUMP)

    @cached_property
    def job_dump(self) -> DataFrame:
        """Raw CSV records of jobs."""
        return read_table(self.spark, self.path("job_data_dump"), schema.DUMP)


def with_month_columns(df: DataFrame, time_column: str) -> DataFrame:
    """Derive the partition columns ``year`` and ``month`` from a time column."""
    data_columns = [quoted(name) for name in df.columns if name not in MONTH_COLUMNS]
    return df.selectExpr(*data_columns, *year_and_month(time_column))


def with_month_fields(table_schema: StructType) -> StructType:
    """Return the schema with the ``year`` and ``month`` partition columns appended."""
    partition_types = dict.fromkeys(MONTH_COLUMNS, IntegerType())
    return schema.build_schema(**(schema.column_types(table_schema) | partition_types))


def write_by_month(
    df: DataFrame,
    path: str,
    time_column: str,
    mode: str = "error",
    rebalance: bool = True,
) -> None:
    """Write a table partitioned by ``year=/month=``; null timestamps get their own partition.

    Rebalancing keeps each task from writing a file to every month and lets Spark split skewed
    months. It is unnecessary if the input is already range-partitioned by time.
    """
    dated_df = with_month_columns(df, time_column)
    output_df = dated_df.hint("rebalance", *MONTH_COLUMNS) if rebalance else dated_df
    writer = output_df.write.partitionBy(*MONTH_COLUMNS)
    writer.option("partitionOverwriteMode", "static").parquet(path, mode=mode)
    files.create_marker_file(
        df.sparkSession, f"{path}/{_MONTH_PARTITION_PREFIX}{time_column}"
    )


def month_folder(month: Month) -> str:
    """Return a month's partition path, relative to the table root."""
    return f"year={month.year}/month={month.month}"


def append_month_partition(
    df: DataFrame, path: str, time_column: str, month: Month
) -> None:
    """Add one month partition to a new or existing table. Fails if the partition already exists."""
    df.drop(*MONTH_COLUMNS).write.parquet(f"{path}/{month_folder(month)}")
    files.create_marker_file(
        df.sparkSession, f"{path}/{_MONTH_PARTITION_PREFIX}{time_column}"
    )


def read_by_month(
    spark: SparkSession, path: str, table_schema: StructType
) -> DataFrame:
    """Read a month-partitioned table, including its partition columns, even if it is empty."""
    return _apply_partition_marker(
        read_parquet(spark, path, columns=with_month_fields(table_schema)), path
    )


def materialize_by_month(
    df: DataFrame,
    path: str,
    time_column: str,
    mode: str = "error",
    rebalance: bool = True,
) -> DataFrame:
    """Write a DataFrame partitioned by month and read it back."""
    write_by_month(df, path, time_column, mode, rebalance)
    materialized_df = read_by_month(df.sparkSession, path, df.schema)
    return materialized_df.selectExpr(*map(quoted, df.columns))
