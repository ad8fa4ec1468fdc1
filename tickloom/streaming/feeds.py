"""Parquet streaming sources: read a landing directory or replay an existing table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.sources.scratch import generate_checkpoint_path
from tickloom.sources.tables import read_table
from tickloom.sources.tasks import (
    MOST_BYTES_PER_TASK,
    estimate_input_bytes,
    build_size_limited_session,
)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    table_schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory, recursively."""
    reader = spark.readStream.schema(table_schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files a week older than the newest, which would drop late loads.
    return reader.option("maxFileAge", "36500d").parquet(path)


def replay(
    spark: SparkSession, path: str, table_schema: StructType, batches: int = 3
) -> DataFrame:
    """Stream an existing table in about ``batches`` micro-batches to backfill a live table.

    A table with enough files is streamed in place. Otherwise it is first copied into more files.
    """
    df = read_table(spark, path, table_schema)
    if len(df.inputFiles()) < batches:
        path = generate_checkpoint_path(spark, "replay")
        rows_per_file = math.ceil(df.count() / batches)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = spark.read.schema(table_schema).parquet(path)
    if estimate_input_bytes(df) > MOST_BYTES_PER_TASK:
        spark = build_size_limited_session(spark)
    return read_parquet_stream(
        spark, path, table_schema, math.ceil(len(df.inputFiles()) / batches)
    )
