"""Partition sizing for telemetry, which is about 15 times larger in memory than in Parquet.

Spark sizes partitions by compressed bytes, so with its defaults, tasks that sort or group samples
spill them all to disk. Large reads and table writes therefore use lower partition size limits.
These are set in a separate session, so the caller's configuration is never modified.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MOST_BYTES_PER_TASK = 16 << 20

_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# A task that groups and then sorts holds about this many copies of each row.
_MEMORY_EXPANSION_FACTOR = 3
# Guards against the huge size estimate Spark reports for a table of unknown size.
_MAX_TASKS = 100_000
# Ten years of month partitions. A task that writes to more falls back to sorting remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 120}


def estimate_input_bytes(table: DataFrame) -> int:
    """Estimate the total size of a DataFrame's sources from its query plan statistics."""
    leaf_nodes = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )


def _estimate_task_count(table: DataFrame) -> int:
    return _MEMORY_EXPANSION_FACTOR * estimate_input_bytes(table) // MOST_BYTES_PER_TASK


def _clone_session(spark: SparkSession, changes: Mapping[str, int]) -> SparkSession:
    session = spark.newSession()
    for setting in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-level configs can't be set at runtime, but already apply to every session.
        with suppress(AnalysisException):
            session.conf.set(*setting)
    for setting in changes.items():
        session.conf.set(*setting)
    return session


def build_size_limited_session(spark: SparkSession) -> SparkSession:
    """Return an equivalent session with partition sizes capped at ``MOST_BYTES_PER_TASK``."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    keys_over_limit = [
        key
        for key in _PARTITION_SIZE_KEYS
        if parse_bytes(spark.conf.get(key)) > MOST_BYTES_PER_TASK
    ]
    if not keys_over_limit:
        return spark
    return _clone_session(spark, dict.fromkeys(keys_over_limit, MOST_BYTES_PER_TASK))


def _rebind_to_session(spark: SparkSession, table: DataFrame) -> DataFrame:
    """Rebind a DataFrame to another session through a global temp view."""
    view_name = f"tickloom_{uuid.uuid4().hex}"
    table.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def with_partition_size_limit(table: DataFrame) -> DataFrame:
    """Keep a DataFrame's shuffle partitions from being coalesced beyond the size limit."""
    if estimate_input_bytes(table) <= MOST_BYTES_PER_TASK:
        return table
    return _rebind_to_session(build_size_limited_session(table.sparkSession), table)


def with_scaled_shuffle_partitions(table: DataFrame, source_df: DataFrame) -> DataFrame:
    """Scale the shuffle partition count with the size of ``source_df`` to keep partitions small."""
    num_tasks = _estimate_task_count(source_df)
    if not _MEMORY_EXPANSION_FACTOR < num_tasks <= _MAX_TASKS:
        return table
    spark = build_size_limited_session(table.sparkSession)
    default_partitions = spark.conf.get(
        _INITIAL_PARTITION_NUM_KEY, spark.conf.get("spark.sql.shuffle.partitions")
    )
    return _rebind_to_session(
        _clone_session(
            spark, {_INITIAL_PARTITION_NUM_KEY: max(num_tasks, int(default_partitions))}
        ),
        table,
    )


def with_concurrent_writers(table: DataFrame) -> DataFrame:
    """Enable concurrent writers: tasks keep a file open per output partition instead of sorting."""
    return _rebind_to_session(
        _clone_session(table.sparkSession, _CONCURRENT_WRITER_SETTINGS), table
    )


def read_parquet(
    spark: SparkSession, *paths: str, columns: StructType | None = None
) -> DataFrame:
    """Read Parquet in size-limited splits. A scan keeps the limit of the session that opened it."""
    df = (spark.read.schema(columns) if columns else spark.read).parquet(*paths)
    if (
        estimate_input_bytes(df) <= MOST_BYTES_PER_TASK
        or (read_session := build_size_limited_session(spark)) is spark
    ):
        return df
    return _rebind_to_session(
        spark, read_session.read.schema(df.schema).parquet(*paths)
    )


def get_repartition_args(table: DataFrame, *keys: str) -> tuple[int | str, ...]:
    """Return repartition arguments: the keys, preceded by a partition count for large inputs."""
    num_tasks = _estimate_task_count(table)
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    return (num_tasks, *keys) if parallelism < num_tasks <= _MAX_TASKS else keys
