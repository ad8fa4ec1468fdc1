"""Checkpointing and caching of intermediate results, resilient to executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.files import get_filesystem_and_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def generate_checkpoint_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tickloom/{label}-{uuid.uuid4().hex}"


def _read_checkpoint(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back.

    This truncates the lineage, gives downstream readers a consistent snapshot and provides Spark
    with accurate size statistics.
    """
    return _read_checkpoint(df, generate_checkpoint_path(df.sparkSession, label))


class IterationCheckpointer:
    """Checkpoints each iteration's state, deleting the old checkpoint once the next is written."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._own_folder: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Like ``materialize``, but invalidates the DataFrame returned by the previous call."""
        spark = df.sparkSession
        previous_path = self._own_folder
        path = generate_checkpoint_path(spark, self._label)
        checkpointed_df = _read_checkpoint(df, path)
        self._own_folder = path
        if previous_path:
            fs, hadoop_path = get_filesystem_and_path(spark, previous_path)
            fs.delete(hadoop_path, True)
        return checkpointed_df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lineage is kept, so lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def kept_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but uses executor disks, as shuffles do, so it suits data of any size."""
    try:
        yield df.persist(StorageLevel.DISK_ONLY)
    finally:
        df.unpersist()
