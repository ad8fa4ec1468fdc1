"""Resumable pipeline execution, where an interruption loses only the stage in progress.

Each stage attempt writes to its own directory, ``<stage>/<input>-<attempt>``, where ``<input>``
identifies the upstream attempt it read. Outputs are therefore never overwritten or reused for a
different input.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.sources import files
from tickloom.sources.tables import create_local_dataframe

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def _find_successful_attempt(
    spark: SparkSession, stage_dir: str, input_id: str
) -> str | None:
    attempts = (
        f"{stage_dir}/{name}" for name in files.find(spark, stage_dir, f"{input_id}-*")
    )
    return next(
        (path for path in attempts if files.exists(spark, f"{path}/_SUCCESS")), None
    )


def run_stages(
    docs: DataFrame, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> dict[str, str]:
    """Run the stages not yet completed in ``output_dir`` and return every stage's output path.

    Assumes ``docs`` is unchanged since any earlier call with the same ``output_dir``.
    """
    spark = docs.sparkSession
    input_id = "documents"
    output_paths = {}
    for name, stage in stages:
        path = _find_successful_attempt(spark, f"{output_dir}/{name}", input_id)
        if path is None:
            path = f"{output_dir}/{name}/{input_id}-{uuid.uuid4().hex[:12]}"
            writer = stage(spark, docs, data_dir).write
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).parquet(path)
        docs, input_id, output_paths[name] = (
            spark.read.parquet(path),
            path.rpartition("-")[2],
            path,
        )
    return output_paths


def stage_report(spark: SparkSession, output_paths: Mapping[str, str]) -> DataFrame:
    """Return one row per ``stage``, in order, with its output ``n_rows`` and ``folder``."""
    rows = [
        (name, spark.read.parquet(path).count(), path)
        for name, path in output_paths.items()
    ]
    schema = StructType.fromDDL("stage string, n_rows long, folder string")
    return create_local_dataframe(spark, rows, schema)
