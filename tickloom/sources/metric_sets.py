"""Enriched samples partitioned by metric, so that each metric can be read independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom import schema
from tickloom.functions.expressions import literal


def _build_partition_name(event_expr: str) -> str:
    """Combine a sanitized prefix and a hash into a unique name that is safe on any file system."""
    prefix = f"left(regexp_replace({event_expr}, '[^A-Za-z0-9_]', '_'), 40)"
    return f"concat({prefix}, '-', left(sha2({event_expr}, 256), 16))"


def write_metric_sets(enriched_samples: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one ``metric=`` partition per event, dropping null events."""
    (
        enriched_samples.filter("event IS NOT NULL")
        .selectExpr("*", f"{_build_partition_name('event')} AS metric")
        .write.partitionBy("metric")
        .option("partitionOverwriteMode", "static")
        .parquet(path, mode="overwrite")
    )


def read_metric_sets(
    spark: SparkSession, path: str, event: str | None = None
) -> DataFrame:
    """Read the enriched samples of all metrics, or only the partition for ``event``."""
    storage_schema = schema.build_schema(
        **schema.column_types(schema.ENRICHED), metric=schema.TEXT
    )
    df = spark.read.schema(storage_schema).parquet(path)
    if event is not None:
        df = df.filter(f"metric = {_build_partition_name(literal(event))}")
    return df.drop("metric")
