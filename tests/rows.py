"""Helpers for building small test DataFrames."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom import schema

NOON = datetime(2022, 9, 10, 12)

# Disable automatic broadcast joins and use a time zone with daylight saving time.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Denver",
}


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` minutes after ``NOON``."""
    return NOON + timedelta(minutes=minutes)


def job(jid: str | None = "j", **changes) -> dict:
    """Build a job record, defaulting to a valid run on ``n1`` from 11:00 to 13:00."""
    times = {"submit_time": at(-120), "start_time": at(-60), "end_time": at(60)}
    resources = {
        "timelimit": 9000,
        "nhosts": 1,
        "ncores": 4,
        "ngpus": 1,
        "queue": "gpu",
    }
    metadata = {
        "account": "a",
        "username": "u",
        "jobname": "sim",
        "exitcode": "COMPLETED",
    }
    return {
        "jid": jid,
        **times,
        **resources,
        **metadata,
        "host_list": ["n1"],
        **changes,
    }


def sample(event: str | None, value: float | None, **changes) -> dict:
    """Build a sample record, defaulting to job ``j`` on ``n1`` at noon."""
    return {
        "time": NOON,
        "host": "n1",
        "jid": "j",
        "event": event,
        "unit": "u",
        "value": value,
        **changes,
    }


def make_tick_samples(excluded_event: str | None = None, **changes) -> list[dict]:
    """Build samples for the six export metrics (values 1 to 6), omitting ``excluded_event``."""
    events = enumerate(schema.EXPORT_EVENTS, 1)
    return [
        sample(event, float(value), **changes)
        for value, event in events
        if event != excluded_event
    ]


def table(
    spark: SparkSession, rows: list[dict], row_schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from row dicts and a ``StructType`` or DDL schema."""
    row_schema = (
        DataType.fromDDL(row_schema) if isinstance(row_schema, str) else row_schema
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(row_schema)), row_schema
    )


def sources(
    spark: SparkSession, samples: list[dict], jobs: list[dict]
) -> tuple[DataFrame, DataFrame]:
    """Create the samples and jobs DataFrames."""
    return table(spark, samples, schema.SAMPLES), table(spark, jobs, schema.JOBS)


def get_data_file_mtimes(directory: Path) -> dict[str, int]:
    """Map the relative path of each data file under ``directory`` to its modification time."""
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in directory.rglob("part-*")
    }


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
