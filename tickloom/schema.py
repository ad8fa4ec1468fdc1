"""Table schemas, export metric definitions and schema validation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TIME = TimestampNTZType()
TEXT = StringType()
COUNT = LongType()
NUMBER = DoubleType()
NAMES = ArrayType(TEXT)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def column_types(schema: StructType) -> dict[str, DataType]:
    """Map each column name in a schema to its data type."""
    return {field.name: field.dataType for field in schema}


SAMPLES = build_schema(
    time=TIME, host=TEXT, jid=TEXT, event=TEXT, unit=TEXT, value=NUMBER
)
JOBS = build_schema(
    jid=TEXT,
    submit_time=TIME,
    start_time=TIME,
    end_time=TIME,
    timelimit=COUNT,
    nhosts=COUNT,
    ncores=COUNT,
    ngpus=COUNT,
    account=TEXT,
    username=TEXT,
    queue=TEXT,
    jobname=TEXT,
    exitcode=TEXT,
    host_list=NAMES,
)
LATE_SAMPLES = build_schema(arrived_at=TIME, **column_types(SAMPLES))
JOB_CHANGES = build_schema(
    change_id=COUNT, changed_at=TIME, op=TEXT, **column_types(JOBS)
)
DUMP = build_schema(line_id=COUNT, file_name=TEXT, raw_text=TEXT)

# A tick is one timestamp of one job on one host; a series is one metric of one job on one host.
TICK_KEY = ("time", "jid", "host")
SERIES_KEY = ("jid", "host", "event")

# Exit codes that indicate a job or node failure.
FAILURE_CODES = ("FAILED", "NODE_FAIL", "OUT_OF_MEMORY")

# Columns of a sample joined to its job record, in their published order.
ENRICHED_COLUMNS = (
    "time",
    "host",
    "jid",
    "event",
    "unit",
    "value",
    "exitcode",
    "timelimit",
    "ngpus",
    "account",
    "username",
    "start_time",
    "nhosts",
    "end_time",
    "host_list",
    "queue",
    "submit_time",
    "ncores",
    "jobname",
)

# The same columns in the order in which the wide table repeats them for block and cpuuser.
CARRIED_COLUMNS = (
    "time",
    "value",
    "ngpus",
    "submit_time",
    "start_time",
    "end_time",
    "timelimit",
    "nhosts",
    "ncores",
    "account",
    "queue",
    "host",
    "jid",
    "event",
    "unit",
    "jobname",
    "exitcode",
    "host_list",
    "username",
)


@dataclass(frozen=True)
class Metric:
    """Defines how one event is pivoted into the columns of a wide table.

    ``columns`` maps the fields of the metric's enriched sample to their names in the wide table.
    Ticks missing a required metric are dropped; a missing optional metric produces nulls.
    """

    event: str
    columns: Mapping[str, str]
    required: bool = True

    @classmethod
    def value_as(cls, event: str, alias: str, required: bool = True) -> Metric:
        """Create a metric that outputs only its value column, renamed to ``alias``."""
        return cls(event, {"value": alias}, required)

    @classmethod
    def whole(cls, event: str, required: bool = True) -> Metric:
        """Create a metric that outputs all sample and job columns, suffixed with the event name."""
        return cls(
            event, {column: f"{column}_{event}" for column in CARRIED_COLUMNS}, required
        )

    @property
    def value_column(self) -> str:
        """Name of the metric's value column in the wide table."""
        return self.columns["value"]


# The metrics of the published wide table, with their established column names.
EXPORT_METRICS = (
    Metric.whole("block"),
    Metric.whole("cpuuser"),
    Metric.value_as("gpu_usage", "value_gpu", required=False),
    Metric.value_as("memused", "value_memused"),
    Metric.value_as("memused_minus_diskcache", "value_memused_minus_diskcache"),
    Metric.value_as("nfs", "nfs"),
)
EXPORT_EVENTS = tuple(metric.event for metric in EXPORT_METRICS)
REQUIRED_EVENTS = tuple(metric.event for metric in EXPORT_METRICS if metric.required)
VALUE_COLUMNS = tuple(metric.value_column for metric in EXPORT_METRICS)
PERCENTAGE_EVENTS = ("cpuuser", "gpu_usage")

_SOURCE_TYPES = column_types(JOBS) | column_types(SAMPLES)
ENRICHED = build_schema(
    **{column: _SOURCE_TYPES[column] for column in ENRICHED_COLUMNS}
)
WIDE = build_schema(
    **{
        alias: _SOURCE_TYPES[column]
        for metric in EXPORT_METRICS
        for column, alias in metric.columns.items()
    }
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def require_columns(df: DataFrame, schema: StructType, label: str) -> DataFrame:
    """Validate that ``df`` has every column in ``schema`` and return it. Extras are allowed."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in schema.names if name not in actual_columns]
    if missing_columns:
        raise SchemaError(f"{label} lacks the columns {', '.join(missing_columns)}")
    return df


def require_types(df: DataFrame, schema: StructType, label: str) -> DataFrame:
    """Like ``require_columns``, but also validate the data types."""
    actual_types = dict(require_columns(df, schema, label).dtypes)
    mismatches = [
        f"{name} is {actual_types[name]}, not {dtype.simpleString()}"
        for name, dtype in column_types(schema).items()
        if actual_types[name] != dtype.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"in {label}, {'; '.join(mismatches)}")
    return df
