"""Lossless reading and writing of CSV files in PostgreSQL's ``COPY`` dialect."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tickloom import schema
from tickloom.functions.clock import Month
from tickloom.functions.expressions import quoted
from tickloom.functions.text import from_text_or_fail, to_text
from tickloom.sources import files
from tickloom.sources.tables import MONTH_COLUMNS, month_folder, with_month_columns
from tickloom.sources.tasks import with_concurrent_writers

# Fields may contain newlines, so files aren't splittable; this limit keeps read tasks short.
RECORDS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_HEADER_VALIDATION_SETTINGS = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.files.maxPartitionBytes": "1",
}


def format_csv_columns(table: DataFrame) -> DataFrame:
    """Serialize timestamp and array columns to their CSV string format."""
    dtypes = schema.column_types(table.schema)
    return table.selectExpr(
        *(
            f"{to_text(quoted(name), dtype)} AS {quoted(name)}"
            for name, dtype in dtypes.items()
        )
    )


def _build_csv_writer(table: DataFrame) -> DataFrameWriter:
    writer = format_csv_columns(table).write.mode("overwrite")
    return writer.options(**_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE)


def write_csv(table: DataFrame, output_dir: str) -> None:
    """Overwrite a directory with CSV files, each with a header. Empty input writes only a header."""
    _build_csv_writer(table).csv(output_dir)


def write_monthly_csv(
    table: DataFrame, output_dir: str, time_column: str, months: Iterable[Month]
) -> None:
    """Overwrite only the ``year=/month=`` partitions of the given months, in one job.

    Empty months get no new partition. If one already exists, it is truncated to just a header.
    """
    spark = table.sparkSession
    target_partitions = set(map(month_folder, months))
    existing_partitions = target_partitions.intersection(
        files.find(spark, output_dir, "year=*/month=*")
    )
    old_files = {
        name: files.find_first_data_file(spark, f"{output_dir}/{name}")
        for name in existing_partitions
    }

    output_df = with_concurrent_writers(with_month_columns(table, time_column))
    writer = _build_csv_writer(output_df).partitionBy(*MONTH_COLUMNS)
    writer.option("partitionOverwriteMode", "dynamic").csv(output_dir)

    for name, old_file in old_files.items():
        if old_file and files.exists(spark, old_file):
            write_csv(table.drop(*MONTH_COLUMNS).limit(0), f"{output_dir}/{name}")


def _read_raw_csv(spark: SparkSession, path: str, raw_schema: StructType) -> DataFrame:
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        raw_schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        # Spark distinguishes an empty field from "" only if nullValue is some other, unused string.
        nullValue=uuid.uuid4().hex,
        # Defaults to the NUL character, which would then be stripped from quoted fields.
        charToEscapeQuoteEscaping='"',
    )


def _validate_headers(spark: SparkSession, path: str, raw_schema: StructType) -> None:
    """Check that each file's header matches the schema exactly, reading only its first record."""
    validation_session = spark.newSession()
    for setting in _HEADER_VALIDATION_SETTINGS.items():
        validation_session.conf.set(*setting)
    _read_raw_csv(validation_session, path, raw_schema).limit(1).write.format(
        "noop"
    ).mode("append").save()


def read_csv(
    spark: SparkSession, path: str, columns: StructType, own: bool = False
) -> DataFrame:
    """Read CSV files with an explicit schema, which may end with the month partition columns.

    Any header mismatch fails immediately; set ``own`` to skip this check for files the caller
    just wrote. A malformed record or an unparseable value fails the job that reads it.
    """
    dtypes = schema.column_types(columns)
    raw_types = {
        name: dtype if name in MONTH_COLUMNS else schema.TEXT
        for name, dtype in dtypes.items()
    }
    if not own:
        _validate_headers(spark, path, schema.build_schema(**raw_types))
    return _read_raw_csv(spark, path, schema.build_schema(**raw_types)).selectExpr(
        *(
            (
                quoted(name)
                if dtype == raw_types[name]
                else f"{from_text_or_fail(quoted(name), dtype)} AS {quoted(name)}"
            )
            for name, dtype in dtypes.items()
        )
    )
