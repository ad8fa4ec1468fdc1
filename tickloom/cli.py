"""Turn a compute cluster's metric samples and job records into analysis-ready tables."""

from __future__ import annotations

import inspect
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tickloom import schema
from tickloom.functions.clock import Month
from tickloom.plans import export, ingest, sample_store
from tickloom.plans.export_account import export_with_report
from tickloom.plans.job_store import JobStore
from tickloom.session import build_spark_session
from tickloom.sources.csv_files import write_csv
from tickloom.sources.database import Database
from tickloom.sources.tables import read_table
from tickloom.streaming.feeds import read_parquet_stream
from tickloom.streaming.hosts import LiveHostSessions, LiveHostWindows
from tickloom.streaming.jobs import LiveIdleAlerts, LiveJobHistory
from tickloom.streaming.samples import LiveEnrichedSamples, LiveSamples, LiveWideTable

QUERY_PACKAGES = ("plans", "operators", "quality", "reports", "streaming", "models")
PASSWORD_ENV_VAR = "TICKLOOM_DB_PASSWORD"

_EMPTY_MONTH_MESSAGE = "the month has no samples or no job records; nothing was written"
_LIVE_TABLES = {
    "samples": LiveSamples,
    "enriched": LiveEnrichedSamples,
    "wide": LiveWideTable,
    "host-windows": LiveHostWindows,
    "host-sessions": LiveHostSessions,
    "idle-alerts": LiveIdleAlerts,
    "job-history": LiveJobHistory,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in ``QUERY_PACKAGES``, keyed by name."""
    modules = [
        import_module(f"tickloom.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_sources(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    samples = read_table(spark, args.samples, schema.SAMPLES)
    return samples, read_table(spark, args.jobs, schema.JOBS)


def _database_from_args(args: Namespace) -> Database:
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    return Database(
        args.url, {name: value for name, value in credentials.items() if value}
    )


def _export_month(spark: SparkSession, args: Namespace) -> None:
    """Export one month's wide table as CSV."""
    written = export.export_month(
        *_read_sources(spark, args), Month(args.year, args.month), args.output
    )
    print(written or _EMPTY_MONTH_MESSAGE)


def _export_database_month(spark: SparkSession, args: Namespace) -> None:
    """Export one month's wide table as CSV, reading directly from a database."""
    month = Month(args.year, args.month)
    written = ingest.export_database_month(
        spark, _database_from_args(args), month, args.output, args.parts
    )
    print(written or _EMPTY_MONTH_MESSAGE)


def _export_all(spark: SparkSession, args: Namespace) -> None:
    """Export every month's wide table as CSV and print a per-month summary."""
    if args.across_months:
        months = export.export_across_months(*_read_sources(spark, args), args.output)
        report = export.export_report(
            spark, args.output, dict.fromkeys(months, "exported")
        )
        summary = report.selectExpr(
            "year",
            "month",
            "IF(n_rows > 0, status, 'nothing_aligned')",
            "n_rows AS n_written",
        )
    else:
        summary = export_with_report(*_read_sources(spark, args), args.output)
    for year, month, status, *counts in sorted(summary.collect()):
        count_labels = (
            f"{name}={value}"
            for name, value in zip(summary.columns[3:], counts)
            if value
        )
        print(Month(year, month), status, *count_labels)


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Export all months in batches, resuming where an interrupted run stopped."""
    statuses = export.resume_export(
        *_read_sources(spark, args), args.output, args.before, args.step
    )
    for month, status in statuses.items():
        print(month, status)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Re-export the months affected by late-arriving samples."""
    samples, jobs = _read_sources(spark, args)
    late_samples = read_table(spark, args.late, schema.SAMPLES)
    for month in export.refresh_export(samples, late_samples, jobs, args.output):
        print(month, "refreshed")


def _write_csv(spark: SparkSession, args: Namespace) -> None:
    """Convert a wide table from Parquet to CSV, overwriting the output."""
    wide_df = read_table(spark, args.table, schema.WIDE)
    write_csv(wide_df.select(schema.WIDE.names), args.output)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Parse raw dumps into a data folder, quarantining malformed records."""
    ingest.ingest_samples(read_table(spark, args.sample_dump, schema.DUMP), args.output)
    ingest.ingest_jobs(read_table(spark, args.job_dump, schema.DUMP), args.output)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Extract samples and job records from a database to a data folder, optionally for one month."""
    ingest.extract_database(
        spark, _database_from_args(args), args.output, args.parts, args.month
    )


def _merge_late(spark: SparkSession, args: Namespace) -> None:
    """Merge late-arriving samples into the stored sample table."""
    if args.start_from:
        sample_store.create_sample_store(
            read_table(spark, args.start_from, schema.SAMPLES), args.table
        )
    sample_store.merge_late_samples(
        read_table(spark, args.late, schema.LATE_SAMPLES), args.table
    )


def _apply_changes(spark: SparkSession, args: Namespace) -> None:
    """Apply a change feed to the stored job table."""
    store = JobStore(spark, args.table)
    if args.start_from:
        store.create(read_table(spark, args.start_from, schema.JOBS))
    store.apply(read_table(spark, args.changes, schema.JOB_CHANGES))


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Stream Parquet files from an input folder into a live table."""
    table_cls = _LIVE_TABLES[args.kind]
    input_schema = schema.JOB_CHANGES if table_cls is LiveJobHistory else schema.SAMPLES
    stream = read_parquet_stream(spark, args.input, input_schema, args.files_per_batch)
    if table_cls is LiveEnrichedSamples:
        stream = table_cls.interleave(
            stream,
            read_parquet_stream(spark, args.jobs, schema.JOBS, args.files_per_batch),
        )
    static_inputs = (
        [read_table(spark, args.jobs, schema.JOBS)]
        if table_cls is LiveWideTable
        else []
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    table_cls(spark, args.table, *static_inputs).follow(
        stream, **trigger
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder and show or save its result."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tickloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *required_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required_options:
            subparser.add_argument(f"--{option}", required=True)
        return subparser

    def add_database_options(subparser: ArgumentParser) -> ArgumentParser:
        subparser.add_argument(
            "--user", help=f"the password is read from ${PASSWORD_ENV_VAR}"
        )
        subparser.add_argument(
            "--parts", type=int, default=16, help="ranges to read per table"
        )
        return subparser

    for subparser in (
        add_command("export-month", _export_month, "samples", "jobs", "output"),
        add_database_options(
            add_command(
                "export-database-month", _export_database_month, "url", "output"
            )
        ),
    ):
        subparser.add_argument("--year", type=int, required=True)
        subparser.add_argument(
            "--month", type=int, required=True, choices=range(1, 13), metavar="1-12"
        )

    subparser = add_command("export-all", _export_all, "samples", "jobs", "output")
    subparser.add_argument(
        "--across-months",
        action="store_true",
        help="keep samples from after a job's submit month",
    )

    subparser = add_command("resume", _resume, "samples", "jobs", "output")
    subparser.add_argument(
        "--before", type=Month.parse, metavar="YYYY-MM", help="stop at this month"
    )
    subparser.add_argument("--step", type=int, default=12, help="months per Spark job")

    add_command("refresh", _refresh, "samples", "late", "jobs", "output")
    add_command("write-csv", _write_csv, "table", "output")
    add_command("ingest", _ingest, "sample-dump", "job-dump", "output")

    subparser = add_database_options(add_command("extract", _extract, "url", "output"))
    subparser.add_argument(
        "--month", type=Month.parse, metavar="YYYY-MM", help="add just this month"
    )

    for name, handler, input_option in (
        ("merge-late", _merge_late, "late"),
        ("apply-changes", _apply_changes, "changes"),
    ):
        subparser = add_command(name, handler, input_option, "table")
        subparser.add_argument(
            "--start-from", help="first create the table from this source"
        )

    subparser = add_command("follow", _follow, "input", "table")
    subparser.add_argument("kind", choices=_LIVE_TABLES)
    subparser.add_argument(
        "--jobs", help="job records, for the enriched and the wide table"
    )
    subparser.add_argument(
        "--every", help='run on, as in "10 minutes"; by default stop once caught up'
    )
    subparser.add_argument("--files-per-batch", type=int)

    subparser = add_command("query", _query, "data")
    subparser.add_argument("name", choices=discover_queries(), metavar="NAME")
    subparser.add_argument("--output", help="a new folder for the result as Parquet")

    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if one is needed and none is given."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30} {query.__doc__}")
    elif (
        args.command == "follow" and args.kind in ("enriched", "wide") and not args.jobs
    ):
        parser.error(f"the {args.kind} table needs --jobs")
    else:
        args.run(spark or build_spark_session(), args)
