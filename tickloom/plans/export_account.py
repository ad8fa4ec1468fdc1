"""Export of all months, with a per-month report of input, join and output row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom import schema
from tickloom.functions.clock import Month, month_start, year_and_month
from tickloom.operators.bundles import deduplicate_samples
from tickloom.operators.grouping import aggregate
from tickloom.operators.jobs import IS_SINGLE_NODE
from tickloom.plans.export import export_months, read_export
from tickloom.plans.wide_table import validate_sources
from tickloom.sources.csv_files import write_csv
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import MONTH_COLUMNS, create_local_dataframe, month_folder

_IS_EXPORTABLE = "n_samples > 0 AND n_job_rows > 0"
_STATUS_EXPR = """CASE WHEN n_samples = 0 THEN 'no_samples' WHEN n_job_rows = 0 THEN 'no_jobs'
    WHEN n_records IS NULL THEN 'nothing_aligned' ELSE 'exported' END"""


def compute_monthly_counts(samples: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return distinct row counts, joined row counts and joined events per month in either table.

    Both tables are pre-aggregated per job so that hot jobs cannot skew the join.
    """
    event_counts_df = aggregate(
        deduplicate_samples(samples.filter("time IS NOT NULL")),
        ["jid", f"{month_start('time')} AS period", "event"],
        "count(*) AS n",
    )
    sample_counts_df = aggregate(
        event_counts_df,
        ["jid", "period"],
        "sum(n) AS n_samples",
        "collect_set(event) AS events",
    )
    job_counts_df = aggregate(
        jobs.filter("submit_time IS NOT NULL").distinct(),
        ["jid", f"{month_start('submit_time')} AS period"],
        "count(*) AS n_job_rows",
        f"count_if({IS_SINGLE_NODE}) AS n_single_node",
    )
    count_exprs = {name: name for name in ("n_samples", "n_job_rows", "n_single_node")}
    count_exprs["n_joined"] = "n_samples * n_single_node"
    per_event_df = sample_counts_df.join(
        job_counts_df, ["jid", "period"], "full"
    ).selectExpr(
        "*", "posexplode_outer(IF(n_single_node > 0, events, NULL)) AS (place, event)"
    )
    return aggregate(
        per_event_df,
        year_and_month("period"),
        *(
            f"nvl(sum(IF(place > 0, 0, {expr})), 0) AS {name}"
            for name, expr in count_exprs.items()
        ),
        "IF(count(event) > 0, array_join(sort_array(collect_set(event)), ','), NULL) AS metrics",
    )


def _collect_months_where(monthly_df: DataFrame, condition: str) -> list[Month]:
    return [
        Month(*row)
        for row in monthly_df.filter(condition).select(*MONTH_COLUMNS).collect()
    ]


def export_with_report(
    samples: DataFrame, jobs: DataFrame, output_dir: str
) -> DataFrame:
    """Export every month and return its input counts, ``status`` and number of records written.

    Months with status ``no_samples`` or ``no_jobs`` are skipped. Months with ``nothing_aligned``
    get a header-only CSV file.
    """
    validate_sources(samples, jobs)
    spark = samples.sparkSession
    monthly_counts_df = materialize(compute_monthly_counts(samples, jobs), "census")
    export_months(
        samples,
        jobs,
        _collect_months_where(monthly_counts_df, _IS_EXPORTABLE),
        output_dir,
    )

    written_counts_df = aggregate(
        read_export(spark, output_dir, own=True), MONTH_COLUMNS, "count(*) AS n_records"
    )
    report_df = monthly_counts_df.join(
        written_counts_df, list(MONTH_COLUMNS), "left"
    ).selectExpr(
        *MONTH_COLUMNS,
        f"{_STATUS_EXPR} AS status",
        "* EXCEPT (year, month, n_records)",
        f"IF({_IS_EXPORTABLE}, nvl(n_records, 0), 0) AS n_written",
    )
    report_df = materialize(report_df, "account")
    for month in _collect_months_where(report_df, "status = 'nothing_aligned'"):
        write_csv(
            create_local_dataframe(spark, [], schema.WIDE),
            f"{output_dir}/{month_folder(month)}",
        )
    return report_df
