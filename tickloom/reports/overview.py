"""Summaries of the full history: approximate aggregates, heavy hitters and a stratified sample."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom import schema
from tickloom.functions.clock import year_and_month
from tickloom.functions.expressions import is_finite, all_not_null
from tickloom.operators.grouping import aggregate, top_n_per_group
from tickloom.operators.jobs import non_conflicting_jobs
from tickloom.operators.repeats import prefilter_matching_rows
from tickloom.operators.scans import running_totals
from tickloom.operators.skew import Lookup, join_lookups, exceeds_broadcast_threshold
from tickloom.sources.tables import MONTH_COLUMNS, Telemetry

# HyperLogLog sketches with 2^14 buckets have a standard error below 1%.
_SKETCH_LG_K = 14


def metric_quantiles(samples: DataFrame, relative_error: float = 0.0005) -> DataFrame:
    """Estimate the monthly p50, p90 and p99 of each metric over deduplicated samples."""
    valid_samples = samples.filter(
        f"{all_not_null('time', 'event')} AND {is_finite('value')}"
    ).distinct()
    return aggregate(
        valid_samples,
        [*year_and_month("time"), "event"],
        "count(*) AS n_samples",
        f"approx_percentile(value, array(0.5, 0.9, 0.99), {round(1 / relative_error)}) AS estimates",
    ).selectExpr(
        "* EXCEPT (estimates)",
        "estimates[0] AS p50",
        "estimates[1] AS p90",
        "estimates[2] AS p99",
    )


def active_counts(samples: DataFrame) -> DataFrame:
    """Estimate distinct jobs and ticks per day, and distinct jobs and hosts over 30 days.

    HyperLogLog sketches are built once per day, then merged for the trailing 30-day counts.
    """

    def hll_sketch_expr(*columns: str) -> str:
        hash_expr = (
            f"IF({all_not_null(*columns)}, xxhash64({', '.join(columns)}), NULL)"
        )
        return f"hll_sketch_agg({hash_expr}, {_SKETCH_LG_K})"

    daily_sketches = aggregate(
        samples.filter("time IS NOT NULL"),
        ["CAST(time AS DATE) AS own_day"],
        "count(*) AS n_rows",
        f"{hll_sketch_expr('jid')} AS jobs",
        f"{hll_sketch_expr('host')} AS hosts",
        f"hll_sketch_estimate({hll_sketch_expr(*schema.TICK_KEY)}) AS ticks",
    )
    return aggregate(
        daily_sketches.selectExpr("*", "explode(sequence(0, 29)) AS age"),
        ["date_add(own_day, age) AS day"],
        "max(IF(age = 0, n_rows, NULL)) AS n_rows",
        "max(IF(age = 0, hll_sketch_estimate(jobs), NULL)) AS jobs_day",
        "max(IF(age = 0, ticks, NULL)) AS ticks_day",
        "hll_sketch_estimate(hll_union_agg(jobs)) AS jobs_30d",
        "hll_sketch_estimate(hll_union_agg(hosts)) AS hosts_30d",
    ).filter("n_rows IS NOT NULL")


def heavy_hitters(samples: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return jobs with at least ``min_percent`` of a month's raw samples, using exact counts."""
    job_counts = aggregate(
        samples.filter(all_not_null("time", "jid")),
        [*year_and_month("time"), "jid"],
        "count(*) AS est_rows",
    )
    monthly_totals = aggregate(job_counts, MONTH_COLUMNS, "sum(est_rows) AS month_rows")
    # At most 100 / min_percent jobs can reach the threshold, so only the top ones need checking.
    top_jobs = top_n_per_group(
        job_counts, MONTH_COLUMNS, "est_rows DESC", 100 // min_percent
    ).drop("place")
    return top_jobs.join(monthly_totals, list(MONTH_COLUMNS)).filter(
        f"100 * est_rows >= {min_percent:d} * month_rows"
    )


def stratified_sample_jobs(
    jobs: DataFrame, one_in_n: int = 10, seed: int = 1
) -> DataFrame:
    """Sample an exact fraction of each queue's non-conflicting jobs.

    Adds the queue's job count as ``queue_jobs``. Jobs are ranked by a seeded hash of their id, so
    the result is independent of row order.
    """
    hashed_jobs = non_conflicting_jobs(jobs).selectExpr(
        "*", f"xxhash64({seed:d}, jid) AS ticket", "1 AS entry"
    )
    ranked_jobs = running_totals(
        hashed_jobs, ["queue"], ["ticket", "jid"], {"entry": "sum"}
    )
    sampled_jobs = ranked_jobs.filter(
        f"(entry_so_far - 1) * {one_in_n:d} < entry_in_all"
    )
    return sampled_jobs.selectExpr(*schema.JOBS.names, "entry_in_all AS queue_jobs")


def write_extract(
    samples: DataFrame, sampled_jobs: DataFrame, output_dir: str
) -> DataFrame:
    """Write sampled jobs and their deduplicated samples to a new data directory.

    Returns the sample count per job. If the jobs are too large to broadcast, the samples are
    prefiltered so that only candidate matches are shuffled.
    """
    extract = Telemetry(samples.sparkSession, output_dir)
    sampled_jobs.write.parquet(extract.path("job_data"))
    job_ids = extract.jobs.select("jid")
    is_large = exceeds_broadcast_threshold(extract.jobs)
    candidates = (
        prefilter_matching_rows(samples, job_ids, ["jid"]) if is_large else samples
    )
    matched_samples = join_lookups(
        candidates, Lookup(job_ids, how="left_semi", bulky=is_large)
    )
    matched_samples.distinct().write.parquet(extract.path("host_data"))

    sample_counts = aggregate(extract.samples, ["jid"], "count(*) AS n")
    return extract.jobs.join(sample_counts.hint("merge"), "jid", "left").selectExpr(
        "jid", "queue", "queue_jobs", "nvl(n, 0) AS n_samples"
    )
