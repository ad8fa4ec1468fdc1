"""Sample statistics needed to plan an export, computed in one pass over three columns."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, desc, grouping

from tickloom.functions.clock import Month
from tickloom.functions.expressions import all_not_null
from tickloom.operators import skew
from tickloom.operators.grouping import aggregate
from tickloom.operators.months import collect_months
from tickloom.operators.tallies import sample_from_counts
from tickloom.schema import TICK_KEY

ROWS_PER_BUNDLE = 5000
MAX_LARGE_JOBS = 100_000


@dataclass(frozen=True)
class SampleLayout:
    """The exact months, plus estimated salt buckets per hot job and rows in the largest tick.

    ``bundles`` maps each hot or large job to the number of bundles to split it into. It is ``None``
    if no random sample was taken, or if there are too many large jobs to list.
    """

    months: set[Month] = field(default_factory=set)
    hot_jobs: dict[str, int] = field(default_factory=dict)
    largest_tick: float = 0
    bundles: dict[str, int] | None = None


def estimate_sample_layout(
    samples: DataFrame, tally: DataFrame | None = None
) -> SampleLayout:
    """Collect the months and estimate job and tick sizes from a random sample.

    Every row contributes its month, but only sampled rows contribute their tick, which keeps the
    shuffle small. For large inputs, a ``tally`` of row counts by tick is sampled instead, if given,
    and ``samples`` is not scanned. Only jobs larger than one bundle can then count as hot.
    """
    if not skew.exceeds_broadcast_threshold(samples):
        return SampleLayout(collect_months(samples, "time") - {None})
    fraction = skew.skew_sample_fraction(samples)
    max_hot_jobs = skew.max_hot_keys(samples.sparkSession)
    if tally is None:
        source = samples
        is_sampled = f"rand(0) < {fraction}D"
    else:
        source = sample_from_counts(tally, fraction)
        is_sampled = "_drawn"
    flagged = source.filter("time IS NOT NULL").selectExpr(
        *TICK_KEY, f"{is_sampled} AND {all_not_null(*TICK_KEY)} AS drawn"
    )
    tick_counts = aggregate(
        flagged,
        [
            "12 * year(time) + month(time) - 1 AS month",
            "IF(drawn, jid, NULL) AS jid",
            "IF(drawn, xxhash64(time, host), NULL) AS tick",
        ],
        "count_if(drawn) AS n",
    )
    job_stats = tick_counts.rollup("jid").agg(
        grouping("jid").alias("is_total"),
        F.sum("n").alias("n"),
        F.max("n").alias("largest"),
        collect_set("month").alias("months"),
    )
    sort_keys = (desc("is_total"), desc("n"))
    is_large = f"n > {ROWS_PER_BUNDLE * fraction}D"
    if tally is None:
        top_jobs = job_stats.orderBy(*sort_keys).limit(max_hot_jobs + 1)
        candidates = top_jobs.union(
            job_stats.filter(is_large).limit(MAX_LARGE_JOBS + 2)
        )
    else:
        # Spark doesn't reuse shuffles above a cached table, so a union would compute job_stats twice.
        large_jobs = job_stats.filter(f"is_total = 1 OR {is_large}")
        candidates = large_jobs.orderBy(*sort_keys).limit(MAX_LARGE_JOBS + 2)
    if not (rows := candidates.collect()):
        return SampleLayout()
    total = next(row for row in rows if row.is_total)
    counts = {row.jid: row.n for row in rows if row.n and not row.is_total}
    salt_buckets = skew.compute_salt_buckets(counts, total.n, fraction, max_hot_jobs)
    bundles = {
        jid: n_bundles
        for jid, count in counts.items()
        if (
            n_bundles := max(
                salt_buckets.get(jid, 1),
                math.ceil(count / (ROWS_PER_BUNDLE * fraction)),
            )
        )
        > 1
    }
    return SampleLayout(
        {
            Month(month_index // 12, month_index % 12 + 1)
            for month_index in total.months
        },
        salt_buckets,
        total.largest / fraction,
        bundles if len(bundles) <= MAX_LARGE_JOBS else None,
    )
