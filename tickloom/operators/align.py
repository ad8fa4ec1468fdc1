"""Reshape metrics from long to wide format, aligned by tick.

Unlike an aggregating pivot, this is equivalent to joining one table per metric on
``(time, jid, host)``: a row with a null value counts as present, and conflicting rows fan out.
``join_metrics`` is the reference implementation. ``align_metrics`` and ``pivot_samples`` produce
the same rows with a single shuffle of their input.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.functions.expressions import (
    canonical_float,
    literal,
    all_not_null,
    is_in,
    position_in,
    quoted,
)
from tickloom.operators.bundles import collect_bundled_ticks
from tickloom.operators.grouping import aggregate
from tickloom.operators.jobs import CLAIM_PERIOD, JOB_FIELDS, count_claims, within_claim
from tickloom.operators.repeats import prefilter_matching_rows
from tickloom.operators.sample_layout import SampleLayout, estimate_sample_layout
from tickloom.operators.skew import (
    Lookup,
    join_lookups,
    skew_sample_fraction,
    shuffle_partitions,
    exceeds_broadcast_threshold,
)
from tickloom.schema import EXPORT_METRICS, TICK_KEY, Metric
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import MONTH_COLUMNS, is_partitioned_by_month
from tickloom.sources.tasks import estimate_input_bytes

# A tick with more rows than this for one metric is too skewed to aggregate in a single task.
MOST_ROWS_PER_METRIC = 20_000
# A tick whose conflicts fan out to more wide rows than this is exploded across multiple tasks.
MOST_COMBINATIONS = 50_000
# Hash tables can't spill, so use a sort-merge join above this size of job records per partition.
MAX_BUFFERED_BYTES = 2 << 20


def _validate_metrics(metrics: Sequence[Metric]) -> None:
    events = [metric.event for metric in metrics]
    output_columns = [
        *TICK_KEY,
        *(name for metric in metrics for name in metric.columns.values()),
    ]
    if not any(metric.required for metric in metrics):
        raise ValueError("at least one metric must be required")
    if len(set(events)) < len(events) or len(set(output_columns)) < len(output_columns):
        raise ValueError("events and output columns must be unique")


def select_metric(enriched: DataFrame, metric: Metric) -> DataFrame:
    """Filter to one metric and select the tick key and its fields, aliased to their output names."""
    aliased_columns = (
        f"{quoted(field)} AS {quoted(name)}" for field, name in metric.columns.items()
    )
    return enriched.filter(col("event") == metric.event).selectExpr(
        *TICK_KEY, *aliased_columns
    )


def attach_metric(wide: DataFrame, enriched: DataFrame, metric: Metric) -> DataFrame:
    """Join a metric to ``wide`` on the tick key: an inner join if required, otherwise a left join."""
    join_type = "inner" if metric.required else "left"
    return wide.join(select_metric(enriched, metric), list(TICK_KEY), join_type)


def join_metrics(
    enriched: DataFrame, metrics: Sequence[Metric] = EXPORT_METRICS
) -> DataFrame:
    """Align metrics with one join each. Materialize the input first, as it is scanned per metric."""
    _validate_metrics(metrics)
    base_metric, *other_metrics = sorted(
        metrics, key=lambda metric: not metric.required
    )
    joined = reduce(
        lambda wide, metric: attach_metric(wide, enriched, metric),
        other_metrics,
        select_metric(enriched, base_metric).filter(all_not_null(*TICK_KEY)),
    )
    metric_columns = (
        quoted(name) for metric in metrics for name in metric.columns.values()
    )
    return joined.selectExpr(*TICK_KEY, *metric_columns)


def _collect_skewed_ticks(
    entries: DataFrame, skewed_metrics: DataFrame, n_metrics: int, collect_expr: str
) -> DataFrame:
    """Aggregate skewed ticks using hypercube partitioning, with one grid axis per metric.

    Each entry is hashed to a bucket on its metric's axis and replicated along the other axes, so
    every combination occurs in exactly one cell. A tick without skew uses a single cell.
    """
    grids = aggregate(
        skewed_metrics,
        TICK_KEY,
        "map_from_entries(collect_list((_metric, parts))) AS _grid",
    )
    tick_struct = f"({', '.join(TICK_KEY)})"
    tick_hash = f"xxhash64({', '.join(TICK_KEY)}) AS _tick"
    entries_with_grid = join_lookups(
        entries.selectExpr("*", tick_hash),
        Lookup(
            grids.selectExpr(tick_hash, f"{tick_struct} AS _crowded", "_grid"),
            f"{tick_struct} = _crowded",
            "left",
        ),
        key="_tick",
        spread_by=["_entry"],
    )

    axes, bucket_exprs, cell_filters = [], [], []
    for metric_index in range(n_metrics):
        axis = f"_axis{metric_index}"
        n_buckets = f"try_element_at(_grid, {metric_index})"
        hash_bucket = f"array(pmod(hash(_entry), {n_buckets}))"
        all_buckets = f"sequence(0, {n_buckets} - 1)"
        axes.append(axis)
        bucket_exprs.append(
            f"explode_outer(IF(_metric = {metric_index}, {hash_bucket}, {all_buckets})) AS {axis}"
        )
        # A split metric exists in the tick, so drop cells that lack it rather than treat it as missing.
        cell_filters.append(
            f"({axis} IS NULL OR array_contains(_entries._metric, {metric_index}))"
        )
    cells = aggregate(
        entries_with_grid.selectExpr(*TICK_KEY, "_entry", *bucket_exprs),
        [*TICK_KEY, *axes],
        collect_expr,
    )
    return cells.filter(" AND ".join(cell_filters)).drop(*axes)


def _find_skewed_metrics(entries: DataFrame, drop_repeats: bool) -> DataFrame:
    """Detect skewed (tick, metric) pairs by sampling and estimate their bucket counts as ``parts``."""
    fraction = skew_sample_fraction(entries)
    sampled = entries.sample(fraction, seed=0)
    bucket_count_expr = (
        f"int(ceil(count(*) / {MOST_ROWS_PER_METRIC * fraction}D)) AS parts"
    )
    bucket_counts = aggregate(
        sampled.distinct() if drop_repeats else sampled,
        [*TICK_KEY, "_metric"],
        bucket_count_expr,
    )
    return materialize(bucket_counts.filter("parts > 1"), "crowded-ticks")


def _layout_of(df: DataFrame) -> SampleLayout:
    return (
        estimate_sample_layout(df)
        if exceeds_broadcast_threshold(df)
        else SampleLayout()
    )


def _fits_bundles(layout: SampleLayout) -> bool:
    return layout.bundles is not None and layout.largest_tick <= MOST_ROWS_PER_METRIC


def _collect_tick_entries(
    df: DataFrame,
    metrics: Sequence[Metric],
    fields: Sequence[str],
    layout: SampleLayout,
    drop_repeats: bool,
) -> DataFrame:
    """Collect ``fields`` into ``_entries`` per complete tick, or per grid cell for skewed ticks."""
    _validate_metrics(metrics)
    events = [metric.event for metric in metrics]
    float_columns = {
        name
        for name, dtype in df.dtypes
        if drop_repeats and dtype in ("float", "double")
    }
    entry_exprs = ["_metric"]
    for name in fields:
        value_expr = (
            canonical_float(quoted(name)) if name in float_columns else quoted(name)
        )
        entry_exprs.append(f"{value_expr} AS {quoted(name)}")
    entries = (
        df.filter(f"{all_not_null(*TICK_KEY)} AND {is_in('event', events)}")
        .selectExpr("*", f"{position_in('event', events)} AS _metric")
        .selectExpr(*TICK_KEY, "_metric", f"struct({', '.join(entry_exprs)}) AS _entry")
    )
    collect_expr = (
        f"{'collect_set' if drop_repeats else 'collect_list'}(_entry) AS _entries"
    )

    if drop_repeats and _fits_bundles(layout):
        ticks = collect_bundled_ticks(entries, layout.bundles)
    elif layout.largest_tick <= MOST_ROWS_PER_METRIC:
        ticks = aggregate(entries, TICK_KEY, collect_expr)
    else:
        skewed_metrics = _find_skewed_metrics(entries, drop_repeats)
        ticks = _collect_skewed_ticks(
            entries, skewed_metrics, len(metrics), collect_expr
        )
    required_indices = (i for i, metric in enumerate(metrics) if metric.required)
    return ticks.filter(
        " AND ".join(f"array_contains(_entries._metric, {i})" for i in required_indices)
    )


def _entries_of(place: int) -> str:
    return f"filter(_entries, entry -> entry._metric = {place})"


def _metric_field_column(place: int, field: str) -> str:
    return quoted(f"_{place}_{field}")


def _metric_field_source(field: str, metric: Metric, place: int) -> str:
    """Return the SQL expression for a metric field. The tick key and event aren't stored per entry."""
    if field not in (*TICK_KEY, "event"):
        return _metric_field_column(place, field)
    shared_expr = literal(metric.event) if field == "event" else field
    return (
        shared_expr
        if metric.required
        else f"nvl2({_metric_field_column(place, '_picked')}, {shared_expr}, NULL)"
    )


def _split_large_ticks(ticks: DataFrame, array_columns: Sequence[str]) -> DataFrame:
    """Slice each row's arrays to at most ``MOST_COMBINATIONS`` combinations per chunk and repartition."""
    offset_exprs = {}
    slice_exprs = {}
    n_combinations = "1D"
    for name in array_columns:
        array_size = f"greatest(size({name}), 1)"
        chunk_size = f"greatest(int({MOST_COMBINATIONS} / ({n_combinations})), 1)"
        offset_exprs[f"{name}_from"] = (
            f"explode(sequence(1, {array_size}, {chunk_size}))"
        )
        slice_exprs[name] = F.expr(f"slice({name}, {name}_from, {chunk_size})")
        n_combinations += f" * {array_size}"
    return (
        ticks.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in offset_exprs.items())
        )
        .withColumns(slice_exprs)
        .repartition(shuffle_partitions(ticks.sparkSession), *TICK_KEY, *offset_exprs)
        .drop(*offset_exprs)
    )


def _explode_combinations(
    ticks: DataFrame,
    metrics: Sequence[Metric],
    fields: Sequence[str],
    choices: Sequence[str],
    repeats: str = "1",
) -> DataFrame:
    """Explode each tick into the Cartesian product of its metrics' ``choices`` arrays.

    Each entry occurs at most ``repeats`` times in its array. Only ticks that may exceed
    ``MOST_COMBINATIONS`` are repartitioned. Both branches reuse the same shuffle output.
    """
    choice_columns = {}
    explode_exprs = []
    output_exprs = []
    for metric_index, (metric, choice) in enumerate(zip(metrics, choices)):
        aliases = ", ".join(
            _metric_field_column(metric_index, field) for field in ("_picked", *fields)
        )
        choice_columns[f"_choices{metric_index}"] = F.expr(choice)
        explode_exprs.append(f"inline_outer(_choices{metric_index}) AS ({aliases})")
        for field, name in metric.columns.items():
            output_exprs.append(
                f"{_metric_field_source(field, metric, metric_index)} AS {quoted(name)}"
            )

    # AM-GM inequality: the product of n array sizes is at most their mean to the power n.
    n_optional = sum(not metric.required for metric in metrics)
    mean_size = f"(size(_entries) + {n_optional}) * {repeats} / {len(metrics)}"
    small_ticks, large_ticks = (
        ticks.filter(
            f"{mean_size} {operator} {MOST_COMBINATIONS ** (1 / len(metrics))}D"
        )
        .withColumns(choice_columns)
        .drop("_entries")
        for operator in ("<=", ">")
    )
    bounded_ticks = small_ticks.union(
        _split_large_ticks(large_ticks, list(choice_columns))
    )
    return bounded_ticks.selectExpr("*", *explode_exprs).selectExpr(
        *TICK_KEY, *output_exprs
    )


def align_metrics(
    enriched: DataFrame, metrics: Sequence[Metric] = EXPORT_METRICS
) -> DataFrame:
    """Reshape any long table into the tick key plus each metric's columns, without deduplicating."""
    fields = sorted(
        {field for metric in metrics for field in metric.columns} - {*TICK_KEY, "event"}
    )
    ticks = _collect_tick_entries(
        enriched, metrics, fields, _layout_of(enriched), drop_repeats=False
    )
    return _explode_combinations(
        ticks, metrics, fields, [_entries_of(i) for i in range(len(metrics))]
    )


def pivot_samples(
    samples: DataFrame,
    claims: DataFrame,
    metrics: Sequence[Metric] = EXPORT_METRICS,
    layout: SampleLayout | None = None,
) -> DataFrame:
    """Deduplicate raw samples, join them to job claims and reshape them to wide format.

    The steps are reordered to reduce cost. One shuffle of the narrow samples both deduplicates and
    groups by tick, so job fields are joined to a sixth as many rows. A metric that outputs no job
    field needs no join of its own: its entries are repeated once per matching job record.

    Large inputs are profiled first unless ``layout`` is provided. If no tick is skewed, samples are
    shuffled in per-job bundles and the join reuses that partitioning. Most samples whose job has
    no claim, which the join would drop, are filtered out before the shuffle.
    """
    layout = layout or _layout_of(samples)
    partition_columns = (
        MONTH_COLUMNS if is_partitioned_by_month(samples, "time") else ()
    )
    fields = [
        name
        for name in samples.columns
        if name not in (*TICK_KEY, "event", *partition_columns)
    ]
    candidates = prefilter_matching_rows(samples, claims, ["jid"])
    ticks = _collect_tick_entries(
        candidates, metrics, fields, layout, drop_repeats=True
    )

    lookups, choices = [Lookup(count_claims(claims), within_claim("time"))], []
    for metric_index, metric in enumerate(metrics):
        entries_expr = _entries_of(metric_index)
        job_fields = [field for field in metric.columns if field in JOB_FIELDS]
        if not job_fields:
            choices.append(f"flatten(array_repeat({entries_expr}, int(n_job_rows)))")
            continue
        choices.append(entries_expr)
        job_records = claims.selectExpr(
            "jid",
            *(
                f"{name} AS {_metric_field_column(metric_index, name)}"
                for name in (*job_fields, *CLAIM_PERIOD)
            ),
        )
        join_condition = within_claim("time", prefix=f"_{metric_index}_")
        if metric.required:
            lookups.append(Lookup(job_records, join_condition))
        else:
            lookups.append(
                Lookup(
                    job_records,
                    f"{join_condition} AND array_size({entries_expr}) > 0",
                    "left",
                )
            )

    if estimate_input_bytes(claims) <= MAX_BUFFERED_BYTES * shuffle_partitions(
        samples.sparkSession
    ):
        lookups = [lookup._replace(slim=True) for lookup in lookups]

    salt_exprs = ("time", "host", "sort_array(_entries)")
    salt_counts = layout.bundles if _fits_bundles(layout) else layout.hot_jobs
    matched_ticks = join_lookups(
        ticks, *lookups, traffic=salt_counts, spread_by=salt_exprs
    )
    # A sample column whose name collides with a job field is used only for deduplication.
    sample_fields = [
        f"sample {name}" if name in (*JOB_FIELDS, *CLAIM_PERIOD) else name
        for name in fields
    ]
    return _explode_combinations(
        matched_ticks, metrics, sample_fields, choices, repeats="n_job_rows"
    )
