"""Group each job's samples into salted bundles of a few thousand rows with a single shuffle.

All rows of a tick share a bundle, so deduplication and grouping by tick happen within it. Bundles
use the same partitioning as ``join_lookups``, so joining job records needs no further shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructType

from tickloom.functions.expressions import all_not_null, quoted
from tickloom.operators.grouping import aggregate
from tickloom.operators.sample_layout import ROWS_PER_BUNDLE, estimate_sample_layout
from tickloom.operators.skew import with_salt, exceeds_broadcast_threshold
from tickloom.schema import TICK_KEY

_MAX_ROWS_PER_TICK = 4 * ROWS_PER_BUNDLE
# Adjacent rows usually differ in their metric (_kinds), which is far cheaper to compare than rows.
_IS_FIRST_OCCURRENCE = """get(_kinds, m) IS DISTINCT FROM get(_kinds, m - 1)
    OR _rows[m] IS DISTINCT FROM get(_rows, m - 1)"""


def _extract_field_expr(field: str) -> str:
    """Build SQL to extract a field from ``_rows``. The slice stops Spark inlining it at every use."""
    return f"slice(_rows.{field}, 1, size(_rows))"


def _collect_bundles(
    df: DataFrame,
    bundle_counts: Mapping[str, int],
    collect_expr: str,
    metric_field: str,
) -> DataFrame:
    """Collect sorted ``_rows`` per ``jid`` and ``_salt``, and extract ``metric_field`` as ``_kinds``."""
    sorted_rows_expr = f"sort_array({collect_expr}) AS _rows"
    bundles = aggregate(
        with_salt(df, bundle_counts), ["jid", "_salt"], sorted_rows_expr
    )
    return bundles.selectExpr("*", f"{_extract_field_expr(metric_field)} AS _kinds")


def _columnar_entry_exprs(entry_schema: StructType) -> tuple[str, str]:
    """Build SQL to collect entries as (time, labels, values...) and to rebuild the one at index ``m``.

    Labels repeat and numeric values don't, so they compress far better in separate arrays. All
    ``collect_list`` calls in one aggregation see rows in the same order but skip nulls, so a null
    value is stored as zero with a validity flag among the labels.
    """
    label_exprs = ["host"]
    value_exprs = []
    decode_exprs = []
    for field in entry_schema:
        name = quoted(field.name)
        label_ref = f"_rows[m].`1`.{name}"
        if isinstance(field.dataType, DoubleType):
            label_exprs.append(f"_entry.{name} IS NOT NULL AS {name}")
            value_exprs.append(f"nvl(_entry.{name}, 0D)")
            decode_exprs.append(
                f"IF({label_ref}, _rows[m].`{1 + len(value_exprs)}`, NULL) AS {name}"
            )
        else:
            label_exprs.append(f"_entry.{name} AS {name}")
            decode_exprs.append(f"{label_ref} AS {name}")
    collect_exprs = (
        f"collect_list({expr})"
        for expr in ("time", f"struct({', '.join(label_exprs)})", *value_exprs)
    )
    return (
        f"arrays_zip({', '.join(collect_exprs)})",
        f"struct({', '.join(decode_exprs)})",
    )


def collect_bundled_ticks(
    entries: DataFrame, bundle_counts: Mapping[str, int]
) -> DataFrame:
    """Return one row per tick with its ``_salt`` and its distinct ``_entry`` values as ``_entries``.

    Tick key columns must be non-null. ``bundle_counts`` maps each large job to its number of bundles.
    """
    collect_expr, entry_expr = _columnar_entry_exprs(entries.schema["_entry"].dataType)
    tick_boundaries = """filter(sequence(0, size(_times)), m ->
        get(_times, m) IS DISTINCT FROM get(_times, m - 1) OR _hosts[m] <> _hosts[m - 1])"""
    distinct_indices = (
        f"filter(sequence(_bounds[n], _bounds[n + 1] - 1), m -> {_IS_FIRST_OCCURRENCE})"
    )
    tick_expr = f"""struct(_times[_bounds[n]] AS time, _hosts[_bounds[n]] AS host,
        transform({distinct_indices}, m -> {entry_expr}) AS _entries)"""
    return (
        _collect_bundles(
            entries.select(*TICK_KEY, "_entry"),
            bundle_counts,
            collect_expr,
            "`1`._metric",
        )
        .selectExpr(
            "*",
            f"{_extract_field_expr('`0`')} AS _times",
            f"{_extract_field_expr('`1`.host')} AS _hosts",
        )
        .selectExpr("*", f"{tick_boundaries} AS _bounds")
        .selectExpr(
            "jid",
            "_salt",
            f"inline(transform(sequence(0, size(_bounds) - 2), n -> {tick_expr}))",
        )
    )


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Return the same rows as ``samples.distinct()``, bundling by job for much better compression."""
    layout = (
        estimate_sample_layout(samples)
        if exceeds_broadcast_threshold(samples)
        else None
    )
    if not layout or layout.bundles is None or layout.largest_tick > _MAX_ROWS_PER_TICK:
        return samples.distinct()
    fields = [
        "time",
        "host",
        *(quoted(name) for name in samples.columns if name not in TICK_KEY),
    ]
    collect_expr = f"collect_list(struct({', '.join(fields)}))"
    bundles = _collect_bundles(
        samples.filter(all_not_null(*TICK_KEY)), layout.bundles, collect_expr, "event"
    )
    distinct_samples = bundles.selectExpr(
        "jid", f"inline(filter(_rows, (item, m) -> {_IS_FIRST_OCCURRENCE}))"
    )
    null_key_samples = samples.filter(f"NOT {all_not_null(*TICK_KEY)}").distinct()
    return null_key_samples.unionByName(distinct_samples)
