"""Detect conflicting rows with the same key, which survive deduplication and cause join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.clock import month_start
from tickloom.functions.expressions import is_finite, true_condition_names, all_not_null
from tickloom.operators.grouping import aggregate
from tickloom.operators.jobs import JOB_FIELDS, IS_SINGLE_NODE
from tickloom.schema import TICK_KEY
from tickloom.sources.scratch import materialize


def conflicting_samples(samples: DataFrame) -> DataFrame:
    """Find readings reported with multiple values or units. Null and NaN each count as a value.

    Distinct counts are expensive, so a first pass narrows the input to the few conflicting keys.
    """
    key_cols = [*TICK_KEY, "event"]
    keyed_samples = samples.filter(all_not_null(*key_cols))
    conflict_expr = "min(struct(value, unit)) < max(struct(value, unit)) AS differs"
    conflicting_keys = aggregate(keyed_samples, key_cols, conflict_expr).filter(
        "differs"
    )
    variants = keyed_samples.join(
        materialize(conflicting_keys, "conflicts"), key_cols, "left_semi"
    )
    finite_value = f"IF({is_finite('value')}, value, NULL)"
    return aggregate(
        variants,
        key_cols,
        "count(DISTINCT struct(unit, value)) AS n_variants",
        "count(DISTINCT struct(value)) AS n_values",
        "count(DISTINCT struct(unit)) AS n_units",
        f"min({finite_value}) AS min_value",
        f"max({finite_value}) AS max_value",
    )


def conflicting_job_records(jobs: DataFrame) -> DataFrame:
    """List job IDs with conflicting records, the differing fields and an export fan-out flag."""
    # Wrap each field in a struct so that min and max do not ignore nulls.
    per_month = aggregate(
        jobs.filter("jid IS NOT NULL").distinct(),
        ["jid", f"{month_start('submit_time')} AS submitted"],
        "count(*) AS n_variants",
        f"count_if({IS_SINGLE_NODE}) AS n_single_node",
        *(
            f"{agg_func}(struct({name})) AS {agg_func}_{name}"
            for name in JOB_FIELDS
            for agg_func in ("min", "max")
        ),
    )
    conflict_conditions = {
        name: f"min(min_{name}) <> max(max_{name})" for name in JOB_FIELDS
    }
    return aggregate(
        per_month,
        ["jid"],
        "sum(n_variants) AS n_variants",
        f"{true_condition_names(conflict_conditions)} AS differing",
        "count(submitted) AS n_submit_months",
        "bool_or(submitted IS NOT NULL AND n_single_node > 1) AS multiplies",
    ).filter("n_variants > 1")
