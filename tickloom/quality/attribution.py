"""Job attribution for samples with a missing job ID."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.operators.intervals import with_host_occupancy

_FIELDS = ("time", "host", "event", "unit", "value")


def attribute_unlabelled_samples(samples: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count candidate jobs by host and time for each unlabelled sample; infer the ID if unique."""
    unlabelled_df = samples.filter("jid IS NULL").selectExpr(*_FIELDS).distinct()
    occupancy_df = with_host_occupancy(unlabelled_df, jobs)
    return occupancy_df.selectExpr(
        *_FIELDS, "n_holders AS n_candidates", "sole_holder AS inferred_jid"
    )
