"""Test spike detection shuffle volume with duplicate and invalid samples. All data is synthetic."""

from __future__ import annotations

import pytest

from tests.awkward_data import write_table
from tests.compare import assert_same_table, run_sql
from tests.rows import at, sample, settings
from tests.work import measured
from tickloom import schema
from tickloom.definitions import definition
from tickloom.reports.queries import rolling_metric_spikes

pytestmark = pytest.mark.usefixtures("as_if_large")

N_SERIES = 60
SINGLE_SPIKE_SAMPLES = [
    sample(
        "nfs", 1e4 if step == 20 else float(step % 3), jid=f"j{n}", time=at(10 * step)
    )
    for n in range(N_SERIES)
    for step in range(50)
]


def measure_spike_detection(spark, data_dir, rows):
    """Run spike detection, check it against the reference SQL, and return execution metrics."""
    write_table(data_dir, "host_data", rows, schema.SAMPLES)
    with measured(spark) as metrics:
        result = rolling_metric_spikes(spark, str(data_dir)).toArrow()
    assert_same_table(
        result, run_sql(definition("reports", "rolling_metric_spikes"), data_dir)
    )
    assert result.num_rows == N_SERIES
    return metrics


def test_shuffles_samples_once_and_ignores_invalid_rows(spark, tmp_path):
    duplicates = SINGLE_SPIKE_SAMPLES[:25]
    null_key_rows = [
        row | {name: None}
        for name in (*schema.SERIES_KEY, "time")
        for row in duplicates
    ]
    invalid_values = (None, float("nan"), float("inf"), -1.0)
    invalid_rows = [
        row | {"value": value}
        for value in invalid_values
        for row in SINGLE_SPIKE_SAMPLES[::10]
    ]
    rows = SINGLE_SPIKE_SAMPLES + duplicates + null_key_rows + invalid_rows
    assert measure_spike_detection(spark, tmp_path, rows).shuffled < 1.1 * len(rows)


def test_heavily_duplicated_sample_is_deduplicated_before_shuffle(spark, tmp_path):
    duplicates = 20_000 * SINGLE_SPIKE_SAMPLES[19:20]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        metrics = measure_spike_detection(
            spark, tmp_path, SINGLE_SPIKE_SAMPLES + duplicates
        )
    assert metrics.shuffled < 1.2 * len(SINGLE_SPIKE_SAMPLES)
