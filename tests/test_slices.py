"""Test that plans stay small and results stay exact when a large group has many slices."""

from __future__ import annotations

import pytest

from tests.compare import row_multiset, get_physical_plan
from tests.rows import job, settings, table
from tickloom import schema
from tickloom.operators.scans import exact_percentiles
from tickloom.operators.slices import SliceBoundaries, aggregate_slices
from tickloom.reports.overview import stratified_sample_jobs


def test_slice_filter_does_not_duplicate_boundary_search(spark):
    boundaries_df = spark.sql(
        "SELECT xxhash64(0) AS _group, sequence(10L, 630L, 10L) AS _cuts"
    )
    sliced_df = SliceBoundaries([], boundaries_df, most_cuts=63).assign(
        spark.range(640), "id"
    )
    sizes_df = aggregate_slices(sliced_df, [], "count(*) AS n")
    assert get_physical_plan(sizes_df).count("_cuts") < 50
    assert row_multiset(sizes_df) == {(slice_id, 10): 1 for slice_id in range(1, 65)}


@pytest.mark.usefixtures("as_if_large")
def test_percentile_plan_stays_small_with_many_slices(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        percentiles_df = exact_percentiles(spark.range(1, 4001), [], "id", {"p90": 90})
        assert 0 < get_physical_plan(percentiles_df).count("_cuts") < 100
        assert row_multiset(percentiles_df) == {(3600,): 1}


@pytest.mark.usefixtures("as_if_large")
def test_stratified_sample_plan_stays_small_for_large_queue(spark):
    jobs = table(spark, [job(f"j{n}") for n in range(3001)], schema.JOBS)
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        sampled_df = stratified_sample_jobs(jobs)
        assert 0 < get_physical_plan(sampled_df).count("_cuts") < 100
        assert row_multiset(sampled_df, "queue_jobs") == {(3001,): 301}
