"""Tests for features computed from a job's earliest samples."""

from __future__ import annotations

import pytest

from tests.compare import row_multiset, get_physical_plan
from tests.rows import at, job, sources, make_tick_samples
from tickloom.models.predictions import with_early_features


@pytest.mark.usefixtures("as_if_large")
def test_samples_are_hash_joined_to_jobs_without_sorting(spark):
    rows = make_tick_samples(time=at(-50)) + [
        row | {"value": 9.0} for row in make_tick_samples()
    ]
    features_df = with_early_features(*sources(spark, rows, [job(), job("silent")]))
    assert "ShuffledHashJoin" in get_physical_plan(features_df)
    assert not [
        line
        for line in get_physical_plan(features_df).splitlines()
        if "Sort [" in line and "_salt" in line
    ]
    assert row_multiset(features_df, "jid", "early_cpu") == {
        ("j", 2): 1,
        ("silent", None): 1,
    }
