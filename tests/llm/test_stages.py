"""Tests for resuming an interrupted pipeline."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.compare import row_multiset
from tickloom.llm.stages import run_stages, stage_report


def make_filter_stage(name, condition, calls):
    def apply_filter(spark, docs, data_dir):
        calls.append(name)
        return docs.filter(condition)

    return name, apply_filter


def test_rerun_skips_completed_stages(spark, tmp_path):
    docs, calls = spark.range(12), []
    even = make_filter_stage("even", "id % 2 = 0", calls)
    small = make_filter_stage("small", "id < 5", calls)
    failing = make_filter_stage(
        "small", "assert_true(id < 10, 'stopped for the test') IS NULL", calls
    )
    with pytest.raises(Exception, match="stopped for the test"):
        run_stages(docs, [even, failing], "", str(tmp_path))

    output_paths = run_stages(docs, [even, small], "", str(tmp_path))
    assert run_stages(docs, [even, small], "", str(tmp_path)) == output_paths
    assert calls == ["even", "small", "small"]
    assert row_multiset(spark.read.parquet(output_paths["small"])) == {
        (0,): 1,
        (2,): 1,
        (4,): 1,
    }
    report = stage_report(spark, output_paths).collect()
    assert [row[:2] for row in report] == [("even", 6), ("small", 3)]


def test_output_is_not_reused_when_upstream_stage_changes(spark, tmp_path):
    docs = spark.range(12)
    small = make_filter_stage("small", "id < 5", [])
    old_paths = run_stages(
        docs, [make_filter_stage("even", "id % 2 = 0", []), small], "", str(tmp_path)
    )
    new_paths = run_stages(
        docs, [make_filter_stage("none", "false", []), small], "", str(tmp_path)
    )
    assert spark.read.parquet(new_paths["small"]).isEmpty()
    assert Path(old_paths["small"], "_SUCCESS").exists()
