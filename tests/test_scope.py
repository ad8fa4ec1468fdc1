"""Tests for the range filters used to scan stored tables."""

from __future__ import annotations

from tests.rows import at, sample, table
from tickloom import schema
from tickloom.sources.scope import build_scan_filter


def test_scan_filter_covers_many_hours_and_keys_with_few_ranges(spark):
    rows = [sample("e", 0, time=at(120 * n), host=f"n{n * 7}") for n in range(1000)]
    scan_filter = build_scan_filter(table(spark, rows, schema.SAMPLES), "time", "host")
    assert len(scan_filter.hours) == len(scan_filter.keys) == 8
    assert all(
        any(low <= row["host"] <= high for low, high in scan_filter.keys)
        for row in rows
    )
    first_hour = scan_filter.hours[0][0]
    assert all(
        any(low <= first_hour + 2 * n <= high for low, high in scan_filter.hours)
        for n in range(1000)
    )
