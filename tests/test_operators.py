"""Tests for operators that partition large groups, checked against brute-force results."""

from __future__ import annotations

import math
import random
import statistics
from datetime import datetime, timedelta
from itertools import combinations, groupby

import numpy as np
import pytest

from tests.compare import row_multiset
from tests.rows import at, table
from tickloom.operators import graphs, intervals, neighbours, scans, series, skew

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_percentiles_are_exact_for_group_spanning_many_buckets(spark):
    rng = random.Random(1)
    groups = {
        "hot": [rng.choice([5.0, rng.gauss(0, 1)]) for _ in range(3000)],
        None: [2.0, 1.0],
        "one": [7.0],
    }
    rows = [
        {"g": name, "v": value}
        for name, values in groups.items()
        for value in [*values, None]
    ]
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    result_df = scans.exact_percentiles(
        table(spark, rows, "g string, v double"), ["g"], "v", percentiles
    )
    assert set(row_multiset(result_df)) == {
        (
            name,
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for name, values in groups.items()
    }


def test_running_totals_partition_by_wall_clock_time_across_dst_gap(spark):
    times = [
        datetime(2022, 3, 13, 1, 30) + timedelta(seconds=5 * n) for n in range(2000)
    ]
    input_df = table(
        spark, [{"time": time, "n": 1} for time in times], "time timestamp_ntz, n int"
    )
    result_df = scans.running_totals(input_df, [], ["time"], {"n": "sum"})
    assert sorted(row_multiset(result_df, "time", "n_so_far", "n_in_all")) == [
        (time, row_number, 2000) for row_number, time in enumerate(times, 1)
    ]


def test_consecutive_runs_are_merged_across_time_slices(spark):
    rng, minute, rows = random.Random(2), 0, []
    for _ in range(60):
        label = rng.choice("ab")
        for _ in range(rng.choice([1, 2, 5, 40])):
            minute += rng.choice([1, 7, 7, 60, 200])
            rows.append({"g": "x", "time": at(minute), "v": label})
    result_df = series.find_consecutive_runs(
        table(spark, rows, "g string, time timestamp_ntz, v string"),
        ["g"],
        "v",
        "n_readings > 2",
    )
    runs = [list(run) for _, run in groupby(rows, key=lambda row: row["v"])]
    assert set(row_multiset(result_df)) == {
        ("x", r[0]["v"], r[0]["time"], r[-1]["time"], len(r))
        for r in runs
        if len(r) > 2
    }


def test_trailing_moments_are_numerically_stable_with_large_values(spark):
    rng = random.Random(3)
    values = {
        at(5 * n): 1e15 if n == 30 else 1e6 + rng.random()
        for n in range(150)
        if rng.random() < 0.8 or n == 30
    }
    rows = [{"g": "x", "time": time, "value": value} for time, value in values.items()]
    result_df = series.with_trailing_moments(
        table(spark, rows, "g string, time timestamp_ntz, value double"), ["g"], 7200
    )
    for row in result_df.collect():
        baseline = [
            v
            for t, v in values.items()
            if row.time - timedelta(hours=2) <= t < row.time
        ]
        assert row.n_baseline == len(baseline)
        assert row.baseline_sd == (
            pytest.approx(statistics.stdev(baseline), rel=1e-7)
            if len(baseline) > 1
            else None
        )


def test_finds_overlaps_for_very_short_and_very_long_intervals(spark):
    rng = random.Random(4)
    durations = [
        timedelta(microseconds=1),
        *(timedelta(minutes=n) for n in (1, 10, 10, 500)),
    ]
    starts = [at(10 * rng.randrange(200)) for _ in range(150)]
    periods = [
        (n, start, start + rng.choice(durations)) for n, start in enumerate(starts)
    ]
    periods.append((150, datetime(1900, 1, 1), datetime(9999, 1, 1)))
    rows = [
        {"g": "x", "id": n, "start_time": start, "end_time": end}
        for n, start, end in periods
    ]
    schema_ddl = "g string, id int, start_time timestamp_ntz, end_time timestamp_ntz"
    result_df = intervals.overlapping_pairs(table(spark, rows, schema_ddl), "g", "id")
    assert row_multiset(
        result_df, "least(earlier.id, later.id)", "greatest(earlier.id, later.id)"
    ) == {
        (a[0], b[0]): 1
        for a, b in combinations(periods, 2)
        if a[1] < b[2] and b[1] < a[2]
    }


def test_connected_components_of_chain_star_and_cycle(spark):
    chain_edges = [(n, n + 1) for n in range(300)]
    other_edges = [(1000, n) for n in range(1001, 1100)] + [
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
        (3000, 3000),
    ]
    edges_df = table(
        spark, [{"a": a, "b": b} for a, b in chain_edges + other_edges], "a int, b int"
    )
    members = (
        graphs.connected_components(edges_df).orderBy("component", "node").collect()
    )
    components = [
        [row.node for row in rows]
        for _, rows in groupby(members, key=lambda row: row.component)
    ]
    assert components == [list(range(301)), list(range(1000, 1100)), [2000, 2001, 2002]]


def test_ancestor_totals_of_deep_tree(spark):
    parents = {0: None, **{n: n - 1 for n in range(1, 70)}, 100: 3, 101: 3, 200: None}
    rows = [
        {"node": node, "parent": parent, "weight": node}
        for node, parent in parents.items()
    ]
    result_df = graphs.ancestor_totals(
        table(spark, rows, "node int, parent int, weight bigint")
    )

    def get_path_to_root(node):
        return (
            [node]
            if parents[node] is None
            else [node, *get_path_to_root(parents[node])]
        )

    assert set(row_multiset(result_df, "node", "root", "depth", "weight")) == {
        (
            node,
            get_path_to_root(node)[-1],
            len(get_path_to_root(node)) - 1,
            sum(get_path_to_root(node)[:-1]),
        )
        for node in parents
    }


@pytest.mark.parametrize("n_points", [0, 1, 4, 3000])
def test_nearest_neighbours_are_exact_with_duplicate_points(
    spark, monkeypatch, n_points
):
    monkeypatch.setattr(neighbours, "_POINTS_PER_BLOCK", 16)
    points = np.random.default_rng(5).lognormal(size=(n_points, 3)).round(1)
    points[: n_points // 3] = 1
    rows = [
        {"id": str(n), "x": x, "y": y, "z": z} for n, (x, y, z) in enumerate(points)
    ]
    result_df = neighbours.nearest_neighbours(
        table(spark, rows, "id string, x double, y double, z double"), "xyz", 5
    )

    distances = np.linalg.norm(points[:, None] - points, axis=2)
    actual = sorted(
        (int(row.id), row.place, int(row.neighbour), row.distance)
        for row in result_df.collect()
    )
    assert len(
        {(n, neighbour) for n, _, neighbour, _ in actual if n != neighbour}
    ) == len(actual)
    assert [distance for *_, distance in actual] == pytest.approx(
        np.sort(distances)[:, 1:6].ravel()
    )
    assert [distance for *_, distance in actual] == pytest.approx(
        [distances[n, neighbour] for n, _, neighbour, _ in actual]
    )


def test_find_hot_keys_returns_only_skewed_non_null_keys(spark):
    rows = [
        {"jid": jid}
        for jid in ["hot"] * 500 + [None] * 500 + list(map(str, range(1000)))
    ]
    assert list(skew.find_hot_keys(table(spark, rows, "jid string"), "jid")) == ["hot"]
    assert skew.find_hot_keys(table(spark, [], "jid string"), "jid") == {}
