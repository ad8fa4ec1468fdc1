"""Tests for models against reference solutions, holdout data and simulated effects."""

from __future__ import annotations

import math
import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests.compare import assert_same_table, row_multiset, run_sql
from tests.rows import at, job, sample, sources, table
from tickloom import schema
from tickloom.definitions import with_shared_ctes
from tickloom.models import (
    interference,
    outliers,
    phases,
    predictions,
    profiles,
    queries,
)
from tickloom.sources.tables import Telemetry

SPLIT = queries.DEFAULT_SPLIT


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def select(query, data_dir) -> pd.DataFrame:
    return run_sql(with_shared_ctes(query), data_dir).to_pandas()


def expected_profiles(data_dir) -> pd.DataFrame:
    log_means = select(
        """SELECT jid, event, ln(1 + avg(value)) AS x FROM (SELECT DISTINCT * FROM host_data)
        WHERE jid IS NOT NULL AND isfinite(value) AND value >= 0 GROUP BY ALL""",
        data_dir,
    )
    return log_means.pivot(index="jid", columns="event", values="x")[
        list(profiles.PROFILE_EVENTS)
    ].dropna()


def test_similar_jobs_match_brute_force_nearest_neighbours(spark, data_dir):
    expected = expected_profiles(data_dir)
    distances = np.linalg.norm(expected.values[:, None] - expected.values, axis=2)
    actual = (
        queries.similar_jobs(spark, data_dir).toPandas().sort_values(["jid", "place"])
    )
    assert list(actual.jid.unique()) == list(expected.index)
    np.testing.assert_allclose(
        actual.distance, np.sort(distances)[:, 1:6].ravel(), atol=1e-9
    )
    pair_distances = np.linalg.norm(
        expected.loc[actual.jid].values - expected.loc[actual.similar_jid].values,
        axis=1,
    )
    np.testing.assert_allclose(actual.distance, pair_distances, atol=1e-9)


def test_workload_clusters_are_compact_and_converged(spark, medium_dir):
    clustered = (
        queries.cluster_job_profiles(spark, medium_dir)
        .toPandas()
        .set_index("jid")
        .sort_index()
    )
    points = clustered[list(profiles.PROFILE_COLUMNS)].values
    np.testing.assert_allclose(points, expected_profiles(medium_dir).values, atol=1e-12)
    squared_distances = (
        (points[:, None] - clustered.groupby("cluster_id").mean().values) ** 2
    ).sum(axis=2)
    assert sorted(set(clustered.cluster_id)) == list(range(6))
    assert squared_distances[
        np.arange(len(points)), clustered.cluster_id
    ].sum() <= 0.3 * points.var(axis=0).sum() * len(points)
    assert (squared_distances.argmin(axis=1) == clustered.cluster_id).mean() >= 0.95


def test_assigns_new_jobs_to_clusters_fitted_on_few_distinct_profiles(spark, tmp_path):
    def make_profiles_df(*values):
        df = table(spark, [{"x": value} for value in values], "x double")
        return df.selectExpr(*(f"x AS {name}" for name in profiles.PROFILE_COLUMNS))

    profiles.fit_workload_types(make_profiles_df(1, 1, 5), str(tmp_path))
    assigned_df = profiles.assign_workload_types(
        make_profiles_df(0, 2, 9), str(tmp_path)
    )
    assert set(row_multiset(assigned_df, "log_nfs", "cluster_id")) == {
        (0, 0),
        (2, 0),
        (9, 1),
    }


def test_host_effects_match_closed_form_ridge_regression(spark, data_dir):
    observations = select(
        """SELECT host, jobname, avg(value) AS y FROM readings JOIN jobs USING (jid)
        WHERE event = 'cpuuser' AND jobname IS NOT NULL GROUP BY jid, host, jobname""",
        data_dir,
    )
    host_dummies = pd.get_dummies(observations.host, dtype=float)
    design = np.hstack(
        [host_dummies, pd.get_dummies(observations.jobname, dtype=float)]
    )
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]),
        design.T @ (observations.y - observations.y.mean()),
    )

    actual = queries.host_cpu_effects(spark, data_dir).toPandas().sort_values("host")
    assert list(zip(actual.host, actual.n_jobs)) == list(host_dummies.sum().items())
    np.testing.assert_allclose(actual.raw_cpu, observations.groupby("host").y.mean())
    np.testing.assert_allclose(
        actual.adjusted_cpu,
        observations.y.mean() + effects[: len(actual)],
        rtol=1e-9,
        atol=1e-7,
    )


def test_outlier_scores_are_squared_mahalanobis_distances(spark, data_dir):
    log_values = select(
        "SELECT time, jid, host, event, ln(1 + value) AS x FROM readings WHERE value >= 0",
        data_dir,
    )
    points = log_values.pivot(index=list(schema.TICK_KEY), columns="event", values="x")[
        list(profiles.PROFILE_EVENTS)
    ].dropna()
    is_holdout = points.index.get_level_values("time") >= SPLIT
    centred = points[is_holdout] - points[~is_holdout].mean()
    scores = (
        centred.values @ np.linalg.inv(points[~is_holdout].cov()) * centred.values
    ).sum(axis=1)

    actual = (
        queries.score_sample_outliers(spark, data_dir)
        .toPandas()
        .set_index(list(schema.TICK_KEY))
    )
    assert len(actual) == len(centred) > 0
    np.testing.assert_allclose(actual.score[centred.index], scores, rtol=1e-8)
    assert list(actual.is_outlier[centred.index]) == list(scores > 18.47)


@pytest.mark.parametrize("flaw", ["too few", "constant", "collinear"])
def test_degenerate_training_data_yields_null_scores(spark, tmp_path, flaw):
    rng, rows = random.Random(1), []
    for minute in range(4 if flaw == "too few" else 30):
        values = [rng.random() for _ in range(4)]
        values[3] = {"constant": 0.3, "collinear": values[0]}.get(flaw, values[3])
        rows += [
            sample(event, value, time=at(minute))
            for event, value in zip(profiles.PROFILE_EVENTS, values)
        ]
    samples_df = table(spark, rows, schema.SAMPLES)
    outliers.fit_outlier_model(samples_df, SPLIT, str(tmp_path))
    assert set(
        row_multiset(
            outliers.score_outliers(samples_df, str(tmp_path)), "score", "is_outlier"
        )
    ) == {(None, None)}


def held_out(result_df, query, data_dir) -> tuple[pd.DataFrame, pd.Series]:
    """Assert that exactly the holdout jobs are scored; return them and the training labels."""
    dataset = select(query, data_dir).sort_values("jid")
    holdout = dataset[dataset.submit_time >= SPLIT]
    scored = result_df.toPandas().sort_values("jid")
    assert list(zip(scored.jid, scored.iloc[:, 1])) == list(
        zip(holdout.jid, holdout.outcome)
    )
    assert np.isfinite(scored.iloc[:, 2]).all() and (scored.iloc[:, 2] > 0).all()
    return scored, dataset.outcome[dataset.end_time < SPLIT]


def test_failure_risk_meets_holdout_auc_threshold(spark, data_dir):
    query = """SELECT *, exitcode IN ('FAILED', 'NODE_FAIL', 'OUT_OF_MEMORY') AS outcome
        FROM jobs_that_ran WHERE exitcode IS NOT NULL AND run_seconds > 1200"""
    scored, _ = held_out(queries.predict_job_failure(spark, data_dir), query, data_dir)
    assert (scored.risk <= 1).all()
    if len(scored) >= 200:
        assert (
            scored.risk[scored.failed].values[:, None]
            > scored.risk[~scored.failed].values
        ).mean() >= 0.68


def test_runtime_predictions_beat_median_baseline(spark, data_dir):
    query = "SELECT *, run_seconds AS outcome FROM jobs_that_ran WHERE exitcode = 'COMPLETED'"
    scored, train_labels = held_out(
        queries.predict_job_runtime(spark, data_dir), query, data_dir
    )

    def mean_absolute_log_error(predicted):
        return np.log(predicted / scored.actual_seconds).abs().mean()

    if len(scored) >= 200:
        assert mean_absolute_log_error(
            scored.predicted_seconds
        ) <= 0.7 * mean_absolute_log_error(train_labels.median())


def test_memory_recommendations_cover_most_jobs_and_beat_constant_baseline(
    spark, data_dir
):
    query = """SELECT jid, submit_time, end_time, max(value) AS outcome
        FROM jobs_that_ran JOIN host_data USING (jid)
        WHERE len(host_list) = 1 AND event = 'memused_minus_diskcache' AND isfinite(value)
        GROUP BY ALL"""
    scored, train_labels = held_out(
        queries.predict_peak_memory(spark, data_dir), query, data_dir
    )

    def pinball_loss(predicted):
        return np.maximum(
            0.9 * (scored.peak_gb - predicted), 0.1 * (predicted - scored.peak_gb)
        ).mean()

    if len(scored) >= 200:
        assert 0.82 <= (scored.peak_gb <= scored.recommended_gb).mean() <= 0.96
        assert pinball_loss(scored.recommended_gb) < 0.7 * pinball_loss(
            train_labels.quantile(0.9)
        )


@pytest.mark.usefixtures("as_if_large")
def test_failure_risk_has_no_leakage_from_future_data_or_other_scored_jobs(
    spark, small_dir, tmp_path
):
    data = Telemetry(spark, small_dir)
    model = predictions.FAILURE_MODEL
    scored_df = predictions.backtest(
        model,
        predictions.build_failure_dataset(data.samples, data.jobs),
        SPLIT,
        str(tmp_path),
    )
    subset_df = scored_df.where("hash(jid) % 2 = 0")

    running_jobs_df = subset_df.select(schema.JOBS.names).drop("end_time", "exitcode")
    early_samples_df = data.samples.join(running_jobs_df, "jid").where(
        "time <= start_time + INTERVAL 20 MINUTES"
    )
    features_df = predictions.with_early_features(
        early_samples_df.select(schema.SAMPLES.names), running_jobs_df
    )
    assert not running_jobs_df.isEmpty()
    assert_same_table(
        model.predict(features_df, str(tmp_path)).select("jid", "prediction"),
        subset_df.select("jid", "prediction"),
    )


@pytest.mark.parametrize("n_earlier", [0, 1])
@pytest.mark.parametrize(
    "model", [predictions.RUNTIME_MODEL, predictions.FAILURE_MODEL]
)
def test_model_predicts_with_little_or_no_training_data(
    spark, tmp_path, model, n_earlier
):
    null_features = dict.fromkeys(
        ("timelimit", "ncores", "nhosts", "ngpus", "username", "queue", "jobname")
    )
    holdout_job = job(
        "new",
        submit_time=SPLIT,
        start_time=SPLIT,
        end_time=datetime(2024, 1, 1),
        **null_features,
    )
    dataset_df = predictions.build_failure_dataset(
        *sources(spark, [], [holdout_job] + [job()] * n_earlier)
    )
    (prediction,) = (
        predictions.backtest(model, dataset_df, SPLIT, str(tmp_path))
        .select("prediction")
        .first()
    )
    assert 0 <= prediction <= 0.5


def test_detects_phases_of_synthetic_job(spark):
    slot_values = (
        [(20, 300)] * 2
        + [(90, 2)] * 8
        + [(60, 80)]
        + [(90, 2)] * 6
        + [(50, 1)]
        + [(1, 0)] * 4
    )
    rows = [
        sample(event, value, time=at(10 * slot + 1), host=host)
        for slot, values in enumerate(slot_values)
        for event, value in zip(("cpuuser", "nfs"), values)
        for host in ("n1", "n2")
    ]
    rows += [
        sample("cpuuser", math.nan, time=at(31)),
        sample("cpuuser", 90, time=at(999)),
    ]
    rows += [sample("cpuuser", 0, jid="asleep")]
    jobs = [
        job(start_time=at(1), end_time=at(215), host_list=["n1", "n2"]),
        job("asleep"),
    ]
    segments_df = phases.phase_segments(*sources(spark, rows * 2, jobs))
    assert sorted(
        row_multiset(
            segments_df,
            "jid",
            "segment",
            "phase",
            "phase_start",
            "phase_end",
            "cpu_mean",
        )
    ) == [
        ("asleep", 1, "idle", at(0), at(10), 0),
        ("j", 1, "staging", at(1), at(20), 20),
        ("j", 2, "computing", at(20), at(100), 90),
        ("j", 3, "checkpointing", at(100), at(110), 60),
        ("j", 4, "computing", at(110), at(170), 90),
        ("j", 5, "waiting", at(170), at(180), 50),
        ("j", 6, "hanging", at(180), at(215), 1),
    ]


@pytest.mark.parametrize(
    ("course", "expected"),
    [
        (
            [(90, 2)] * 4 + [(2, 800)] + [(90, 2)] * 4,
            "computing checkpointing computing",
        ),
        ([(0, 0)] * 30 + [(90, 2)] * 4, "idle computing"),
        ([(90, 2)] * 4 + [(50, 2.01)] + [(90, 2)] * 4, "computing waiting computing"),
        (
            [(90, 2)] * 4 + [(1, 0)] * 2 + [(90, 2)] + [(1, 0)] * 3,
            "computing waiting computing hanging",
        ),
        ([(1, 500)] * 2 + [(0, 0)] * 5, "staging hanging"),
    ],
)
def test_classifies_phases_by_cpu_and_nfs_pattern(spark, course, expected):
    rows = [
        sample(event, value, time=at(10 * slot))
        for slot, values in enumerate(course)
        for event, value in zip(("cpuuser", "nfs"), values)
    ]
    segments_df = phases.phase_segments(*sources(spark, rows, [job(end_time=None)]))
    assert [
        phase for _, phase in sorted(row_multiset(segments_df, "segment", "phase"))
    ] == expected.split()


def test_phase_segments_never_overlap_for_edge_case_jobs(spark, awkward_dir):
    segments_df = queries.job_phase_segments(spark, awkward_dir).withColumn(
        "before", expr("lag(phase_end) OVER (PARTITION BY jid ORDER BY segment)")
    )
    assert set(
        row_multiset(
            segments_df,
            "phase_start < phase_end AND (before <= phase_start) IS NOT FALSE",
        )
    ) == {(True,)}


def run_interference_scenario(spark, node_slope, nfs_slope, noise):
    rng, rows, jobs = random.Random(2), [], []
    for victim, (baseline_cpu, neighbour_prob) in enumerate([(80, 0.2), (30, 0.8)]):
        first_slot = victim * 200
        jobs.append(
            job(
                f"victim{victim}",
                start_time=at(10 * first_slot),
                end_time=at(10 * first_slot + 2000),
            )
        )
        for slot in range(first_slot, first_slot + 200):
            n_neighbours, nfs_traffic = sum(
                rng.random() < neighbour_prob for _ in range(3)
            ), rng.choice([0, 9, 500])
            log_cpu_ratio = (
                node_slope * n_neighbours
                + nfs_slope * math.log1p(nfs_traffic)
                + rng.gauss(0, noise)
            )
            time, end_time = at(10 * slot), at(10 * slot + 5)
            rows.append(
                sample(
                    "cpuuser",
                    baseline_cpu * math.exp(log_cpu_ratio),
                    jid=f"victim{victim}",
                    time=time,
                )
            )
            rows.append(
                sample("nfs", 1000 * rng.random(), jid=f"victim{victim}", time=time)
            )
            rows.append(
                sample("nfs", nfs_traffic, jid="elsewhere", host="n2", time=time)
            )
            jobs += [
                job(f"guest{slot}.{n}", start_time=time, end_time=end_time)
                for n in range(n_neighbours)
            ]
    return (
        interference.neighbour_interference(*sources(spark, rows, jobs))
        .orderBy("jid")
        .collect()
    )


def test_interference_recovers_simulated_effects_despite_different_cpu_baselines(spark):
    low_contention, high_contention = run_interference_scenario(
        spark, -0.1, -0.02, noise=0
    )
    assert (low_contention.node_slope, low_contention.nfs_slope) == pytest.approx(
        (-0.1, -0.02), rel=0.02
    )
    assert low_contention.node_significant and low_contention.nfs_significant
    assert (
        low_contention.node_slowdown,
        high_contention.node_slowdown,
    ) == pytest.approx((0.06, 0.21), abs=0.02)
    assert (
        0
        < low_contention.lost_core_hours
        < high_contention.lost_core_hours
        < 4 * 2000 / 60
    )


def test_interference_is_not_significant_for_pure_noise(spark):
    for row in run_interference_scenario(spark, 0, 0, noise=0.05):
        assert row.node_slope_error == pytest.approx(
            0.05 / math.sqrt(400 * 0.48), rel=0.3
        )
        assert not (row.node_significant or row.nfs_significant or row.lost_core_hours)


def test_consecutive_jobs_in_same_slot_are_not_neighbours(spark):
    rows = [
        sample("cpuuser", 90, time=at(1)),
        sample("cpuuser", 90, jid="next", time=at(4)),
    ]
    jobs = [job(end_time=at(4)), job("next", start_time=at(4))]
    result_df = interference.neighbour_interference(*sources(spark, rows, jobs))
    assert row_multiset(result_df, "mean_neighbours") == {(0,): 2}


def test_only_the_crowded_cluster_shows_contention(spark, medium_dir):
    baseline = queries.neighbour_interference(spark, medium_dir).first()
    crowded = queries.crowded_cluster_interference(spark, medium_dir).first()
    assert not (baseline.node_significant or baseline.nfs_significant)
    assert crowded.node_significant and crowded.nfs_significant


def test_interference_is_finite_for_edge_case_jobs(spark, awkward_dir):
    actual = queries.neighbour_interference(spark, awkward_dir).toPandas()
    assert (
        len(actual)
        and actual.jid.is_unique
        and np.isfinite(actual.drop(columns=["jid", "queue"]).astype(float)).all(
            axis=None
        )
    )
