"""Job resource usage profiles for similarity search and workload clustering."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from tickloom.functions.expressions import is_finite, all_not_null, is_in
from tickloom.models.parameters import load_parameters, number, save_parameters
from tickloom.operators.grouping import aggregate
from tickloom.operators.neighbours import nearest_neighbours

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 50

PROFILE_EVENTS = ("block", "cpuuser", "memused", "nfs")
PROFILE_COLUMNS = tuple(f"log_{event}" for event in PROFILE_EVENTS)


def job_profiles(samples: DataFrame) -> DataFrame:
    """Compute ln(1 + mean) of each profile metric per job over distinct, finite, non-negative samples.

    Jobs missing any of the four metrics are dropped.
    """
    relevant_samples = samples.filter(
        f"jid IS NOT NULL AND {is_in('event', PROFILE_EVENTS)}"
    )
    valid_samples = relevant_samples.filter(f"value >= 0 AND {is_finite('value')}")
    log_mean_exprs = (
        f"log1p(avg(IF(event = '{event}', value, NULL))) AS log_{event}"
        for event in PROFILE_EVENTS
    )
    return aggregate(valid_samples.distinct(), ["jid"], *log_mean_exprs).filter(
        all_not_null(*PROFILE_COLUMNS)
    )


def similar_jobs(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Find each job's exact k nearest neighbours by profile, excluding the job itself."""
    neighbours = nearest_neighbours(
        profiles.withColumnRenamed("jid", "id"), PROFILE_COLUMNS, k
    )
    return neighbours.selectExpr(
        "id AS jid", "place", "neighbour AS similar_jid", "distance"
    )


def fit_workload_types(
    profiles: DataFrame, model_dir: str, n_clusters: int = 6, n_init: int = 3
) -> None:
    """Fit and save k-means centroids, or save the distinct profiles if there are at most ``n_clusters``.

    A single run can miss a small cluster, such as idle jobs, so the best of ``n_init`` runs is kept.
    """
    centroids = [
        list(row)
        for row in profiles.selectExpr(*PROFILE_COLUMNS).distinct().take(n_clusters + 1)
    ]
    if len(centroids) > n_clusters:
        vectors = VectorAssembler(
            inputCols=list(PROFILE_COLUMNS), outputCol="features"
        ).transform(profiles)
        kmeans = KMeans(k=n_clusters, initSteps=4, maxIter=_MAX_ITERATIONS, tol=1e-2)
        models = (kmeans.setSeed(seed).fit(vectors) for seed in range(n_init))
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        if best_model.summary.numIter >= _MAX_ITERATIONS:
            log.warning(
                "k-means was stopped after %d steps, before it had converged",
                _MAX_ITERATIONS,
            )
        centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    save_parameters(profiles.sparkSession, model_dir, {"centres": sorted(centroids)})


def assign_workload_types(profiles: DataFrame, model_dir: str) -> DataFrame:
    """Add ``cluster_id``, the index of the nearest saved centroid."""
    distance_exprs = [
        " + ".join(
            f"pow({column} - {number(coord)}, 2)"
            for column, coord in zip(PROFILE_COLUMNS, centroid)
        )
        for centroid in load_parameters(profiles.sparkSession, model_dir)["centres"]
    ]
    distance_array = f"CAST(array({', '.join(distance_exprs)}) AS ARRAY<DOUBLE>)"
    return profiles.selectExpr(
        "*",
        f"int(array_position({distance_array}, array_min({distance_array})) - 1) AS cluster_id",
    )
