"""Exact k-nearest-neighbour search for low-dimensional points.

A k-d tree partitions the space into cells with similar point counts. Each point's own cell is
searched first, which bounds the distance to its neighbours. Only the other cells within that
distance are searched afterwards.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tickloom.operators.grouping import top_n_per_group
from tickloom.operators.skew import shuffle_partitions
from tickloom.sources.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POINTS_PER_CELL = 200_000
_MAX_CELLS = 1 << 16
_SAMPLES_PER_CELL = 32
_POINTS_PER_BLOCK = 256


class _KDPartitioner:
    """A k-d tree that partitions space into ``2 ** depth`` cells using median splits.

    The last column of a point is a tiebreaker, not a coordinate, so identical points can be split
    across cells.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self.axis = np.zeros(1 << depth, dtype=int)
        self.at = np.zeros(1 << depth)
        self.tie = np.zeros(1 << depth)
        points_by_node = {1: points}
        for node in range(1, 1 << depth):
            node_points = points_by_node.pop(node)
            axis = self.axis[node] = node_points[:, :-1].std(axis=0).argmax()
            node_points = node_points[
                np.lexsort((node_points[:, -1], node_points[:, axis]))
            ]
            mid = len(node_points) // 2
            self.at[node], self.tie[node] = node_points[mid, [axis, -1]]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[:mid],
                node_points[mid:],
            )

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell that contains each point."""
        rows = np.arange(len(points))
        node = np.ones(len(points), dtype=int)
        for _ in range(self.depth):
            offset = points[rows, self.axis[node]] - self.at[node]
            node = 2 * node + np.where(
                offset == 0, points[:, -1] >= self.tie[node], offset > 0
            )
        return node

    def nearby(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and IDs of the cells within each point's radius, excluding its own."""
        rows = np.arange(len(points))
        node = np.ones(len(points), dtype=int)
        for _ in range(self.depth):
            offset = points[rows, self.axis[node]] - self.at[node]
            left = offset < radius[rows]
            right = -offset < radius[rows]
            rows = np.r_[rows[left], rows[right]]
            node = np.r_[2 * node[left], 2 * node[right] + 1]
        is_other_cell = node != self.home(points)[rows]
        return rows[is_other_cell], node[is_other_cell]


def _tree_depth(n_cells: float) -> int:
    return int(math.log2(max(n_cells, 1)))


def _group_by_cell(rows: np.ndarray, cells: np.ndarray) -> dict[int, np.ndarray]:
    return {
        cell: rows[indices]
        for cell, indices in pd.Series(cells).groupby(cells).indices.items()
    }


def _knn_search(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and row indices of each query's k nearest points, nearest first.

    Distances are padded with infinity if there are fewer than k points.
    """
    partitioner = _KDPartitioner(points, _tree_depth(len(points) / _POINTS_PER_BLOCK))
    blocks = _group_by_cell(np.arange(len(points)), partitioner.home(points))
    distances = np.full((len(queries), k), np.inf)
    indices = np.zeros((len(queries), k), dtype=int)

    def update_nearest(rows: np.ndarray, cells: np.ndarray) -> None:
        for cell, query_rows in _group_by_cell(rows, cells).items():
            block = blocks[cell]
            for batch in np.array_split(
                query_rows, math.ceil(len(query_rows) / _POINTS_PER_BLOCK)
            ):
                candidate_distances = np.linalg.norm(
                    queries[batch, None, :-1] - points[block, :-1], axis=2
                )
                candidate_indices = np.hstack(
                    [indices[batch], np.broadcast_to(block, candidate_distances.shape)]
                )
                candidate_distances = np.hstack([distances[batch], candidate_distances])
                top_k = np.argpartition(candidate_distances, range(k), axis=1)[:, :k]
                distances[batch] = np.take_along_axis(
                    candidate_distances, top_k, axis=1
                )
                indices[batch] = np.take_along_axis(candidate_indices, top_k, axis=1)

    update_nearest(np.arange(len(queries)), partitioner.home(queries))
    update_nearest(*partitioner.nearby(queries, distances[:, -1]))
    return distances, indices


def _fit_partitioner(points: DataFrame, columns: Sequence[str]) -> _KDPartitioner:
    n_points = points.count()
    target_cells = max(
        4 * shuffle_partitions(points.sparkSession), n_points / _POINTS_PER_CELL
    )
    sample_size = _SAMPLES_PER_CELL * min(target_cells, _MAX_CELLS)
    sampled = points.sample(
        min(1.0, sample_size / max(n_points, 1)), seed=0
    ).selectExpr(*columns)
    sampled_points = sampled.toArrow().to_pandas().to_numpy()
    return _KDPartitioner(
        sampled_points, _tree_depth(1.5 * len(sampled_points) / _SAMPLES_PER_CELL)
    )


def nearest_neighbours(
    points: DataFrame, coordinates: Sequence[str], k: int
) -> DataFrame:
    """Find the k nearest neighbours of each point, excluding the point itself.

    ``id`` must be a unique string. The result has ``neighbour``, ``distance`` and ``place`` (rank).
    """
    columns = [*coordinates, "tie"]
    points = materialize(
        points.selectExpr("id", *coordinates, "double(xxhash64(id)) AS tie"), "points"
    )
    partitioner = _fit_partitioner(points, columns)
    assigned_schema = f"{points.schema.toDDL()}, cell bigint"
    neighbours_schema = "neighbour array<string>, distance array<double>"

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cell=partitioner.home(batch[columns].to_numpy()))

    def search_cell(queries: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or cell.empty:
            return pd.DataFrame()
        distances, indices = _knn_search(
            queries[columns].to_numpy(), cell[columns].to_numpy(), k + 1
        )
        neighbour_ids = cell["id"].to_numpy()[indices]
        return queries[["id"]].assign(
            neighbour=list(neighbour_ids), distance=list(distances)
        )

    def search_own_cell(cell: pd.DataFrame) -> pd.DataFrame:
        matches = search_cell(cell, cell)
        rows, cells = partitioner.nearby(
            cell[columns].to_numpy(), np.stack(matches["distance"])[:, -1]
        )
        end_offsets = np.bincount(rows, minlength=len(cell)).cumsum()
        nearby_cells = np.split(cells[np.argsort(rows)], end_offsets[:-1])
        return cell.assign(
            neighbour=matches["neighbour"],
            distance=matches["distance"],
            onward=nearby_cells,
        )

    local_matches = (
        points.mapInPandas(assign_cells, assigned_schema)
        .groupBy("cell")
        .applyInPandas(
            search_own_cell,
            f"{assigned_schema}, {neighbours_schema}, onward array<bigint>",
        )
    )
    local_matches = materialize(local_matches, "neighbours")
    queries_by_cell = local_matches.selectExpr(
        "id", *columns, "explode(onward) AS cell"
    ).groupBy("cell")
    points_by_cell = local_matches.selectExpr("id", *columns, "cell").groupBy("cell")
    cross_cell_matches = queries_by_cell.cogroup(points_by_cell).applyInPandas(
        search_cell, f"id string, {neighbours_schema}"
    )
    candidates = (
        local_matches.select(cross_cell_matches.columns)
        .union(cross_cell_matches)
        .selectExpr("id", "inline(arrays_zip(neighbour, distance))")
        .where("neighbour <> id AND distance < double('Infinity')")
    )
    return top_n_per_group(candidates, ["id"], "distance, neighbour", k)
